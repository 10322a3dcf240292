"""Point-in-time aggregates over each user's prior payments.

A user's payments are ordered by timestamp (invalid timestamps last), then by id, then by ``_row`` if that
column exists. Payments with a null user have no history and do not count towards any other payment's history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, flag
from tillwatch.functions.times import as_timestamp, window_micros
from tillwatch.operators.columns import check_columns, with_fields
from tillwatch.operators.ordering import CHUNK, Cuts, look_back, with_position
from tillwatch.schema import ID, LABEL, LABELLED_FIELDS, ROW, TIME, USER
from tillwatch.sources.scratch import materialize

DEFAULT_WINDOWS = ("24h", "7d", "30d")
END_OF_TIME = 1 << 62

# Set on the summary row that replaces a user's older payments; see ``compact_history``.
_COMPACTED_FIELDS = {"folded_amount_sum": "double", "folded_amounts": "bigint"}
_PART = "_part"


def count_column(window: str) -> str:
    """Return the name of the payment count column for a rolling window."""
    return f"tx_last_{window}"


def event_time_micros(payments: DataFrame) -> Column:
    """Return the event time in epoch microseconds; invalid timestamps map to ``END_OF_TIME`` and sort last."""
    return F.coalesce(F.unix_micros(as_timestamp(payments, TIME)), F.lit(END_OF_TIME))


def user_history(
    payments: DataFrame,
    windows: Sequence[str] = DEFAULT_WINDOWS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over the same user's earlier payments to each payment.

    The new columns are ``past_payments``, ``past_frauds``, ``past_amounts`` (the count of valid
    amounts), ``past_amount_sum``, ``previous_amount``, ``previous_channel``, ``previous_micros``,
    and, for each window, the number of payments with a valid amount in ``[time - window, time)``.
    ``scope`` columns, such as an upload id, are additional partition keys that keep histories separate.
    """
    check_columns(payments, [TIME])
    has_user = F.col(USER).isNotNull()
    df = with_fields(payments, LABELLED_FIELDS | _COMPACTED_FIELDS).withColumns(
        {
            "_moment": F.when(has_user, event_time_micros(payments)).otherwise(
                END_OF_TIME
            ),
            "_no_id": F.col(ID).isNull(),
            "_amount": F.when(has_user, finite_or_null(F.col("amount").cast("double"))),
        }
    )
    keys = [*scope, USER]
    tiebreak_cols = [ROW] if ROW in df.columns else []
    order_cols = ["_moment", "_no_id", ID, *tiebreak_cols]
    sum_exprs = {
        "past_payments": flag(has_user),
        "past_frauds": flag(has_user & (F.col(LABEL) == 1)),
        "past_amounts": F.coalesce(
            "folded_amounts", flag(F.col("_amount").isNotNull())
        ),
        "past_amount_sum": F.coalesce("folded_amount_sum", "_amount"),
    }
    lag_exprs = {
        "previous_amount": F.col("_amount"),
        "previous_channel": F.when(has_user, F.col("channel")),
        "previous_micros": F.when(_has_valid_time(), F.col("_moment")),
    }
    durations = {count_column(window): window_micros(window) for window in windows}
    splits = Cuts.find(df, keys, order_cols)
    unskewed_df = Cuts(keys, order_cols).look_back(
        df.filter(~splits.divides()), sum_exprs, lag_exprs
    )
    result_df = unskewed_df.withColumns(_counts_by_frames(keys, durations))
    if splits.keys:
        # Rows for skewed users are read three times, so materialize them once with their chunk ids.
        skewed_df = materialize(
            splits.with_chunk(df.filter(splits.divides())).withColumnRenamed(
                CHUNK, _PART
            )
        )
        history_df = splits.look_back(skewed_df, sum_exprs, lag_exprs)
        if durations:
            # Include the chunk in the join key to avoid skew: any number of rows may share a timestamp or lack one.
            counts_df = _counts_by_boundary_markers(skewed_df, keys, durations)
            history_df = history_df.join(
                counts_df, [*keys, "_moment", _PART], "left"
            ).fillna(0, list(durations))
        result_df = result_df.unionByName(history_df.drop(_PART))
    return result_df.drop("_moment", "_no_id", "_amount", *_COMPACTED_FIELDS)


def no_history(
    payments: DataFrame, windows: Sequence[str] = DEFAULT_WINDOWS
) -> DataFrame:
    """Add the ``user_history`` columns as if each payment were the user's first. Supports streaming DataFrames."""
    count_cols = [
        "past_payments",
        "past_frauds",
        "past_amounts",
        *map(count_column, windows),
    ]
    return payments.withColumns(
        dict.fromkeys(count_cols, F.lit(0).cast("bigint"))
        | {
            "past_amount_sum": F.lit(0.0),
            "previous_amount": F.lit(None).cast("double"),
            "previous_channel": F.lit(None).cast("string"),
            "previous_micros": F.lit(None).cast("bigint"),
        }
    )


def compact_history(payments: DataFrame, event_time: Column) -> DataFrame:
    """Return each user's latest payment by ``event_time``, with the sum and count of all their amounts.

    For payments more than the longest window later, this row yields the same label-free history as the rows
    it replaces. Map-side aggregation avoids shuffling a long history into one task. The aggregation sorts its
    input, so only the fields needed to compute history are kept.
    """
    amount = finite_or_null(F.col("amount"))
    # A distinct grouping key avoids reusing the partitioning of an upstream join on user, so Spark can split its skew.
    compacted_df = payments.groupBy(F.col(USER).cast("string")).agg(
        F.max_by(
            F.struct(ID, USER, TIME, "amount", "channel"), F.struct(event_time, ID)
        ).alias("latest"),
        F.sum(amount).alias("folded_amount_sum"),
        F.count(amount).alias("folded_amounts"),
    )
    return compacted_df.select("latest.*", *_COMPACTED_FIELDS)


def rolling_counts(
    payments: DataFrame, windows: Sequence[str] = DEFAULT_WINDOWS
) -> DataFrame:
    """For each payment, count the user's prior payments in each rolling window."""
    return user_history(payments, windows).select(ID, *map(count_column, windows))


def order_history(payments: DataFrame) -> DataFrame:
    """Assign each payment two global row numbers: one ordered by user and time, and one by time only."""
    df = materialize(
        payments.select(ID, USER, event_time_micros(payments).alias("_moment"))
    )
    by_time_df = materialize(with_position(df, "time_position", ["_moment", ID]))
    by_user_df = with_position(
        by_time_df.withColumn("_no_user", F.col(USER).isNull()),
        "history_position",
        ["_no_user", USER, "time_position"],
    )
    utc_time = F.when(_has_valid_time(), F.timestamp_micros("_moment"))
    return by_user_df.select(
        ID, USER, utc_time.alias("utc_time"), "history_position", "time_position"
    )


def _has_valid_time() -> Column:
    return F.col("_moment") < END_OF_TIME


def _counts_by_frames(
    keys: Sequence[str], durations: Mapping[str, int]
) -> dict[str, Column]:
    """Build rolling count expressions for users whose rows fit in one task.

    Spark recomputes a sliding frame for every row, so each count is calculated as the difference of two
    expanding frames, which cost O(1) per row.
    """
    window_spec = Window.partitionBy(*keys).orderBy("_moment")

    def count_older_than(age: int) -> Column:
        return F.count("_amount").over(
            window_spec.rangeBetween(Window.unboundedPreceding, -age - 1)
        )

    return {
        name: F.when(
            _has_valid_time(), count_older_than(0) - count_older_than(duration)
        ).otherwise(0)
        for name, duration in durations.items()
    }


def _counts_by_boundary_markers(
    df: DataFrame, keys: Sequence[str], durations: Mapping[str, int]
) -> DataFrame:
    """Compute rolling counts per user, timestamp and chunk for users whose windows span multiple chunks.

    Each timestamp emits zero-weight marker rows at the start and end of each of its windows. A single running
    count over payments and markers then gives each window's count as the difference between its boundaries.
    """
    counts_df = (
        df.filter(_has_valid_time())
        .groupBy(*keys, "_moment", _PART)
        .agg(F.count("_amount").alias("n"))
    )
    # Offset 1 identifies the payment rows, which sort after all markers with the same timestamp.
    offsets = [
        F.lit(-duration).cast("bigint")
        for duration in sorted({-1, 0, *durations.values()})
    ]
    offset = F.col("offset")
    markers_df = (
        materialize(counts_df)
        .withColumn("offset", F.explode(F.array(*offsets)))
        .withColumn("at", F.col("_moment") + F.least(offset, F.lit(0)))
    )
    running_counts_df = look_back(
        markers_df, keys, ["at", "offset"], {"older": F.when(offset == 1, F.col("n"))}
    )

    def count_older_than(age: int) -> Column:
        return F.max(F.when(offset == -age, F.col("older")))

    return running_counts_df.groupBy(*keys, "_moment", _PART).agg(
        *(
            (count_older_than(0) - count_older_than(duration)).alias(name)
            for name, duration in durations.items()
        )
    )
