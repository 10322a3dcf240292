"""Compute scores and rolling counts over a payment stream, updating them when late payments arrive.

Payments can arrive arbitrarily late, so history can never be evicted, and a guest account's history is
too large for a single state store key. History is therefore stored in a table and joined to each micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.jobs.incremental import Derivation, DerivedTable, get_results_table
from tillwatch.models.ensemble import PROBABILITY_COL
from tillwatch.operators.history import DEFAULT_WINDOWS, count_column, user_history
from tillwatch.operators.scoring import Zones, with_prediction
from tillwatch.schema import PAYMENT_FIELDS, USER
from tillwatch.sources.bundles import Bundle
from tillwatch.streaming.launch import start_checkpointed_query


def start_payment_scoring(
    stream_df: DataFrame,
    bundle: Bundle,
    folder: str,
    threshold: float | None = None,
    zones: Zones = COUNTRY_ZONES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a fraud probability and a prediction per payment in ``folder``."""
    if bundle.reads_labels or not set(bundle.settings.extra_cols) <= set(
        PAYMENT_FIELDS
    ):
        raise ValueError(
            "a feed has only the payment fields; this model needs labels or other columns"
        )

    def compute_scores(payments: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        scored_df = bundle.ensemble.score(
            bundle.inputs(payments, zones, [*keep_cols, USER])
        )
        return with_prediction(
            scored_df.select(*keep_cols, USER, PROBABILITY_COL),
            bundle.threshold(threshold),
        )

    return _start_incremental_upsert(
        stream_df, folder, compute_scores, bundle.settings.rolling_windows, interval
    )


def start_rolling_counts(
    stream_df: DataFrame,
    folder: str,
    windows: Sequence[str] = DEFAULT_WINDOWS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each payment's rolling window counts in ``folder``."""

    def compute_counts(payments: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        return user_history(payments, windows).select(
            *keep_cols, *map(count_column, windows)
        )

    return _start_incremental_upsert(
        stream_df, folder, compute_counts, windows, interval
    )


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest scores or counts for every payment received so far."""
    return get_results_table(spark, folder).read().drop("origin")


def _start_incremental_upsert(
    stream_df: DataFrame,
    folder: str,
    derive_fn: Derivation,
    windows: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        DerivedTable(batch_df.sparkSession, folder, derive_fn, windows).merge(batch_df)

    return start_checkpointed_query(
        stream_df.writeStream.foreachBatch(merge_batch), folder, interval
    )
