"""Incrementally update results that depend on user history as new, late and corrected payments arrive."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import COUNTRY_ZONES, window_micros
from tillwatch.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    serving_features,
)
from tillwatch.operators.history import compact_history, event_time_micros
from tillwatch.operators.ordering import Cuts
from tillwatch.operators.scoring import Zones
from tillwatch.schema import ID, PAYMENT_FIELDS, USER
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.scratch import materialize, scratch_scope

# Payments are clustered by user hash bucket and then by ID, so lookups by user or ID skip most files.
USER_BUCKETS = 4_096

# A transform that computes results for payments without using labels and passes the named columns through.
Derivation = Callable[[DataFrame, Sequence[str]], DataFrame]


def get_results_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the results table of the ``DerivedTable`` stored in ``folder``."""
    return KeyedTable(spark, f"{folder}/results", [ID])


class DerivedTable:
    """A payments table and an incrementally maintained results table that matches a full recompute.

    Each batch's changed rows are persisted first and results are computed from the stored data, so the
    next run recovers from a failure between the two steps. Only payments from a user's earliest change
    onwards are recomputed, and the user's history before the lookback window is aggregated into one row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        derive: Derivation,
        windows: Sequence[str],
    ):
        self.spark, self.derive = spark, derive
        self.payments = KeyedTable(
            spark, f"{folder}/payments", [ID], clustering=["bucket", ID]
        )
        self.results = get_results_table(spark, folder)
        self.reach = max(map(window_micros, windows), default=0)

    def start_from(self, history: DataFrame) -> None:
        """Run the initial load unless the table is already populated. Payment IDs must be unique."""
        self.payments.upsert(_to_storage_schema(history, "history"), 0)
        self._catch_up()

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of payments by ID and update the results. This operation is idempotent."""
        incoming = _to_storage_schema(batch_df.dropDuplicates([ID]), "added")
        if batch_ids := self.payments.batches():
            self.payments.upsert(self._changes(incoming), batch_ids[-1] + 1)
        else:
            self.payments.upsert(incoming, 0)
        self._catch_up()

    def histories(
        self, users: DataFrame, max_batch_id: float = float("inf")
    ) -> DataFrame:
        """Join ``users``, which must be distinct, to their stored payments, reading only their buckets.

        The few skewed users are broadcast joined, so a large history is never shuffled to a single task.
        """
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in users.select(_user_bucket()).distinct().collect()
        )
        stored = self.payments.read(max_batch_id).filter(
            f"bucket IN ({buckets or 'NULL'})"
        )
        if not (boundaries := Cuts.find(stored, [USER], [ID])).keys:
            return stored.join(users, USER)
        is_skewed, users = boundaries.divides(), users.withColumn(
            USER, F.col(USER).cast(stored.schema[USER].dataType)
        )
        skewed_payments = stored.filter(is_skewed).join(
            F.broadcast(users.filter(is_skewed)), USER
        )
        return stored.filter(~is_skewed).join(users, USER).unionByName(skewed_payments)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return new and changed rows, with the previous user and event time of any row they replace."""
        # IDs mostly increase with arrival time, so a range filter lets the scan skip older data in each bucket.
        in_id_range = F.col(ID).between(*incoming.agg(F.min(ID), F.max(ID)).first())
        stored = (
            self.payments.read()
            .filter(in_id_range)
            .join(incoming.select(ID), ID, "left_semi")
        )
        record = F.struct(*PAYMENT_FIELDS, "moment", "origin")
        previous_record = F.col("former")
        return (
            incoming.join(stored.select(ID, record.alias("former")), ID, "left")
            .withColumn(
                "origin",
                F.when(previous_record["origin"] != "added", "replaced").otherwise(
                    "added"
                ),
            )
            .filter(~record.eqNullSafe(previous_record))
            .withColumns(
                {
                    "former_user": previous_record[USER],
                    "former_moment": previous_record["moment"],
                }
            )
            .select(incoming.columns)
        )

    def _catch_up(self) -> None:
        for batch_id in sorted(
            set(self.payments.batches()) - set(self.results.batches())
        ):
            with scratch_scope(self.spark):
                derived = self.derive(
                    self._needed_payments(batch_id), [ID, "origin", "is_affected"]
                )
                self.results.upsert(
                    derived.filter("is_affected").drop("is_affected"), batch_id
                )
        for table in (self.payments, self.results):
            table.compact()

    def _needed_payments(self, batch_id: int) -> DataFrame:
        """Return the payments affected by a batch, plus the history needed to recompute their results."""
        changed = self.payments.read_batch(batch_id).withColumn(
            "is_affected", F.lit(True)
        )
        if batch_id == 0:
            return changed
        event_time = F.col("moment")
        change_times = changed.select(USER, event_time.alias("since"))
        change_times = change_times.union(
            changed.select("former_user", "former_moment")
        )
        affected_users = change_times.groupBy(USER).agg(F.min("since").alias("since"))
        histories = self.histories(affected_users, batch_id).withColumn(
            "is_affected", event_time >= F.col("since")
        )
        is_before_lookback = event_time < F.col("since") - self.reach
        return materialize(
            histories.filter(~is_before_lookback)
            .unionByName(
                compact_history(histories.filter(is_before_lookback), event_time),
                allowMissingColumns=True,
            )
            .unionByName(changed.filter(F.col(USER).isNull()), allowMissingColumns=True)
        )


def refresh_feature_table(
    history: DataFrame,
    batches: Iterable[DataFrame],
    folder: str,
    zones: Zones = COUNTRY_ZONES,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge payment batches into the serving feature table in ``folder`` and return the updated table.

    ``history`` is only read if the table does not exist yet. ``origin`` is 'history' for payments from
    the initial load, 'added' for later inserts and 'replaced' for updates to the initial load.
    """
    table = DerivedTable(
        history.sparkSession,
        folder,
        lambda payments, passthrough_cols: serving_features(
            payments, zones, settings, passthrough_cols
        ),
        settings.rolling_windows,
    )
    table.start_from(history)
    for batch_df in batches:
        table.merge(batch_df)
    features = table.results.read()
    return features.select(*features.drop("origin").columns, "origin")


def split_backlog(backlog: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split payments into consecutive batches covering equal ``received_at`` intervals."""
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = backlog.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return [backlog]
    interval_micros = (max_micros - min_micros) // num_batches + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + interval_micros * i))
        for i in range(num_batches + 1)
    ]
    return [
        backlog.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def _user_bucket() -> Column:
    return F.pmod(F.hash(USER), F.lit(USER_BUCKETS)).alias("bucket")


def _to_storage_schema(payments: DataFrame, origin: str) -> DataFrame:
    null_bigint = F.lit(None).cast("bigint")
    return payments.select(
        *PAYMENT_FIELDS,
        _user_bucket(),
        event_time_micros(payments).alias("moment"),
        F.lit(origin).alias("origin"),
        null_bigint.alias("former_user"),
        null_bigint.alias("former_moment"),
    )
