"""Shared helpers for configuring and starting streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured."""
    provider_was_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if provider_was_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS)
    try:
        yield
    finally:
        if provider_was_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def start_checkpointed_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder``, resuming from any existing checkpoint.

    With a trigger ``interval`` such as '30 seconds', the query runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
