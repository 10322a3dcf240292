"""Update each model's metrics incrementally as labelled scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.decisions import DEFAULT_THRESHOLD
from tillwatch.operators.metrics import FRAUD_RATES, OUTCOMES, binary_metrics
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.streaming.launch import start_checkpointed_query

GROUP = ["model", "split"]


def start_model_metrics(
    scores: DataFrame,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts updated metrics. The state is one confusion matrix per model and split."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        metrics_table = _get_metrics_table(batch_df.sparkSession, folder)
        if batch_id in metrics_table.batches():
            # Spark only commits aggregation state if the batch is evaluated, so force evaluation on replay.
            batch_df.write.format("noop").mode("append").save()
        metrics_table.upsert(batch_df, batch_id)
        metrics_table.compact()

    metrics_df = binary_metrics(scores, GROUP, threshold).select(
        *GROUP, *OUTCOMES, *FRAUD_RATES
    )
    return start_checkpointed_query(
        metrics_df.writeStream.outputMode("update").foreachBatch(upsert),
        folder,
        interval,
    )


def read_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics as of the last committed batch."""
    return _get_metrics_table(spark, folder).read()


def _get_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/metrics", GROUP)
