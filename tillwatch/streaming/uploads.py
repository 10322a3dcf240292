"""Score uploaded files as they arrive."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.decisions import ANALYST_THRESHOLD
from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.jobs.scoring import score_uploads
from tillwatch.models.ensemble import PROBABILITY_COL
from tillwatch.operators.scoring import PREDICTION, Zones
from tillwatch.sources.bundles import Bundle
from tillwatch.sources.files import glob_paths, commit_folder
from tillwatch.sources.keyed_table import KeyedTable
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.tables import read_table, write_table
from tillwatch.sources.uploads import check_headers
from tillwatch.streaming.launch import start_checkpointed_query


def start_upload_scoring(
    uploads: DataFrame,
    bundle: Bundle,
    folder: str,
    threshold: float = ANALYST_THRESHOLD,
    zones: Zones = COUNTRY_ZONES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes results and reports to ``deliveries/batch=<n>`` and maintains a summary table.

    Each batch is staged in a hidden folder and committed once, so a restart never loses or duplicates a file.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        output_path = f"{folder}/deliveries/batch={batch_id}"
        if not glob_paths(spark, output_path):
            staging_path = f"{folder}/deliveries/_draft-{uuid4().hex}"
            with scratch_scope(spark):
                scored_df = score_uploads(
                    batch_df, bundle, staging_path, threshold, zones
                )
                write_table(
                    summarise_uploads(batch_df, scored_df), staging_path, "summary"
                )
            commit_folder(spark, staging_path, output_path)
        summary_table = _get_summary_table(spark, folder)
        summary_table.upsert(read_table(spark, output_path, "summary"), batch_id)
        summary_table.compact()

    return start_checkpointed_query(
        uploads.writeStream.foreachBatch(process_batch), folder, interval
    )


def summarise_uploads(uploads: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return each upload's status, scored row count, alert count and maximum fraud probability."""
    totals_df = scored_df.groupBy("upload_id").agg(
        F.count("*").alias("scored_rows"),
        F.sum(PREDICTION).alias("alerts"),
        F.max(PROBABILITY_COL).alias("max_proba"),
    )
    status = F.when(F.col("can_score"), "scored").otherwise("rejected").alias("status")
    status_df = check_headers(uploads).select("upload_id", status)
    return status_df.join(totals_df, "upload_id", "left").fillna(
        0, ["scored_rows", "alerts"]
    )


def read_upload_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary of every upload processed so far."""
    return _get_summary_table(spark, folder).read()


def _get_summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/summaries", ["upload_id"])
