"""Score form requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.decisions import ANALYST_THRESHOLD
from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.models.ensemble import PROBABILITY_COL
from tillwatch.operators.scoring import Zones, score_without_history
from tillwatch.sources.bundles import Bundle
from tillwatch.sources.forms import invalid_requests, parse_requests
from tillwatch.streaming.launch import start_checkpointed_query, state_on_disk

_OUTCOME_SCHEMA = """request_id bigint, received_at timestamp, body string, fraud_proba double,
    decision string, is_valid boolean"""


def start_request_scoring(
    requests: DataFrame,
    bundle: Bundle,
    folder: str,
    threshold: float = ANALYST_THRESHOLD,
    zones: Zones = COUNTRY_ZONES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes one outcome per request to ``folder``: a decision, or the raw body if invalid.

    Retries can arrive arbitrarily late, so requests are deduplicated without a watermark. The state is
    partitioned by request ID, stores only the IDs and does not need to fit in memory.
    """
    parsed_df = parse_requests(requests.dropDuplicates(["request_id"]))
    is_valid = F.col("is_valid")
    scored_df = score_without_history(
        parsed_df, bundle, zones, threshold, keep=[*requests.columns, "is_valid"]
    )
    outcomes_df = scored_df.withColumns(
        {
            "body": F.when(~is_valid, F.col("body")),
            PROBABILITY_COL: F.when(is_valid, F.col(PROBABILITY_COL)),
            "decision": F.when(is_valid, F.col("decision")),
        }
    )
    writer = outcomes_df.writeStream.format("parquet").option(
        "path", f"{folder}/outcomes"
    )
    with state_on_disk(requests.sparkSession):
        return start_checkpointed_query(writer, folder, interval)


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decisions for all valid requests processed so far."""
    return (
        _read_outcomes(spark, folder)
        .filter("is_valid")
        .select("request_id", PROBABILITY_COL, "decision")
    )


def read_invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the requests that have failed validation so far, with their raw bodies."""
    return invalid_requests(_read_outcomes(spark, folder))


def _read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_OUTCOME_SCHEMA).parquet(f"{folder}/outcomes")
