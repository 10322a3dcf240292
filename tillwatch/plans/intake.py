"""Ingest, validate and cast analyst uploads and form requests."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.sql_parts import per_column_sql
from tillwatch.schema import CATEGORIES, FLAGS
from tillwatch.sources import forms, uploads
from tillwatch.sources.scratch import materialize, output_folder
from tillwatch.sources.tables import read_table, write_table


def read_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all uploaded files into one typed table, quarantining records with too many fields."""
    records = materialize(
        uploads.parse_upload_records(read_table(spark, data_dir, "upload_files"))
    )
    quarantine_dir = output_folder(spark, output_dir, "uploads")
    write_table(uploads.overlong_records(records), quarantine_dir, "overlong_records")
    return uploads.cast_records_to_schema(records).drop("line")


def check_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's missing and extra columns, and whether it is usable for scoring or training."""
    return uploads.check_headers(read_table(spark, data_dir, "upload_files"))


def upload_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and role of every column in each upload."""
    return uploads.infer_column_roles(read_table(spark, data_dir, "upload_files"))


def complete_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert valid form requests to full payment records using defaults, and quarantine invalid requests."""
    requests = read_table(spark, data_dir, "form_requests").dropDuplicates(
        ["request_id"]
    )
    parsed_df = materialize(forms.parse_requests(requests))
    quarantine_dir = output_folder(spark, output_dir, "requests")
    write_table(forms.invalid_requests(parsed_df), quarantine_dir, "invalid_requests")
    return forms.complete_requests(parsed_df)


_NUMBERS = ("amount", "shipping_distance_km")
_IS_NUMBER = """coalesce(json_type(form, '{name}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(isfinite(try_cast(form ->> '{name}' AS DOUBLE)), true)"""
_IS_TEXT = "coalesce(json_type(form, '{name}'), 'NULL') IN ('NULL', 'VARCHAR')"
_IS_FLAG = "coalesce((form -> '{name}')::VARCHAR, 'null') IN ('null', '0', '1')"
COMPLETED_REQUESTS_SQL = f"""
    SELECT request_id, 0::BIGINT AS transaction_id, 0::BIGINT AS user_id,
        100::BIGINT AS account_age_days, 10::BIGINT AS total_transactions_user,
        50::DOUBLE AS avg_amount_user, coalesce((form ->> 'amount')::DOUBLE, 100) AS amount,
        coalesce(form ->> 'country', 'FR') AS country,
        coalesce(form ->> 'bin_country', 'FR') AS bin_country,
        coalesce(form ->> 'channel', 'web') AS channel,
        coalesce(form ->> 'merchant_category', 'electronics') AS merchant_category,
        {per_column_sql("coalesce((form ->> '{name}')::INT, 0) AS {name}", FLAGS)},
        coalesce((form ->> 'shipping_distance_km')::DOUBLE, 10) AS shipping_distance_km,
        timezone('UTC', received_at) AS transaction_time
    FROM (SELECT DISTINCT request_id, received_at, try_cast(body AS JSON) AS form FROM form_requests)
    WHERE json_type(form) = 'OBJECT' AND {per_column_sql(_IS_NUMBER, _NUMBERS, " AND ")}
        AND {per_column_sql(_IS_TEXT, CATEGORIES, " AND ")} AND {per_column_sql(_IS_FLAG, FLAGS, " AND ")}"""
