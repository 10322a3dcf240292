"""Exploratory data analysis of labelled payment history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import profile
from tillwatch.operators.columns import absent_columns, with_fields
from tillwatch.operators.correlation import correlation_matrix
from tillwatch.operators.selection import filter_class
from tillwatch.runtime import run_in_parallel, small_table
from tillwatch.schema import (
    CATEGORIES,
    CHECKS,
    LABEL,
    LABELLED_FIELDS,
    NUMERIC_INPUTS,
    TIME,
)
from tillwatch.sources.csv_files import read_transactions
from tillwatch.sources.files import check_unused
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import write_table

logger = logging.getLogger(__name__)

NUMERIC_COLUMNS = (*NUMERIC_INPUTS, LABEL)
TEXT_COLUMNS = (*CATEGORIES, TIME)
BOXPLOT_COLUMNS = ("amount", "shipping_distance_km")
PLOTTED_COLUMNS = (*BOXPLOT_COLUMNS, "account_age_days")


def mean_age_by_class(payments: DataFrame) -> DataFrame:
    """Compute the mean account age per class, with a 95% confidence interval."""
    return profile.mean_by_class(payments, "account_age_days").withColumnRenamed(
        "mean", "mean_age"
    )


def profile_history(spark: SparkSession, data_path: str, output_dir: str) -> DataFrame:
    """Write all profiling reports for a payment history CSV and return the class comparison.

    Expected columns missing from the file are reported and then filled with nulls.
    """
    check_unused(spark, output_dir)
    input_df = materialize(read_transactions(spark, data_path))
    if missing_cols := absent_columns(input_df, LABELLED_FIELDS):
        logger.warning("%s lacks the columns %s", data_path, ", ".join(missing_cols))
    payments = with_fields(input_df, LABELLED_FIELDS)
    frauds = filter_class(payments)
    reports = {
        "class_comparison": lambda: profile.compare_classes(payments, NUMERIC_INPUTS),
        "box_stats": lambda: profile.box_stats(payments, BOXPLOT_COLUMNS),
        "describe_numeric": lambda: profile.describe_numeric(payments, NUMERIC_COLUMNS),
        "describe_categorical": lambda: profile.describe_categorical(
            payments, TEXT_COLUMNS
        ),
        "correlation_matrix": lambda: correlation_matrix(payments, NUMERIC_COLUMNS),
        "fraud_histograms": lambda: profile.histograms(frauds, PLOTTED_COLUMNS),
        "fraud_density": lambda: profile.densities(frauds, PLOTTED_COLUMNS),
        "fraud_value_shares": lambda: profile.value_shares(frauds, CHECKS),
        "fraud_rate_by_check": lambda: profile.fraud_rate_by(payments, CHECKS),
        "mean_age_by_class": lambda: mean_age_by_class(payments),
        "class_balance": lambda: profile.class_balance(payments),
        "table_overview": lambda: profile.table_overview(input_df),
        "absent_columns": lambda: small_table(
            spark, zip(missing_cols), "column_name string"
        ),
    }
    written = run_in_parallel(
        spark, lambda name: write_table(reports[name](), output_dir, name), reports
    )
    return dict(zip(reports, written))["class_comparison"]
