"""Summary statistics and correlations for the payment history."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import profiling
from tillwatch.jobs.profiling import (
    BOXPLOT_COLUMNS,
    NUMERIC_COLUMNS,
    PLOTTED_COLUMNS,
    TEXT_COLUMNS,
)
from tillwatch.operators import correlation, profile
from tillwatch.operators.features import DEFAULT_SETTINGS
from tillwatch.operators.selection import filter_class
from tillwatch.plans.features import RESEARCH_FEATURES_SQL, research_features
from tillwatch.plans.sql_parts import (
    per_column_sql,
    finite_sql,
    unpivot_levels_sql,
    unpivot_numeric_sql,
)
from tillwatch.schema import (
    CHECKS,
    LABEL,
    LABELLED_FIELDS,
    MEASURES,
    NUMERIC_INPUTS,
    USER,
)
from tillwatch.sources.tables import read_table

_CORRELATION = "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END"


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment history's row count and each column's data type and missing value count."""
    return profile.table_overview(_read_payments(spark, data_dir))


_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count(*) AS row_count, count({finite_sql(name) if data_type == "double" else name}) AS present,
        row_count - present AS missing FROM payments"""
    for position, (name, data_type) in enumerate(LABELLED_FIELDS.items())
)
TABLE_OVERVIEW_SQL = f"""
    SELECT *, (sum(missing) OVER ())::BIGINT AS total_missing FROM ({_COLUMN_COUNTS})"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe_numeric(_read_payments(spark, data_dir), NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = f"""
    SELECT column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {unpivot_numeric_sql(NUMERIC_COLUMNS)} GROUP BY column_name"""


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column."""
    return profile.describe_categorical(_read_payments(spark, data_dir), TEXT_COLUMNS)


TEXT_SUMMARY_SQL = f"""
    SELECT column_name, sum(times)::BIGINT AS n, count(level) AS distinct_values,
        first(level ORDER BY times DESC, level) AS top_value, max(times) AS top_count
    FROM (SELECT column_name, level, count(level) AS times FROM {unpivot_levels_sql(TEXT_COLUMNS)} GROUP BY ALL)
    GROUP BY column_name"""


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles in a single scan."""
    return profile.approx_profile(
        _read_payments(spark, data_dir), MEASURES, [USER, *TEXT_COLUMNS]
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion of each class."""
    return profile.class_balance(_read_payments(spark, data_dir))


CLASS_BALANCE_SQL = """
    SELECT is_fraud, count(transaction_id) AS n, n / nullif(sum(n) OVER (), 0) AS share_labelled,
        n / nullif((SELECT count(*) FROM payments), 0) AS share_all
    FROM (VALUES (0), (1)) classes(is_fraud) LEFT JOIN payments USING (is_fraud) GROUP BY is_fraud"""


def class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric input's missing value count, per-class mean and median, and label correlation."""
    return profile.compare_classes(_read_payments(spark, data_dir), NUMERIC_INPUTS)


CLASS_COMPARISON_SQL = f"""
    SELECT column_name, count(*) AS present, (SELECT count(*) FROM payments) - count(*) AS missing,
        avg(value) FILTER (is_fraud = 0) AS mean_legit, avg(value) FILTER (is_fraud = 1) AS mean_fraud,
        median(value) FILTER (is_fraud = 0) AS median_legit,
        median(value) FILTER (is_fraud = 1) AS median_fraud,
        {finite_sql("corr(value, is_fraud) FILTER (is_fraud IN (0, 1))")} AS label_corr
    FROM {unpivot_numeric_sql(NUMERIC_INPUTS)} GROUP BY column_name"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class quartiles, whiskers and outlier counts for amount and shipping distance."""
    return profile.box_stats(_read_payments(spark, data_dir), BOXPLOT_COLUMNS)


BOX_STATS_SQL = f"""
    WITH fenced AS (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median,
            quantile_cont(value, 0.75) OVER box AS q3,
            q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
        FROM {unpivot_numeric_sql(BOXPLOT_COLUMNS, "is_fraud IN (0, 1)")}
        WINDOW box AS (PARTITION BY column_name, is_fraud))
    SELECT column_name, is_fraud, count(*) AS n, q1, median, q3,
        least(min(value) FILTER (value >= low), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
        count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
    FROM fenced GROUP BY column_name, is_fraud, q1, median, q3"""


def mean_age_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean account age per class, with a 95% confidence interval."""
    return profiling.mean_age_by_class(_read_payments(spark, data_dir))


MEAN_AGE_SQL = f"""
    SELECT is_fraud, count(*) AS n, avg(value) AS mean_age,
        mean_age - 1.96 * stddev_samp(value) / sqrt(n) AS ci_low,
        mean_age + 1.96 * stddev_samp(value) / sqrt(n) AS ci_high
    FROM {unpivot_numeric_sql(["account_age_days"], "is_fraud IN (0, 1)")} GROUP BY is_fraud"""


def fraud_rate_by_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate for each outcome of the AVS, CVV and 3-D Secure checks."""
    return profile.fraud_rate_by(_read_payments(spark, data_dir), CHECKS)


FRAUD_RATE_BY_CHECK_SQL = f"""
    SELECT column_name AS check_name, level, count(*) AS n, sum(is_fraud)::BIGINT AS frauds,
        avg(is_fraud) AS fraud_rate,
        (row_number() OVER (PARTITION BY column_name ORDER BY avg(is_fraud) DESC, level))::INT
            AS rate_rank
    FROM {unpivot_levels_sql(CHECKS)} WHERE is_fraud IN (0, 1) AND level IS NOT NULL
    GROUP BY column_name, level"""


def fraud_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of AVS, CVV and 3-D Secure outcomes among fraudulent payments."""
    return profile.value_shares(filter_class(_read_payments(spark, data_dir)), CHECKS)


FRAUD_VALUE_SHARES_SQL = f"""
    SELECT column_name AS check_name, level, count(*) AS n,
        n / sum(n) OVER (PARTITION BY column_name) AS share
    FROM {unpivot_levels_sql(CHECKS)} WHERE is_fraud = 1 AND level IS NOT NULL GROUP BY column_name, level"""


def fraud_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of amount, shipping distance and account age for fraudulent payments."""
    return profile.histograms(
        filter_class(_read_payments(spark, data_dir)), PLOTTED_COLUMNS
    )


FRAUD_HISTOGRAMS_SQL = f"""
    WITH frauds AS {unpivot_numeric_sql(PLOTTED_COLUMNS, "is_fraud = 1")},
    bins AS (
        SELECT column_name, unnest(range(50))::INT AS bin,
            min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
            max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM frauds GROUP BY column_name)
    SELECT bins.column_name, bin, lo + bin * (hi - lo) / 50 AS bin_low,
        lo + (bin + 1) * (hi - lo) / 50 AS bin_high, count(value) AS n
    FROM bins LEFT JOIN frauds ON bins.column_name = frauds.column_name
        AND bin = least(floor((value - lo) * 50 / (hi - lo)), 49)
    GROUP BY ALL"""


def fraud_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of amount, shipping distance and account age for fraudulent payments."""
    return profile.densities(
        filter_class(_read_payments(spark, data_dir)), PLOTTED_COLUMNS
    )


FRAUD_DENSITY_SQL = f"""
    WITH frauds AS {unpivot_numeric_sql(PLOTTED_COLUMNS, "is_fraud = 1")},
    points AS (
        SELECT column_name, unnest(range(200))::INT AS point_no, count(*) AS n, min(value) AS lo,
            max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM frauds GROUP BY column_name HAVING lo < hi),
    grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM points)
    SELECT column_name, point_no, x,
        avg(exp(-pow((x - value) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
        density * n * (hi - lo) / 50 AS scaled_count
    FROM grid JOIN frauds USING (column_name) GROUP BY column_name, point_no, x, n, lo, hi, h"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric inputs and the label."""
    return correlation.correlation_matrix(
        _read_payments(spark, data_dir), NUMERIC_COLUMNS
    )


CORRELATION_MATRIX_SQL = f"""
    WITH cells AS (
        UNPIVOT (
            SELECT transaction_id, {per_column_sql("({finite})::DOUBLE AS {name}", NUMERIC_COLUMNS)}
            FROM payments)
        ON COLUMNS(* EXCLUDE transaction_id))
    SELECT col_a, col_b, count(*) AS n, {_CORRELATION} AS corr
    FROM cells l(transaction_id, col_a, a) JOIN cells r(transaction_id, col_b, b)
        USING (transaction_id)
    GROUP BY col_a, col_b"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all research features, one-hot indicators and the label."""
    columns = [*DEFAULT_SETTINGS.research_columns, LABEL]
    return correlation.feature_correlations(research_features(spark, data_dir), columns)


FEATURE_CORRELATIONS_SQL = f"""
    WITH features AS MATERIALIZED ({RESEARCH_FEATURES_SQL}),
    levels AS (SELECT list(DISTINCT name) AS names FROM (SELECT unnest(indicators) AS name FROM features)),
    cells AS MATERIALIZED (
        FROM (
            UNPIVOT (
                SELECT transaction_id, COLUMNS(* EXCLUDE (transaction_id, indicators))::DOUBLE
                FROM features)
            ON COLUMNS(* EXCLUDE transaction_id))
        UNION ALL
        SELECT transaction_id, name, list_contains(indicators, name)::DOUBLE
        FROM (SELECT *, unnest((SELECT names FROM levels)) AS name FROM features))
    SELECT col_a, col_b, count(*) AS n, {_CORRELATION} AS corr
    FROM cells l(transaction_id, col_a, a) JOIN cells r(transaction_id, col_b, b)
        USING (transaction_id)
    GROUP BY col_a, col_b"""


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 research features by absolute correlation with the fraud label."""
    columns = DEFAULT_SETTINGS.research_columns
    return correlation.top_label_correlations(
        research_features(spark, data_dir), columns
    )


TOP_LABEL_CORRELATIONS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY round(abs(corr), 9) DESC, col_a))::INT AS rank,
        col_a AS feature, corr
    FROM ({FEATURE_CORRELATIONS_SQL}) WHERE col_b = 'is_fraud' AND col_a <> col_b AND corr IS NOT NULL
    QUALIFY rank <= 20"""


def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the research features hierarchically by the similarity of their correlations."""
    return correlation.feature_clusters(feature_correlations(spark, data_dir))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")
