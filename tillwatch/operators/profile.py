"""Data profiling for a payment table: summary statistics for standard exploratory charts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.decisions import is_labelled
from tillwatch.functions.numbers import finite_or_null, pearson
from tillwatch.operators.columns import unpivot_columns, unpivot_numeric, named
from tillwatch.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    exact_quantiles,
    value_counts,
)
from tillwatch.operators.selection import filter_labelled
from tillwatch.runtime import small_table
from tillwatch.schema import LABEL
from tillwatch.sources.scratch import materialize

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
Z_SCORE_95 = 1.96
# 2^14 registers estimate a distinct count with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_ACCURACY = 1_000


def table_overview(df: DataFrame) -> DataFrame:
    """Return the row count and each column's data type and missing value count, in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(_null_if_non_finite(name, dtype)).alias("present"),
            F.count_if(_null_if_non_finite(name, dtype).isNull()).alias("missing"),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    total_missing = F.aggregate(
        "columns.missing", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    summary_df = df.agg(F.array(*column_stats).alias("columns"))
    return summary_df.select(F.inline("columns"), total_missing.alias("total_missing"))


def null_counts(df: DataFrame) -> DataFrame:
    """Count missing values per column and in total."""
    return table_overview(df).select("column_name", "missing", "total_missing")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    counts_df = value_counts(unpivot_numeric(df, columns), ["column_name"])
    probabilities = {"min_value": 0, **QUARTILES, "max_value": 1}
    quantiles_df = exact_quantiles(counts_df, ["column_name"], probabilities).drop("n")
    summary_df = _pad_missing_columns(
        _moments(df, columns).join(quantiles_df, "column_name"), columns
    )
    return summary_df.fillna(0, ["n"]).select(
        "column_name", "n", "mean", "std", *probabilities
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, exact distinct count and mode (the smallest value on ties)."""
    values_df = unpivot_columns(
        df, {name: named(name).cast("string") for name in columns}
    )
    summary_df = (
        values_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("distinct_values"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    return _pad_missing_columns(summary_df, columns).fillna(
        0, ["n", "distinct_values", "top_count"]
    )


def approx_profile(
    df: DataFrame, numeric_cols: Sequence[str], other_cols: Sequence[str]
) -> DataFrame:
    """Compute counts and sketch-based approximate distinct counts and quartiles, in one scan."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        value = _null_if_non_finite(name, dtypes[name])
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        quartiles = F.lit(None).cast("array<double>")
        if name in numeric_cols:
            probabilities = list(QUARTILES.values())
            quartiles = F.percentile_approx(
                value.cast("double"), probabilities, QUANTILE_SKETCH_ACCURACY
            )
        distinct_count = F.hll_sketch_estimate(
            F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            distinct_count.alias("distinct_estimate"),
            *(
                quartiles[position].alias(label)
                for position, label in enumerate(QUARTILES)
            ),
        )

    summary_df = df.agg(
        F.array(*map(profile_column, [*numeric_cols, *other_cols])).alias("columns")
    )
    return summary_df.select(F.inline("columns"))


def class_balance(df: DataFrame) -> DataFrame:
    """Count rows per class, with each class's share of the labelled rows and of all rows."""
    labelled_count = F.count_if(is_labelled(F.col(LABEL)))

    def build_class_stats(label: int) -> Column:
        class_count = F.count_if(F.col(LABEL) == label)
        return F.struct(
            F.lit(label).alias(LABEL),
            class_count.alias("n"),
            F.try_divide(class_count, labelled_count).alias("share_labelled"),
            F.try_divide(class_count, F.count("*")).alias("share_all"),
        )

    return df.agg(
        F.array(build_class_stats(0), build_class_stats(1)).alias("classes")
    ).select(F.inline("classes"))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per column and class."""
    by = ["column_name", LABEL]
    counts_df = value_counts(
        unpivot_numeric(filter_labelled(df), columns, keep=[LABEL]), by
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1) - FENCE_TOLERANCE
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    # Safe to broadcast: two rows per requested column.
    quartiles_df = F.broadcast(materialize(exact_quantiles(counts_df, by, QUARTILES)))
    return (
        counts_df.join(quartiles_df, by)
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.least(F.min(inlier_value), q1).alias("whisker_low"),
            F.greatest(F.max(inlier_value), q3).alias("whisker_high"),
            F.sum(F.when(is_low_outlier, F.col("count")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(F.when(is_high_outlier, F.col("count")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def mean_by_class(df: DataFrame, column: str) -> DataFrame:
    """Compute a column's mean per class with a 95% normal confidence interval (the bootstrap's asymptotic limit)."""
    margin = Z_SCORE_95 * F.stddev_samp("value") / F.sqrt(F.count("*"))
    return (
        unpivot_numeric(filter_labelled(df), [column], keep=[LABEL])
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            (F.avg("value") - margin).alias("ci_low"),
            (F.avg("value") + margin).alias("ci_high"),
        )
    )


def compare_classes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing value count, per-class mean and median, and correlation with the label."""
    values_df = unpivot_numeric(filter_labelled(df), columns, keep=[LABEL])
    by = ["column_name", LABEL]

    def aggregate_by_class(agg_func, source_col: str, prefix: str) -> list[Column]:
        return [
            agg_func(F.when(F.col(LABEL) == label, F.col(source_col))).alias(
                f"{prefix}_{suffix}"
            )
            for label, suffix in enumerate(("legit", "fraud"))
        ]

    means_df = values_df.groupBy("column_name").agg(
        *aggregate_by_class(F.avg, "value", "mean"),
        pearson(F.col("value"), F.col(LABEL)).alias("corr"),
    )
    medians_df = (
        exact_quantiles(value_counts(values_df, by), by, MEDIAN)
        .groupBy("column_name")
        .agg(*aggregate_by_class(F.max, "median", "median"))
    )
    return (
        table_overview(df.select(*columns))
        .select("column_name", "present", "missing")
        .join(means_df.join(medians_df, "column_name"), "column_name", "left")
        .withColumn("label_corr", F.col("corr"))
        .drop("corr")
    )


def fraud_rate_by(df: DataFrame, check_cols: Sequence[str]) -> DataFrame:
    """Compute the fraud rate for each level of each check column, ranked within the check."""
    fraud_rate_window = Window.partitionBy("check_name").orderBy(
        F.desc("fraud_rate"), "level"
    )
    return (
        _unpivot_checks(filter_labelled(df), check_cols, keep=[LABEL])
        .groupBy("check_name", "level")
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("n"))
        .withColumn("rate_rank", F.row_number().over(fraud_rate_window))
    )


def value_shares(df: DataFrame, check_cols: Sequence[str]) -> DataFrame:
    """Compute the frequency distribution over the non-null levels of each check column."""
    counts_df = (
        _unpivot_checks(df, check_cols)
        .groupBy("check_name", "level")
        .agg(F.count("*").alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("check_name"))
    return counts_df.withColumn("share", F.col("n") / total)


def histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins."""
    lo = F.col("lo")
    hi = F.col("hi")
    bin_index = F.col("bin")
    padding = F.when(lo == hi, 0.5).otherwise(0.0)
    ranges_df = _moments(df, columns).withColumns(
        {"lo": lo - padding, "hi": hi + padding}
    )
    ranges_df = materialize(ranges_df.select("column_name", "lo", "hi"))
    value_bin = F.floor(F.try_divide((F.col("value") - lo) * num_bins, hi - lo))
    counts_df = (
        unpivot_numeric(df, columns)
        .join(F.broadcast(ranges_df), "column_name")
        .groupBy(
            "column_name",
            F.least(value_bin, F.lit(num_bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.count("*").alias("n"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return all_bins_df.join(counts_df, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (lo + bin_index * (hi - lo) / num_bins).alias("bin_low"),
        (lo + (bin_index + 1) * (hi - lo) / num_bins).alias("bin_high"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def densities(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = DENSITY_POINTS,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth, also scaled to histogram counts.

    The kernel is evaluated once per distinct value and grid point, not once per row.
    """
    n = F.col("n")
    lo = F.col("lo")
    hi = F.col("hi")
    bandwidth = F.col("bandwidth")
    kde_params_df = (
        _moments(df, columns)
        .filter(lo < hi)
        .withColumn("bandwidth", F.col("std") * n**-0.2)
    )
    scaled_distance = (F.col("x") - F.col("value")) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(-scaled_distance * scaled_distance / 2))
    return (
        unpivot_numeric(df, columns)
        .groupBy("column_name", "value")
        .count()
        .join(F.broadcast(materialize(kde_params_df)), "column_name")
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", lo + F.col("point_no") * (hi - lo) / (num_points - 1))
        .groupBy("column_name", "point_no", "x", n, lo, hi, bandwidth)
        .agg((kernel_sum / n / (bandwidth * math.sqrt(2 * math.pi))).alias("density"))
        .withColumn("scaled_count", F.col("density") * n * (hi - lo) / num_bins)
        .drop("n", "lo", "hi", "bandwidth")
    )


def _null_if_non_finite(name: str, dtype: str) -> Column:
    return finite_or_null(named(name)) if dtype in ("double", "float") else named(name)


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each requested column that has values."""
    return (
        unpivot_numeric(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
    )


def _pad_missing_columns(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each requested column that has no values."""
    names_df = small_table(summary_df.sparkSession, zip(columns), "column_name string")
    return names_df.join(summary_df, "column_name", "left")


def _unpivot_checks(
    df: DataFrame, check_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    levels_df = unpivot_columns(df, {name: named(name) for name in check_cols}, keep)
    return levels_df.withColumnsRenamed({"column_name": "check_name", "value": "level"})
