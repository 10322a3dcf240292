"""Preprocessing as Spark ML stages that can be fitted, saved, loaded and applied to new data.

MLlib has similar stages, but its imputer uses an approximate median and does not support strings, its
scaler uses the sample standard deviation, and its indexer collects every level to the driver.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, flag
from tillwatch.functions.times import as_timestamp, utc_time_parts
from tillwatch.operators.columns import (
    check_columns,
    infer_column_roles,
    unpivot_columns,
    unpivot_numeric,
    drop_array_nulls,
)
from tillwatch.operators.features import INDICATORS, indicator
from tillwatch.operators.ordering import with_position
from tillwatch.operators.quantiles import MEDIAN, exact_quantiles, medians, value_counts
from tillwatch.runtime import collection_literal, run_in_parallel
from tillwatch.schema import CATEGORIES, FLAGS, MEASURES, TIME
from tillwatch.sources.scratch import materialize

BASELINE_NUMERIC = (*MEASURES, "tx_hour", "tx_dayofweek", "tx_month")
BASELINE_CATEGORICAL = (*CATEGORIES, *FLAGS)
# Columns with more levels than this are encoded with a join instead of a map literal lookup.
MAX_INLINE_LEVELS = 256


def level_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and non-null level.

    ``level`` is a string. Order by ``magnitude`` and then ``level`` to sort numeric levels numerically.
    """
    numeric_cols, _ = infer_column_roles(rows.select(*columns))
    level_structs = {
        name: F.struct(
            F.lit(index).alias("column_no"),
            (F.col(name) if name in numeric_cols else F.lit(None))
            .cast("double")
            .alias("magnitude"),
            F.col(name).cast("string").alias("level"),
        )
        for index, name in enumerate(columns)
    }
    return (
        unpivot_columns(rows, level_structs)
        .select("column_name", "value.*")
        .dropna(subset="level")
        .groupBy("column_name", "column_no", "magnitude", "level")
        .agg(F.count("*").alias("n"))
    )


def one_hot_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's levels with their one-hot feature names and positions. No level is dropped."""
    return _build_vocabulary(materialize(level_counts(rows, columns)))


def _build_vocabulary(counts_df: DataFrame) -> DataFrame:
    return with_position(
        counts_df, "position", ["column_no", "magnitude", "level"], start=0
    ).select(
        "column_name",
        "level",
        F.concat_ws("_", "column_name", "level").alias("feature"),
        F.col("position").cast("int"),
        "n",
    )


class _ColumnStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that take a list of input columns."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class _ColumnModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for models that transform columns in place using one fitted statistic per column."""

    statistics = Param(
        Params._dummy(), "statistics", "the fitted statistic of each column"
    )

    def __init__(self, statistics: dict | None = None):
        super().__init__()
        self._set(statistics=statistics or {})

    def _rewrite(self, column: Column, dtype: str, statistic) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = self.getOrDefault(self.statistics)
        dtypes = dict(dataset.dtypes)
        check_columns(dataset, stats)
        return dataset.withColumns(
            {
                name: self._rewrite(F.col(name), dtypes[name], value)
                for name, value in stats.items()
            }
        )


class MedianImputerModel(_ColumnModel):
    """Casts columns to double and replaces null, NaN and infinite values with the fitted medians."""

    def _rewrite(self, column: Column, dtype: str, statistic: float) -> Column:
        return F.coalesce(finite_or_null(column.cast("double")), F.lit(statistic))


class MedianImputer(_ColumnStage, Estimator):
    """Computes each column's exact median."""

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        return MedianImputerModel(medians(dataset, self.getInputCols()))


class ModeImputerModel(_ColumnModel):
    """Replaces nulls with the fitted modes."""

    def _rewrite(self, column: Column, dtype: str, statistic: str) -> Column:
        return F.coalesce(column, F.lit(statistic).cast(dtype))


class ModeImputer(_ColumnStage, Estimator):
    """Computes each column's mode, choosing the smallest value on ties."""

    def _fit(self, dataset: DataFrame) -> ModeImputerModel:
        return _fit_mode_imputer(level_counts(dataset, self.getInputCols()))


def _fit_mode_imputer(counts_df: DataFrame) -> ModeImputerModel:
    mode = F.min_by("level", F.struct(-F.col("n"), "magnitude", "level"))
    return ModeImputerModel(dict(counts_df.groupBy("column_name").agg(mode).collect()))


class StandardizerModel(_ColumnModel):
    """Standardizes columns with the fitted means and standard deviations; missing values become null."""

    def _rewrite(self, column: Column, dtype: str, statistic: list) -> Column:
        mean, stddev = statistic
        return (finite_or_null(column.cast("double")) - F.lit(mean)) / (stddev or 1.0)


class Standardizer(_ColumnStage, Estimator):
    """Computes each column's mean and population standard deviation."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        values = {
            name: finite_or_null(F.col(name).cast("double"))
            for name in self.getInputCols()
        }
        agg_exprs = [
            F.array(F.avg(v), F.stddev_pop(v)).alias(name) for name, v in values.items()
        ]
        return StandardizerModel(dataset.agg(*agg_exprs).first().asDict())


class OneHotModel(_ColumnStage, Model):
    """One-hot encodes categorical columns using a fitted vocabulary.

    Adds the active feature names (``indicators``), their positions (``active``) and the number of
    out-of-vocabulary values (``unseen``). The vocabulary remains a materialized table. Each column is looked
    up separately, so low-cardinality columns, such as flags, never require a join.
    """

    def __init__(
        self, columns: Sequence[str] = (), vocabulary: DataFrame | None = None
    ):
        super().__init__(columns)
        self.vocabulary = vocabulary

    def _listed_levels(self) -> dict[str, dict[str, int]]:
        """Collect a level-to-position mapping for each low-cardinality column."""
        cardinalities = dict(self.vocabulary.groupBy("column_name").count().collect())
        lookups = {
            name: {}
            for name in self.getInputCols()
            if cardinalities.get(name, 0) <= MAX_INLINE_LEVELS
        }
        for row in self.vocabulary.filter(
            F.col("column_name").isin(list(lookups))
        ).collect():
            lookups[row.column_name][row.level] = row.position
        return lookups

    def _transform(self, dataset: DataFrame) -> DataFrame:
        position_cols = {name: f"_position_{name}" for name in self.getInputCols()}
        lookups = self._listed_levels()
        for name, pos_col in position_cols.items():
            level = F.col(name).cast("string")
            if name in lookups:
                dataset = dataset.withColumn(
                    pos_col, collection_literal(lookups[name], "map<string,int>")[level]
                )
            else:
                vocab = self.vocabulary.filter(F.col("column_name") == name).select(
                    "level", "position"
                )
                dataset = dataset.join(
                    vocab.toDF("_level", pos_col), level == F.col("_level"), "left"
                ).drop("_level")
        in_vocab = {
            name: F.col(pos_col).isNotNull() for name, pos_col in position_cols.items()
        }
        return dataset.withColumns(
            {
                INDICATORS: drop_array_nulls(
                    F.array(*(F.when(in_vocab[c], indicator(c)) for c in in_vocab))
                ),
                "active": drop_array_nulls(F.array(*position_cols.values())),
                "unseen": sum(
                    flag(F.col(name).isNotNull() & ~in_vocab[name]) for name in in_vocab
                ),
            }
        ).drop(*position_cols.values())

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the vocabulary table along with the parameters."""
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the vocabulary table along with the parameters."""
        return _VocabularyReader(cls)


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary.write.parquet(f"{path}/vocabulary")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> OneHotModel:
        model = super().load(path)
        model.vocabulary = self.sparkSession.read.parquet(f"{path}/vocabulary")
        return model


class OneHot(_ColumnStage, Estimator):
    """Builds the ordered one-hot vocabulary for the input columns."""

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        columns = self.getInputCols()
        return OneHotModel(columns, materialize(one_hot_vocabulary(dataset, columns)))


class UtcTimeParts(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the hour, weekday and month of each payment in UTC."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        check_columns(dataset, [TIME])
        return dataset.withColumns(utc_time_parts(as_timestamp(dataset, TIME)))


def fill_and_scale(rows: DataFrame, columns: Sequence[str]) -> list[Model]:
    """Fit a ``MedianImputer`` followed by a ``Standardizer`` from a single table of value counts."""
    counts_df = value_counts(unpivot_numeric(rows, columns), ["column_name"])
    n_rows = rows.count()
    medians_df = exact_quantiles(counts_df, ["column_name"], MEDIAN).select(
        "column_name", "median"
    )
    col_medians = dict.fromkeys(columns, 0.0) | dict(medians_df.collect())
    # Imputed values equal the median, so they contribute nothing to median-centred sums.
    offset = (
        F.col("value")
        - collection_literal(col_medians, "map<string,double>")[F.col("column_name")]
    )
    sums_df = counts_df.groupBy("column_name").agg(
        *(F.sum(F.col("count") * offset**power) for power in (1, 2))
    )
    stats = {name: [median, 0.0] for name, median in col_medians.items()}
    for name, sum_x, sum_sq in sums_df.collect():
        stats[name] = [
            col_medians[name] + sum_x / n_rows,
            math.sqrt(max(sum_sq / n_rows - (sum_x / n_rows) ** 2, 0)),
        ]
    return [MedianImputerModel(col_medians), StandardizerModel(stats)]


def fill_and_encode(rows: DataFrame, columns: Sequence[str]) -> list[Model]:
    """Fit a ``ModeImputer`` followed by a ``OneHot`` from a single table of level counts."""
    counts_df = materialize(level_counts(rows, columns))
    return [
        _fit_mode_imputer(counts_df),
        OneHotModel(columns, materialize(_build_vocabulary(counts_df))),
    ]


class BaselineEncoder(Estimator):
    """Fits the preprocessing pipeline for the baseline models, which use no user history features."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return _fit_baseline(dataset, fill_and_encode)


def fit_baseline_preprocessor(rows: DataFrame) -> PipelineModel:
    """Fit ``BaselineEncoder`` without the one-hot stage, for models that have their own vocabulary."""
    return _fit_baseline(rows, lambda df, columns: [ModeImputer(columns).fit(df)])


def _fit_baseline(
    rows: DataFrame, fit_categorical: Callable[[DataFrame, Sequence[str]], list[Model]]
) -> PipelineModel:
    time_parts_df = UtcTimeParts().transform(rows)
    tasks = [
        (fill_and_scale, BASELINE_NUMERIC),
        (fit_categorical, BASELINE_CATEGORICAL),
    ]
    num_stages, cat_stages = run_in_parallel(
        rows.sparkSession, lambda task: task[0](time_parts_df, task[1]), tasks
    )
    return PipelineModel([UtcTimeParts(), *num_stages, *cat_stages])
