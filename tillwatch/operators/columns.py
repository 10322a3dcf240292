"""Column validation and projection helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tillwatch.functions.numbers import finite_or_null
from tillwatch.schema import LABEL


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def absent_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    """Return the expected columns that are missing from the DataFrame."""
    existing_cols = set(df.columns)
    return [name for name in expected if name not in existing_cols]


def check_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    if missing_cols := absent_columns(df, required):
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")


def with_fields(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from ``column_types`` as typed nulls."""
    return df.withColumns(
        {
            name: F.lit(None).cast(column_types[name])
            for name in absent_columns(df, column_types)
        }
    )


def with_label(df: DataFrame, target_col: str = LABEL) -> DataFrame:
    """Derive the integer label column from ``target_col``; values other than 0 and 1 become null."""
    check_columns(df, [target_col])
    value = named(target_col).try_cast("double")
    return df.withColumn(LABEL, F.when(value.isin(0, 1), value).cast("int"))


def infer_column_roles(
    df: DataFrame, categorical: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Classify columns as numeric or categorical by data type, unless overridden by ``categorical``."""
    categorical_overrides = set(categorical)
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
        and field.name not in categorical_overrides
    ]
    return numeric_cols, [name for name in df.columns if name not in numeric_cols]


def unpivot_columns(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(column_name, value)`` row per non-null value, so one aggregation covers all columns."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), value.alias("value"))
        for name, value in values.items()
    ]
    return df.select(*keep, F.inline(F.array(*structs))).filter(
        F.col("value").isNotNull()
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format as doubles, keeping only finite values."""
    return unpivot_columns(
        df, {name: finite_or_null(named(name).cast("double")) for name in columns}, keep
    )


def drop_array_nulls(array_col: Column) -> Column:
    """Remove nulls from an array of distinct values. Unlike ``array_compact``, this supports codegen."""
    return F.array_except(array_col, F.array(F.lit(None)))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of re-evaluating it."""
    return F.explode(F.array(expression))
