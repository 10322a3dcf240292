"""Parse numeric strings and handle missing values (null, NaN and infinity)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *+\z"
NON_FINITE_PATTERN = r"\A *+[+-]?(?i:nan|inf) *+\z"
TYPE_WIDENING_ORDER = ("empty", "integer", "double", "string")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, preserving the data type."""
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def zero_non_finite(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(finite_or_null(number), F.lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def pearson(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    denominator = F.sqrt(F.regr_sxx(left, right)) * F.sqrt(F.regr_syy(left, right))
    return F.try_divide(F.regr_sxy(left, right), denominator)


def generality(text: Column) -> Column:
    """Infer the narrowest type for a string and return its index in ``TYPE_WIDENING_ORDER``."""
    return (
        F.when(text.isNull() | (text == ""), 0)
        .when(text.rlike(INTEGER_PATTERN), 1)
        .when(text.rlike(DECIMAL_PATTERN) | text.rlike(NON_FINITE_PATTERN), 2)
        .otherwise(3)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null if it is invalid or non-finite."""
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double"))


def parse_whole(text: Column, kind: str = "bigint") -> Column:
    """Parse an integer-valued string such as ``7``, ``7.0`` or ``0.7e1``; null if invalid or out of range."""
    # Wrapping the rarely used fallback in a higher-order function excludes it from codegen. Otherwise the
    # generated code grows too large for the JVM to compile on a table with many such columns.
    fallback = F.transform(F.array(text), _parse_integral_decimal)[0].try_cast(kind)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind)).when(
        text.rlike(DECIMAL_PATTERN), fallback
    )


def _parse_integral_decimal(text: Column) -> Column:
    """Parse a decimal string if its digits show it is integral. A double would round long IDs and tiny fractions."""
    integer_part, fraction_part, exponent = (
        F.regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(integer_part, fraction_part), F.lit("0")))
    num_integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return F.when(num_digits == 0, 0).when(
        num_digits <= num_integer_digits, text.try_cast("decimal(38,0)")
    )
