"""Row filters, top-k selection and random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.decisions import is_labelled
from tillwatch.functions.draws import DEFAULT_SEED, draw
from tillwatch.schema import ID, LABEL


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return rows with a known class label."""
    return df.filter(is_labelled(F.col(LABEL)))


def filter_class(df: DataFrame, label: int = 1) -> DataFrame:
    """Return rows with the given class label (fraud by default)."""
    return df.filter(F.col(LABEL) == label)


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return rows where ``column`` is in ``values``."""
    return df.filter(F.col(column).isin(*values))


def preview(df: DataFrame, num_rows: int = 5, key: str = ID) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``."""
    return df.orderBy(key).limit(num_rows)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based rank as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank), "*")


def sample_rows(
    df: DataFrame, sample_size: int, seed: int = DEFAULT_SEED, key: str = ID
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement and number them in ``case_no``."""
    return top_k(
        df, [draw(F.col(key), "sample", seed), key], sample_size, rank="case_no"
    )
