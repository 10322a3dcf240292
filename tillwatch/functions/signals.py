"""Row-level risk features computed from a single payment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null, flag


def is_new_account(age_days: Column, threshold_days: int) -> Column:
    """Return 1 if the account age is below the threshold, else 0. A null age gives 0."""
    return flag(age_days < threshold_days)


def security_mismatch_score(avs_match: Column, cvv_result: Column) -> Column:
    """Count the failed AVS and CVV checks. Null results do not count as failures."""
    return flag(avs_match == 0) + flag(cvv_result == 0)


def mismatch(left: Column, right: Column) -> Column:
    """Return 0 if the values are equal, else 1. Nulls give 1 because they cannot confirm a match."""
    return 1 - flag(left == right)


def distance_amount_ratio(distance_km: Column, amount: Column) -> Column:
    """Return shipping kilometres per unit paid, adding 1 to the amount to handle zero-amount orders."""
    return finite_or_null(F.try_divide(distance_km, amount + 1))
