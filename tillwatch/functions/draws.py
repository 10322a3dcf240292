"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike ``rand``, they are stable across row ordering, partitioning and task retries. Values generated
with different salts are independent even when they share a seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(key: Column, salt: str, seed: int) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), key)


def random_index(
    key: Column, salt: str, seed: int, upper_bound: int | Column
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return F.pmod(draw(key, salt, seed), F.lit(upper_bound))


def random_fraction(key: Column, salt: str, seed: int) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(draw(key, salt, seed), 11) / float(1 << 53)
