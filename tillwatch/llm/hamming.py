"""Bit masks and Hamming distance for 64-bit fingerprints stored in long columns."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 64


def split_bit_ranges(num_ranges: int) -> list[range]:
    """Split the bit positions into contiguous ranges of nearly equal length."""
    return [
        range(BITS * i // num_ranges, BITS * (i + 1) // num_ranges)
        for i in range(num_ranges)
    ]


def mask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    unsigned = sum(1 << position for position in positions)
    return unsigned - (unsigned >> (BITS - 1) << BITS)


def bit_flip_masks(positions: Sequence[int], max_flips: int) -> list[int]:
    """Return a mask for every combination of up to ``max_flips`` of the given bit positions."""
    return [
        mask(bits)
        for num_flips in range(max_flips + 1)
        for bits in combinations(positions, num_flips)
    ]


def distance(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance between two columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
