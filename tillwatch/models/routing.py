"""Route a batch of rows to tree leaves within a task. Row sets are bitsets with one bit per row."""

from collections.abc import Callable, Sequence

import numpy as np


def to_bitset(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean row mask into a bitset."""
    return np.packbits(mask)


def reached_leaves(
    num_rows: int,
    splits: Sequence[tuple[int, tuple]],
    match_rows: Callable[..., np.ndarray],
) -> np.ndarray:
    """Return each row's leaf index. Split n (1-based) moves the matching rows of its leaf to leaf n."""
    leaf_bitsets = [np.full((num_rows + 7) // 8, 0xFF, np.uint8)]
    for leaf, condition in splits:
        leaf_bitsets.append(leaf_bitsets[leaf] & match_rows(*condition))
        leaf_bitsets[leaf] ^= leaf_bitsets[-1]
    leaf_ids = np.zeros(num_rows, np.min_scalar_type(len(splits)))
    # Build indices from the highest bit down: the upper half of the leaves sets the bit, then merges into the lower.
    for bit in reversed(range(len(splits).bit_length())):
        upper_half = np.zeros(len(leaf_bitsets[0]), np.uint8)
        while len(leaf_bitsets) > 1 << bit:
            upper_half |= (bitset := leaf_bitsets.pop())
            leaf_bitsets[len(leaf_bitsets) - (1 << bit)] |= bitset
        leaf_ids += leaf_ids
        leaf_ids += np.unpackbits(upper_half, count=num_rows)
    return leaf_ids
