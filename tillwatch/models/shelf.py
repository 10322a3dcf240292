"""Storage that spills a boosted model's finished trees to limit driver memory use during training."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, islice

import numpy as np
from pyspark.sql import SparkSession

from tillwatch.runtime import SpilledObject

MAX_HELD_LEAVES = 20_000


@dataclass
class Shelf:
    """Stores trees in completion order, with their leaf counts in ``sizes``.

    Only the most recent trees stay in memory. Older ones are spilled to the shared directory and have
    the same lifetime as an intermediate table.
    """

    spark: SparkSession
    sizes: list[int] = field(default_factory=list)
    parked: list[SpilledObject] = field(default_factory=list)
    held: list[np.ndarray] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        spilled_trees = chain.from_iterable(batch.value for batch in self.parked)
        return islice(chain(spilled_trees, self.held), len(self))

    def append(self, tree: np.ndarray) -> None:
        """Add a tree, given as an array of leaf records."""
        self.sizes.append(len(tree))
        self.held.append(tree)
        if sum(map(len, self.held)) >= MAX_HELD_LEAVES:
            self.parked.append(SpilledObject(self.spark, self.held, scoped=True))
            self.held = []

    def first(self, count: int) -> "Shelf":
        """Return a view of the first ``count`` trees of a fully trained model."""
        return replace(self, sizes=self.sizes[:count])
