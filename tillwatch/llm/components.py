"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the minimum hash of itself and its neighbours, then merges nodes that
share a label. The graph shrinks by a constant factor per iteration, regardless of its diameter. Hashing a
single 64-bit integer is a bijection, so disconnected nodes never share a label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import lookup_join
from tillwatch.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that appears in the long columns ``a`` and ``b``."""
    edges = materialize(edge_list.select("a", "b"))
    label_maps = [_label_by_neighbours(edges)]
    while (edges := _contract_edges(edges, label_maps[-1])).count():
        label_maps.append(_label_by_neighbours(edges))
    labels = label_maps.pop()
    for later_iterations, label_map in enumerate(reversed(label_maps), start=1):
        # A fully contracted component has no neighbours, so each later iteration would only rehash its label.
        isolated_label = F.col("label")
        for _ in range(later_iterations):
            isolated_label = F.xxhash64(isolated_label)
        joined = lookup_join(
            label_map, labels.toDF("label", "final"), "label", spread=F.col("node")
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", isolated_label).alias("label"))
        )
    return labels


def _label_by_neighbours(edges: DataFrame) -> DataFrame:
    min_hash = F.least(F.xxhash64("a"), F.xxhash64("b")).alias("label")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_hash)
    return materialize(endpoints.groupBy("node").agg(F.min("label").alias("label")))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    edges = lookup_join(edges, labels.toDF("a", "new_a"), "a", spread=F.col("b"))
    edges = lookup_join(edges, labels.toDF("b", "new_b"), "b", spread=F.col("a"))
    relabelled = edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    )
    return materialize(relabelled.filter(F.col("a") != F.col("b")).distinct())
