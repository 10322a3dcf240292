"""Tests for SimHash fingerprints, links and near-duplicate groups against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split_words
from tillwatch.llm.components import connected_components
from tillwatch.llm.hamming import mask
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tillwatch.runtime import small_table


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return mask(bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes))


def close_pairs(fingerprints, distance: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    groups = {
        fp: group
        for group in components(close_pairs((fp for _, fp in fingerprints), 2))
        for fp in group
    }

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (
                n
                for n, other in fingerprints
                if other in groups.get(fp, [fp]) and n is not None
            ),
            default=None,
        )

    return [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints]


@pytest.mark.parametrize(
    "distance, crowd", [(0, 64), (1, 1), (2, 1_000), (2, 4), (3, 4), (4, 30)]
)
def test_fingerprint_links_match_brute_force_components(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [0, -1, *(mask(rng.sample(range(64), 32)) for _ in range(8))]
    fingerprints = {
        centre ^ mask(rng.sample(range(0, 64, 3), rng.randrange(6)))
        for centre in centres * 40
    }
    edges = collect_rows(
        fingerprint_links(
            small_table(spark, zip(fingerprints), "fingerprint long"), distance, crowd
        )
    )
    expected = close_pairs(fingerprints, distance)
    assert {tuple(sorted(edge)) for edge in edges} <= expected
    assert components(edges) == components(expected)
    assert crowd < len(fingerprints) or set(edges) == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark, any_joins):
    edges = [
        *zip(range(60), range(1, 61)),
        *((-1, leaf) for leaf in range(100, 300)),
        (500, 501),
        (600, 600),
    ]
    nodes_by_label = {}
    for node, label in collect_rows(
        connected_components(small_table(spark, edges, "a long, b long"))
    ):
        nodes_by_label.setdefault(label, set()).add(node)
    assert set(map(frozenset, nodes_by_label.values())) == components(edges)


def test_near_duplicates_are_grouped_transitively(spark, any_joins):
    rows = [
        (n, f"{random_text(700, n % 3)} {random_text(n % 7, n)}") for n in range(80)
    ]
    expected = expected_groups(rows)
    assert len({group for *_, group in expected}) < len({fp for _, fp, _ in expected})
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_groups_edge_case_rows(odd_docs):
    assert_same_rows(near_duplicate_groups(odd_docs), expected_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(odd_docs, any_joins):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([1, 2, None, None, 3, 6, 7, 8, -9, 10])
    )


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
