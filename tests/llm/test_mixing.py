"""Test mixing against a reference loop that allocates token budgets and reads each source in key order."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.conftest import setting
from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words
from tillwatch.functions.draws import random_fraction
from tillwatch.llm.mixing import allocate_token_budget, cyclic_weights, mix_documents
from tillwatch.runtime import small_table


def expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in weights
            if source not in capped
        }
        new_caps = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not new_caps:
            return capped | shares
        capped |= new_caps
    return capped


@pytest.fixture(scope="module")
def sized(spark):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 > 1 THEN concat('s', int(sqrt(id))) END"
    return spark.range(1_500).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "id * 7919 % 97 AS tokens"
    )


def test_each_source_is_truncated_to_exact_budget(sized, any_chunks):
    rows = collect_rows(sized.select("*", random_fraction(F.col("doc_id"), "mix", 42)))
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    assert (
        0 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    remaining = {source: math.floor(target + 0.5) for source, target in targets.items()}
    allocated = Counter()
    for doc_id, source, size, _ in sorted(rows, key=lambda row: row[3]) * 3:
        allocated[doc_id] += min(size, remaining[source])
        remaining[source] -= min(size, remaining[source])

    actual_df = allocate_token_budget(
        sized, cyclic_weights(sized, (5, 2, 1)), F.col("tokens")
    )
    expected = [
        (doc_id, sizes[source], float(targets[source]), allocated[doc_id])
        for doc_id, source, _, _ in rows
    ]
    assert_same_rows(
        actual_df.select("doc_id", "source_size", "target", "taken"), expected
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, sized):
    weights_df = small_table(
        spark,
        [("hot", 1.0), ("hot", 1.0), (None, 1.0), ("s9", 0.0)],
        "source string, weight double",
    )
    baseline = collect_rows(
        allocate_token_budget(sized, weights_df, F.col("tokens"), total=3_000)
    )
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        repartitioned_df = allocate_token_budget(
            sized.repartition(5), weights_df, F.col("tokens"), total=3_000
        )
        assert_same_rows(repartitioned_df, baseline)
    assert_same_rows(
        repartitioned_df.filter("taken > 0").groupBy("source").sum("taken"),
        [("hot", 2_000), (None, 1_000)],
    )
    assert set(
        collect_rows(
            allocate_token_budget(
                sized, weights_df, F.col("tokens"), total=3_000, seed=1
            )
        )
    ) != set(baseline)


def test_mixed_word_counts_match_source_targets(odd_docs):
    mixed_df = mix_documents(odd_docs, cyclic_weights(odd_docs, (5, 2, 1)))
    sizes = Counter()
    mixed_sizes = Counter()
    texts_by_id = defaultdict(list)
    for doc_id, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
        texts_by_id[doc_id].append(text)
    for row in mixed_df.collect():
        assert (
            row.n_words == len(split_words(row.text)) > 0
            and row.epoch < 3
            and row.size == "theirs"
        )
        assert any(text.startswith(row.text) for text in texts_by_id[row.doc_id])
        mixed_sizes[row.source] += row.n_words
    weights = dict(zip(["", "Web", "books", "empty", "web", "é", None], (5, 2, 1) * 3))
    assert mixed_sizes == Counter(
        {
            s: math.floor(t + 0.5)
            for s, t in expected_targets(sizes, weights, sizes.total()).items()
        }
    )


def test_truncation_preserves_whitespace(spark):
    docs = documents(spark, [(1, " a\tb\n\nc d ")])
    mixed_df = mix_documents(docs, cyclic_weights(docs, [1]), total=7)
    assert_same_rows(
        mixed_df.select("epoch", "text"), [(0, " a\tb\n\nc d "), (1, " a\tb\n\nc")]
    )


def test_empty_input_produces_empty_mix(no_docs):
    assert mix_documents(no_docs, cyclic_weights(no_docs, [1])).collect() == []
