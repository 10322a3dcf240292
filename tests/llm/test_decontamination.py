"""Test contamination detection against a brute-force comparison of every document window with every benchmark item."""

from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm.decontamination import (
    decontaminate,
    flag_contamination,
    index_benchmark,
)
from tillwatch.runtime import small_table

# Synthetic benchmark items; some share a prefix, and one is a repeated phrase.
BENCHMARK_ITEMS = [
    *(random_text(n_words, 100 + n_words) for n_words in (9, 14, 30, 70, 120)),
    *(f"{random_text(12, 200)} {random_text(25, seed)}" for seed in (201, 202, 203)),
    " ".join([random_text(7, 204)] * 6),
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "number_ long, text string")
    ).selectExpr("number_ AS item_id", "text", "words", "count", "weight")


def shingles(text: str) -> list[tuple]:
    words = text.split()
    return list(zip(*(words[offset:] for offset in range(5))))


def expected_similarities(text: str) -> list[float]:
    item_freq = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in set(shingles(item))
    )

    def idf_weight(counts: Counter) -> int:
        return sum(
            n * (len(BENCHMARK_ITEMS) // item_freq.get(shingle, 1)).bit_length()
            for shingle, n in counts.items()
        )

    def max_similarity(item: Counter) -> float:
        padded = [None] * item.total() + shingles(text) + [None] * item.total()
        windows = (
            Counter(padded[start : start + item.total()])
            for start in range(len(padded) - item.total())
        )
        return max(
            idf_weight(window & item) / idf_weight(window | item) for window in windows
        )

    return [max_similarity(Counter(shingles(item))) for item in BENCHMARK_ITEMS]


def variants(item: str) -> list[str]:
    words = item.split()
    head = words[: len(words) // 2]
    tail = words[len(words) // 2 :]
    word_lists = [
        words,
        words[1:],
        words[:-4],
        head,
        [*head, "new", *tail[1:]],
        [*head, "new", *tail],
        tail + head,
    ]
    return [" ".join(variant) for variant in word_lists]


def test_contamination_matches_brute_force_window_search(spark, any_joins):
    passages = [variant for item in BENCHMARK_ITEMS for variant in variants(item)]
    texts = [
        f"{random_text(n % 3 * 9, n)} {passage} {random_text(n % 2 * 20, -n)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}",
        random_text(12, 200),
        *[BENCHMARK_ITEMS[3]] * 6,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (score, -item_id)
            for item_id, score in enumerate(expected_similarities(text))
            if score >= 0.8
        ]
        expected.append(
            (
                doc_id,
                len(matches),
                *((-max(matches)[1], max(matches)[0]) if matches else (None, None)),
            )
        )
    assert (
        sum(similarity is not None and similarity < 1 for *_, similarity in expected)
        > 10
    )
    index = index_benchmark(benchmark(spark, enumerate(BENCHMARK_ITEMS)))
    flagged_df = flag_contamination(documents(spark, list(enumerate(texts))), index)
    assert_same_rows(
        flagged_df.select("doc_id", "n_items", "item_id", "similarity"), expected
    )


def test_radius_controls_which_windows_are_verified(spark):
    docs = documents(
        spark, [(0, BENCHMARK_ITEMS[3]), (1, variants(BENCHMARK_ITEMS[3])[4])]
    )
    for radius, expected_ids in ((0, [1]), (14, [])):
        index = index_benchmark(
            benchmark(spark, [(3, BENCHMARK_ITEMS[3])]), radius=radius
        )
        assert [
            row.doc_id for row in decontaminate(docs, index).collect()
        ] == expected_ids


def test_handles_edge_case_items_and_documents(spark, odd_docs):
    tail = random_text(120_000, 5).split()[-20:]
    items = [
        (4, random_text(60, 1)),
        (2, random_text(60, 1).title()),
        (None, ", ".join(tail)),
    ]
    items += [(5, None), (6, "?"), (7, "one!"), (8, "th")]
    index = index_benchmark(benchmark(spark, items))
    flagged_df = flag_contamination(odd_docs, index)
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    assert_same_rows(
        flagged_df.filter("contaminated").select(
            "doc_id", "item_id", "start_word", "end_word"
        ),
        [
            (1, 2, 0, 60),
            (1, 2, 0, 60),
            (2, 2, 0, 60),
            (-9, None, 119_980, 120_000),
            (6, 7, 0, 1),
        ],
    )


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert (
        flag_contamination(
            no_docs, index_benchmark(benchmark(spark, enumerate(BENCHMARK_ITEMS)))
        ).collect()
        == []
    )
    clean_df = decontaminate(odd_docs, index_benchmark(benchmark(spark, [])))
    assert clean_df.columns == odd_docs.columns and clean_df.count() == len(
        EDGE_CASE_ROWS
    )
