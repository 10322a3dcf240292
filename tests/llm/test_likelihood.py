"""Test the lattice against brute-force enumeration of segmentations, and document scores against reference counts."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split_words
from tillwatch.llm.lattice import UnigramModel
from tillwatch.llm.likelihood import fit_corpus_model, score_likelihood
from tillwatch.llm.token_counts import read_tokenizer, resolve_tokenizer_path

PIECES = {
    " ": 4,
    "a": 9,
    "b": 5,
    " a": 7,
    "ab": 3,
    "aa": 2,
    "bab": 6,
    " ab": 2,
    "é": 3,
    "éa": 2,
    "a b": 1,
}
TOY_MODEL = UnigramModel.from_weights(
    {piece.encode(): weight for piece, weight in PIECES.items()}
)


def segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(TOY_MODEL.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in segmentations(remaining[len(piece) :])
            )


@pytest.fixture(scope="module")
def vocabulary() -> UnigramModel:
    return UnigramModel.from_sentencepiece(
        read_tokenizer(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


@settings(deadline=None)
@given(st.lists(st.text("abé?", min_size=1, max_size=6), max_size=5))
def test_forward_backward_sums_over_all_segmentations(words):
    marginals = []
    expected = np.zeros(len(TOY_MODEL.probabilities))
    for count, word in enumerate(words, start=1):
        paths = [
            (path, TOY_MODEL.probabilities[path].prod())
            for path in segmentations(f" {word}".encode())
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected, path, count * weight / marginals[-1])
    word_array = pa.array(words, pa.string())
    np.testing.assert_allclose(TOY_MODEL.log_marginals(word_array), np.log(marginals))
    np.testing.assert_allclose(
        TOY_MODEL.expected_counts(word_array, np.arange(1, len(words) + 1)), expected
    )


def test_long_word_does_not_underflow():
    char_log_prob = math.log(TOY_MODEL.probabilities[TOY_MODEL.pieces.index(b"a")])
    assert (
        5_001 * char_log_prob
        < TOY_MODEL.log_marginals(pa.array(["a" * 5_000]))[0]
        < -1_000
    )


@pytest.mark.parametrize("common_words", [0, 40, 100_000])
def test_scores_match_reference_for_any_broadcast_size(
    odd_docs, vocabulary, common_words
):
    model = fit_corpus_model(odd_docs.filter("doc_id > 0"), vocabulary)
    train_texts = [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id and doc_id > 0]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        freqs = [counts[token] for token in [*split_words(text), None]]
        baseline_score = math.fsum(
            math.log10((count + 1) / denominator) for count in freqs
        )
        log_marginal = model.subwords.log_marginals(
            pa.array(split_words(text), pa.string())
        ).sum()
        score = float(log_marginal + model.subwords.log_end) / math.log(10)
        expected.append(
            (
                doc_id,
                "theirs",
                len(freqs),
                sum(map(bool, freqs)),
                counts.total(),
                baseline_score,
                score,
            )
        )
    scored_df = score_likelihood(
        odd_docs, model, ["doc_id", "words", "score"], common_words=common_words
    )
    assert_same_rows(scored_df, expected)


def test_training_increases_held_out_likelihood(spark, vocabulary):
    train_docs = documents(spark, [(n, random_text(200, n)) for n in range(100)])
    test_docs = documents(
        spark, [(0, random_text(200, 999)), (1, random_text(200, 999)[::-1])]
    )
    (initial_score, _), (trained_score, reversed_score) = (
        [
            row.score
            for row in sorted(
                score_likelihood(
                    test_docs, fit_corpus_model(train_docs, vocabulary, n)
                ).collect()
            )
        ]
        for n in (0, 1)
    )
    assert initial_score < trained_score < 0 and reversed_score < 1.2 * trained_score


def test_handles_empty_tables(spark, no_docs, vocabulary):
    model = fit_corpus_model(no_docs, vocabulary)
    assert model.subwords.probabilities.sum() == pytest.approx(1)
    assert score_likelihood(no_docs, model).collect() == []
    [row] = score_likelihood(documents(spark, [(1, "new words")]), model).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
