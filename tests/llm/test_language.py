"""Test language identification against a word-by-word reference implementation and on held-out texts."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, documents, random_text
from tillwatch.llm.language import (
    WORD_FEATURE_ORDER,
    fit_languages,
    identify_languages,
    filter_by_language,
)

TRAINING_ROWS = [
    (n, random_text(30, n, lang), lang, "web")
    for lang in SYLLABLES
    for n in range(12 if lang == "en" else 6)
]


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def predict_language_reference(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, train_text, lang, _ in TRAINING_ROWS:
        for order in range(5):
            counts[order, lang].update(
                feature
                for word in train_text.split()
                for feature in features(word, order)
            )

    def log_frequency(feature: str, order: int, lang: str) -> float:
        floor = 0.1 / max(counts[order, other_lang].total() for other_lang in SYLLABLES)
        return math.log(
            counts[order, lang][feature] / counts[order, lang].total() or floor
        )

    log_scores = dict.fromkeys(sorted(SYLLABLES), 0.0)
    for word in text.split():
        for order in (0, 4, 3, 2, 1):
            if known_features := [
                f
                for f in features(word, order)
                if any(counts[order, lang][f] for lang in log_scores)
            ]:
                for lang in log_scores:
                    log_scores[lang] += fmean(
                        log_frequency(feature, order, lang)
                        for feature in known_features
                    )
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(documents(spark, TRAINING_ROWS))


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    texts = [
        "th",
        "ver er",
        "keitkeitkeitthth",
        "xschx",
        "xerx",
        "xex",
        "xxx",
        "漢字",
        "κα ing",
        random_text(9, 99, "de"),
    ]
    predicted_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    assert_same_rows(
        predicted_df.select("text", "lang_pred", "score"),
        [(text, *predict_language_reference(text)) for text in texts],
    )


def test_identifies_held_out_documents_using_full_text(spark, model):
    rows = [
        (n, random_text(12, n, lang).upper() + "!", lang, "web")
        for lang in SYLLABLES
        for n in range(100, 130)
    ]
    rows.append(
        (
            0,
            f"{random_text(20_000, 1, 'en')} {random_text(400_000, 2, 'de')}",
            "de",
            "web",
        )
    )
    assert (
        identify_languages(documents(spark, rows), model)
        .filter("lang_pred <> lang OR score < 0.9")
        .count()
        == 0
    )


def test_training_sample_is_bounded_and_covers_every_language(spark):
    english_rows = [(n, random_text(30, n), "en", "web") for n in range(2_000)]
    sampled_model = fit_languages(
        documents(spark, [*english_rows, (0, "sch " * 5_000, "de", "web")]),
        sample_bytes=1_000,
    )
    assert sampled_model.languages == ["de", "en"]
    assert (
        "sch" in sampled_model.backoff[WORD_FEATURE_ORDER].features.to_pylist()
        and 30 < len(sampled_model.backoff[WORD_FEATURE_ORDER].features) < 200
    )


def test_texts_without_letters_are_undetermined_and_rejected(odd_docs):
    model = fit_languages(odd_docs)
    predicted_df = identify_languages(odd_docs, model)
    assert predicted_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert_same_rows(
        predicted_df.filter("lang_pred = 'und'").select("doc_id", "score"),
        [(n, 0.0) for n in (3, 4, 5, 8)],
    )
    filtered_df = filter_by_language(odd_docs, model, wanted=["de"], min_score=0.99)
    assert filtered_df.columns == odd_docs.columns and [
        row.text for row in filtered_df.collect()
    ] == [random_text(45, 2, "de")]


def test_handles_empty_tables(odd_docs, no_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(odd_docs, fit_languages(no_docs)).collect()
    } == {"und"}
