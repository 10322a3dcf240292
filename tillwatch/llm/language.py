"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
is scored by the mean over its known 4-grams, backing off to 3-grams and so on down to single characters.
Features unseen in a language get a shared floor score, so only the gains above that floor are stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.draws import DEFAULT_SEED, random_fraction
from tillwatch.llm.frames import with_struct_fields, pack_row, unpack_row
from tillwatch.llm.texts import (
    flatten_non_empty,
    from_raw_bytes,
    to_raw_bytes,
    text_or_empty,
    word_batches,
)
from tillwatch.operators.columns import named
from tillwatch.runtime import collect_bounded, share, ship_package, small_table
from tillwatch.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_MODEL_BYTES = 256 << 20
BATCH_BYTES = 1 << 21
# Pseudocount for unseen features, relative to the total count of the largest language.
SMOOTHING_COUNT = 0.1
# Sentinel n-gram order for whole-word features.
WORD_FEATURE_ORDER = 0


@dataclass(frozen=True)
class _Gains:
    """Sparse mapping from each feature to its per-language log frequencies above the smoothing floor."""

    features: pa.Array
    entries: pa.ListArray

    @classmethod
    def of(cls, counts: pa.Table) -> "_Gains":
        counts = counts.sort_by("feature")
        language = counts["language"].to_numpy()
        count = counts["count"].to_numpy()
        totals = np.bincount(language, count)
        gain = np.log(
            count / totals[language] * totals.max(initial=1) / SMOOTHING_COUNT
        )
        runs = pc.run_end_encode(counts["feature"].combine_chunks())
        entries = pa.StructArray.from_arrays([language, gain], ["language", "gain"])
        return cls(
            runs.values,
            pa.ListArray.from_arrays(
                np.insert(runs.run_ends.to_numpy(), 0, 0), entries
            ),
        )

    def means(
        self, features: pa.Array, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gain per language over its known features, and a mask of words that have any."""
        indices = pc.index_in(features, self.features)
        word_ids = word_ids[indices.is_valid().to_numpy(zero_copy_only=False)]
        entries = self.entries.take(indices.drop_null())
        language, gain = (field.to_numpy() for field in entries.flatten().flatten())
        flat_indices = (
            word_ids[pc.list_parent_indices(entries).to_numpy()] * shape[1] + language
        )
        match_counts = np.bincount(word_ids, minlength=shape[0])
        sums = np.bincount(flat_indices, gain, shape[0] * shape[1]).reshape(shape)
        return sums / np.maximum(match_counts, 1)[:, None], match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier with sorted language labels and gain tables in backoff order."""

    languages: list[str]
    backoff: dict[int, _Gains]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            totals = self._text_gains(texts)[has_letters]
            predicted_ids[has_letters] = totals.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                totals - totals.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _text_gains(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros((len(texts), len(self.languages)))
        for tokens, row_ids in word_batches(
            texts, BATCH_BYTES // (1 + len(self.languages) // 32)
        ):
            tokens = tokens.dictionary_encode()
            words, token_ids = _extract_words(tokens.dictionary)
            for language, gains in enumerate(self._word_gains(words).T):
                token_gains = np.bincount(token_ids, gains, len(tokens.dictionary))
                totals[:, language] += np.bincount(
                    row_ids, token_gains[tokens.indices.to_numpy()], len(texts)
                )
        return totals

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        pending = np.arange(len(words))
        for order, table in self.backoff.items():
            if len(pending):
                features, word_ids = _extract_features(words.take(pending), order)
                gains[pending], has_match = table.means(
                    features, word_ids, (len(pending), len(self.languages))
                )
                pending = pending[~has_match]
        return gains


def fit_languages(
    docs: DataFrame,
    sample_bytes: int = 2 << 20,
    max_ngram: int = 4,
    seed: int = DEFAULT_SEED,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn word and n-gram frequencies from a bounded sample of the labelled rows.

    For each language, distinct texts are sampled whole, in hash order, until ``sample_bytes`` is reached. Rows
    with a null language or no letters are ignored.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(
        named(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    languages, sample = _sample_training_texts(labelled, sample_bytes, seed)
    orders = [WORD_FEATURE_ORDER, *range(max_ngram, 0, -1)]
    counts = materialize(
        sample.mapInArrow(
            partial(_count_features, orders),
            "order long, feature string, language int, count long",
        )
        .groupBy("order", "feature", "language")
        .agg(F.sum("count").alias("count"))
    )
    if (
        counts.agg(F.sum(F.octet_length("feature") + 24)).first()[0] or 0
    ) > MAX_MODEL_BYTES:
        raise ValueError(
            f"the model would exceed {MAX_MODEL_BYTES} bytes; lower sample_bytes"
        )
    table = counts.toArrow()
    return LanguageModel(
        languages,
        {
            order: _Gains.of(table.filter(pc.field("order") == order))
            for order in orders
        },
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level language prediction, ``lang_pred``, and its ``score`` between 0 and 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Ties,
    such as for text in an unknown script, resolve to the first language in code point order. Duplicate rows are
    kept, existing columns with the same names are overwritten, and empty input produces empty output.
    """
    return with_struct_fields(docs, _prediction_column(docs, model, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and whose score exceeds ``min_score``.

    ``wanted`` defaults to all languages in the model. Rows are returned unchanged.
    """
    prediction = F.col("found")
    wanted = list(model.languages if wanted is None else wanted)
    is_match = prediction["lang_pred"].isin(wanted) & (prediction["score"] > min_score)
    return unpack_row(
        pack_row(docs, found=_prediction_column(docs, model, text_col)).filter(is_match)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_language(text_or_empty(text_col))


def _sample_training_texts(
    labelled: DataFrame, sample_bytes: int, seed: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted language labels and a stratified sample of texts with their label indices."""
    text = F.col("text")
    with_random = labelled.withColumns(
        {"draw": random_fraction(text, "language", seed), "bytes": F.octet_length(text)}
    )
    # Downsample to about twice the target size first to avoid sorting all of a language's texts.
    sampling_rate = F.greatest(F.min("draw"), 2 * sample_bytes / F.sum("bytes"))
    rates = sorted(
        collect_bounded(
            with_random.groupBy("lang").agg(sampling_rate), MAX_LANGUAGES, "languages"
        )
    )
    indexed_rates = [(language_id, *rate) for language_id, rate in enumerate(rates)]
    lookup = small_table(
        labelled.sparkSession, indexed_rates, "language int, lang string, rate double"
    )
    downsampled = (
        with_random.join(F.broadcast(lookup), "lang").filter("draw <= rate").distinct()
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("language").orderBy("draw")
    ) - F.col("bytes")
    sample = downsampled.withColumn("before", preceding_bytes).filter(
        F.col("before") < sample_bytes
    )
    return [lang for lang, _ in rates], sample.select("language", "text")


def _count_features(
    orders: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens, row_ids in word_batches(batch["text"], BATCH_BYTES // 8):
            words, parent_ids = _extract_words(tokens)
            languages = batch["language"].to_numpy()[row_ids[parent_ids]]
            for order in orders:
                features, parent_ids = _extract_features(words, order)
                occurrences = pa.table(
                    {
                        "feature": features.cast(pa.string()),
                        "language": languages[parent_ids],
                    }
                )
                counts = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                counts = counts.rename_columns({"count_all": "count"})
                yield from counts.add_column(
                    0, "order", pa.repeat(order, len(counts))
                ).to_batches()


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split tokens into lower-cased alphabetic words and return them with their source token indices."""
    return flatten_non_empty(
        pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    )


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return word or character n-gram features with their source word indices. Spaces mark word boundaries."""
    if order == WORD_FEATURE_ORDER or not len(words):
        return words, np.arange(len(words))
    separator, padding = (
        pa.scalar(text, words.type) for text in ("", " " if order > 1 else "")
    )
    padded = pc.binary_join_element_wise(padding, words, padding, separator)
    _, data = to_raw_bytes(padded)
    chars = from_raw_bytes(
        np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)), data
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    num_ngrams = max(len(chars) - order + 1, 0)
    within_word = word_ids[:num_ngrams] == word_ids[order - 1 :]
    ngrams = pc.binary_join_element_wise(
        *(chars.slice(offset, num_ngrams) for offset in range(order)), separator
    )
    return ngrams.filter(within_word), word_ids[:num_ngrams][within_word]
