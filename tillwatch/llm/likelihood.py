"""Language-model scoring: the marginal probability of each text under a subword unigram model.

The subword vocabulary is fixed. Piece probabilities are initialised from its scores and fitted to the
training words by expectation maximisation (EM). The baseline is a word model with add-one smoothing.

Texts are split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. The word counts grow
with the corpus, so they are kept in a DataFrame. Only the most frequent words are broadcast, which also keeps
hot keys out of the join used for the remaining words.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import salted_join, unpack_row
from tillwatch.llm.lattice import UnigramModel
from tillwatch.llm.texts import text_or_empty, word_batches
from tillwatch.operators.columns import named
from tillwatch.runtime import share, ship_package
from tillwatch.sources.scratch import materialize

BATCH_BYTES = 1 << 22
COMMON_WORDS, COMMON_WORD_BYTES = 250_000, 48


@dataclass(frozen=True)
class CorpusModel:
    """A fitted subword model with the training corpus's word counts and totals."""

    subwords: UnigramModel
    words: DataFrame
    word_total: int
    distinct_words: int
    texts: int


def fit_corpus_model(
    docs: DataFrame,
    vocabulary: UnigramModel,
    iterations: int = 1,
    text_col: str = "text",
) -> CorpusModel:
    """Count the words in the corpus and fit the vocabulary's probabilities with ``iterations`` EM steps.

    The original probabilities act as a prior with a total weight of one observation per piece, so no text has
    zero probability. With zero iterations or empty input they are unchanged. Null texts are treated as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    word_total, distinct_words = word_counts.agg(F.sum("count"), F.count("*")).first()
    subwords, num_docs = vocabulary, docs.count()
    for _ in range(iterations):
        subwords_bc = share(spark, subwords)
        piece_counts = vocabulary.probabilities * len(vocabulary.probabilities)
        piece_counts[-1] += num_docs
        expected_counts = word_counts.mapInArrow(
            partial(_expected_piece_counts, subwords_bc), "piece long, count double"
        )
        for piece, count in expected_counts.groupBy("piece").sum("count").collect():
            piece_counts[piece] += count
        subwords_bc.destroy()
        subwords = UnigramModel(vocabulary.pieces, piece_counts / piece_counts.sum())
    return CorpusModel(subwords, word_counts, word_total or 0, distinct_words, num_docs)


def score_likelihood(
    docs: DataFrame,
    model: CorpusModel,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return the ``keep`` columns plus token counts and log10 probabilities for each row's full text.

    Adds ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (add-one word model)
    and ``score`` (marginalised over all subword segmentations). ``common_words`` only limits the broadcast
    size and does not affect the results.

    A null or empty text is scored as just the end token. Duplicate rows and null ids are preserved and scored
    independently. Output columns overwrite ``keep`` columns of the same name, and empty input returns an empty
    DataFrame.
    """
    text_stats = _text_stats_column(text_or_empty(text_col), model, common_words)
    stats_df = docs.select(
        F.struct(*map(named, keep)).alias("row"), F.inline(F.array(text_stats))
    )
    # Materialize the generated row ids before using them, so a task retry cannot assign them to different rows.
    indexed_df = materialize(
        stats_df.withColumn("number", F.monotonically_increasing_id())
    )
    rare_words = indexed_df.select("number", F.explode("rare_words").alias("word"))
    rare_word_stats = (
        salted_join(
            rare_words, model.words, "word", spread=F.col("number"), how="inner"
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    end_token_known = int(model.texts > 0)
    num_tokens = F.col("words") + 1
    train_tokens = model.word_total + model.texts
    log_counts = (
        F.col("common_logs") + F.zeroifnull("rare_logs") + math.log10(model.texts + 1)
    )
    scores = {
        "n_tokens": num_tokens,
        "n_known": F.col("common_known") + F.zeroifnull("rare_known") + end_token_known,
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": log_counts
        - num_tokens
        * math.log10(train_tokens + model.distinct_words + end_token_known + 1),
        "score": (F.col("log_marginal") + model.subwords.log_end) / math.log(10),
    }
    return unpack_row(
        indexed_df.join(rare_word_stats, "number", "left").withColumns(scores), *scores
    )


def _text_stats_column(text: Column, model: CorpusModel, common_words: int) -> Column:
    """Build a struct column of per-text scoring statistics and the rare words whose counts require a join."""
    spark = model.words.sparkSession
    subwords_bc = share(spark, model.subwords)

    @F.arrow_udf("double")
    def log_marginal(words: pa.Array) -> pa.Array:
        return pa.array(subwords_bc.value.log_marginals(words))

    short_words = model.words.filter(F.octet_length("word") <= COMMON_WORD_BYTES)
    common_df = short_words.filter(
        F.col("count") > _frequency_cutoff(short_words, common_words)
    )
    common_bc = share(
        spark,
        common_df.withColumn("log_marginal", log_marginal("word"))
        .toArrow()
        .combine_chunks(),
    )

    @F.arrow_udf(
        "words long, common_known long, common_logs double, log_marginal double, rare_words array<string>"
    )
    def compute_text_stats(texts: pa.Array) -> pa.Array:
        return _aggregate_word_stats(texts, common_bc.value, subwords_bc.value)

    return compute_text_stats(text)


def _frequency_cutoff(word_counts: DataFrame, limit: int) -> int:
    """Return the smallest frequency exceeded by at most ``limit`` words."""
    # Distinct frequencies sum to at most the token count, so only O(sqrt(tokens)) rows reach the driver.
    for count, num_words in (
        word_counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(limit + 1)
    ):
        limit -= num_words
        if limit < 0:
            return count
    return 0


def _aggregate_word_stats(
    texts: pa.Array, common_table: pa.Table, subwords: UnigramModel
) -> pa.StructArray:
    num_rows = len(texts)
    word_counts, rare_counts = np.zeros((2, num_rows), np.int64)
    log_counts = np.zeros(num_rows)
    log_marginals = np.zeros(num_rows)
    rare_words = [pa.array([], pa.string())]
    common_log_counts = np.log10(common_table["count"].to_numpy() + 1)
    common_log_marginals = common_table["log_marginal"].to_numpy()
    for words, row_idx in word_batches(texts, BATCH_BYTES):
        words = pc.ascii_lower(words).cast(pa.string())
        lookup_idx = pc.index_in(words, common_table["word"]).fill_null(-1).to_numpy()
        is_rare = lookup_idx < 0
        word_counts += np.bincount(row_idx, minlength=num_rows)
        rare_counts += np.bincount(row_idx[is_rare], minlength=num_rows)
        log_counts += np.bincount(
            row_idx[~is_rare], common_log_counts[lookup_idx[~is_rare]], num_rows
        )
        log_marginals += np.bincount(
            row_idx[~is_rare], common_log_marginals[lookup_idx[~is_rare]], num_rows
        )
        rare_words.append(words.filter(is_rare))
        log_marginals += np.bincount(
            row_idx[is_rare], subwords.log_marginals(rare_words[-1]), num_rows
        )
    rare_word_lists = pa.ListArray.from_arrays(
        np.insert(np.cumsum(rare_counts), 0, 0), pa.concat_arrays(rare_words)
    )
    return pa.StructArray.from_arrays(
        [
            word_counts,
            word_counts - rare_counts,
            log_counts,
            log_marginals,
            rare_word_lists,
        ],
        ["words", "common_known", "common_logs", "log_marginal", "rare_words"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _ in word_batches(batch["text"], BATCH_BYTES):
            distinct_words, counts = pc.value_counts(pc.ascii_lower(words)).flatten()
            yield pa.record_batch(
                {"word": distinct_words.cast(pa.string()), "count": counts}
            )


def _expected_piece_counts(
    subwords: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(subwords.value.probabilities))
    for batch in batches:
        expected_counts += subwords.value.expected_counts(
            batch["word"], batch["count"].to_numpy()
        )
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch({"piece": piece_ids, "count": expected_counts[piece_ids]})
