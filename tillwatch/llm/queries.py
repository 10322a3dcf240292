"""Predefined queries over a directory of corpus tables. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.archive import archive_pages, read_pages
from tillwatch.llm.decontamination import flag_contamination, index_benchmark
from tillwatch.llm.language import fit_languages, identify_languages
from tillwatch.llm.lattice import UnigramModel
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.likelihood import fit_corpus_model, score_likelihood
from tillwatch.llm.mixing import allocate_token_budget, cyclic_weights
from tillwatch.llm.quality import fit_quality, score_quality
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.texts import text_or_empty, word_count
from tillwatch.llm.token_counts import (
    count_tokens,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tillwatch.llm.vector_search import build_index, search
from tillwatch.llm.warc import base32_sha1
from tillwatch.sources.scratch import materialize, scratch_path
from tillwatch.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a word budget equal to the corpus size across documents, using at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty("text")).alias("size"))
    )
    allocations = allocate_token_budget(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), F.col("size")
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0))


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under word and subword models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(7, 2)
    )
    vocabulary = UnigramModel.from_sentencepiece(
        read_tokenizer(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    model = fit_corpus_model(docs.filter(~F.col("held_out")), vocabulary)
    return score_likelihood(docs, model, keep=["doc_id", "held_out"])


# DuckDB has no CRC-32 function, so compute it with a reduce over the bits of the id's digits.
ADD_ONE_SCORES_SQL = r"""
    WITH digits AS (
        SELECT doc_id, coalesce(text, '') AS text,
            flatten([[ord(digit) >> bit & 1 FOR bit IN range(8)] FOR digit IN split(doc_id::TEXT, '')]) AS bits
        FROM documents),
    folds AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
            xor(4294967295, list_reduce(
                bits::BIGINT[], lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
            )) % 7 = 2 AS held_out
        FROM digits),
    tokens AS (
        SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || [' ']) AS token
        FROM folds),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and return each record's metadata."""
    archive_dir = scratch_path(spark)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


PAGE_RECORDS_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    digests AS (
        SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::TEXT AS bits,
            nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes,
        array_to_string(
            ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n:n + 4])::INT + 1] FOR n IN range(1, 160, 5)], ''
        ) AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM digests"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their locations."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "findings"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    model = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 4/5 of the labels."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(5, 0)
    )
    model = fit_quality(
        docs.filter(~F.col("held_out")), read_table(spark, data_dir, "labels")
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest match."""
    index = index_benchmark(read_table(spark, data_dir, "benchmark"))
    flagged = flag_contamination(read_table(spark, data_dir, "documents"), index)
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "similarity",
        "start_word",
        "end_word",
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
