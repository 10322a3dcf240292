"""Tests for the predefined corpus queries on the sample tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.test_simhash import expected_groups
from tests.llm.test_token_counts import make_reference_counter
from tests.llm.test_vector_search import brute_force_top_k
from tillwatch.llm import queries
from tillwatch.llm.token_counts import resolve_tokenizer_path
from tillwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, medium_tables):
    return read_table(spark, medium_tables, "documents")


def test_source_mix(spark, medium_tables):
    mix_df = queries.source_mix(spark, medium_tables)
    sources = (
        mix_df.groupBy("source", "target", "source_size")
        .agg(F.sum("taken"), F.sum("size"))
        .collect()
    )
    assert all(
        abs(taken - target) <= 0.5 and size == total
        for _, target, size, taken, total in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    assert mix_df.filter("taken NOT BETWEEN 0 AND 3 * size").count() == 0


def test_nearest_embeddings(spark, medium_tables):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, medium_tables, "embeddings").collect())
        ]
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, 20)
    }
    actual = collect_rows(queries.nearest_embeddings(spark, medium_tables).drop("rank"))
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_lattice_likelihood(spark, medium_tables):
    scored_df = queries.lattice_likelihood(spark, medium_tables)
    assert_matches_sql(
        scored_df.drop("score"), queries.ADD_ONE_SCORES_SQL, medium_tables
    )
    assert scored_df.filter("NOT score BETWEEN -1e9 AND 0").count() == 0


def test_archived_pages(spark, medium_tables):
    assert_matches_sql(
        queries.archived_pages(spark, medium_tables),
        queries.PAGE_RECORDS_SQL,
        medium_tables,
    )


def test_simhash_groups(spark, medium_tables, docs):
    expected = [
        (doc_id, f"{fp % 2**64:016x}", group)
        for doc_id, fp, group in expected_groups(collect_rows(docs))
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_tables), expected)


def test_license_findings(spark, medium_tables, docs):
    notices = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0-only": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    expected = [
        (row.doc_id, [name for name in notices if notices[name] in row.text.lower()])
        for row in docs.collect()
    ]
    assert_same_rows(
        queries.license_findings(spark, medium_tables).drop("findings"), expected
    )


def test_document_languages(spark, medium_tables, docs):
    held_out_df = (
        queries.document_languages(spark, medium_tables)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] > 0.98


def test_document_tokens(spark, medium_tables, docs):
    count_tokens = make_reference_counter(resolve_tokenizer_path("byte_bpe_50k.json"))
    sizes = [
        (row.doc_id, len(row.text.encode()), count_tokens(row.text))
        for row in docs.collect()
    ]
    assert_same_rows(
        queries.document_tokens(spark, medium_tables),
        [(*row, row[2] > 1024) for row in sizes],
    )


def test_document_quality(spark, medium_tables):
    labels_df = read_table(spark, medium_tables, "labels")
    held_out_df = (
        queries.document_quality(spark, medium_tables)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.agg(F.expr("avg(int(predicted = quality))")).first()[0] > 0.97


def test_benchmark_contamination(spark, medium_tables, docs):
    benchmark_texts = [
        row.text.lower()
        for row in read_table(spark, medium_tables, "benchmark").collect()
    ]
    expected = [
        (row.doc_id, any(text in row.text.lower() for text in benchmark_texts))
        for row in docs.collect()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_tables).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
