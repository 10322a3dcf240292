"""Test each stage on edge-case rows and empty tables, and the pipeline end to end on the sample corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split_words
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import read_table


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, small_tables, odd_docs, no_docs, name, stage
):
    assert stage(spark, no_docs, small_tables).collect() == []
    result_df = materialize(stage(spark, odd_docs, small_tables))
    assert result_df.count() > 0
    if name != "mixing":
        assert result_df.dtypes == odd_docs.dtypes
        assert Counter(row[:4] for row in result_df.collect()) <= Counter(
            EDGE_CASE_ROWS
        )


def test_filters_keep_all_rows_without_training_labels(spark, small_tables):
    docs = documents(spark, [(-1, random_text(40, 1), None, "web")])
    for stage in (corpus_pipeline.filter_quality, corpus_pipeline.filter_language):
        assert stage(spark, docs, small_tables).count() == 1


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, medium_tables
):
    table_names = ("documents", "labels", "benchmark")
    docs, labels, benchmark_items = (
        read_table(spark, medium_tables, name).collect() for name in table_names
    )
    texts = {row.doc_id: row.text for row in docs}
    mixed_rows = corpus_pipeline.run(spark, medium_tables).collect()
    selected_ids = {row.doc_id for row in mixed_rows}
    assert selected_ids.isdisjoint(row.doc_id for row in labels if row.quality == 0)
    assert len({texts[doc_id] for doc_id in selected_ids}) == len(selected_ids)
    assert not any(
        item.text in texts[doc_id]
        for doc_id in selected_ids
        for item in benchmark_items
    )
    assert sum(len(split_words(row.text)) for row in mixed_rows) > 0.7 * sum(
        len(split_words(text)) for text in texts.values()
    )
