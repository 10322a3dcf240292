"""Streaming tests with a restart between deliveries, including one simulated crash before commit."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tillwatch.plans import evaluation, scoring, streams
from tillwatch.sources.tables import read_table, table_path, write_table
from tillwatch.streaming.forms import read_invalid_requests
from tillwatch.streaming.uploads import summarise_uploads


@pytest.fixture
def replay(spark, small_tables, tmp_path):
    """Return a function that appends input batches one at a time and reruns the stream after each."""
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "output"
    for name in ("country_zones", "model_bundles", "model_trees"):
        write_table(read_table(spark, small_tables, name), input_dir, name)

    def run(stream, table_name: str, batches):
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(table_path(input_dir, table_name))
            result = stream(spark, input_dir, str(output_dir))
            if batch_index == 0:
                # Delete the commit log so Spark reprocesses the batch, as it would after a crash.
                for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
                    commit_file.unlink()
        return result

    return run


def split_out_of_order(df, key_col: str):
    """Split rows into two batches by key hash, so that much of the second batch arrives late."""
    return [
        df.filter(F.pmod(F.xxhash64(key_col), F.lit(2)) == bucket)
        for bucket in range(2)
    ]


@pytest.mark.parametrize(
    "stream, statement",
    [
        (streams.stream_score_payments, streams.FEED_SCORES_SQL),
        (streams.stream_rolling_counts, streams.FEED_COUNTS_SQL),
    ],
    ids=["scores", "counts"],
)
def test_late_and_duplicate_payments_match_batch_results(
    spark, small_tables, replay, stream, statement
):
    payments = read_table(spark, small_tables, "incoming_payments")
    first_batch, _ = split_out_of_order(payments, "transaction_id")
    assert_matches_sql(
        replay(stream, "incoming_payments", [first_batch, payments]),
        statement,
        small_tables,
    )


def test_retried_requests_are_deduplicated(spark, small_tables, replay, tmp_path):
    requests = read_table(spark, small_tables, "form_requests")
    first_batch, _ = split_out_of_order(requests, "request_id")
    decisions = replay(
        streams.stream_score_requests, "form_requests", [first_batch, requests]
    )
    assert_matches_sql(decisions, scoring.REQUEST_DECISIONS_SQL, small_tables)
    expected_invalid = requests.distinct().join(decisions, "request_id", "left_anti")
    assert_same_rows(
        read_invalid_requests(spark, str(tmp_path / "output")), expected_invalid
    )


def test_each_upload_is_delivered_exactly_once(spark, small_tables, replay, tmp_path):
    uploads = read_table(spark, small_tables, "upload_files")
    summaries = replay(
        streams.stream_score_uploads,
        "upload_files",
        split_out_of_order(uploads, "upload_id"),
    )
    assert_same_rows(
        summaries,
        summarise_uploads(uploads, scoring.score_uploads(spark, small_tables)),
    )
    result_files = list(tmp_path.glob("output/deliveries/*/results/*/part-*"))
    assert len(result_files) == summaries.filter("status = 'scored'").count()


def test_metrics_do_not_double_count_scores(spark, small_tables, replay):
    scores = read_table(spark, small_tables, "score_log")
    metrics = replay(
        streams.stream_model_metrics,
        "score_log",
        split_out_of_order(scores, "transaction_id"),
    )
    assert_matches_sql(metrics, evaluation.MODEL_METRICS_SQL, small_tables)
