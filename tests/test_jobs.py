"""Test jobs end to end, from input files to output files, using small models."""

import csv
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import random_ensemble
from tillwatch import cli
from tillwatch.jobs import profiling
from tillwatch.models.boosting import Boosting
from tillwatch.operators.features import FeatureSettings
from tillwatch.operators.scoring import score_payments
from tillwatch.plans import explanations, intake
from tillwatch.plans import scoring as scoring_plans
from tillwatch.sources.bundles import Bundle, load_bundle, save_bundle
from tillwatch.sources.tables import read_table

SMALL_BOOSTING_CONFIG = Boosting(
    trees=8, max_depth=3, learning_rate=0.3, weighting="ratio"
)


@pytest.fixture(scope="module")
def history(spark, small_tables):
    return read_table(spark, small_tables, "payments")


def test_bundle_save_load_round_trip(spark, small_tables, tmp_path):
    settings = FeatureSettings(7, ("1h",), ("channel",), (), ("user_id",))
    bundle = Bundle(
        "trial", random_ensemble("ab", 3, 3), None, "chargeback", settings, ("a", "b")
    )
    save_bundle(spark, bundle, str(tmp_path / "models"))
    assert load_bundle(spark, str(tmp_path / "models")) == bundle
    assert (bundle.threshold(), bundle.threshold(0)) == (0.5, 0)
    with pytest.raises(ValueError, match="compact"):
        load_bundle(spark, small_tables)


@pytest.fixture(scope="module")
def upload_run(spark, medium_tables, tmp_path_factory):
    """Score the uploads and return the scored records, the output directory and the largest upload's ID."""
    output_dir = tmp_path_factory.mktemp("uploads")
    scored_df = scoring_plans.score_uploads(spark, medium_tables, str(output_dir))
    return (
        scored_df,
        output_dir,
        scored_df.agg(F.mode("upload_id", deterministic=True)).first()[0],
    )


def test_valid_uploads_are_scored_and_rejected_uploads_are_reported(
    spark, medium_tables, upload_run
):
    scored_df, output_dir, _ = upload_run
    checks_df = intake.check_upload_columns(spark, medium_tables)
    keys = scored_df.columns[:4]
    records_df = intake.read_uploads(spark, medium_tables).join(
        checks_df.filter("can_score"), "upload_id"
    )
    assert_same_rows(scored_df.select(keys), records_df.select(keys))
    assert_same_rows(
        read_table(spark, str(output_dir), "rejected_uploads"),
        checks_df.filter("NOT can_score"),
    )
    assert (
        len(list(output_dir.glob("results/*/part-*")))
        == checks_df.filter("can_score").count()
    )


def test_uploads_are_scored_independently(spark, medium_tables, upload_run):
    scored_df, _, largest_upload_id = upload_run
    upload_filter = F.col("upload_id") == largest_upload_id
    records_df = (
        intake.read_uploads(spark, medium_tables)
        .filter(upload_filter)
        .withColumn("_row", F.col("row_no"))
    )
    expected_df = score_payments(
        records_df, load_bundle(spark, medium_tables, "serving"), threshold=0.7
    )
    assert_same_rows(
        scored_df.filter(upload_filter), expected_df.select(scored_df.columns)
    )


def test_result_csv_appends_prediction_columns_to_upload(
    spark, medium_tables, upload_run
):
    scored_df, output_dir, largest_upload_id = upload_run
    upload_filter = F.col("upload_id") == largest_upload_id
    content = (
        read_table(spark, medium_tables, "upload_files")
        .filter(upload_filter)
        .first()
        .content
    )
    header, *input_rows = brute_force.parse_csv_records(content)
    with next(output_dir.glob(f"results/upload_id={largest_upload_id}/part-*")).open(
        newline=""
    ) as file:
        output_header, *output_rows = csv.reader(file)
    assert output_header == [*header, "fraud_proba", "fraud_pred"]
    for fields, row in zip(
        output_rows,
        scored_df.filter(upload_filter).orderBy("row_no").collect(),
        strict=True,
    ):
        assert (
            fields[:-2]
            == (input_rows[row.row_no - 1] + [""] * len(header))[: len(header)]
        )
        assert (float(fields[-2]), int(fields[-1])) == (row.fraud_proba, row.fraud_pred)
    assert (
        len(output_rows)
        > 50
        == read_table(spark, str(output_dir), "previews").filter(upload_filter).count()
    )


def test_requests_are_either_scored_or_quarantined(spark, small_tables, tmp_path):
    scored_df = scoring_plans.score_requests(spark, small_tables, str(tmp_path)).select(
        "request_id"
    )
    invalid_df = read_table(spark, str(tmp_path), "invalid_requests").select(
        "request_id"
    )
    all_requests_df = (
        read_table(spark, small_tables, "form_requests").select("request_id").distinct()
    )
    assert_same_rows(scored_df.union(invalid_df), all_requests_df)
    assert read_table(spark, str(tmp_path), "feature_importance").count() == 20


def test_exported_features_reproduce_alert_queue(spark, small_tables):
    ensemble = load_bundle(spark, small_tables, "serving").ensemble
    exported = scoring_plans.feature_rows_json(spark, small_tables).collect()
    features_by_id = {
        row.transaction_id: json.loads(row.features_json) for row in exported
    }
    assert len(features_by_id) == len(exported) and {
        tuple(row) for row in features_by_id.values()
    } == {ensemble.feature_columns}
    dropped_indicators = {name for row in exported for name in row.dropped_indicators}
    assert dropped_indicators and dropped_indicators.isdisjoint(
        ensemble.feature_columns
    )

    ranked = sorted(
        (-brute_force.probability(ensemble, row), txn_id)
        for txn_id, row in features_by_id.items()
    )
    expected = [
        (txn_id, rank, -neg_proba)
        for rank, (neg_proba, txn_id) in enumerate(ranked, 1)
        if -neg_proba >= 0.7
    ]
    queue_df = scoring_plans.alert_queue(spark, small_tables)
    assert_same_rows(
        queue_df.select("transaction_id", "queue_position", "fraud_proba"), expected
    )
    top_alert = queue_df.filter("queue_position = 1").first()
    reasons = sorted(explanations.top_reasons(spark, small_tables).collect())
    assert top_alert.reasons == [
        row.feature for row in reasons if row.transaction_id == top_alert.transaction_id
    ]


def test_profile_reports_missing_columns(spark, tmp_path):
    (tmp_path / "thin.csv").write_text("amount,is_fraud\n5,1\n")
    cli.main(
        [
            "profile",
            "--data-path",
            str(tmp_path / "thin.csv"),
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert read_table(spark, str(tmp_path), "absent_columns").count() == 15


def test_cli_runs_query_by_name(spark, small_tables, tmp_path):
    cli.main(
        [
            "query",
            "profiling.class_balance",
            "--data-dir",
            small_tables,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert read_table(spark, str(tmp_path), "class_balance").count() == 2
