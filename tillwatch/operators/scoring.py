"""Score raw payments, form requests and uploaded files with a stored model."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.batches import to_matrix
from tillwatch.functions.decisions import (
    ANALYST_THRESHOLD,
    RECALL_THRESHOLD,
    apply_threshold,
    decision_text,
    verdict,
)
from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.models.ensemble import INPUTS_COL, PROBABILITY_COL, Ensemble
from tillwatch.operators.columns import evaluate_once, named, with_fields, with_label
from tillwatch.operators.corrections import with_known_labels
from tillwatch.operators.explain import with_reasons
from tillwatch.operators.features import (
    INDICATORS,
    FeatureSettings,
    align_batch,
    build_all_features,
    inputs_as_json,
)
from tillwatch.operators.history import no_history, user_history
from tillwatch.operators.metrics import evaluate
from tillwatch.operators.ordering import with_position
from tillwatch.operators.selection import filter_labelled, sample_rows
from tillwatch.runtime import collection_literal, run_in_parallel
from tillwatch.schema import ID, LABEL, ROW, USER
from tillwatch.sources.bundles import Bundle
from tillwatch.sources.scratch import materialize

PREDICTION = "fraud_pred"
AUDITED_CASES = 100

Zones = Mapping[str, str]


def with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``fraud_pred`` by applying the threshold to ``fraud_proba``."""
    return scored_df.withColumn(
        PREDICTION, apply_threshold(F.col(PROBABILITY_COL), threshold)
    )


def score_payments(
    payments: DataFrame,
    bundle: Bundle,
    zones: Zones = COUNTRY_ZONES,
    threshold: float | None = None,
) -> DataFrame:
    """Append a probability and prediction to every row, computing history features from ``payments`` itself.

    Models that use past labels fail if the label column is missing, rather than assuming no user has prior fraud.
    """
    original_struct = F.struct(
        *(named(name) for name in payments.drop(ROW, PROBABILITY_COL).columns)
    )
    df = payments.withColumn("_original", original_struct)
    bundle = replace(bundle, ensemble=bundle.ensemble.trimmed())
    inputs = bundle.inputs(
        with_label(df, bundle.target) if bundle.reads_labels else df,
        zones,
        keep=["_original"],
    )
    scored_df = bundle.ensemble.score(inputs).select("_original.*", PROBABILITY_COL)
    return with_prediction(scored_df, bundle.threshold(threshold))


def score_after_history(
    incoming: DataFrame,
    history: DataFrame,
    bundle: Bundle,
    zones: Zones = COUNTRY_ZONES,
    threshold: float | None = None,
    features: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated incoming payments with the requested ``features``, probability and prediction, but no label.

    Features are computed as if the payments were upserted into the labelled history: a payment with an existing ID
    replaces that record and inherits its label. History features are built only for users in ``incoming``.
    """
    history = (
        with_label(history, bundle.target)
        if bundle.reads_labels
        else with_fields(history, {LABEL: "int"})
    )
    original_struct = F.struct(*map(named, incoming.drop(bundle.target, LABEL).columns))
    updates = materialize(
        with_known_labels(incoming.withColumn("_original", original_struct), history)
    )
    retained_history = history.join(updates.select(USER).distinct(), USER).join(
        updates.select(ID), ID, "left_anti"
    )
    merged_df = updates.unionByName(
        materialize(retained_history), allowMissingColumns=True
    )
    features_df = bundle.features(merged_df, zones, keep=["_original"]).filter(
        F.col("_original").isNotNull()
    )
    scored_df = bundle.ensemble.score(
        features_df.withColumn(INPUTS_COL, bundle.aligned())
    )
    return with_prediction(
        scored_df.select("_original.*", *features, PROBABILITY_COL),
        bundle.threshold(threshold),
    )


def score_without_history(
    requests: DataFrame,
    bundle: Bundle,
    zones: Zones = COUNTRY_ZONES,
    threshold: float = ANALYST_THRESHOLD,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Score and classify each completed request as a user's first payment. Supports streaming DataFrames."""
    scored_df = bundle.ensemble.score(bundle.inputs(requests, zones, keep, no_history))
    decision = decision_text(apply_threshold(F.col(PROBABILITY_COL), threshold))
    return scored_df.select(*keep, PROBABILITY_COL, decision.alias("decision"))


def score_records(
    records: DataFrame,
    bundle: Bundle,
    zones: Zones = COUNTRY_ZONES,
    threshold: float = ANALYST_THRESHOLD,
) -> DataFrame:
    """Score typed upload records, computing history features separately for each file."""
    inputs = bundle.inputs(
        records.withColumn(ROW, F.col("row_no")),
        zones,
        keep=["upload_id", "row_no", ID, LABEL, "line"],
        history=partial(user_history, scope=["upload_id"]),
    )
    return with_prediction(bundle.ensemble.score(inputs), threshold).drop(
        INDICATORS, INPUTS_COL
    )


def feature_rows_json(
    payments: DataFrame, bundle: Bundle, zones: Zones = COUNTRY_ZONES
) -> DataFrame:
    """Return each payment's model inputs as JSON, plus any category levels unknown to the model."""
    feature_names = bundle.ensemble.feature_columns
    unknown_indicators = F.array_except(
        INDICATORS, collection_literal(list(feature_names), "array<string>")
    )
    return bundle.inputs(payments, zones).select(
        ID,
        inputs_as_json(feature_names, F.col(INPUTS_COL)).alias("features_json"),
        unknown_indicators.alias("dropped_indicators"),
    )


def alert_queue(
    payments: DataFrame,
    bundle: Bundle,
    zones: Zones = COUNTRY_ZONES,
    threshold: float = ANALYST_THRESHOLD,
) -> DataFrame:
    """Rank payments at or above the threshold by descending probability, computing explanations only for those rows."""
    ensemble = bundle.ensemble
    probability = evaluate_once(
        ensemble.probability(payments.sparkSession, F.col(INPUTS_COL))
    )
    scored_df = bundle.inputs(payments, zones, keep=[ID, USER]).withColumn(
        PROBABILITY_COL, probability
    )
    alerts = with_reasons(
        scored_df.filter(F.col(PROBABILITY_COL) >= threshold), ensemble
    )
    alerts = alerts.select(
        ID, USER, PROBABILITY_COL, F.col("reasons.feature").alias("reasons")
    )
    alerts_with_sort_key = materialize(alerts).withColumn(
        "falling", -F.col(PROBABILITY_COL)
    )
    queue = with_position(alerts_with_sort_key, "queue_position", ["falling", ID])
    return queue.select(ID, USER, "queue_position", PROBABILITY_COL, "reasons")


def backtest(
    payments: DataFrame, bundles: Sequence[Bundle], zones: Zones = COUNTRY_ZONES
) -> DataFrame:
    """Score labelled historical payments and ``evaluate`` each model at its own threshold.

    Models with the same feature settings share one pass over the history, whether or not they use past labels.
    """
    spark = payments.sparkSession

    def predict_probability(bundle: Bundle) -> Column:
        broadcast_model = bundle.ensemble.shared(spark)
        settings = bundle.settings
        numeric_cols = (
            settings.research_columns
            if bundle.reads_labels
            else settings.serving_columns
        )

        @F.arrow_udf("double")
        def predict_margin(numeric_values: pa.Array, indicators: pa.Array) -> pa.Array:
            inputs = align_batch(
                broadcast_model.value.feature_columns,
                numeric_cols,
                to_matrix(numeric_values),
                indicators,
            )
            return pa.array(broadcast_model.value.margins(inputs))

        return 1 / (
            1
            + F.exp(
                -predict_margin(
                    "research" if bundle.reads_labels else "serving", INDICATORS
                )
            )
        )

    def score_group(bundle_group: list[Bundle]) -> DataFrame:
        scores = [
            F.struct(
                F.lit(bundle.name).alias("model"),
                F.lit(float(bundle.threshold())).alias("threshold"),
                predict_probability(bundle).alias("score"),
            )
            for bundle in bundle_group
        ]
        features_df = filter_labelled(
            build_all_features(payments, zones, bundle_group[0].settings, keep=[LABEL])
        )
        return features_df.select(LABEL, F.inline(F.array(*scores)))

    bundles_by_settings: dict[FeatureSettings, list[Bundle]] = {}
    for bundle in bundles:
        bundles_by_settings.setdefault(bundle.settings, []).append(bundle)
    scored_df = reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, score_group, bundles_by_settings.values()),
    )
    return evaluate(scored_df, ["model", "threshold"], F.col("threshold"))


def audit_transactions(
    payments: DataFrame,
    bundle: Bundle,
    zones: Zones = COUNTRY_ZONES,
    sample_size: int = AUDITED_CASES,
    seed: int = DEFAULT_SEED,
    threshold: float = RECALL_THRESHOLD,
) -> DataFrame:
    """Build case reports for a random sample of labelled payments.

    A payment's features do not depend on other users, so history features are built only for the sampled users.
    """
    sample_df = materialize(
        sample_rows(filter_labelled(payments).select(ID, USER), sample_size, seed)
    )
    case_numbers = F.broadcast(sample_df.select(ID, "case_no"))
    user_payments = payments.join(
        F.broadcast(sample_df), USER, "left_semi"
    ).unionByName(
        payments.filter(F.col(USER).isNull()).join(case_numbers, ID, "left_semi")
    )
    inputs = bundle.inputs(materialize(user_payments), zones, keep=[ID, LABEL]).join(
        case_numbers, ID
    )
    return case_reports(inputs, bundle.ensemble, threshold)


def case_reports(cases: DataFrame, ensemble: Ensemble, threshold: float) -> DataFrame:
    """Report features, probability, prediction, verdict and top reasons for rows with ``case_no`` and model inputs."""
    return with_reasons(
        with_prediction(ensemble.score(cases), threshold), ensemble
    ).select(
        "case_no",
        ID,
        inputs_as_json(ensemble.feature_columns, F.col(INPUTS_COL)).alias(
            "features_json"
        ),
        LABEL,
        PROBABILITY_COL,
        PREDICTION,
        verdict(F.col(LABEL), F.col(PREDICTION)).alias("verdict"),
        F.col("reasons.feature").alias("reasons"),
        F.col("reasons.contribution").alias("contributions"),
    )
