"""Local (per-payment) and global (per-dataset) model explanations.

The operators take a DataFrame with a model's aligned ``inputs``. Contributions are exact Shapley values in
log-odds; together with the model's base value they sum to each row's margin.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.batches import to_list_array, to_matrix
from tillwatch.functions.numbers import pearson, ratio_or_zero
from tillwatch.models.ensemble import INPUTS_COL, Ensemble
from tillwatch.models.shapley import Explainer, base_value, features_sharing_a_path
from tillwatch.operators.quantiles import QUARTILES, vector_quantiles
from tillwatch.operators.selection import top_k
from tillwatch.runtime import collection_literal
from tillwatch.schema import ID
from tillwatch.sources.scratch import materialize

CONTRIBUTIONS = "contributions"
REASONS_SHOWN = 10
FEATURES_SHOWN = 20
MAX_STORED_COLUMNS = 96
# Default pairs for dependence analysis: (feature of interest, suspected interacting feature).
DEPENDENCE_PAIRS = (
    ("security_mismatch_score", "amount_diff_user_avg"),
    ("user_fraud_rate", "tx_last_7d"),
    ("time_since_last", "tx_last_24h"),
    ("country_bin_mismatch", "distance_amount_ratio"),
    ("channel_changed", "is_night"),
)

_REASONS_TYPE = """struct<
    reasons: array<struct<feature: string, feature_value: double, contribution: double>>,
    other_contributions: double>"""

Players = Sequence[tuple[str, ...]]


def gain_importance(bundles_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Rank each stored model's features by mean split gain."""
    splits_df = (
        trees_df.select("model", F.inline("nodes"))
        .groupBy("model", "feature")
        .agg(F.count("*").alias("splits"), F.avg("gain").alias("mean_gain"))
    )
    model_window = Window.partitionBy("model")
    gain = F.col("mean_gain")
    return (
        bundles_df.select(
            "model", F.posexplode("feature_columns").alias("place", "feature")
        )
        .join(splits_df, ["model", "feature"], "left")
        .fillna(0, ["splits", "mean_gain"])
        .withColumn(
            "importance_pct", ratio_or_zero(100 * gain, F.sum(gain).over(model_window))
        )
        .withColumn(
            "rank", F.row_number().over(model_window.orderBy(gain.desc(), "place"))
        )
        .drop("place")
    )


def with_contributions(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``contributions``, an array of Shapley values in model input order."""
    return df.withColumn(
        CONTRIBUTIONS,
        _compute_contributions(df, ensemble, _single_feature_players(ensemble)),
    )


def shapley_values(df: DataFrame, ensemble: Ensemble, key: str = ID) -> DataFrame:
    """Return one row per input row and feature, with the feature's value and contribution."""
    zipped = F.arrays_zip(
        _names_literal(ensemble.feature_columns), INPUTS_COL, CONTRIBUTIONS
    )
    return with_contributions(df, ensemble).select(
        key,
        F.inline(zipped).alias("feature", "feature_value", "contribution"),
        F.lit(base_value(ensemble)).alias("base_value"),
    )


def with_reasons(
    df: DataFrame, ensemble: Ensemble, k: int = REASONS_SHOWN
) -> DataFrame:
    """Add ``reasons``, the top k features by absolute contribution with their values and contributions,
    and ``other_contributions``, the sum of the remaining contributions."""
    broadcast = ensemble.shared(df.sparkSession)

    @F.arrow_udf(_REASONS_TYPE)
    def compute_reasons(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = Explainer(broadcast.value, _single_feature_players(broadcast.value))
        names = broadcast.value.feature_columns
        for inputs in map(to_matrix, batches):
            yield _top_contributions(names, inputs, explainer(inputs).T, k)

    return df.withColumn("_weighed", compute_reasons(INPUTS_COL)).select(
        *df.columns, "_weighed.*"
    )


def top_reasons(
    df: DataFrame, ensemble: Ensemble, k: int = REASONS_SHOWN, key: str = ID
) -> DataFrame:
    """Explode the output of ``with_reasons`` into one ranked row per reason."""
    # A non-outer explode would make Spark filter out empty arrays first, evaluating the UDF twice.
    exploded = F.posexplode_outer("reasons").alias("place", "reason")
    return (
        with_reasons(df, ensemble, k)
        .select(key, exploded, "other_contributions")
        .dropna(subset="place")
        .select(
            key, (F.col("place") + 1).alias("rank"), "reason.*", "other_contributions"
        )
    )


def mean_abs_shapley(
    df: DataFrame, ensemble: Ensemble, k: int = FEATURES_SHOWN
) -> DataFrame:
    """Return the top k features by mean absolute contribution."""
    means_df = _mean_abs_contributions(df, ensemble, _single_feature_players(ensemble))
    return top_k(means_df, [F.desc("mean"), "place"], k).select(
        "rank",
        _names_literal(ensemble.feature_columns)[F.col("place")].alias("feature"),
        F.col("mean").alias("mean_abs_contribution"),
    )


def shapley_distribution(
    df: DataFrame, ensemble: Ensemble, k: int = FEATURES_SHOWN
) -> DataFrame:
    """Return exact contribution quantiles and the correlation between feature value and contribution
    for the top k features by mean absolute contribution."""
    n_features = len(ensemble.feature_columns)
    step = math.ceil(n_features / MAX_STORED_COLUMNS)
    # Separate columns let low-cardinality contributions compress well and allow column pruning.
    slices = {
        f"part_{start // step}": F.slice(CONTRIBUTIONS, start + 1, step)
        for start in range(0, n_features, step)
    }
    shapley_df = materialize(
        with_contributions(df, ensemble).withColumns(slices).select(INPUTS_COL, *slices)
    )
    shapley_df = shapley_df.withColumn(CONTRIBUTIONS, F.concat(*slices))
    indices = F.sequence(F.lit(0), F.size(INPUTS_COL) - 1)
    exploded_df = shapley_df.select(
        F.inline(F.arrays_zip(indices, INPUTS_COL, CONTRIBUTIONS)).alias(
            "place", "input", "value"
        )
    )
    summary_df = exploded_df.groupBy("place").agg(
        F.avg(F.abs("value")).alias("mean"),
        pearson(F.col("input"), F.col("value")).alias("value_corr"),
    )
    top_features_df = F.broadcast(
        materialize(top_k(summary_df, [F.desc("mean"), "place"], k))
    )
    top_indices = [row.place for row in top_features_df.orderBy("rank").collect()]
    top_contributions = F.array(
        *(F.col(f"part_{i // step}")[i % step] for i in top_indices)
    ).cast("array<double>")
    quantiles = {"min_contribution": 0, **QUARTILES, "max_contribution": 1}
    feature = _names_literal(ensemble.feature_columns)[F.col("place")].alias("feature")
    quantiles_df = vector_quantiles(
        shapley_df, top_contributions, quantiles
    ).withColumn("rank", F.col("place") + 1)
    quantiles_df = quantiles_df.drop("place").join(top_features_df, "rank")
    return quantiles_df.select(feature, *quantiles, "value_corr")


def shapley_dependence(
    df: DataFrame, ensemble: Ensemble, pairs: Players = DEPENDENCE_PAIRS, key: str = ID
) -> DataFrame:
    """Return both feature values and the first feature's contribution for each row and feature pair.

    Pairs containing a feature that is not in the model are skipped.
    """
    feature_indices = {
        name: index for index, name in enumerate(ensemble.feature_columns)
    }
    valid_pairs = [pair for pair in pairs if set(pair) <= set(feature_indices)]
    players = list(dict.fromkeys((feature,) for feature, _ in valid_pairs))
    lookups = collection_literal(
        [
            {
                "names": pair,
                "places": [feature_indices[n] for n in pair],
                "at": players.index(pair[:1]),
            }
            for pair in map(tuple, valid_pairs)
        ],
        "array<struct<names: array<string>, places: array<int>, at: int>>",
    )
    return (
        df.withColumn(CONTRIBUTIONS, _compute_contributions(df, ensemble, players))
        .select(key, INPUTS_COL, CONTRIBUTIONS, F.inline(lookups))
        .select(
            key,
            F.col("names")[0].alias("feature"),
            F.col("names")[1].alias("other_feature"),
            F.col(INPUTS_COL)[F.col("places")[0]].alias("feature_value"),
            F.col(INPUTS_COL)[F.col("places")[1]].alias("other_value"),
            F.col(CONTRIBUTIONS)[F.col("at")].alias("contribution"),
        )
    )


def shapley_interactions(df: DataFrame, ensemble: Ensemble, key: str = ID) -> DataFrame:
    """Return per-row main effects for used features and interaction values for pairs sharing a tree path.

    Each pair is listed once but applies to both of its features. A main effect is the feature's
    contribution minus its interactions.
    """
    singles = features_sharing_a_path(ensemble, 1)
    pairs = features_sharing_a_path(ensemble, 2)
    incidence_matrix = np.array(
        [[name in pair for pair in pairs] for (name,) in singles], float
    )
    incidence_matrix = incidence_matrix.reshape(len(singles), len(pairs))
    broadcast = ensemble.shared(df.sparkSession)

    @F.arrow_udf("array<double>")
    def compute_effects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        single_explainer = Explainer(broadcast.value, singles)
        pair_explainer = Explainer(broadcast.value, pairs)
        for inputs in map(to_matrix, batches):
            interactions = pair_explainer(inputs)
            yield to_list_array(
                np.vstack(
                    [
                        single_explainer(inputs) - incidence_matrix @ interactions,
                        interactions,
                    ]
                ).T
            )

    exploded = F.posexplode_outer(compute_effects(INPUTS_COL)).alias(
        "place", "interaction"
    )
    effects_df = df.select(key, exploded).dropna(subset="place")
    return effects_df.select(key, *_pair_names(singles + pairs), "interaction")


def top_interactions(df: DataFrame, ensemble: Ensemble, k: int = 10) -> DataFrame:
    """Return the top k feature pairs by mean absolute interaction."""
    names = ensemble.feature_columns
    # Pairs that share no tree path have zero interaction; the first of them pad the result to k rows if needed.
    padding_pairs = islice(combinations(names, 2), k)
    pairs = {*features_sharing_a_path(ensemble, 2), *padding_pairs}
    pairs = sorted(pairs, key=lambda pair: (names.index(pair[0]), names.index(pair[1])))
    top_pairs_df = top_k(
        _mean_abs_contributions(df, ensemble, pairs), [F.desc("mean"), "place"], k
    )
    return top_pairs_df.select(
        "rank", *_pair_names(pairs), F.col("mean").alias("mean_abs_interaction")
    )


def _single_feature_players(ensemble: Ensemble) -> Players:
    return list(zip(ensemble.feature_columns))


def _names_literal(names: Sequence[str]) -> Column:
    return collection_literal(list(names), "array<string>")


def _pair_names(players: Players) -> list[Column]:
    index = F.col("place")
    return [
        _names_literal([player[0] for player in players])[index].alias("feature_a"),
        _names_literal([player[-1] for player in players])[index].alias("feature_b"),
    ]


def _compute_contributions(
    df: DataFrame, ensemble: Ensemble, players: Players
) -> Column:
    broadcast = ensemble.shared(df.sparkSession)

    @F.arrow_udf("array<double>")
    def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = Explainer(broadcast.value, players)
        for inputs in map(to_matrix, batches):
            yield to_list_array(explainer(inputs).T)

    return explain_batches(INPUTS_COL)


def _top_contributions(
    names: Sequence[str], inputs: np.ndarray, contributions: np.ndarray, k: int
) -> pa.Array:
    """Return each row's top k contributions by absolute value (ties in input order) and the sum of the rest."""
    order = np.argsort(-np.abs(contributions), axis=1, kind="stable")
    ranked = np.take_along_axis(contributions, order, axis=1)
    top_indices = order[:, :k]
    fields = {
        "feature": pa.array(names).take(top_indices.ravel()),
        "feature_value": pa.array(
            np.take_along_axis(inputs, top_indices, axis=1).ravel(), from_pandas=True
        ),
        "contribution": ranked[:, :k].ravel(),
    }
    offsets = np.arange(len(inputs) + 1, dtype=np.int32) * top_indices.shape[1]
    reasons = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.StructArray.from_arrays(
        [reasons, ranked[:, k:].sum(1)], ["reasons", "other_contributions"]
    )


def _mean_abs_contributions(
    df: DataFrame, ensemble: Ensemble, players: Players
) -> DataFrame:
    """Return each player's mean absolute contribution. Tasks emit partial sums instead of per-row values."""
    broadcast = ensemble.shared(df.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        explainer = Explainer(broadcast.value, players)
        indices = np.arange(len(players), dtype=np.int32)
        for batch in batches:
            totals = np.abs(explainer(to_matrix(batch[INPUTS_COL]))).sum(axis=1)
            counts = np.full(len(players), len(batch))
            yield pa.record_batch({"place": indices, "total": totals, "n": counts})

    sums_df = df.select(INPUTS_COL).mapInArrow(
        compute_partial_sums, "place int, total double, n bigint"
    )
    return sums_df.groupBy("place").agg((F.sum("total") / F.sum("n")).alias("mean"))
