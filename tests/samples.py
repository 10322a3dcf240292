"""Builders for small test datasets. All payments, accounts and models are synthetic."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.data import FeatureLayout, ModelData
from tillwatch.models.ensemble import Ensemble, Node
from tillwatch.runtime import small_table
from tillwatch.schema import LABELLED_FIELDS, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
DEFAULT_PAYMENT = {
    "user_id": 1,
    "account_age_days": 400,
    "total_transactions_user": 12,
    "avg_amount_user": 35.0,
    "amount": 20.0,
    "country": "FR",
    "bin_country": "FR",
    "channel": "web",
    "merchant_category": "games",
    "promo_used": 0,
    "avs_match": 1,
    "cvv_result": 1,
    "three_ds_flag": 1,
    "shipping_distance_km": 42.0,
    "transaction_time": "2025-01-01T12:00:00Z",
    "is_fraud": 0,
}


def payments(spark: SparkSession, overrides: list[dict]) -> DataFrame:
    """Build one payment per dict of overrides to DEFAULT_PAYMENT. Default transaction IDs start at 1."""
    rows = [
        {"transaction_id": n, **DEFAULT_PAYMENT, **row}
        for n, row in enumerate(overrides, 1)
    ]
    values = [[row[name] for name in LABELLED_FIELDS] for row in rows]
    return small_table(spark, values, TABLE_SCHEMAS["payments"])


def messy_rows(num_rows: int, seed: int = 0) -> list[dict]:
    """Generate payments with missing values, tied timestamps and times exactly on window boundaries.

    The data is skewed: one user accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def generate_timestamp() -> str | None:
        timestamp = datetime(2025, 3, 1) + timedelta(
            days=rng.randrange(90), hours=rng.choice([0, 0, 7])
        )
        formatted = timestamp.isoformat(rng.choice("T "))
        suffixes = ["Z", "Z", "Z", "", ".000001Z", "+07:00"]
        return (
            formatted + rng.choice(suffixes)
            if rng.random() > 0.1
            else rng.choice([None, "soon"])
        )

    return [
        {
            "transaction_id": transaction_id,
            "user_id": rng.choice([7, 7, 7, 7, None, *rng.sample(range(10, 25), 7)]),
            "account_age_days": rng.choice([None, -1, 29, 30, rng.randrange(900)]),
            "amount": rng.choice(
                [None, NAN, INF, -1.0, *(round(rng.uniform(0, 300), 2),) * 12]
            ),
            "country": rng.choice(["FR", "US", "BR", "fr", "", None]),
            "channel": rng.choice(["web", "web", "app", None]),
            "avs_match": rng.choice([0, 1, 1, None]),
            "shipping_distance_km": rng.choice(
                [None, 0.0, -INF, float(rng.randrange(500))]
            ),
            "transaction_time": generate_timestamp(),
            "is_fraud": rng.choice([0, 0, 0, 0, 1, None]),
        }
        for transaction_id in rng.sample(range(10 * num_rows), num_rows)
    ]


def training_data(
    spark: SparkSession, layout: FeatureLayout, features: np.ndarray, labels: np.ndarray
) -> ModelData:
    """Build a train-only dataset from encoded features. IDs start at 0 and NaN marks a missing value."""
    rows = [
        (
            transaction_id,
            int(label),
            "train",
            [None if math.isnan(value) else value for value in row],
        )
        for transaction_id, (label, row) in enumerate(zip(labels, features.tolist()))
    ]
    schema = "transaction_id bigint, is_fraud int, split string, coded array<double>"
    return ModelData(small_table(spark, rows, schema), layout)


def random_ensemble(
    feature_names: str, trees: int, depth: int, seed: int = 0
) -> Ensemble:
    """Build unbalanced trees that split on the same features repeatedly. The first tree is a single leaf."""
    rng = random.Random(seed)

    def grow_tree(nodes: list, cover: float, levels: int) -> int:
        node_id = len(nodes)
        nodes.append(Node(cover=cover, leaf_value=rng.uniform(-1, 1)))
        if levels and (node_id == 0 or rng.random() < 0.8):
            ratio = rng.uniform(0.05, 0.95)
            yes = grow_tree(nodes, cover * ratio, levels - 1)
            no = grow_tree(nodes, cover * (1 - ratio), levels - 1)
            split = rng.choice(feature_names), float(rng.randrange(1, 4))
            nodes[node_id] = Node(
                *split, yes, no, rng.choice([yes, no]), rng.random(), cover
            )
        return node_id

    nodes_by_tree = [[] for _ in range(trees)]
    for tree_index, nodes in enumerate(nodes_by_tree):
        grow_tree(nodes, 100.0, depth if tree_index else 0)
    return Ensemble((*feature_names, "unused"), -0.75, nodes_by_tree)
