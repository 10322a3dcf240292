"""Hyperparameter presets, grids and search spaces used by the jobs."""

from dataclasses import replace

from tillwatch.models.boosting import Boosting
from tillwatch.models.forest import Forest
from tillwatch.models.logistic import Logistic
from tillwatch.models.search import Grid, Range

# Bins per numeric feature for saved models; experiments and searches use the estimators' default of 32.
FINE_BINS = 255

# The production model built by the training job.
PRODUCTION = Boosting(
    trees=450,
    max_depth=4,
    learning_rate=0.05,
    row_sample=0.9,
    column_sample=0.9,
    weighting="ratio",
    max_bins=FINE_BINS,
)

# Baseline models, trained without historical features.
_PLAIN_BOOSTING = Boosting(
    trees=500, max_depth=5, learning_rate=0.05, row_sample=0.9, column_sample=0.9
)
BASELINES = {
    "logistic": {"plain": Logistic(), "weighted": Logistic(weighting="0.3/0.7")},
    "forest": {"plain": Forest(), "weighted": Forest(weighting="0.3/0.7")},
    "boosting": {
        "plain": _PLAIN_BOOSTING,
        "weighted": replace(_PLAIN_BOOSTING, weighting="ratio"),
    },
}
GRIDS = {
    "logistic": Grid(
        Logistic(),
        {
            "c": [0.01, 0.1, 1.0, 10.0],
            "weighting": ["none", "balanced", "0.3/0.7", "0.2/0.8"],
        },
    ),
    "forest": Grid(
        Forest(),
        {
            "trees": [200, 400],
            "max_depth": [0, 10, 20],
            "min_split": [2, 10],
            "min_leaf": [1, 5],
            "weighting": ["none", "balanced", "0.3/0.7"],
        },
    ),
    "boosting": Grid(
        Boosting(),
        {
            "trees": [300, 600],
            "max_depth": [3, 5],
            "learning_rate": [0.05, 0.1],
            "row_sample": [0.8, 1.0],
            "column_sample": [0.8, 1.0],
            "weighting": ["none", "ratio", "0.7*ratio", "1.3*ratio"],
        },
    ),
}

# Models trained on the research feature set.
REGULARISED = Boosting(
    trees=400,
    max_depth=4,
    learning_rate=0.05,
    row_sample=0.7,
    column_sample=0.7,
    min_split_gain=3,
    min_child_weight=12,
    fraud_weight=12,
)
TUNED = Boosting(
    trees=360,
    max_depth=3,
    learning_rate=0.0899,
    row_sample=0.999,
    column_sample=0.542,
    min_split_gain=6.83,
    min_child_weight=16,
    fraud_weight=5.004,
)
TREE_MODELS = {
    "boosted_trees": TUNED,
    "random_forest": Forest(trees=300, max_depth=12, weighting="balanced"),
    "extra_trees": Forest(trees=300, weighting="balanced", bootstrap=False),
    "hist_boosting": Boosting(
        trees=100, max_depth=10, learning_rate=0.1, max_bins=FINE_BINS
    ),
    "symmetric_boosting": Boosting(
        trees=400,
        max_depth=6,
        learning_rate=0.05,
        min_child_weight=0,
        l2_penalty=3,
        symmetric=True,
    ),
}
SEARCH_SPACE = {
    "trees": Range(200, 1500),
    "max_depth": Range(2, 10),
    "learning_rate": Range(0.01, 0.3),
    "min_split_gain": Range(0.0, 10.0),
    "min_child_weight": Range(1, 20),
    "row_sample": Range(0.5, 1.0),
    "column_sample": Range(0.5, 1.0),
    "fraud_weight": Range(5.0, 50.0),
}
SEARCH_TRIALS = 150
