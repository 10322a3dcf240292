"""Model bundles: a tree ensemble with everything needed to score raw payments.

A folder stores any number of bundles in two Parquet tables: ``model_bundles`` (one row per model)
and ``model_trees`` (one row per tree). Both can be queried like any table, and loading them executes no code.
Retraining to the same model path creates one such folder per version, and the latest version is loaded.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.decisions import DEFAULT_THRESHOLD
from tillwatch.functions.times import COUNTRY_ZONES
from tillwatch.models.ensemble import INPUTS_COL, MAX_NODES, Ensemble, Node
from tillwatch.operators.features import (
    DEFAULT_SETTINGS,
    INDICATORS,
    FeatureSettings,
    History,
    align_features,
    research_features,
    serving_features,
)
from tillwatch.operators.history import user_history
from tillwatch.runtime import collect_bounded, small_table
from tillwatch.schema import ID, LABEL, TABLE_SCHEMAS
from tillwatch.sources.files import escape_glob, glob_paths, write_file
from tillwatch.sources.tables import read_declared, write_tables

SERVING, RESEARCH = "serving", "research"
MAX_BUNDLES = 1_000

_STARTED, _COMPLETE = "_STARTED", "_COMPLETE"


@dataclass(frozen=True)
class Bundle:
    """A named model that uses research features if ``reads_labels`` is true and serving features otherwise."""

    name: str
    ensemble: Ensemble
    default_threshold: float | None = None
    target: str = LABEL
    settings: FeatureSettings = DEFAULT_SETTINGS
    dataset_columns: tuple[str, ...] = ()
    reads_labels: bool = False

    def threshold(self, override: float | None = None) -> float:
        """Return the decision threshold: ``override`` if given (even 0), else the stored default, else 0.5."""
        return next(
            t
            for t in (override, self.default_threshold, DEFAULT_THRESHOLD)
            if t is not None
        )

    def features(
        self,
        payments: DataFrame,
        zones: Mapping[str, str] = COUNTRY_ZONES,
        keep: Sequence[str] = (ID,),
        history: History = user_history,
    ) -> DataFrame:
        """Build the features that the model was trained on, using the stored settings."""
        build_features = research_features if self.reads_labels else serving_features
        return build_features(payments, zones, self.settings, keep, history)

    def aligned(self) -> Column:
        """Return a column that assembles a feature row into the model's input vector, in training order."""
        settings = self.settings
        numeric_columns = (
            settings.research_columns if self.reads_labels else settings.serving_columns
        )
        return align_features(self.ensemble.feature_columns, numeric_columns)

    def inputs(
        self,
        payments: DataFrame,
        zones: Mapping[str, str] = COUNTRY_ZONES,
        keep: Sequence[str] = (ID,),
        history: History = user_history,
    ) -> DataFrame:
        """Return each payment's ``keep`` columns, one-hot indicators and model ``inputs``."""
        features = self.features(payments, zones, keep, history)
        return features.select(*keep, INDICATORS, self.aligned().alias(INPUTS_COL))

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Serialize this bundle to ``model_bundles`` and ``model_trees`` DataFrames."""
        metadata = (
            self.name,
            self.ensemble.feature_columns,
            self.ensemble.base_margin,
            self.default_threshold,
            self.target,
            asdict(self.settings),
            self.dataset_columns,
            self.reads_labels,
        )
        tree_rows = [
            (tree_id, self.name, tree)
            for tree_id, tree in enumerate(self.ensemble.trees, 1)
        ]
        return (
            small_table(spark, [metadata], TABLE_SCHEMAS["model_bundles"]),
            small_table(spark, tree_rows, TABLE_SCHEMAS["model_trees"]),
        )


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Save ``bundle`` to ``folder``, which is created if missing and must not already contain a bundle."""
    metadata_df, trees_df = bundle.tables(spark)
    write_tables(
        {"model_bundles": metadata_df, "model_trees": trees_df.coalesce(1)}, folder
    )


@contextmanager
def new_version(spark: SparkSession, model_path: str) -> Iterator[str]:
    """Yield the next version's folder under ``model_path``. Readers see it only after the block succeeds."""
    folder = f"{model_path}/versions/{max(_list_versions(spark, model_path, _STARTED), default=0) + 1}"
    write_file(spark, f"{folder}/{_STARTED}")
    yield folder
    write_file(spark, f"{folder}/{_COMPLETE}")


def latest_version(spark: SparkSession, model_path: str) -> str:
    """Return the folder of the latest complete version, or ``model_path`` itself if there is none."""
    complete_versions = _list_versions(spark, model_path, _COMPLETE)
    return (
        f"{model_path}/versions/{max(complete_versions)}"
        if complete_versions
        else model_path
    )


def _list_versions(spark: SparkSession, model_path: str, marker: str) -> list[int]:
    marker_paths = glob_paths(spark, f"{escape_glob(model_path)}/versions/*/{marker}")
    return [int(path.split("/")[-2]) for path in marker_paths]


def bundle_names(spark: SparkSession, folder: str) -> list[str]:
    """List the models stored in a folder."""
    names_df = read_declared(spark, folder, "model_bundles").select("model")
    return sorted(
        row.model for row in collect_bounded(names_df, MAX_BUNDLES, "stored models")
    )


def load_bundle(spark: SparkSession, folder: str, name: str | None = None) -> Bundle:
    """Load a bundle from the folder's latest version, checking its node count before collecting the trees.

    ``name`` may be omitted if there is only one bundle.
    """
    folder = latest_version(spark, folder)
    metadata_df = read_declared(spark, folder, "model_bundles")
    matches = (
        metadata_df if name is None else metadata_df.filter(F.col("model") == name)
    ).take(2)
    if len(matches) != 1:
        raise ValueError(
            f"name one of the models in {folder}: {bundle_names(spark, folder)}"
        )
    metadata = matches[0]
    trees_df = read_declared(spark, folder, "model_trees").filter(
        F.col("model") == metadata.model
    )
    if (trees_df.agg(F.sum(F.size("nodes.cover"))).first()[0] or 0) > MAX_NODES:
        raise ValueError(f"model {metadata.model!r} has more than {MAX_NODES} nodes")
    trees = [
        [Node(**node) for node in nodes]
        for nodes in trees_df.toArrow().sort_by("tree_id")["nodes"].to_pylist()
    ]
    settings = {
        setting: tuple(value) if isinstance(value, list) else value
        for setting, value in metadata.fe_config.asDict().items()
        if value is not None
    }
    return Bundle(
        metadata.model,
        Ensemble(tuple(metadata.feature_columns), metadata.base_margin, trees),
        metadata.default_threshold,
        metadata.target,
        FeatureSettings(**settings),
        tuple(metadata.dataset_columns),
        # Older bundles have no reads_labels value, so infer the feature set from the model name.
        (
            metadata.model == RESEARCH
            if metadata.reads_labels is None
            else metadata.reads_labels
        ),
    )
