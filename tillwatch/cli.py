"""Command-line interface. Run with ``python -m tillwatch <command>`` or through ``spark-submit``."""

import argparse
import importlib
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.decisions import DEFAULT_THRESHOLD, RECALL_THRESHOLD
from tillwatch.functions.draws import DEFAULT_SEED
from tillwatch.jobs import baselines, profiling, research, scoring, training
from tillwatch.jobs.reports import held_out
from tillwatch.operators.features import FeatureSettings
from tillwatch.operators.splits import DEFAULT_TEST_SHARE
from tillwatch.runtime import build_session
from tillwatch.schema import LABEL
from tillwatch.sources.bundles import latest_version
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.tables import read_table, write_table

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its main result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        command(spark, **options).show(MAX_DISPLAY_ROWS, 60)


def _train(spark: SparkSession, model_path: str, **options) -> DataFrame:
    """Train the production model on a labelled CSV and save it as the model path's next version."""
    settings = FeatureSettings(
        **{
            setting.name: options.pop(setting.name)
            for setting in fields(FeatureSettings)
        }
    )
    training.train(spark, model_path=model_path, settings=settings, **options)
    reports_dir = f"{latest_version(spark, model_path)}/reports"
    read_table(spark, reports_dir, "extra_columns").show(MAX_DISPLAY_ROWS)
    held_out(read_table(spark, reports_dir, "class_report")).show()
    return held_out(read_table(spark, reports_dir, "metrics"))


def _score(spark: SparkSession, **options) -> DataFrame:
    """Score a CSV with a saved bundle and write the predictions as CSV."""
    return scoring.score_file(spark, **options).groupBy("fraud_pred").count()


def _profile(spark: SparkSession, **options) -> DataFrame:
    """Write the exploratory report tables of a labelled CSV."""
    return profiling.profile_history(spark, **options)


def _baselines(spark: SparkSession, **options) -> DataFrame:
    """Fit, tune and compare nine baseline models on a labelled CSV."""
    return baselines.baseline_study(spark, **options)


def _final_model(spark: SparkSession, output_dir: str, **options) -> DataFrame:
    """Build the rebalanced, recall-oriented model from a labelled CSV."""
    research.final_model(spark, output_dir=output_dir, **options)
    return held_out(read_table(spark, output_dir, "metrics"))


def _query(
    spark: SparkSession, query, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a ready-made query, such as evaluation.model_leaderboard, on a folder of tables."""
    result = query(spark, data_dir)
    return write_table(result, output_dir, query.__name__) if output_dir else result


def _names(listed: str) -> tuple[str, ...]:
    return tuple(filter(None, listed.split(",")))


def _find_query(name: str):
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tillwatch.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no query tillwatch.plans.{name}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwatch", description="Payment fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *path_flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_flag in path_flags:
            subparser.add_argument(path_flag, required=True)
        return subparser

    train = add_command("train", _train, "--data-path", "--model-path")
    train.add_argument("--target", default=LABEL, help="the label column")
    train.add_argument("--test-size", type=float, default=DEFAULT_TEST_SHARE)
    train.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train.add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD, help="stored default"
    )
    for setting in fields(FeatureSettings):
        arg_type, metavar = (
            (int, "N") if isinstance(setting.default, int) else (_names, "A,B")
        )
        flag = f"--{setting.name.replace('_', '-')}"
        train.add_argument(
            flag,
            type=arg_type,
            default=setting.default,
            metavar=metavar,
            help="default: %(default)s",
        )

    score = add_command(
        "score", _score, "--model-path", "--input-path", "--output-path"
    )
    score.add_argument(
        "--threshold", type=float, help="overrides the bundle's threshold"
    )
    score.add_argument("--model", help="which bundle, if the folder holds several")
    score.add_argument(
        "--history-path", help="a labelled CSV that the input's payments continue"
    )

    add_command("profile", _profile, "--data-path", "--output-dir")
    add_command("baselines", _baselines, "--data-path", "--output-dir")

    final = add_command("final-model", _final_model, "--data-path", "--output-dir")
    final.add_argument("--threshold", type=float, default=RECALL_THRESHOLD)

    query = add_command("query", _query, "--data-dir")
    query.add_argument(
        "query", type=_find_query, help="<module>.<function> in tillwatch.plans"
    )
    query.add_argument(
        "--output-dir", help="where to write the whole result as Parquet"
    )
    return parser
