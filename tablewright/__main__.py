"""Command-line interface: ``python -m tablewright <job> <data> ...``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.schema import FEATURES
from tablewright.functions.vectors import with_sparse_features
from tablewright.models.families import GRID, RANDOM, usual_families
from tablewright.models.search import USUAL_TRAINING, TrainingSettings
from tablewright.models.store import TrainedModel
from tablewright.operators.splits import HOLDOUT_SHARE, SEED
from tablewright.operators.target import Target
from tablewright.plans.automl import QUICK, RunSettings, run_automl
from tablewright.plans.charts import write_charts
from tablewright.plans.description import profile_table
from tablewright.plans.diagnosis import diagnose
from tablewright.plans.inspection import inspect
from tablewright.plans.reports import as_text, summary_of, write_report
from tablewright.plans.training import train_on_matrix
from tablewright.sources.documents import to_json_compatible
from tablewright.sources.files import load_table, write_csv
from tablewright.sources.outputs import OutputWriter

type _Job = Callable[[argparse.Namespace, OutputWriter], str]


def _load_input_table(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    return load_table(spark, args.data, args.sniff)


def _training_settings(args: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        args.seed, args.test_share, args.folds, args.concurrent_fits
    )


def _describe(args: argparse.Namespace, outputs: OutputWriter) -> str:
    """Profile a table that has no target."""
    df = _load_input_table(args, outputs.spark)
    profile = profile_table(df, outputs, args.key, exact_kendall=not args.approximate)
    return f"Described {profile.columns.count()} columns."


def _diagnose(args: argparse.Namespace, outputs: OutputWriter) -> str:
    """Clean and audit a table, and recommend a model type for its target."""
    df = _load_input_table(args, outputs.spark)
    diagnosis = diagnose(df, args.target, args.key, args.order)
    outputs.table("transformed", diagnosis.table())
    write_charts(diagnosis, outputs, args.key)
    return as_text(summary_of(write_report(diagnosis, outputs), args.detailed))


def _inspect(args: argparse.Namespace, outputs: OutputWriter) -> str:
    """Convert mistyped columns and select features."""
    df = _load_input_table(args, outputs.spark)
    return json.dumps(
        to_json_compatible(inspect(df, args.target, outputs, args.key).summary()),
        indent=2,
    )


def _run(args: argparse.Namespace, outputs: OutputWriter) -> str:
    """Train and tune a model from a raw table, evaluate it on a holdout set and save it."""
    source = (
        load_table(outputs.spark, args.data, sniff=True) if args.sniff else args.data
    )
    settings = RunSettings(
        holdout_share=args.holdout,
        training=_training_settings(args),
        seed=args.holdout_seed,
        search=args.search,
        drop_leaks=not args.keep_leaks,
        profile_rows=args.profile_rows,
    )
    report = run_automl(
        source, args.target, outputs, args.key, args.order, settings
    ).report
    return json.dumps(
        to_json_compatible({name: report[name] for name in ("winner", "holdout")}),
        indent=2,
    )


def _train(args: argparse.Namespace, outputs: OutputWriter) -> str:
    """Tune and compare models on a dense or sparse feature matrix, and save the best one."""
    df = _load_input_table(args, outputs.spark)
    if not args.key:
        raise ValueError("A matrix needs a --key that names its rows.")
    if args.sparse_width:
        features_df = with_sparse_features(df, args.features, args.sparse_width)
    else:
        features_df = df.withColumnRenamed(args.features, FEATURES)
    target = Target.of(df, args.target)
    families = usual_families(target, not args.linear_only, args.search)
    result = train_on_matrix(
        features_df,
        target,
        args.key,
        outputs,
        families,
        args.data,
        _training_settings(args),
    )
    return f"The best model is {result.best.name}."


def _score(args: argparse.Namespace, outputs: OutputWriter) -> str:
    """Score a table with a saved model and write the results as CSV."""
    df = load_table(outputs.spark, args.data, args.sniff)
    scores_df = TrainedModel.load(outputs.spark, args.model).score(
        df, args.key or df.columns
    )
    return f"Scored {write_csv(scores_df, outputs.path('scores.csv')).count()} rows."


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, job: _Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(name=name, job=job)
        command.add_argument("data", help="a .csv, .parquet or .pq file or folder")
        command.add_argument(
            "--sniff", action="store_true", help="accept any other name too"
        )
        command.add_argument(
            "--key", nargs="+", default=[], help="the columns that name a row"
        )
        command.add_argument("--output", help="a new folder for the results")
        return command

    describe_cmd = add_command("describe", _describe)
    diagnose_cmd = add_command("diagnose", _diagnose)
    inspect_cmd = add_command("inspect", _inspect)
    run_cmd = add_command("run", _run)
    score_cmd = add_command("score", _score)
    train_cmd = add_command("train", _train)
    for command in (diagnose_cmd, inspect_cmd, run_cmd, train_cmd):
        command.add_argument("target", help="the column to predict")
    for command in (run_cmd, train_cmd):
        defaults = USUAL_TRAINING
        command.add_argument(
            "--seed", type=int, default=defaults.seed, help="for test rows and trees"
        )
        command.add_argument("--test-share", type=float, default=defaults.test_share)
        command.add_argument("--folds", type=int, default=defaults.n_folds)
        command.add_argument(
            "--concurrent-fits", type=int, default=defaults.concurrent_fits
        )
    for command in (diagnose_cmd, run_cmd):
        command.add_argument(
            "--order", nargs="+", default=[], help="the rows' order in time"
        )
    describe_cmd.add_argument(
        "--approximate", action="store_true", help="Kendall to within 0.02"
    )
    diagnose_cmd.add_argument(
        "--detailed", action="store_true", help="print all lists in full"
    )
    run_cmd.add_argument(
        "--holdout", type=float, default=HOLDOUT_SHARE, help="the share held out"
    )
    run_cmd.add_argument("--holdout-seed", type=int, default=SEED)
    run_cmd.add_argument("--search", choices=(GRID, RANDOM, QUICK), default=GRID)
    run_cmd.add_argument(
        "--keep-leaks", action="store_true", help="train on flagged columns too"
    )
    run_cmd.add_argument(
        "--profile-rows", type=int, help="diagnose only a sample of this size"
    )
    train_cmd.add_argument(
        "features", help="the column of arrays, vectors or (slot, weight) lists"
    )
    train_cmd.add_argument(
        "--sparse-width", type=int, help="the slots of (slot, weight) lists"
    )
    train_cmd.add_argument("--search", choices=(GRID, RANDOM), default=GRID)
    train_cmd.add_argument("--linear-only", action="store_true", help="try no trees")
    score_cmd.add_argument("model", help="the folder of a saved model")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tablewright {args.name}").getOrCreate()
    outputs = OutputWriter(spark, args.name, args.output)
    print(args.job(args, outputs))
    print(f"Results are in {outputs.folder}")


if __name__ == "__main__":
    main()
