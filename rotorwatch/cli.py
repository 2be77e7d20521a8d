"""Command-line interface for the jobs and predefined queries: ``python -m rotorwatch <job> --help``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from rotorwatch.models.boosting import PRESETS
from rotorwatch.names import DEFAULT_SITE, SENSORS
from rotorwatch.operators.rebalance import SEARCHES
from rotorwatch.operators.reports import REPORT_DIGITS
from rotorwatch.operators.thresholds import POLICIES, AlertPolicy
from rotorwatch.plans.anomaly import detect_unlabelled_anomalies
from rotorwatch.plans.deploy import Deployment, score_with_saved_models
from rotorwatch.plans.ingest import as_uploads, ingest_files
from rotorwatch.plans.notify import export_messages, retune_and_notify
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.plans.report import report_folders
from rotorwatch.plans.sites import train_site_forests
from rotorwatch.plans.training import train_and_export
from rotorwatch.plans.uploads import train_on_uploads
from rotorwatch.plans.validation import FOLDS, cross_validate
from rotorwatch.plans.workflow import STAGES, WORKFLOW_OPTIONS, run_workflow
from rotorwatch.queries.catalog import QUERIES, run_query
from rotorwatch.session import build_session
from rotorwatch.sources.files import write_table
from rotorwatch.sources.tables import read_parquet

_READINGS_HELP = "readings: a Parquet table, a header CSV file, or a folder of CSV files with one header"
_UPLOADS_HELP = (
    "a folder of CSV files, or a Parquet table of upload_id, file_name and content"
)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit all four models and export results, thresholds, alerts and anomalies."""
    supervised, anomaly = train_and_export(
        spark, args.data, args.out, _build_training_options(args)
    )
    if args.save_models:
        Deployment.of(supervised, anomaly.detectors).save(spark, args.save_models)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather the tables of the one-page report from a run's output folders."""
    report_folders(spark, args.supervised_dir, args.anomaly_dir, args.out, args.digits)


def _messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn union alerts into a file of texts for an SMS gateway."""
    export_messages(spark, args.alerts, args.out, args.site_name)


def _workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train under a precision floor, gather the report and prepare the messages."""
    run_workflow(
        spark,
        args.data,
        args.out,
        _build_training_options(args),
        args.site_name,
        stages=args.stages,
    )


def _retune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pick new thresholds from logged classifier scores, and export alerts and messages."""
    retune_and_notify(
        read_parquet(spark, args.scores),
        args.out,
        _build_alert_policy(args),
        args.site_name,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw readings files into one typed table and list the rejected ones."""
    ingest_files(spark, args.files, args.out, args.sensors)


def _uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw readings files into one typed table and train all four models on it."""
    train_on_uploads(spark, args.files, args.out, _build_training_options(args))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise alerts on new readings files with saved classifiers."""
    score_with_saved_models(spark, args.models, as_uploads(spark, args.files), args.out)


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flag the most unusual readings of a fleet that has no labels."""
    write_table(
        detect_unlabelled_anomalies(spark, args.data, _build_training_options(args)),
        args.out,
        "screened_readings",
        "parquet",
    )


def _sites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a separate forest for every site and score its held-out readings."""
    runs = train_site_forests(
        spark,
        args.data,
        read_parquet(spark, args.turbines),
        args.out,
        _build_training_options(args),
    )
    write_table(runs.readings, args.out, "site_scores", "parquet")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every reading with classifiers that never saw its turbine."""
    validation = cross_validate(
        spark, args.data, args.out, _build_training_options(args), args.folds
    )
    write_table(validation.scores, args.out, "cross_validation_scores", "parquet")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the fleet's tables. Streams resume from their last run."""
    write_table(
        run_query(spark, args.name, args.data_dir, args.out),
        args.out,
        f"{args.name}_result",
        "parquet",
    )


_JOBS = (
    _train,
    _report,
    _messages,
    _workflow,
    _retune,
    _ingest,
    _uploads,
    _score,
    _screen,
    _sites,
    _validate,
    _query,
)


def _build_alert_policy(args: argparse.Namespace) -> AlertPolicy:
    return AlertPolicy(args.policy, args.min_precision)


def _build_training_options(args: argparse.Namespace) -> TrainingOptions:
    cli_options = {
        option.name: getattr(args, option.name) for option in fields(TrainingOptions)
    }
    return TrainingOptions(
        **cli_options
        | {"policy": _build_alert_policy(args), "exclude": tuple(args.exclude)}
    )


def _add_policy_arguments(
    parser: argparse.ArgumentParser, default: AlertPolicy
) -> None:
    parser.add_argument(
        "--policy",
        choices=POLICIES,
        default=default.name,
        help="how alert thresholds are picked",
    )
    parser.add_argument(
        "--min-precision",
        type=float,
        default=default.min_precision,
        help="the precision floor",
    )


def _add_training_arguments(
    parser: argparse.ArgumentParser, defaults: TrainingOptions
) -> None:
    parser.add_argument(
        "--test-size",
        type=float,
        default=defaults.test_size,
        help="share of readings held out",
    )
    parser.add_argument(
        "--contamination",
        type=float,
        default=defaults.contamination,
        help="assumed share of outliers",
    )
    parser.add_argument(
        "--seed", type=int, default=defaults.seed, help="seed of all random steps"
    )
    parser.add_argument(
        "--forest-trees",
        type=int,
        default=defaults.forest_trees,
        help="size of the random forest",
    )
    parser.add_argument(
        "--boosting",
        choices=list(PRESETS),
        default=defaults.boosting,
        help="boosted-tree preset",
    )
    parser.add_argument(
        "--max-fit-rows",
        type=int,
        default=defaults.max_fit_rows,
        help="most rows a tree learns from",
    )
    parser.add_argument(
        "--isolation-trees",
        type=int,
        default=defaults.isolation_trees,
        help="isolation forest size",
    )
    parser.add_argument(
        "--exclude", nargs="*", default=(), help="numeric columns that are not features"
    )
    parser.add_argument(
        "--neighbor-search",
        choices=SEARCHES,
        default=defaults.neighbor_search,
        help="for rebalancing",
    )
    parser.add_argument(
        "--standardize",
        action="store_true",
        help="scale the sensors to equal spread for the detectors",
    )
    parser.add_argument(
        "--max-landmarks",
        type=int,
        default=defaults.max_landmarks,
        help="of the one-class kernel",
    )
    parser.add_argument(
        "--max-passes",
        type=int,
        default=defaults.max_passes,
        help="of the one-class solver",
    )
    _add_policy_arguments(parser, defaults.policy)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rotorwatch", description="Predictive maintenance for turbine fleets."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    parsers = {}
    for job in _JOBS:
        parsers[job] = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        parsers[job].formatter_class = argparse.ArgumentDefaultsHelpFormatter
        parsers[job].add_argument(
            "--out", required=True, help="the folder to write tables into"
        )
        parsers[job].set_defaults(run=job)

    for job in (_train, _screen, _sites, _validate, _workflow):
        parsers[job].add_argument(
            "--data", required=job is not _workflow, help=_READINGS_HELP
        )
    for job in (_train, _screen, _sites, _validate, _uploads):
        _add_training_arguments(parsers[job], DEFAULT_OPTIONS)
    for job in (_messages, _workflow, _retune):
        parsers[job].add_argument(
            "--site-name", default=DEFAULT_SITE, help="the site that messages name"
        )
    for job in (_ingest, _uploads, _score):
        parsers[job].add_argument("--files", required=True, help=_UPLOADS_HELP)
    _add_training_arguments(parsers[_workflow], WORKFLOW_OPTIONS)
    _add_policy_arguments(parsers[_retune], WORKFLOW_OPTIONS.policy)
    parsers[_train].add_argument(
        "--save-models", help="also save the models and thresholds in this folder"
    )
    parsers[_report].add_argument(
        "--supervised-dir",
        required=True,
        help="the folder with the classifiers' results",
    )
    parsers[_report].add_argument(
        "--anomaly-dir", required=True, help="the folder with the detectors' results"
    )
    parsers[_report].add_argument(
        "--digits",
        type=int,
        default=REPORT_DIGITS,
        help="decimal places; 3 suits print",
    )
    parsers[_messages].add_argument(
        "--alerts", required=True, help="union alerts as header CSV or Parquet"
    )
    parsers[_workflow].add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="the stages to run"
    )
    parsers[_retune].add_argument(
        "--scores", required=True, help="a Parquet table of labelled classifier scores"
    )
    parsers[_ingest].add_argument(
        "--sensors", nargs="+", default=SENSORS, help="the columns to load"
    )
    parsers[_score].add_argument(
        "--models", required=True, help="a folder that train --save-models wrote"
    )
    parsers[_sites].add_argument(
        "--turbines", required=True, help="a Parquet table of turbine_id and site_name"
    )
    parsers[_validate].add_argument(
        "--folds",
        type=int,
        default=FOLDS,
        help="groups of turbines to hold out in turn",
    )
    parsers[_query].add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    parsers[_query].add_argument(
        "--data-dir", required=True, help="the folder with the fleet's Parquet tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _workflow and "training" in args.stages and not args.data:
        parser.error("the training stage needs --data")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rotorwatch").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
