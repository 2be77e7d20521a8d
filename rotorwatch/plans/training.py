"""Training jobs that fit models on labelled readings and export result, threshold and alert tables.

``data`` is a DataFrame or the path to a Parquet table or a CSV with a header. Readings with a non-finite sensor value
are listed in ``set_aside_readings``. The options and summary metrics are logged and stored in the job's manifest.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.names import CLASSIFIERS, DETECTORS
from rotorwatch.operators.metrics import round_metrics
from rotorwatch.parallel import run_concurrently
from rotorwatch.plans import exports
from rotorwatch.plans.anomaly import AnomalyRun
from rotorwatch.plans.dataset import Dataset
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.plans.supervised import SupervisedRun
from rotorwatch.sources.csv_files import CsvFiles
from rotorwatch.sources.files import table_location
from rotorwatch.workspace import materialize_small

log = logging.getLogger(__name__)

TRAINING_JOB = "training"

# Tables that downstream jobs and teams depend on. Curves, histograms and importances are supplementary outputs.
CORE_TABLES = (
    *(f"threshold_sweep_{model.key}" for model in CLASSIFIERS),
    "top_thresholds_supervised",
    "results_balanced_thresholds",
    *(f"supervised_alerts_{model.short}" for model in CLASSIFIERS),
    exports.UNION_ALERTS,
    *(f"anomaly_threshold_sweep_{model.name}" for model in DETECTORS),
    "top_thresholds_anomaly",
    "anomaly_results",
    *(f"top_anomalies_{model.name}" for model in DETECTORS),
    "anomaly_scores_test",
)

# Tables that are also collected for the log and manifest. Each has one row per sensor or at most ten rows.
SUMMARY_TABLES = (
    "label_counts",
    "alert_counts",
    "results_balanced_thresholds",
    "top_thresholds_supervised",
    "anomaly_results",
    "top_thresholds_anomaly",
    "sensor_scales",
)


def train_and_export(
    spark: SparkSession,
    data: DataFrame | str,
    out_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> tuple[SupervisedRun, AnomalyRun]:
    """Fit all four models on the same train/test split and export all output tables."""
    dataset = Dataset.prepare(spark, data, options)
    supervised, anomaly = _run(
        dataset, [SupervisedRun, AnomalyRun], out_dir, TRAINING_JOB
    )
    return supervised, anomaly


def train_classifiers(
    spark: SparkSession,
    data: DataFrame | str,
    out_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> SupervisedRun:
    """Split and rebalance the data, fit both classifiers, tune their thresholds, and export results and alerts."""
    return _run(
        Dataset.prepare(spark, data, options), [SupervisedRun], out_dir, "classifiers"
    )[0]


def train_detectors(
    spark: SparkSession,
    data: DataFrame | str,
    out_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> AnomalyRun:
    """Split the data, fit both detectors on normal rows, and export results, cutoffs and the top test-set anomalies."""
    return _run(
        Dataset.prepare(spark, data, options), [AnomalyRun], out_dir, "detectors"
    )[0]


def _run(
    dataset: Dataset, run_classes: Sequence[type], out_dir: str, job_name: str
) -> list:
    def fit_and_build_tables(run_cls: type) -> tuple:
        run = run_cls.fit(dataset)
        return run, run.tables()

    def collect_summary(name: str) -> tuple[str, list[dict]]:
        return name, [row.asDict() for row in round_metrics(tables[name]).collect()]

    spark = dataset.examples.sparkSession
    fit_fns = [partial(fit_and_build_tables, run_cls) for run_cls in run_classes]
    *results, class_balance = run_concurrently(
        spark, [*fit_fns, lambda: materialize_small(dataset.class_balance())]
    )
    tables = {"label_counts": class_balance, "set_aside_readings": dataset.set_aside}
    for _, run_tables in results:
        tables |= run_tables
    metadata = {"options": asdict(dataset.options), "features": dataset.sensors}
    metadata |= run_concurrently(
        spark,
        [partial(collect_summary, name) for name in SUMMARY_TABLES if name in tables],
    )
    exports.write_tables(tables, out_dir, job_name, metadata)
    for name, value in metadata.items():
        for entry in value if name in SUMMARY_TABLES else [value]:
            log.info("%s: %s", name, entry)
    return [run for run, _ in results]


def table_sizes(
    spark: SparkSession, export_dir: str, table_names: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Read the exported tables and return ``table_name, column_count, row_count`` for each."""
    file_shapes = CsvFiles(
        spark, *(table_location(export_dir, name) for name in table_names)
    ).shapes()
    return file_shapes.groupBy(
        F.regexp_extract("file", r"([^/]+)\.csv/[^/]+\z", 1).alias("table_name")
    ).agg(
        F.max(F.size("header")).alias("column_count"),
        F.sum("records").alias("row_count"),
    )
