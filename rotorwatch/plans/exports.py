"""Names and schemas of exported tables, and helpers for writing them."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName
from rotorwatch.names import CLASSIFIERS, DETECTORS, Classifier, Detector
from rotorwatch.operators.metrics import METRICS
from rotorwatch.operators.prepare import existing_columns
from rotorwatch.operators.thresholds import PRECISION_FLOORS, floor_prefix
from rotorwatch.parallel import run_concurrently
from rotorwatch.sources import filesystem
from rotorwatch.sources.files import write_table

Tables = dict[str, DataFrame]

UNION_ALERTS = "supervised_alerts_union"
MESSAGES = "sms_alert_recipients"

_AREAS = ("roc_auc", "pr_auc")


def write_tables(
    tables: Tables, folder: str, job: str, metadata: Mapping | None = None
) -> None:
    """Write CSV tables concurrently, overwriting existing tables of the same name.

    The job's manifest is marked ``complete`` only after all writes finish. Every run writes all of a job's tables,
    including empty ones, so rerunning an interrupted job leaves exactly one complete set.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_manifest(complete: bool) -> None:
        manifest = {"complete": complete, "tables": sorted(tables), **(metadata or {})}
        filesystem.write_text(
            spark, _manifest_path(folder, job), json.dumps(manifest, indent=2)
        )

    write_manifest(complete=False)
    run_concurrently(
        spark,
        [partial(write_table, table, folder, name) for name, table in tables.items()],
    )
    write_manifest(complete=True)


def read_manifest(spark: SparkSession, folder: str, job: str) -> dict:
    """Read the manifest of ``job`` in ``folder``. Fails unless its last run there wrote all of its tables."""
    filesystem.require_exists(
        spark, _manifest_path(folder, job), f"output of the {job} job"
    )
    manifest = json.loads(
        filesystem.read_text(spark, _manifest_path(folder, job)) or "{}"
    )
    if not manifest.get("complete"):
        raise RuntimeError(
            f"The {job} job stopped while writing to {folder}; run it again."
        )
    return manifest


def _manifest_path(folder: str, job: str) -> str:
    return f"{folder}/_{job}.json"


def summary(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Sort into one partition for single-file output. Use only for tables bounded by a grid size or list length."""
    return df.repartition(1).sortWithinPartitions(*sort_cols)


def _split_by_model(
    df: DataFrame,
    models: Sequence[Classifier | Detector],
    name: str,
    format_table: Callable[[DataFrame], DataFrame],
) -> Tables:
    return {
        name.format(model=model): format_table(df.filter(F.col("model") == model.name))
        for model in models
    }


def _sweep_layout(sweep: DataFrame) -> DataFrame:
    return summary(sweep, "step").select("threshold", *METRICS)


def classifier_sweeps(sweep: DataFrame) -> Tables:
    return _split_by_model(
        sweep, CLASSIFIERS, "threshold_sweep_{model.key}", _sweep_layout
    )


def detector_sweeps(sweep: DataFrame) -> Tables:
    return _split_by_model(
        sweep, DETECTORS, "anomaly_threshold_sweep_{model.name}", _sweep_layout
    )


def threshold_recommendations(recommendations: DataFrame, family: str) -> Tables:
    """Files spell out the precision floors: ``prec>=0.3_f1`` for ``p30_f1``."""
    column_mapping = {
        f"{floor_prefix(floor)}_{suffix}": f"prec>={floor}_{suffix}"
        for floor in PRECISION_FLOORS
        for suffix in ("threshold", "recall", "f1")
    }
    model_order = F.array_position(
        F.lit([model.name for model in (*CLASSIFIERS, *DETECTORS)]), F.col("model")
    )
    return {
        f"top_thresholds_{family}": summary(
            recommendations, model_order
        ).withColumnsRenamed(column_mapping)
    }


def classifier_results(results: DataFrame) -> Tables:
    ranked = summary(results, "rank_no")
    return {
        "results_balanced_thresholds": ranked.select(
            F.col("result_name").alias("model"), *METRICS, *_AREAS
        )
    }


def detector_results(results: DataFrame) -> Tables:
    return {
        "anomaly_results": summary(results, "rank_no").select(
            "model", *METRICS, *_AREAS, "best_thr"
        )
    }


def classifier_alerts(alerts: DataFrame) -> Tables:
    name = "supervised_alerts_{model.short}"
    return _split_by_model(
        alerts, CLASSIFIERS, name, lambda df: df.drop("model", "row_index")
    )


def top_anomaly_tables(anomalies: DataFrame) -> Tables:
    name = "top_anomalies_{model.name}"
    columns = existing_columns(
        anomalies, "row_index", "score", "true_label", "turbine_id"
    )
    return _split_by_model(
        anomalies, DETECTORS, name, lambda df: summary(df, "rank_no").select(*columns)
    )


def detector_scores(scores: DataFrame) -> Tables:
    """Select the score columns for export. Sort order is preserved when the part files are read in filename order."""
    columns = existing_columns(
        scores,
        "row_index",
        "true_label",
        *(model.score_column for model in DETECTORS),
        "turbine_id",
    )
    return {"anomaly_scores_test": scores.select(*columns)}


def message_layout(messages: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    return messages.select("turbine_id", F.col("message").alias("Message"), *extra_cols)
