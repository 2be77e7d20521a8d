"""Shared input DataFrames and constants for the built-in queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators.prepare import usable_rows
from rotorwatch.operators.scores import distinct_scores, long_scores
from rotorwatch.operators.sweeps import probability_sweep, score_sweep
from rotorwatch.operators.thresholds import AlertPolicy
from rotorwatch.plans import exports
from rotorwatch.plans.dataset import load_examples
from rotorwatch.sources.tables import read_table, table_path
from rotorwatch.workspace import materialize, new_output_folder

# A fixed run timestamp keeps alert messages and policy entries reproducible.
RUN_TIME = datetime(2025, 3, 10, 6)

PRECISION_FLOOR = AlertPolicy("min_precision", 0.5)

READING_COLUMNS = ("row_index", "turbine_id", "true_label")


def usable_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose sensor values are all finite, materialized for reuse."""
    _, examples_df = load_examples(spark, table_path(data_dir, "readings"))
    return usable_rows(examples_df)


def classifier_scores(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return long_scores(
        read_table(spark, data_dir, "classifier_scores"), keep=extra_columns
    )


def detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_scores(read_table(spark, data_dir, "detector_scores"))


def materialized_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the detector scores so that multi-pass queries deduplicate them only once."""
    return materialize(detector_scores(spark, data_dir).drop("row_index"))


def all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier_scores(spark, data_dir).unionByName(
        detector_scores(spark, data_dir)
    )


def all_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the threshold sweeps over classifier probabilities and per-detector score grids."""
    classifier_sweep_df = probability_sweep(classifier_scores(spark, data_dir))
    return classifier_sweep_df.unionByName(
        score_sweep(materialized_detector_scores(spark, data_dir))
    )


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    return str(out_dir) if out_dir else new_output_folder(spark, job_name)


def export(
    spark: SparkSession, tables: exports.Tables, out_dir: str | None, job_name: str
) -> None:
    exports.write_tables(tables, output_folder(spark, out_dir, job_name), job_name)
