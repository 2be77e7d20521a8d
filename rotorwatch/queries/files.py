"""Queries over uploaded readings files, CSV exports and the result files of past runs."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators import reports, uploads
from rotorwatch.parallel import ensure_min_partitions
from rotorwatch.plans import exports
from rotorwatch.plans.ingest import ingest_files
from rotorwatch.plans.report import report_runs
from rotorwatch.queries.inputs import output_folder
from rotorwatch.sources.files import read_alerts, write_table
from rotorwatch.sources.tables import read_table


def load_reading_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all readable, labelled uploads into one typed table with a contiguous ``row_index``."""
    return ingest_files(
        spark,
        read_table(spark, data_dir, "csv_uploads"),
        output_folder(spark, out_dir, "ingest"),
    )


def validate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload can be parsed and has the label and turbine ID columns."""
    return uploads.validate_uploads(
        ensure_min_partitions(read_table(spark, data_dir, "csv_uploads"))
    )


def infer_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each readable upload's schema and flag the columns that would become model features."""
    return uploads.infer_columns(read_table(spark, data_dir, "csv_uploads"))


def alert_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the alert feed to CSV and read it back. Values are preserved, except that empty strings become null."""
    alerts_df = read_table(spark, data_dir, "alert_feed")
    return read_alerts(
        spark,
        write_table(
            alerts_df, output_folder(spark, out_dir, "alerts"), exports.UNION_ALERTS
        ),
    )


def resolve_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source file for each run's report sections, flagging missing or unreadable files."""
    return reports.resolve_sections(read_table(spark, data_dir, "result_files"))


def report_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    digits: int = reports.REPORT_DIGITS,
) -> DataFrame:
    """Return the table cells of each run's one-page report."""
    return report_runs(
        read_table(spark, data_dir, "result_files"),
        output_folder(spark, out_dir, "report"),
        digits,
    )


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best classifier configuration and the best anomaly detector for each past run."""
    return reports.best_models(read_table(spark, data_dir, "result_files"))
