"""The ingest job: load raw readings files into a single typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.names import SENSORS
from rotorwatch.operators.uploads import load_uploads
from rotorwatch.parallel import run_concurrently
from rotorwatch.sources import filesystem
from rotorwatch.sources.files import write_table
from rotorwatch.sources.folders import read_upload_folder
from rotorwatch.sources.tables import is_parquet, read_parquet

TYPED_READINGS = "typed_readings"


def as_uploads(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load uploads from a DataFrame or Parquet table with one row per file, or from a directory of CSV files."""
    if isinstance(source, DataFrame):
        return source
    filesystem.require_exists(spark, source, "readings files")
    return (
        read_parquet(spark, source)
        if is_parquet(spark, source)
        else read_upload_folder(spark, source)
    )


def ingest_files(
    spark: SparkSession,
    source: DataFrame | str,
    out_dir: str,
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Write and return the accepted files' records as ``typed_readings``; list the others in ``rejected_files``."""
    readings, rejected = load_uploads(as_uploads(spark, source), sensors)
    write_jobs = [
        lambda: write_table(readings, out_dir, TYPED_READINGS, "parquet"),
        lambda: write_table(rejected, out_dir, "rejected_files"),
    ]
    readings_path, _ = run_concurrently(spark, write_jobs)
    return read_parquet(spark, readings_path)
