"""Parquet tables in a data folder, where ``<name>.parquet`` is a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(filesystem.literal_path(path))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a folder of Parquet files, partitioned or not."""
    if str(path).rstrip("/").endswith(".parquet"):
        return True
    return any(
        filesystem.count_glob_matches(spark, path, "*=*/" * depth + "*.parquet")
        for depth in range(3)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a stream that also picks up files added to its folder later."""
    path = table_path(data_dir, name)
    pattern = filesystem.literal_path(path)
    if filesystem.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so use a glob that matches only this file.
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(read_parquet(spark, path).schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
