"""Metadata operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape brackets, braces and wildcards so that Spark's readers do not treat the path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal_path(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths under ``folder`` that match the glob ``pattern``."""
    return len(_glob_status(spark, folder, pattern))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(paths_jdf, spark).toDF("path")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only for scratch tables created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a manifest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a manifest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
