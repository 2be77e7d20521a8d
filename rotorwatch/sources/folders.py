"""Read folders of CSV files into DataFrames with one row per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.operators.ordered import with_position
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.sources import filesystem


def _scan(
    spark: SparkSession, path: str, name_pattern: str
) -> tuple[DataFrame, DataFrame]:
    """Scan a folder or a single file. Return ``path`` for all files and ``path, content`` for the non-empty ones.

    Contents are decoded as UTF-8, with invalid bytes replaced by U+FFFD.
    """
    scan = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_pattern)
        .load(filesystem.literal_path(path))
    )
    contents = scan.select(
        _uri_to_path("_metadata.file_path"),
        F.expr("make_valid_utf8(string(content)) AS content"),
    )
    return filesystem.list_input_files(scan).select(_uri_to_path("path")), contents


def _uri_to_path(uri_column: str) -> Column:
    return F.url_decode(
        F.regexp_replace(F.regexp_replace(uri_column, r"\A\w+:/*", "/"), r"\+", "%2B")
    ).alias("path")


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.csv`` files as ``upload_id, file_name, content``, numbered from 0 in path order."""
    filesystem.require_exists(spark, folder, "folder of readings files")
    paths, contents = _scan(spark, folder, "*.[cC][sS][vV]")
    upload_ids = with_position(paths, ["path"], "upload_id")
    empty_files = upload_ids.join(contents.select("path"), "path", "anti")
    files = skew_aware_join(contents, upload_ids, ["path"], "inner").unionByName(
        empty_files, allowMissingColumns=True
    )
    return files.select(
        "upload_id", F.substring_index("path", "/", -1).alias("file_name"), "content"
    )


def read_result_files(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read the named summary tables that exist in ``folder`` as ``file_name, content``.

    A table may be a file or a folder with one part file. A folder with no part file or several is incomplete or was
    written by another tool, so its content is null.
    """
    results = spark.range(0).selectExpr(
        "string(NULL) AS file_name", "string(NULL) AS content"
    )
    for name in file_names:
        if filesystem.exists(spark, f"{folder}/{name}"):
            paths, contents = _scan(spark, f"{folder}/{name}", "*.csv")
            part_files = paths.join(contents, "path", "left")
            content = F.expr("if(count(1) = 1, max(content), NULL) AS content")
            results = results.unionByName(
                part_files.agg(F.lit(name).alias("file_name"), content)
            )
    return results
