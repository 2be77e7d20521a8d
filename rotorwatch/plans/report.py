"""The report job: assemble the result, threshold and top-anomaly tables for the one-page summary."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.operators.reports import REPORT_DIGITS, SECTIONS, report_cells
from rotorwatch.plans import exports
from rotorwatch.sources import filesystem
from rotorwatch.sources.files import write_table
from rotorwatch.sources.folders import read_result_files
from rotorwatch.sources.tables import read_parquet

log = logging.getLogger(__name__)


def report_runs(
    files: DataFrame, out_dir: str, digits: int = REPORT_DIGITS
) -> DataFrame:
    """Write and return every run's report cells as ``report_tables``, given rows of ``run_id, file_name, content``."""
    path = write_table(report_cells(files, digits), out_dir, "report_tables", "parquet")
    return read_parquet(files.sparkSession, path)


def report_folders(
    spark: SparkSession,
    supervised_dir: str,
    anomaly_dir: str,
    out_dir: str,
    digits: int = REPORT_DIGITS,
) -> DataFrame:
    """Apply :func:`report_runs` to a single run (``run_id`` 0) read from the given directories, which may be the same.

    Each section is also written in its display layout as ``report_<section>``. A missing directory logs a warning;
    a missing or unreadable file produces an empty section.
    """
    file_dfs = []
    for family, results_dir in (
        ("supervised", supervised_dir),
        ("anomaly", anomaly_dir),
    ):
        if not filesystem.exists(spark, results_dir):
            log.warning(
                "There are no %s results at %s; the report goes on without them.",
                family,
                results_dir,
            )
        file_names = [
            name
            for section in SECTIONS
            if section.family == family
            for name in section.file_names
        ]
        file_dfs.append(read_result_files(spark, results_dir, file_names))
    files = reduce(DataFrame.unionByName, file_dfs).withColumn(
        "run_id", F.lit(0).cast("long")
    )
    cells = report_runs(files, out_dir, digits)
    exports.write_tables(
        _pivot_report_cells(cells), out_dir, "report", {"digits": digits}
    )
    return cells


def _pivot_report_cells(cells: DataFrame) -> exports.Tables:
    """Pivot a single run's cells into one wide table per section."""
    headers = sorted(
        cells.select("section", "column_no", "column_name").distinct().collect()
    )
    display_text = F.expr(
        r"coalesce(cell_text, regexp_replace(string(cell_number), '\\.0$', ''))"
    )
    tables = {}
    for section in SECTIONS:
        pivot_exprs = [
            F.max(F.when(F.col("column_no") == header.column_no, display_text)).alias(
                header.column_name
            )
            for header in headers
            if header.section == section.name
        ]
        grouped_cells = cells.filter(F.col("section") == section.name).groupBy(
            "record_no"
        )
        pivoted = grouped_cells.agg(
            *(pivot_exprs or [F.max(display_text).alias("model")])
        )
        tables[f"report_{section.name}"] = exports.summary(pivoted, "record_no").drop(
            "record_no"
        )
    return tables
