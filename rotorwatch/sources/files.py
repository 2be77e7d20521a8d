"""Read and write the tables exchanged between jobs, as CSV with headers or Parquet.

A table called ``name`` is a directory ``name.csv`` or ``name.parquet`` of part files inside a job's output directory.
Readers also accept a single file. In CSV headers the turbine ID column is named ``Turbine_ID``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.names import ID_HEADER, LABEL_HEADER
from rotorwatch.sources import filesystem
from rotorwatch.sources.csv_files import CsvFiles
from rotorwatch.sources.tables import is_parquet, read_parquet

# RFC 4180 quoting with no trimming or truncation. Spark's defaults drop whitespace and microseconds.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_PART_ROWS = 1_000_000
_TABLE_CONTENTS = "{part-*,_*,.*,*=*}"

ALERT_TYPES = {
    "run_id": "bigint",
    "row_index": "bigint",
    "true_label": "int",
    "prob_rf": "double",
    "prob_gbdt": "double",
    "rf_trigger": "int",
    "gbdt_trigger": "int",
    "rf_threshold_used": "double",
    "gbdt_threshold_used": "double",
    "read_at": "timestamp_ntz",
    "exported_at": "timestamp_ntz",
}


def table_location(folder: str, name: str, file_format: str = "csv") -> str:
    return f"{folder}/{name}.{file_format}"


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "csv",
    divide_by: Sequence[str] = (),
) -> str:
    """Write or overwrite the table ``name`` in ``folder``, partitioned by ``divide_by``, and return its path.

    Nothing else in ``folder`` is modified. Raises ``FileExistsError`` if the target path contains anything other than
    a table written by Spark.
    """
    spark = df.sparkSession
    path = table_location(folder, name, file_format)
    if filesystem.is_file(spark, path) or (
        filesystem.count_glob_matches(spark, path, "*")
        > filesystem.count_glob_matches(spark, path, _TABLE_CONTENTS)
    ):
        raise FileExistsError(
            f"{path} is not a table from an earlier run, so it will not be replaced."
        )
    if file_format == "csv":
        writer = df.withColumnRenamed("turbine_id", ID_HEADER).write.options(**_DIALECT)
        writer = writer.option("maxRecordsPerFile", CSV_PART_ROWS)
    else:
        writer = df.write
    writer.option("partitionOverwriteMode", "static").save(
        path, file_format, "overwrite", list(divide_by)
    )
    return path


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table written by :func:`write_table` in a single scan. ``schema`` must use the header's column names.

    Its quotes are balanced and its part files are bounded in size, so each file is parsed by a single task. Use
    :func:`read_csv` for files from any other source.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return normalize_column_names(reader.csv(filesystem.literal_path(path)))


def column_names(header: Sequence[str]) -> list[str]:
    """Normalize header names, appending the column position to empty names and case-insensitive duplicates."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            _normalize_column_name(name)
            if name and lowercase_names.index(name.lower()) == position
            else f"{name or 'unnamed'}_{position}"
        )
        for position, name in enumerate(header)
    ]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns from their file header names to their canonical table names."""
    return df.toDF(*map(_normalize_column_name, df.columns))


def _normalize_column_name(name: str) -> str:
    return name.lower() if name in (ID_HEADER, LABEL_HEADER) else name


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header. Columns not listed in ``types`` are strings.

    Empty and missing trailing fields are null. A malformed file raises ``ValueError``, and a value that cannot be cast
    to its type raises an error when it is evaluated.
    """
    filesystem.require_exists(spark, path, "table")
    files = CsvFiles(spark, path)

    def parse_column(position: int, name: str) -> Column:
        cell = F.nullif(F.get("cells", position), F.lit(""))
        if name not in (types or {}):
            return cell
        cast_error = F.raise_error(
            F.concat(
                F.lit(f"In {path}, {name} must be of type {types[name]}, unlike: "),
                cell,
            )
        )
        return F.when(
            cell.isNotNull(), F.coalesce(cell.try_cast(types[name]), cast_error)
        )

    names = column_names(files.header())
    return files.cells().select(
        *(
            parse_column(position, name).alias(name)
            for position, name in enumerate(names)
        )
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read union alerts from Parquet or CSV with a header. Fails if the path or its turbine ID column is missing."""
    filesystem.require_exists(spark, path, "alerts")
    is_parquet_input = is_parquet(spark, path)
    alerts = (
        normalize_column_names(read_parquet(spark, path))
        if is_parquet_input
        else read_csv(spark, path, ALERT_TYPES)
    )
    if "turbine_id" not in alerts.columns:
        raise ValueError(f"The alerts at {path} have no {ID_HEADER} column.")
    return alerts
