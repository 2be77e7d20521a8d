"""Read the training input: a table of readings in Parquet, or in CSV with a header and an inferred schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.text import compatible_types, narrowest_type, text_or_null
from rotorwatch.names import LABEL_HEADER
from rotorwatch.operators.ordered import number_rows
from rotorwatch.operators.prepare import LABEL, with_row_index
from rotorwatch.parallel import run_concurrently
from rotorwatch.sources import filesystem
from rotorwatch.sources.csv_files import CsvFiles
from rotorwatch.sources.files import column_names, normalize_column_names
from rotorwatch.sources.tables import is_parquet, read_parquet

# Patterns for the most common cell formats of each type.
_SIMPLE_CELL_PATTERNS = {
    "bigint": r"-?+\d{1,18}+",
    "double": r"(?:-?+\d++\.?+\d*+)?+",
    "boolean": "(?i:true|false)",
    "string": '[^,"]*+',
}
# A longer pattern would overflow the regex engine's stack, so wider records are always fully parsed.
_MAX_SIMPLE_CELLS = 256
_TYPE_INFERENCE_SAMPLE_SIZE = 1000


def read_readings(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read readings and index them by file and position, unless they already have a unique ``row_index``.

    CSV files must share one header. A column's type is inferred from all of its cells, and null markers such as ``NA``
    do not turn a numeric column into a string. Raises ``FileNotFoundError`` for a missing path, and ``ValueError`` for
    an unreadable file, a null or duplicate ``row_index`` and, if ``labelled``, a missing label column. The
    ``true_label`` column written by the ingest job is also accepted as the label.
    """
    filesystem.require_exists(spark, path, "readings")
    if not is_parquet(spark, path):
        return _read_csv(spark, path, labelled)
    df = read_parquet(spark, path)
    _require_label_column(normalize_column_names(df).columns, path, labelled)
    if "row_index" in df.columns:
        return with_row_index(normalize_column_names(df))
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return normalize_column_names(number_rows(df, "row_index", chunk=file_split))


def load_readings(
    spark: SparkSession, data: DataFrame | str, labelled: bool = True
) -> DataFrame:
    """Load readings from a path or an existing DataFrame."""
    if not isinstance(data, DataFrame):
        return read_readings(spark, str(data), labelled)
    readings = normalize_column_names(data)
    _require_label_column(readings.columns, "the given table", labelled)
    return with_row_index(readings)


def _require_label_column(columns: list[str], source: str, labelled: bool) -> None:
    if labelled and LABEL not in columns and "true_label" not in columns:
        raise ValueError(f"There is no {LABEL_HEADER} column in {source}.")


def _read_csv(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    files = CsvFiles(spark, path)

    def infer_schema() -> dict[str, str]:
        names = column_names(files.header())
        _require_label_column(names, path, labelled)
        return dict(zip(names, _infer_column_types(files, len(names))))

    schema, records = run_concurrently(spark, [infer_schema, files.numbered_cells])
    typed_cols = [
        text_or_null(F.get("cells", i)).try_cast(schema[name]).alias(name)
        for i, name in enumerate(schema)
    ]
    if "row_index" in schema:
        return with_row_index(records.select(*typed_cols))
    return records.select(F.col("position").alias("row_index"), *typed_cols)


def _infer_column_types(files: CsvFiles, num_columns: int) -> list[str]:
    """Infer the narrowest type compatible with all cells of each column.

    Types are first inferred from a sample. A record that matches the simple patterns for those types cannot change
    them, so only the remaining records are fully parsed.
    """

    def refine_types(
        records: DataFrame, known_masks: list[int]
    ) -> list[tuple[int, str]]:
        pairs = F.arrays_zip(
            "cells", F.lit(known_masks).cast("array<int>").alias("known")
        )
        cells = records.select(F.posexplode(pairs).alias("column_no", "pair"))
        mask = F.bit_and(compatible_types("pair.cells").bitwiseAND(F.col("pair.known")))
        return [
            row[1:]
            for row in sorted(
                cells.groupBy("column_no").agg(mask, narrowest_type(mask)).collect()
            )
        ]

    sample_types = (
        refine_types(
            files.cells().coalesce(1).limit(_TYPE_INFERENCE_SAMPLE_SIZE),
            [-1] * num_columns,
        )
        or [(0, "string")] * num_columns
    )
    record_pattern = ",".join(
        _SIMPLE_CELL_PATTERNS[dtype] for _, dtype in sample_types[:_MAX_SIMPLE_CELLS]
    )
    unmatched_records = files.cells(unless=rf"\A{record_pattern}\r?\z")
    return [
        dtype
        for _, dtype in refine_types(
            unmatched_records, [mask for mask, _ in sample_types]
        )
        or sample_types
    ]
