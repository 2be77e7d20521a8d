"""Parse readings files uploaded by sites: one row per file, with a unique ``upload_id`` and CSV text in ``content``.

Each file is validated independently, so an invalid file never affects another.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import finite_or_null, flag
from rotorwatch.functions.text import (
    compatible_types,
    narrowest_type,
    needs_maintenance,
    text_or_null,
    to_numbers,
)
from rotorwatch.names import ID_HEADER, LABEL_HEADER, SENSORS
from rotorwatch.operators.ordered import SortedRanges
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.sources.csv_text import (
    explode_records,
    parse_fields,
    select_cells,
    split_files,
    with_column_computed_once,
)
from rotorwatch.workspace import materialize


def with_upload_status(uploads: DataFrame) -> DataFrame:
    """Split each file and add its ``status`` (``ok``, ``unreadable`` or ``no_label``) and any rejection ``reason``."""
    files = with_column_computed_once(split_files(uploads), "problem", F.col("problem"))
    is_unreadable = F.col("problem").isNotNull()
    is_unlabelled = ~F.array_contains("header", LABEL_HEADER)
    status = (
        F.when(is_unreadable, "unreadable")
        .when(is_unlabelled, "no_label")
        .otherwise("ok")
    )
    reason = F.coalesce(
        "problem", F.when(is_unlabelled, f"no column is named {LABEL_HEADER}")
    )
    return files.withColumns({"status": status, "reason": reason}).drop("problem")


def readable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the readable files, labelled or not, split into lines."""
    return split_files(uploads.select("upload_id", "content")).filter("problem IS NULL")


def rejected_uploads(uploads_with_status: DataFrame) -> DataFrame:
    return uploads_with_status.filter("status != 'ok'").select(
        "upload_id", "file_name", "status", "reason"
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its status, its column, record and positive counts, and a turbine ID column flag."""
    label_position = F.array_position("header", LABEL_HEADER).cast("int") - 1
    files = with_column_computed_once(
        with_upload_status(uploads), "label_position", label_position
    )
    positives = F.filter(
        "records",
        lambda line: needs_maintenance(
            F.get(parse_fields(line), F.col("label_position"))
        )
        == 1,
    )
    is_readable = F.col("status") != "unreadable"
    return files.select(
        "upload_id",
        "file_name",
        "status",
        F.when(is_readable, F.size("header")).alias("column_count"),
        F.when(is_readable, F.size("records").cast("bigint")).alias("record_count"),
        F.when(is_readable, flag(F.array_contains("header", ID_HEADER))).alias(
            "has_turbine_id"
        ),
        F.when(F.col("status") == "ok", F.size(positives).cast("bigint")).alias(
            "positives"
        ),
    )


def infer_columns(uploads: DataFrame) -> DataFrame:
    """Infer each readable file's schema: one row per column, with its type and whether it qualifies as a feature."""
    files = readable_uploads(uploads)
    # Include the header as record 0 to get both column names and types in a single pass.
    files = files.select(
        "upload_id", F.size("header").alias("width"), F.col("lines").alias("records")
    )
    cells = explode_records(files, ["upload_id"], ["width"]).selectExpr(
        "upload_id",
        "record_no = 0 AS is_header",
        "posexplode(concat(cells, array_repeat('', width - size(cells)))) AS (column_no, cell)",
    )
    column_name = F.expr("if(is_header, cell, NULL) AS column_name")
    type_mask = F.bit_and(F.when(~F.col("is_header"), compatible_types("cell"))).alias(
        "fitting"
    )
    columns = (
        cells.groupBy("upload_id", "column_no", column_name)
        .agg(type_mask)
        .groupBy("upload_id", "column_no")
        .agg(
            F.max("column_name").alias("column_name"),
            narrowest_type(F.bit_and("fitting")).alias("inferred_type"),
        )
    )
    is_feature = F.col("inferred_type").isin("bigint", "double") & (
        F.col("column_name") != LABEL_HEADER
    )
    return columns.withColumn("is_feature", flag(is_feature))


def typed_records(
    files: DataFrame, sensors: Sequence[str] = SENSORS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse split files into records of ``upload_id, record_no, turbine_id, true_label`` and one double per sensor.

    A sensor is null if its column is missing or its value is not a finite number. The label is null only if its
    column is missing.
    """
    records = select_cells(
        files, ["upload_id"], [ID_HEADER, LABEL_HEADER, *sensors], keep
    )
    turbine_id = F.expr("cells[0]")
    label = F.expr("cells[1]")
    # Convert as one array: a separate expression per sensor would make the generated method too large to compile.
    sensor_values = to_numbers(F.slice("cells", 3, len(sensors)))
    return with_column_computed_once(records, "_numbers", sensor_values).select(
        *keep,
        "upload_id",
        "record_no",
        text_or_null(turbine_id).alias("turbine_id"),
        F.when(label.isNotNull(), needs_maintenance(label)).alias("true_label"),
        *(
            finite_or_null(F.col("_numbers")[position]).alias(name)
            for position, name in enumerate(sensors)
        ),
    )


def load_uploads(
    uploads: DataFrame, sensors: Sequence[str] = SENSORS
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records of all accepted files and a DataFrame of rejected files.

    ``row_index`` is a contiguous index ordered by ``upload_id`` and ``record_no``. It is derived from a running total
    of per-file record counts, which avoids sorting the records themselves.
    """
    file_stats = with_upload_status(uploads).selectExpr(
        "upload_id",
        "file_name",
        "status",
        "reason",
        "if(status = 'ok', size(records), 0) AS accepted",
    )
    file_stats = materialize(file_stats)
    ranges = SortedRanges(
        file_stats.filter("accepted > 0").select("upload_id", "accepted"),
        [],
        ["upload_id"],
    )
    offsets = ranges.with_columns(through=ranges.running_sum("accepted"))
    offsets = offsets.selectExpr("upload_id", "through - accepted AS first_row")
    files = split_files(
        skew_aware_join(
            uploads.select("upload_id", "content"), offsets, ["upload_id"], "inner"
        )
    )
    records = typed_records(files, sensors, keep=["first_row"])
    return records.selectExpr("first_row + record_no AS row_index", "*").drop(
        "first_row"
    ), rejected_uploads(file_stats)
