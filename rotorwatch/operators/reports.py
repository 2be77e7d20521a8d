"""Build the one-page report's tables from training run files (``run_id, file_name, content``)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import round_half_even
from rotorwatch.functions.text import text_or_null, to_number
from rotorwatch.sources.csv_text import (
    explode_records,
    select_cells,
    split_files,
    with_column_computed_once,
)

REPORT_DIGITS = 4
REPORTED_ANOMALIES = 20


class Section(NamedTuple):
    """A report table, its model family, and the optional metric used to select its best row."""

    name: str
    family: str
    is_top_list: bool = False
    judged_by: str | None = None

    @property
    def file_names(self) -> tuple[str, ...]:
        """Candidate file names in priority order. Notebook runs add an ``_nb`` suffix to their result tables."""
        return (
            (f"{self.name}.csv", f"{self.name}_nb.csv")
            if self.judged_by
            else (f"{self.name}.csv",)
        )


SECTIONS = (
    Section("results_balanced_thresholds", "supervised", judged_by="f1"),
    Section("anomaly_results", "anomaly", judged_by="pr_auc"),
    Section("top_thresholds_supervised", "supervised"),
    Section("top_thresholds_anomaly", "anomaly"),
    Section("top_anomalies_IsolationForest", "anomaly", is_top_list=True),
    Section("top_anomalies_OneClassSVM", "anomaly", is_top_list=True),
)

_SECTION_KEY = ["run_id", "section"]


def _map_values(key_col: str, mapping: dict) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col(key_col)
    ]


def _candidates(files: DataFrame, sections: tuple[Section, ...]) -> DataFrame:
    """Add each file's ``section`` (null for unrelated files) and its ``preference`` rank within that section."""
    candidates = [
        (section.name, rank, name)
        for section in sections
        for rank, name in enumerate(section.file_names)
    ]
    return files.withColumns(
        {
            "section": _map_values(
                "file_name", {name: section for section, _, name in candidates}
            ),
            "preference": _map_values(
                "file_name", {name: rank for _, rank, name in candidates}
            ),
        }
    )


def _readable_sections(files: DataFrame, sections: tuple[Section, ...]) -> DataFrame:
    """Split each section's preferred file into records. An unreadable file is dropped with no fallback to the next."""
    candidate_files = files.filter(
        F.col("file_name").isin(
            [name for section in sections for name in section.file_names]
        )
    )
    preferred_content = F.min_by("content", "preference").alias("content")
    preferred_files = (
        _candidates(candidate_files, sections)
        .groupBy(*_SECTION_KEY)
        .agg(preferred_content)
    )
    return split_files(preferred_files).filter("problem IS NULL")


def resolve_sections(files: DataFrame) -> DataFrame:
    """Return the file name, status (``ok``, ``unreadable`` or ``missing``) and record count per run and section."""
    candidate_files = _candidates(files, SECTIONS).withColumn(
        "content", F.expr("if(section IS NULL, NULL, content)")
    )
    parse_result = F.expr(
        "struct(preference, file_name, if(problem IS NULL, bigint(size(records)), NULL) AS record_count)"
    )
    parsed_files = with_column_computed_once(
        split_files(candidate_files), "verdict", parse_result
    )
    section_aggs = [
        F.expr(f"min(verdict) FILTER (WHERE section = '{s.name}') AS {s.name}")
        for s in SECTIONS
    ]
    resolved_df = (
        parsed_files.groupBy("run_id")
        .agg(*section_aggs)
        .unpivot("run_id", None, "section", "verdict")
    )
    status_sql = """CASE WHEN verdict IS NULL THEN 'missing'
                     WHEN verdict.record_count IS NULL THEN 'unreadable'
                     ELSE 'ok' END AS status"""
    return resolved_df.selectExpr(
        *_SECTION_KEY, "verdict.file_name", status_sql, "verdict.record_count"
    )


def report_cells(
    files: DataFrame, digits: int = REPORT_DIGITS, top_rows: int = REPORTED_ANOMALIES
) -> DataFrame:
    """Return one row per report cell, with its value in ``cell_number`` or ``cell_text``.

    Top lists keep their first ``top_rows`` records unrounded. Other sections keep all records, rounded to ``digits``
    decimal places. Missing and unreadable files produce no rows.
    """
    is_top_list = F.col("section").isin(
        [section.name for section in SECTIONS if section.is_top_list]
    )
    displayed_records = F.when(is_top_list, F.slice("records", 1, top_rows)).otherwise(
        F.col("records")
    )
    sections = _readable_sections(files, SECTIONS).withColumn(
        "records", displayed_records
    )
    records = explode_records(sections, _SECTION_KEY, ["header"])
    cells = records.selectExpr(
        *_SECTION_KEY,
        "record_no",
        "posexplode(arrays_zip(header, cells)) AS (column_no, cell)",
    )
    number = F.col("number")
    return cells.withColumn("number", to_number("cell.cells")).select(
        *_SECTION_KEY,
        F.col("record_no").cast("int"),
        "column_no",
        F.col("cell.header").alias("column_name"),
        F.when(is_top_list, number)
        .otherwise(round_half_even(number, digits))
        .alias("cell_number"),
        F.when(number.isNull(), text_or_null("cell.cells")).alias("cell_text"),
    )


def best_models(files: DataFrame) -> DataFrame:
    """Return each run's best classifier setting by F1 and best detector by PR AUC. Ties go to the earliest record."""
    sections = tuple(section for section in SECTIONS if section.judged_by)
    metrics = ("f1", "roc_auc", "pr_auc")
    records = select_cells(
        _readable_sections(files, sections), _SECTION_KEY, [*metrics, "model"]
    ).select(
        *_SECTION_KEY,
        "record_no",
        text_or_null(F.element_at("cells", -1)).alias("model"),
        *(
            to_number(F.get("cells", position)).alias(name)
            for position, name in enumerate(metrics)
        ),
    )
    ranking_metric = F.coalesce(
        *(F.when(F.col("section") == s.name, F.col(s.judged_by)) for s in sections)
    )
    family = _map_values(
        "section", {section.name: section.family for section in sections}
    ).alias("family")
    best_model = F.max_by(
        F.struct("model", *metrics), F.struct(ranking_metric, -F.col("record_no"))
    ).alias("best")
    return (
        records.filter(ranking_metric.isNotNull())
        .groupBy("run_id", family)
        .agg(best_model)
        .select("run_id", "family", "best.*")
    )
