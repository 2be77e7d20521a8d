"""Shared test helpers."""

import csv
import io
import math
from collections.abc import Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rotorwatch.models.boosting import Boosting
from rotorwatch.plans.options import TrainingOptions

# Small models for testing job input and output handling. Full-size model quality is tested separately.
SMALL_MODEL_OPTIONS = TrainingOptions(
    forest_trees=20, boosting=Boosting(rounds=5, depth=3, rate=0.3), isolation_trees=20
)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(statement: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def sql_to_pandas(statement: str, data_dir: Path) -> pd.DataFrame:
    columns, rows = run_sql(statement, data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: Path) -> None:
    columns, expected = run_sql(statement, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all columns by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *(f"`{name}`" for name in selected_df.columns)
        ).collect()
    ]


def make_examples_df(
    spark: SparkSession, features, labels=None, **extra_columns
) -> DataFrame:
    """Build a ``row_index, true_label, features`` DataFrame from a feature matrix. Labels default to 0."""
    features = np.asarray(features, dtype=float)
    labels = np.zeros(len(features)) if labels is None else labels
    columns = {
        "row_index": np.arange(len(features)),
        "true_label": np.asarray(labels, dtype=np.int32),
    }
    return spark.createDataFrame(
        pa.table(columns | {"features": list(features)} | extra_columns)
    )


def collect_column(df: DataFrame, name: str) -> np.ndarray:
    """Collect one column as a NumPy array ordered by ``row_index``."""
    return df.select("row_index", name).toArrow().sort_by("row_index")[name].to_numpy()


def compute_roc_auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def read_exported_table(export_dir: Path, name: str) -> pd.DataFrame:
    """Read an exported table's part files in order with Python's ``csv`` module, keeping all values as strings."""
    header, records = None, []
    for part_path in sorted((Path(export_dir) / f"{name}.csv").rglob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
            records += rows
    assert header is not None, f"{name} was not written"
    return pd.DataFrame(records, columns=header)
