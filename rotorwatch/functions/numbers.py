"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote and escape a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN (which Spark orders above infinity) and both infinities, null for null, else true."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round as NumPy does: scale in double precision, round half to even, and scale back."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def bucket_index(value_col: str, edges_col: str, num_edges: int) -> Column:
    """Count the edges that are <= ``value_col`` among the first ``num_edges`` of the ascending array ``edges_col``.

    The binary search is unrolled into nested conditionals so it stays inside whole-stage code generation.
    """

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({value_col} >= {edges_col}[{mid}], {build_search(mid + 1, high)}, {build_search(low, mid)})"

    return F.expr(build_search(0, num_edges))


def linspace(start_col: str, stop_col: str, num_points: int) -> Column:
    """Return an array of ``num_points`` evenly spaced doubles with exact endpoints ``start_col`` and ``stop_col``."""
    if num_points < 2:
        raise ValueError(f"A grid needs at least two points, not {num_points}.")
    last_idx = num_points - 1
    step = f"({stop_col} - {start_col}) / {last_idx}"
    return F.expr(
        f"transform(sequence(0, {last_idx}), i -> if(i = {last_idx}, {stop_col}, {start_col} + i * ({step})))"
    )
