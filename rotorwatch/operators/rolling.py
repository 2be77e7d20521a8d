"""Rolling window statistics per turbine, used as additional features for its readings.

High-volume turbines are partitioned into slices by time of day rather than by date. A *cell* is one slice on one day.
A reading's window then consists of rows from its own slice, on the same and the previous day, plus whole cells from
other slices. Each reading is therefore shuffled once, and tasks exchange only one partial aggregate per cell.
Aggregates are merged and never subtracted, so a constant sensor has a standard deviation of zero and an outlier leaves
no floating-point error behind once it exits the window.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorwatch.functions.numbers import quoted
from rotorwatch.functions.vectors import to_matrix, to_vectors
from rotorwatch.operators.ordered import SortedRanges
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.parallel import task_count
from rotorwatch.workspace import materialize

ROLLING_SPAN = timedelta(hours=24)
SLICE_ROWS = 50_000

_MICROSECONDS = "bigint(1000000 * CAST(to_timestamp_ntz(read_at) - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)))"
# Number of time-of-day buckets. A row's slice lookup only considers the slices that overlap its bucket.
_DAY_PARTS = 96
_SLICE = ["turbine_id", "_slice"]
_MOMENTS = "_rows double, _means array<double>, _squares array<double>"
_FEATURES = (
    "window_rows bigint, means array<double>, deviations array<double>, changes array<double>, "
    "hours_since_previous double"
)
_SUFFIXES = {
    "features": "",
    "means": "_mean",
    "deviations": "_deviation",
    "changes": "_change",
}


def rolling_features(
    examples: DataFrame, span: timedelta = ROLLING_SPAN, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add rolling statistics to rows with ``row_index``, ``turbine_id``, ``read_at`` and finite ``features``.

    ``window_rows``, ``means`` and population standard ``deviations`` cover the turbine's readings in the ``span`` up to
    and including the row's timestamp. ``changes`` and ``hours_since_previous`` compare the row with the turbine's
    latest strictly earlier reading (highest ``row_index`` on ties) and are null if there is none. A row with a null
    turbine or timestamp forms a single-row window. Each task holds about ``slice_rows`` rows at a time, but readings
    with the same turbine and timestamp are never split across slices.
    """
    micros = span // timedelta(microseconds=1)
    if micros < 1:
        raise ValueError(f"A rolling window must have a positive length, not {span}.")
    has_window_keys = F.expr("turbine_id IS NOT NULL AND read_at IS NOT NULL")
    keyed_df = examples.filter(has_window_keys).withColumn(
        "_time", F.expr(_MICROSECONDS)
    )
    with_phase_df = keyed_df.withColumn("_phase", F.pmod("_time", F.lit(micros)))
    slice_start = F.coalesce("_start", F.lit(0))
    sliced_df = _with_slice_start(with_phase_df, micros, slice_rows).withColumns(
        {"_slice": slice_start, "_cell": F.col("_time") - F.col("_phase") + slice_start}
    )
    passthrough_cols = examples.columns

    def compute_slice_features(rows: pa.Table, cells: pa.Table) -> pa.Table:
        return _describe_slice(
            rows.sort_by([("_time", "ascending"), ("row_index", "ascending")]),
            cells,
            passthrough_cols,
            micros,
        )

    num_partitions = task_count(examples.sparkSession)
    cell_stats = _adjacent_cell_stats(sliced_df.filter("_start IS NOT NULL"), micros)
    left, right = (
        side.toDF(*side.columns).repartition(num_partitions, *_SLICE).groupBy(*_SLICE)
        for side in (sliced_df, cell_stats)
    )
    features_df = left.cogroup(right).applyInArrow(
        compute_slice_features, _schema(examples, passthrough_cols, _FEATURES)
    )
    null_key_df = examples.filter(~has_window_keys).selectExpr(
        "*",
        "1L AS window_rows",
        "features AS means",
        "array_repeat(0D, size(features)) AS deviations",
    )
    return features_df.unionByName(null_key_df, allowMissingColumns=True)


def _schema(df: DataFrame, kept: Sequence[str], added_ddl: str) -> StructType:
    """Build the UDF output schema. The ``kept`` columns pass through unchanged, including nested nullability."""
    return StructType(
        [*(df.schema[name] for name in kept), *StructType.fromDDL(added_ddl)]
    )


def _with_slice_start(df: DataFrame, micros: int, slice_rows: int) -> DataFrame:
    """Add the slice ``_start`` to each row of a high-volume turbine. Quantile boundaries also split bursts of readings.

    Rows are joined with a few short lists per turbine, which can be broadcast regardless of its number of readings.
    """
    hot_turbines = materialize(
        df.groupBy("turbine_id")
        .count()
        .filter(F.col("count") > slice_rows)
        .drop("count")
    )
    counts = (
        skew_aware_join(df, hot_turbines, ["turbine_id"], "inner")
        .groupBy("turbine_id", "_phase")
        .count()
    )
    ranges = SortedRanges(counts, ["turbine_id"], ["_phase"])
    slice_window = Window.partitionBy(
        "turbine_id", F.expr(f"(through - count) div {slice_rows}")
    )
    cumulative_counts = ranges.with_columns(through=ranges.running_sum("count"))
    time_bucket = F.expr(f"_phase div {micros // _DAY_PARTS + 1} AS _part")
    starts = cumulative_counts.select(
        "turbine_id", time_bucket, F.min("_phase").over(slice_window).alias("_start")
    )
    starts_by_bucket = materialize(
        starts.groupBy("turbine_id", "_part").agg(
            F.collect_set("_start").alias("_starts")
        )
    )
    joined_df = skew_aware_join(
        df.select("*", time_bucket), starts_by_bucket, ["turbine_id", "_part"]
    )
    return joined_df.withColumn(
        "_start", F.expr("array_max(filter(_starts, s -> s <= _phase))")
    ).drop("_part", "_starts")


def as_training_table(features_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Flatten the feature arrays into one numeric column per sensor and statistic.

    Changes and ``hours_since_previous`` default to 0 without a previous reading, so training does not exclude the row.
    """
    columns = [
        f"coalesce({array_col}[{position}], 0D) AS {quoted(sensor + suffix)}"
        for array_col, suffix in _SUFFIXES.items()
        for position, sensor in enumerate(sensors)
    ]
    return (
        features_df.selectExpr("*", *columns)
        .drop(*_SUFFIXES)
        .fillna(0.0, ["hours_since_previous"])
    )


def from_training_table(df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Invert :func:`as_training_table`. A previous reading is strictly earlier, so 0 hours means there is none."""
    cols_by_array = {
        array_col: [sensor + suffix for sensor in sensors]
        for array_col, suffix in _SUFFIXES.items()
    }
    features, means, deviations, changes = (
        F.array(*map(quoted, cols)) for cols in cols_by_array.values()
    )
    feature_cols = {"window_rows", "hours_since_previous"}.union(
        *cols_by_array.values()
    )
    has_previous = F.col("hours_since_previous") > 0
    return df.select(
        *(quoted(name) for name in df.columns if name not in feature_cols),
        features.alias("features"),
        "window_rows",
        means.alias("means"),
        deviations.alias("deviations"),
        F.when(has_previous, changes).alias("changes"),
        F.when(has_previous, F.col("hours_since_previous")).alias(
            "hours_since_previous"
        ),
    )


class _Moments(NamedTuple):
    """The count, mean and sum of squared deviations for each of several sets of vectors."""

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "_Moments":
        return cls(
            np.asarray(table["_rows"])[:, None],
            to_matrix(table["_means"]),
            to_matrix(table["_squares"]),
        )

    def take(self, indices: np.ndarray | slice) -> "_Moments":
        return _Moments(*(values[indices] for values in self))

    def merged(self, other: "_Moments") -> "_Moments":
        """Merge moments with the parallel variance formula of Chan, Golub and LeVeque. Either side may be empty."""
        counts = self.rows + other.rows
        delta = other.means - self.means
        mean_shift = delta * (other.rows / np.maximum(counts, 1))
        return _Moments(
            counts,
            self.means + mean_shift,
            self.squares + other.squares + self.rows * mean_shift * delta,
        )

    def of_ranges(self, starts: np.ndarray, ends: np.ndarray) -> "_Moments":
        """Merge the moments in each ``[start, end)`` range by decomposing it into power-of-two blocks."""
        total = _Moments(*map(np.zeros_like, self))
        blocks = self
        block_size = 1
        while block_size <= (ends - starts).max():
            indices = np.flatnonzero((ends - starts) & block_size)
            offsets = (ends - starts)[indices] % block_size
            for values, update in zip(
                total,
                total.take(indices).merged(blocks.take(starts[indices] + offsets)),
            ):
                values[indices] = update
            blocks = blocks.take(slice(-block_size)).merged(
                blocks.take(slice(block_size, None))
            )
            block_size = 2 * block_size
        return total


def _adjacent_cell_stats(sliced_df: DataFrame, micros: int) -> DataFrame:
    """For each cell, return the moments of the cells fully inside its rows' windows and the last reading before it."""
    (num_features,) = sliced_df.select(F.size("features")).first() or (1,)
    cell_stats = sliced_df.groupBy(*_SLICE, "_cell").agg(
        F.count("*").cast("double").alias("_rows"),
        F.expr(
            f"array({', '.join(f'avg(features[{n}])' for n in range(num_features))}) AS _means"
        ),
        F.expr(
            f"array({', '.join(f'var_pop(features[{n}]) * count(1)' for n in range(num_features))}) AS _squares"
        ),
        F.max(F.struct("_time", "row_index", "features")).alias("_last"),
    )
    cell_stats = cell_stats.withColumn(
        "_last", F.lag("_last").over(Window.partitionBy("turbine_id").orderBy("_cell"))
    )
    day_start = F.col("_cell") - F.col("_slice")
    replicated_df = cell_stats.withColumn(
        "_day", F.explode(F.array(day_start, day_start + micros))
    )
    passthrough_cols = [*_SLICE, "_cell", "_last", "_day"]

    def merge_preceding_cells(cell_group: pa.Table) -> pa.Table:
        cell_group = cell_group.sort_by("_cell")
        times = np.asarray(cell_group["_cell"])
        starts = np.searchsorted(times, times - micros, "right")
        counts, means, squares = _Moments.from_arrow(cell_group).of_ranges(
            starts, np.arange(len(times))
        )
        moment_cols = {
            "_rows": counts[:, 0],
            "_means": to_vectors(means),
            "_squares": to_vectors(squares),
        }
        return pa.table(
            {name: cell_group[name] for name in passthrough_cols} | moment_cols
        )

    merged_df = replicated_df.groupBy("turbine_id", "_day").applyInArrow(
        merge_preceding_cells, _schema(replicated_df, passthrough_cols, _MOMENTS)
    )
    return merged_df.filter(F.col("_day") == day_start)


def _describe_slice(
    rows: pa.Table, cells: pa.Table, kept: Sequence[str], micros: int
) -> pa.Table:
    times = np.asarray(rows["_time"])
    values = to_matrix(rows["features"])
    cell_starts = np.asarray(rows["_cell"])
    row_moments = _Moments(np.ones((len(times), 1)), values, np.zeros_like(values))
    window_moments = row_moments.of_ranges(
        np.searchsorted(times, times - micros, "right"),
        np.searchsorted(times, times, "right"),
    )
    prev_indices = np.searchsorted(times, times) - 1
    prev_times = times[prev_indices]
    prev_values = values[prev_indices]
    has_previous = prev_indices >= 0
    if cells.num_rows:
        cells = cells.sort_by("_cell")
        cells = cells.take(np.searchsorted(np.asarray(cells["_cell"]), cell_starts))
        window_moments = window_moments.merged(_Moments.from_arrow(cells))
        use_prev_cell = (~has_previous | (prev_times < cell_starts)) & np.asarray(
            cells["_last"].is_valid()
        )
        if use_prev_cell.any():
            last_readings = cells["_last"].filter(use_prev_cell).combine_chunks()
            prev_times[use_prev_cell], prev_values[use_prev_cell] = last_readings.field(
                "_time"
            ), to_matrix(last_readings.field("features"))
            has_previous |= use_prev_cell
    feature_cols = {
        "window_rows": window_moments.rows[:, 0].astype(np.int64),
        "means": to_vectors(window_moments.means),
        "deviations": to_vectors(np.sqrt(window_moments.squares / window_moments.rows)),
        "changes": to_vectors(values - prev_values).take(
            pa.array(np.arange(len(times)), mask=~has_previous)
        ),
        "hours_since_previous": pa.array(
            (times - prev_times) / 3.6e9, mask=~has_previous
        ),
    }
    return pa.table({name: rows[name] for name in kept} | feature_cols)
