"""Running totals, row numbers and top-N queries over groups of any size.

A window partitioned by model or turbine sends a whole group to one task. This module range-partitions the rows into
similarly sized partitions instead. Windows are evaluated within each partition, and contributions from other partitions
are joined from a carry table with at most two rows per partition. Results are exact regardless of partition boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName, quoted
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.workspace import materialize

_RANGE, _GROUP = "_range", "_group"


class _WindowColumnSpec(NamedTuple):
    """Expressions that compute a window column per range partition and combine the partial results."""

    inside: Column
    summary: Column
    from_other_ranges: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _add_offset(inside: Column, carried: Column) -> Column:
    return inside + F.coalesce(carried, F.lit(0))


class SortedRanges:
    """Range-partitioned rows of ``df`` for computing windows over entire ``by`` groups, ordered by ``order``.

    Define columns with :meth:`running_sum` and related methods, then add them with :meth:`with_columns`. Rows that
    tie on ``order`` share a partition, so pre-aggregate frequent ties or end the ordering with a unique column.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]):
        self._by = list(by)
        # Range boundaries are resampled on every execution. Materialize once to keep them stable across later passes.
        partitioned = df.repartitionByRange(*by, *order).withColumn(
            _RANGE, F.spark_partition_id()
        )
        # A single-column sort uses radix sort and leaves little sorting for the windows when groups are large.
        self._rows = materialize(partitioned.sortWithinPartitions(order[0]))
        self._inside = Window.partitionBy(_RANGE, *by).orderBy(*order)
        self._across = Window.partitionBy(_GROUP).orderBy(_RANGE)

    @property
    def rows(self) -> DataFrame:
        """The materialized input, for operations that do not depend on row order."""
        return self._rows.drop(_RANGE)

    def running_sum(self, column: ColumnOrName) -> _WindowColumnSpec:
        """Define the cumulative sum of a non-null column, from the group's first row through the current row."""
        return self._running(F.sum, column, _add_offset)

    def running_min(self, column: ColumnOrName) -> _WindowColumnSpec:
        return self._running(F.min, column, F.least)

    def running_max(self, column: ColumnOrName) -> _WindowColumnSpec:
        return self._running(F.max, column, F.greatest)

    def total(self, column: ColumnOrName) -> _WindowColumnSpec:
        """Define the sum of a non-null column over the entire group."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        return _WindowColumnSpec(
            F.sum(column).over(self._inside.rowsBetween(*unbounded_frame)),
            F.sum(column),
            lambda subtotal: F.sum(subtotal).over(
                self._across.rowsBetween(*unbounded_frame)
            )
            - subtotal,
            _add_offset,
        )

    def following(self, column: ColumnOrName, position: Column) -> _WindowColumnSpec:
        """Define the ``lead`` of a non-null column in its group. ``position`` must strictly increase in sort order."""
        return _WindowColumnSpec(
            F.lead(column).over(self._inside),
            F.min_by(column, position),
            lambda first_value: F.lead(first_value).over(self._across),
            F.coalesce,
        )

    def _running(
        self, aggregate: Callable, column: ColumnOrName, combine: Callable
    ) -> _WindowColumnSpec:
        return _WindowColumnSpec(
            aggregate(column).over(
                self._inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            aggregate(column),
            lambda summary: aggregate(summary).over(
                self._across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combine,
        )

    def with_columns(self, **specs: _WindowColumnSpec) -> DataFrame:
        """Return all rows with the specified window columns added under the given names."""
        local_exprs = {name: spec.inside for name, spec in specs.items()}
        num_partitions = len(self._rows.inputFiles())
        if num_partitions <= 1:
            return self._rows.withColumns(local_exprs).drop(_RANGE)
        # Hash partitioning N ranges into N tasks would give some tasks several ranges and leave others empty.
        windowed = self._rows.repartitionById(num_partitions, _RANGE).withColumns(
            local_exprs
        )
        joined = windowed.select("*", self._group()).join(
            F.broadcast(self._carry(specs)), [_RANGE, _GROUP], "left"
        )
        global_exprs = [
            spec.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, spec in specs.items()
        ]
        return joined.select(*map(quoted, self.rows.columns), *global_exprs)

    def _carry(self, specs: Mapping[str, _WindowColumnSpec]) -> DataFrame:
        """Build the carry table for groups that span partitions, which only a partition's first and last group can."""
        summaries = self._rows.groupBy(_RANGE, *self._by).agg(
            *(spec.summary.alias(name) for name, spec in specs.items())
        )
        carry_table = summaries.select(_RANGE, self._group(), *specs).select(
            _RANGE,
            _GROUP,
            F.count("*").over(Window.partitionBy(_GROUP)).alias("_ranges"),
            *(
                spec.from_other_ranges(F.col(name)).alias(f"_carried_{name}")
                for name, spec in specs.items()
            ),
        )
        return carry_table.filter("_ranges > 1").drop("_ranges")

    def _group(self) -> Column:
        """Return the grouping columns as a struct, for use as a null-safe join key."""
        return F.struct(*self._by).alias(_GROUP)


def number_rows(
    df: DataFrame, name: str, start: int = 0, chunk: Column | None = None
) -> DataFrame:
    """Assign consecutive row numbers in the current order, materializing the rows to keep the numbers stable.

    Partitions are ordered by ID. For a file scan, where a partition can span files, pass a ``chunk`` column that
    identifies and orders the file splits. Rows are joined to their chunk's offset rather than sorted.
    """
    chunk = F.spark_partition_id() if chunk is None else chunk
    materialized = materialize(
        df.select(
            "*", chunk.alias("_chunk"), F.monotonically_increasing_id().alias("_serial")
        )
    )
    chunk_stats = materialized.groupBy("_chunk").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    ranges = SortedRanges(chunk_stats, [], ["_chunk"])
    running_totals = ranges.with_columns(_through=ranges.running_sum("_rows"))
    offsets = materialize(
        running_totals.selectExpr("_chunk", "_through - _rows - _first AS _offset")
    )
    row_number = F.col("_serial") + F.col("_offset") + start
    return skew_aware_join(materialized, offsets, ["_chunk"], "inner").select(
        *map(quoted, df.columns), row_number.alias(name)
    )


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, start: int = 0
) -> DataFrame:
    """Add a global row number by ``order``, which should end with a unique column. Requires one range shuffle."""
    return number_rows(
        df.repartitionByRange(*order).sortWithinPartitions(*order), name, start
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit within each task before the shuffle, so a large group is never sent to one task in full.
    """
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col("rank_no") <= n)
