"""K-nearest-neighbour search within a class, implemented as a multi-pass spatial join.

Points are partitioned into cells. The distance to a point's current k-th neighbour is its search radius (``reach``), an
upper bound on the distance to any true neighbour. The search starts in the point's own cell. A first pass searches the
cells whose bounding box is well inside the radius, which shrinks it, and a second pass searches the remaining cells in
range. Candidate cells are found by traversing the bounding box hierarchy with equi-joins. Each query returns at most
one row per cell, and pairwise comparisons stay local to a task.

In high dimensions a point is close to a large fraction of all cells. Cell size therefore grows with the table, up to
what a task can hold, so the cell count grows only with the cube root of the row count. Within a cell, a ball index
prunes the search.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.vectors import build_output_schema, to_matrix
from rotorwatch.operators.balls import ROUNDING, BallIndex
from rotorwatch.operators.cells import partition_into_cells
from rotorwatch.operators.ordered import top_n_per_group
from rotorwatch.operators.prepare import label_counts
from rotorwatch.operators.skew import skew_aware_join, sliced_cogroup
from rotorwatch.parallel import task_count
from rotorwatch.workspace import (
    materialize_small,
    materialize,
    materialize_with_aggregates,
    measure_size,
)

# Lower and upper bounds on the target number of points per cell.
CELL_ROWS = (2048, 32_768)
VISITORS_PER_SLICE = 200_000
HALVINGS_PER_JOIN = 4

# A tolerance that gives well over 90% recall while searching only a fraction of the cells.
APPROXIMATE = 1.0

# Fraction of the search radius covered by the first pass, and the minimum tree depth at which that pass is worthwhile.
_FIRST_WAVE, _FIRST_WAVE_DEPTH = 0.35, 4
_NEAREST = "nearest array<struct<distance: double, neighbor_row: bigint>>"


def select_minority_class(examples: DataFrame, k: int = 5) -> DataFrame:
    """Return the minority class rows (label 1 on a tie). Raises ``ValueError`` unless there are more than ``k``."""
    counts = label_counts(examples).first()
    label, size = (
        (1, counts.positives)
        if counts.positives <= counts.negatives
        else (0, counts.negatives)
    )
    if size <= k:
        raise ValueError(
            f"Label {label} has {size} usable rows; {k} neighbours each take at least {k + 1}."
        )
    return examples.filter(F.col("true_label") == label)


def minority_neighbors(
    examples: DataFrame, k: int = 5, tolerance: float = 0.0
) -> DataFrame:
    """Run :func:`nearest_neighbors` on the rows returned by :func:`select_minority_class`."""
    return nearest_neighbors(select_minority_class(examples, k), k, tolerance=tolerance)


def nearest_neighbors(
    examples: DataFrame,
    k: int = 5,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
    cell_rows: int | None = None,
    only: Column | bool = True,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each example matching ``only``, within its ``by`` and ``true_label`` group.

    Returns ``row_index, rank_no, neighbor_row, distance``, ranked by unscaled Euclidean distance with ties broken by
    lowest row index. The search is exact at ``tolerance`` 0. Otherwise it skips cells that could only contain a slightly
    closer neighbour: each returned distance is still exact, and at most ``1 + tolerance`` times the best for its rank.
    """
    group_cols = [*by, "true_label"]
    return search_with_capped_duplicates(
        examples,
        group_cols,
        k,
        only,
        lambda points: _search(points, group_cols, k, tolerance, cell_rows),
    )


def search_with_capped_duplicates(
    examples: DataFrame,
    group_cols: list[str],
    k: int,
    only: Column | bool,
    search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Cap duplicate vectors, materialize the points and run ``search`` to get ``nearest`` for rows flagged ``seeks``."""
    examples = examples.select(
        *group_cols,
        "row_index",
        "features",
        F.coalesce(F.lit(only), F.lit(False)).alias("seeks"),
    )
    # Only the first k + 1 duplicates of a vector can be neighbours. Keep one extra to detect excess duplicates.
    capped, max_rank = materialize_with_aggregates(
        top_n_per_group(examples, [*group_cols, "features"], ["row_index"], k + 2),
        F.max("rank_no"),
    )
    neighbor_lists = search(
        capped.filter(F.col("rank_no") <= k + 1).drop("rank_no")
    ).select("row_index", "nearest")
    if max_rank == k + 2:
        neighbor_lists = neighbor_lists.unionByName(
            _neighbors_for_excess_duplicates(
                examples.filter("seeks"), capped, group_cols, k
            )
        )
    exploded = neighbor_lists.selectExpr(
        "row_index", "posexplode(nearest) AS (position, entry)"
    )
    return exploded.selectExpr(
        "row_index", "position + 1 AS rank_no", "entry.neighbor_row", "entry.distance"
    )


def cell_size(row_count: int, k: int, wanted: int | None = None) -> int:
    """Return the target points per cell: ``wanted`` if given, otherwise derived from ``row_count``."""
    size = wanted or int(np.clip(4 * row_count ** (2 / 3), *CELL_ROWS))
    if size <= k:
        raise ValueError(f"Cells of {size} rows are too small for {k} neighbours.")
    return size


def search_within_cells(partitioned: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Add ``nearest``: each point's neighbours within its own cell, or null where ``seeks`` is false."""

    def search_cell(cell: pa.Table) -> pa.Table:
        return cell.append_column(
            "nearest", BallIndex(cell).nearest_to_own(k, np.asarray(cell["seeks"]))
        )

    cells = partitioned.repartition(
        task_count(partitioned.sparkSession), *keys
    ).groupBy(*keys)
    return cells.applyInArrow(
        search_cell, build_output_schema(partitioned, partitioned.columns, _NEAREST)
    )


def merge_neighbor_lists(k: int) -> Column:
    """Return an aggregate that merges a point's ``nearest`` lists into its ``k`` closest distinct neighbours."""
    return F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("nearest")))), 1, k
    ).alias("nearest")


def _neighbors_for_excess_duplicates(
    examples: DataFrame, capped: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    join_keys = [*group_cols, "features"]
    first_indices = capped.groupBy(*join_keys).agg(
        F.expr("sort_array(collect_list(row_index)) AS firsts")
    )
    duplicates = skew_aware_join(
        examples,
        materialize(first_indices.filter(F.size("firsts") == k + 2)),
        join_keys,
        "inner",
    )
    nearest_sql = f"transform(slice(firsts, 1, {k}), row -> struct(0D AS distance, bigint(row) AS neighbor_row)) AS nearest"
    return duplicates.filter(f"row_index > firsts[{k}]").selectExpr(
        "row_index", nearest_sql
    )


def _search(
    points: DataFrame,
    group_cols: list[str],
    k: int,
    tolerance: float,
    cell_rows: int | None,
) -> DataFrame:
    keys = [*group_cols, "cell"]
    partitioned, split_passes = partition_into_cells(
        points, group_cols, cell_size(points.count(), k, cell_rows)
    )
    local_neighbors = search_within_cells(partitioned, keys, k)
    if not split_passes:
        # Every group fits in a single cell, so no cross-cell search is needed.
        return local_neighbors
    cell_points, depth, width = materialize_with_aggregates(
        local_neighbors, F.max(F.length("cell")), F.max(F.size("features"))
    )
    candidates = cell_points.select(*keys, "row_index", "features")
    box_levels = _build_bounding_boxes(cell_points, group_cols, depth, width)

    def query_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        ids = np.asarray(queries["row_index"], np.int64)
        nearest = BallIndex(cell).nearest(
            ids, to_matrix(queries["features"]), np.asarray(queries["reach"]), k
        )
        return pa.table({"row_index": ids, "nearest": nearest}).filter(
            pc.greater(nearest.value_lengths(), 0)
        )

    def run_search_pass(
        queries: DataFrame, min_distance: Column, max_distance: Column
    ) -> DataFrame:
        """Update each query's neighbour list from the cells at a distance in ``(min_distance, max_distance]``."""
        bounds = {
            "reach": kth_distance,
            "beyond": F.signum(min_distance) * min_distance**2,
            "within": max_distance**2,
        }
        routed_queries = _route_queries_to_cells(
            queries.withColumns(bounds), box_levels, group_cols, width
        )
        total_rows = measure_size(cell_points).rows
        schema = f"row_index bigint, {_NEAREST}"
        neighbors = sliced_cogroup(
            routed_queries,
            candidates,
            keys,
            ["row_index"],
            VISITORS_PER_SLICE,
            query_cell,
            schema,
            total_rows,
        )
        return (
            neighbors.unionByName(queries.select(*neighbors.columns))
            .groupBy("row_index")
            .agg(merge_neighbor_lists(k))
        )

    kth_distance = F.expr(
        f"coalesce(get(nearest, {k - 1}).distance, double('infinity'))"
    )
    radius = kth_distance * ((1 + ROUNDING) / (1 + tolerance))
    queries = cell_points.filter("seeks").withColumn("covered", F.lit(-1.0))
    if depth >= _FIRST_WAVE_DEPTH:
        first_pass_neighbors = materialize(
            run_search_pass(queries, F.col("covered"), radius * _FIRST_WAVE)
        )
        queries = queries.withColumn("covered", radius * _FIRST_WAVE).drop("nearest")
        queries = skew_aware_join(queries, first_pass_neighbors, ["row_index"], "inner")
    return run_search_pass(queries, F.col("covered"), radius)


def _build_bounding_boxes(
    cell_points: DataFrame, group_cols: list[str], depth: int, width: int
) -> list[DataFrame]:
    """Return one DataFrame per hierarchy level, root first, with the bounding boxes of each region's children."""

    def build_bound_exprs(low_col: str, high_col: str) -> list:
        min_sql = ", ".join(f"min({low_col}[{axis}])" for axis in range(width))
        max_sql = ", ".join(f"max({high_col}[{axis}])" for axis in range(width))
        return [F.expr(f"array({min_sql}) AS low"), F.expr(f"array({max_sql}) AS high")]

    levels = []
    child_level = cell_points
    bound_cols = ("features", "features")
    for level in reversed(range(0, depth, HALVINGS_PER_JOIN)):
        region_keys = F.expr(f"left(cell, {level}) AS cell"), F.expr(
            f"left(cell, {level + HALVINGS_PER_JOIN}) AS part"
        )
        boxes = child_level.groupBy(*group_cols, *region_keys).agg(
            *build_bound_exprs(*bound_cols)
        )
        child_level = materialize_small(
            boxes, expected_rows=2 ** (level + HALVINGS_PER_JOIN)
        )
        bound_cols = ("low", "high")
        levels.append(child_level)
    return levels[::-1]


def _route_queries_to_cells(
    queries: DataFrame, box_levels: list[DataFrame], group_cols: list[str], width: int
) -> DataFrame:
    """Pair each query with every cell, except its own, whose box is at a squared distance in ``(beyond, within]``."""
    query_cols = [
        *group_cols,
        "row_index",
        "features",
        "reach",
        "home",
        "beyond",
        "within",
    ]
    routed_queries = queries.withColumnRenamed("cell", "home").select(
        *query_cols, F.lit("").alias("cell")
    )
    for boxes in box_levels:
        candidates = skew_aware_join(
            routed_queries, boxes, [*group_cols, "cell"], "inner"
        )
        candidates = candidates.withColumn(
            "distance", F.expr(_squared_box_distance(range(width)))
        )
        predicate = "distance <= within" + " AND distance > beyond AND part != home" * (
            boxes is box_levels[-1]
        )
        # A plain filter would push the distance into the join's generated method, making it too large to compile.
        routed_queries = candidates.selectExpr(
            *query_cols, f"explode(if({predicate}, array(part), NULL)) AS cell"
        )
    return routed_queries.drop("home", "beyond", "within")


def _squared_box_distance(axes: range) -> str:
    """Build SQL for the squared distance from ``features`` to box ``[low, high]``, as a balanced sum to limit depth."""
    if len(axes) > 1:
        middle = len(axes) // 2
        return f"({_squared_box_distance(axes[:middle])} + {_squared_box_distance(axes[middle:])})"
    axis_distance = (
        "greatest(low[{0}] - features[{0}], features[{0}] - high[{0}], 0D)".format(
            axes[0]
        )
    )
    return f"{axis_distance} * {axis_distance}"
