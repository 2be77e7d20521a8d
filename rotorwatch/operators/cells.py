"""Partition feature space into k-d tree cells, each small enough for one task.

Oversized cells are split at medians, several levels per pass, until none remain. The medians come from a bounded
sample of the cell; a join then assigns every point to a child cell. A cell's ID is its path in the tree, such as
``"0110"``, so the ID of any ancestor is a prefix of it.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.vectors import build_output_schema, to_matrix, with_group_key
from rotorwatch.operators.skew import estimate_key_counts, skew_aware_join
from rotorwatch.workspace import (
    materialize_small,
    materialize_small_with_aggregates,
    measure_size,
)

SPLIT_LEVELS_PER_PASS = 7
SAMPLE_ROWS = 8192

# Nodes are numbered from 1, and node i has children 2i and 2i + 1. A cell without splits stays at node 1.
_TREE_TRAVERSAL_SQL = f"""aggregate(sequence(1, {SPLIT_LEVELS_PER_PASS}), 1, (node, level) ->
    if(node <= array_size(cuts), 2 * node + int(features[axes[node - 1]] > cuts[node - 1]), node))"""


def partition_into_cells(
    points: DataFrame, group_keys: Sequence[str], target_rows: int
) -> tuple[DataFrame, int]:
    """Partition each group of ``points`` into cells of about ``target_rows`` rows, and at most about twice that.

    Returns the points with their ``cell``, and the number of passes. Points need ``features`` and are read twice per
    pass. No split can separate identical vectors, so the caller must first limit each to a few duplicates.
    """
    keys = [*group_keys, "cell"]
    schema = build_output_schema(
        points, group_keys, "cell string, axes array<int>, cuts array<double>"
    )

    def compute_splits(sample: pa.Table) -> pa.Table:
        levels = min(
            SPLIT_LEVELS_PER_PASS,
            math.ceil(math.log2(sample["_rows"][0].as_py() / target_rows)),
        )
        axes, thresholds = _build_kd_splits(to_matrix(sample["features"]), levels)
        return with_group_key(
            pa.table({"axes": [axes], "cuts": [thresholds]}), sample, keys
        )

    assigned = points.withColumn("cell", F.lit(""))
    passes = 0
    max_new_cells = 1
    while True:
        cell_sizes = estimate_key_counts(
            assigned, keys, ["features"], target_rows
        ).withColumnRenamed("count", "_rows")
        oversized = cell_sizes.filter(F.col("_rows") > 2 * target_rows)
        to_split, min_rows = materialize_small_with_aggregates(
            oversized, F.min("_rows"), expected_rows=max_new_cells
        )
        if not min_rows:
            return assigned, passes
        rand = uniform(passes, "cell sample", *group_keys, "features")
        # Before the join, filter out points that would not be sampled at any cell's sampling rate.
        eligible = assigned.filter(rand * min_rows < SAMPLE_ROWS)
        sample = skew_aware_join(eligible, to_split, keys, "inner").filter(
            rand * F.col("_rows") < SAMPLE_ROWS
        )
        splits = materialize_small(
            sample.groupBy(*keys).applyInArrow(compute_splits, schema),
            measure_size(to_split).rows,
        )
        assigned = _assign_child_cells(assigned, splits, keys)
        passes = passes + 1
        max_new_cells = measure_size(to_split).rows << SPLIT_LEVELS_PER_PASS


def _assign_child_cells(
    points: DataFrame, splits: DataFrame, join_keys: list[str]
) -> DataFrame:
    child_cell = F.expr(
        f"concat_ws('', cell, substring(bin({_TREE_TRAVERSAL_SQL}), 2))"
    )
    return (
        skew_aware_join(points, splits, join_keys)
        .withColumn("cell", child_cell)
        .drop("axes", "cuts")
    )


def _build_kd_splits(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the axes and thresholds of a k-d tree ``levels`` deep, breadth first. Infinity means no split."""
    axes = np.zeros(2**levels - 1, dtype=np.int32)
    thresholds = np.full(2**levels - 1, np.inf)
    rows_by_node = {0: np.arange(len(points))}
    for node in range(len(thresholds)):
        rows = rows_by_node.pop(node, None)
        if rows is None:
            continue
        values = points[rows]
        # If over half of the values equal the maximum, split just below it so that neither child is empty.
        second_largest = np.where(values < values.max(axis=0), values, -np.inf).max(
            axis=0
        )
        medians = np.minimum(
            np.quantile(values, 0.5, axis=0, method="lower"), second_largest
        )
        splittable_axes = np.flatnonzero(np.isfinite(medians))
        if splittable_axes.size:
            # Split on the widest interdecile range: unlike variance, it is robust to outliers from faulty sensors.
            low, high = np.quantile(
                values[:, splittable_axes], [0.1, 0.9], axis=0, method="nearest"
            )
            split_axis = splittable_axes[np.argmax(high - low)]
            axes[node], thresholds[node] = split_axis, medians[split_axis]
            right_mask = values[:, split_axis] > medians[split_axis]
            rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = (
                rows[~right_mask],
                rows[right_mask],
            )
    return axes, thresholds
