"""Near neighbours from random projection trees (Dasgupta and Sinha, COLT 2013), for very large classes.

Each tree projects the points on random directions of its own and halves them at medians into cells. A point meets only
the points of its own cell in each tree, so it is shuffled once per tree however many cells are near to it.

Trees are added until they find enough of the true neighbours of a sample, for which the exact search is cheap.
"""

import logging
import sys
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.draws import make_rng, uniform
from rotorwatch.functions.vectors import to_matrix, to_vectors
from rotorwatch.operators.cells import partition_into_cells
from rotorwatch.operators.neighbors import (
    merge_neighbor_lists,
    cell_size,
    nearest_neighbors,
    search_with_capped_duplicates,
    search_within_cells,
)
from rotorwatch.operators.skew import skew_aware_join
from rotorwatch.workspace import materialize, materialize_from

log = logging.getLogger(__name__)

RECALL = 0.95
RECALL_SAMPLE_ROWS = 2048
TREES_PER_ROUND = 3
MAX_TREES = 48
DIRECTIONS = 16


def projected_neighbors(
    examples: DataFrame,
    k: int = 5,
    by: Sequence[str] = (),
    seed: int = 42,
    recall: float = RECALL,
    cell_rows: int | None = None,
) -> DataFrame:
    """Approximate :func:`nearest_neighbors`: a fraction ``recall`` of neighbours must be within the true k-th distance.

    Every example gets all ``k`` neighbours, with exact distances. Recall is measured on about ``RECALL_SAMPLE_ROWS``
    examples and logged. Raises ``RuntimeError`` if ``MAX_TREES`` trees miss the target; use exact search in that case.
    """
    group_cols = [*by, "true_label"]

    def search(points: DataFrame) -> DataFrame:
        group_sizes = points.groupBy(*group_cols).count()
        row_count, expected_pairs = (
            group_sizes.selectExpr("sum(count)", f"sum(count * least(count - 1, {k}))")
            .fillna(0)
            .first()
        )
        is_sampled = (
            uniform(seed, "recall", "row_index") * row_count < RECALL_SAMPLE_ROWS
        )
        exact_neighbors = nearest_neighbors(
            points, k, by, cell_rows=cell_rows, only=is_sampled
        )
        ground_truth = materialize(
            exact_neighbors.groupBy("row_index").agg(
                F.max("distance").alias("true_reach")
            )
        )
        previous_results = []
        rows_per_cell = cell_size(row_count, k, cell_rows)
        for first_tree in range(0, MAX_TREES, TREES_PER_ROUND):
            trees = range(first_tree, first_tree + TREES_PER_ROUND)
            neighbors = materialize_from(
                points.sparkSession,
                partial(
                    _search_trees,
                    points,
                    previous_results,
                    group_cols,
                    trees,
                    k,
                    seed,
                    rows_per_cell,
                ),
            )
            previous_results = [neighbors]
            if (
                neighbors.agg(F.sum(F.size("nearest"))).first()[0] or 0
            ) == expected_pairs:
                measured_recall = _recall(neighbors, ground_truth)
                log.info(
                    "Recall of %d random projection trees: %.4f",
                    trees.stop,
                    measured_recall,
                )
                if measured_recall >= recall:
                    return neighbors
        raise RuntimeError(
            f"{MAX_TREES} random projection trees find under {recall} of the neighbours."
        )

    return search_with_capped_duplicates(examples, group_cols, k, True, search)


def _search_trees(
    points: DataFrame,
    earlier: list[DataFrame],
    group: list[str],
    trees: range,
    k: int,
    seed: int,
    cell_rows: int,
) -> DataFrame:
    """Search each point's cell in each of ``trees`` and merge the results with the ``earlier`` neighbour lists."""
    replicated = points.withColumn(
        "tree", F.explode(F.lit(list(trees)))
    ).withColumnRenamed("features", "unprojected")
    # An extra coordinate separates distinct points whose projections collide due to floating-point rounding.
    tiebreaker = uniform(seed, "projection", "tree", "row_index") * sys.float_info.min
    projected = materialize(
        replicated.withColumn(
            "features", F.array_append(_projections(seed), tiebreaker)
        )
    )
    partitioned, _ = partition_into_cells(projected, [*group, "tree"], cell_rows)
    partitioned = partitioned.drop("features").withColumnRenamed(
        "unprojected", "features"
    )
    neighbor_lists = search_within_cells(
        partitioned, [*group, "tree", "cell"], k
    ).select("row_index", "nearest")
    return (
        reduce(DataFrame.unionByName, earlier, neighbor_lists)
        .groupBy("row_index")
        .agg(merge_neighbor_lists(k))
    )


def _projections(seed: int) -> Column:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array, trees: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        trees = np.asarray(trees)
        projected = np.zeros((len(points), DIRECTIONS))
        for tree in np.unique(trees).tolist():
            directions = make_rng(seed, "directions", tree).normal(
                size=(points.shape[1], DIRECTIONS)
            )
            directions /= np.linalg.norm(directions, axis=0)
            # Avoid matrix multiplication, whose rounding depends on a row's position in the batch.
            projected[trees == tree] = sum(
                map(np.outer, points[trees == tree].T, directions)
            )
        return to_vectors(np.nan_to_num(projected))

    return project("unprojected", "tree")


def _recall(neighbors: DataFrame, ground_truth: DataFrame) -> float:
    hit_count_sql = "sum(size(filter(nearest, entry -> entry.distance <= true_reach)))"
    sampled = skew_aware_join(neighbors, ground_truth, ["row_index"], "inner")
    return sampled.selectExpr(
        f"coalesce({hit_count_sql} / sum(size(nearest)), 1)"
    ).first()[0]
