"""Isolation forests (Liu, Ting and Zhou, ICDM 2008): anomalies are isolated in fewer random splits than normal points.

By definition each tree is trained on a small uniform sample, so the model size is independent of the table size.
Sampling for all trees takes one pass, and scoring requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.draws import make_rng, uniform
from rotorwatch.functions.vectors import score_vectors, to_matrix
from rotorwatch.models.trees import TREE_COLUMNS, VALUE_SCALE, PackedTrees, Trees
from rotorwatch.names import ISOLATION
from rotorwatch.sources import filesystem

ISOLATION_TREES = 300
SAMPLE_ROWS = 256
EULER_GAMMA = 0.5772156649

# Rows are hashed into buckets of about this size. Each tree samples from enough random buckets to expect twice its
# sample size plus a margin, so it always has enough rows.
_BUCKET_ROWS = 16
_SPARE_ROWS = 64


def expected_depth(num_rows: int) -> float:
    """Return the average path length needed to isolate one of ``num_rows`` points."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + EULER_GAMMA) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest whose leaves store path lengths. Each tree has fewer than ``2 * sample_rows`` nodes."""

    spark: SparkSession
    trees: Trees
    sample_rows: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``iso_score`` in (0, 1], where higher is more anomalous; null if ``features`` is null."""
        trees = PackedTrees.of(self.trees)
        normalizer = (
            VALUE_SCALE * len(trees.roots) * (expected_depth(self.sample_rows) or 1.0)
        )
        score = score_vectors(lambda points: np.exp2(-trees.total(points) / normalizer))
        return df.withColumn(ISOLATION.score_column, score)

    def save(self, folder: str) -> None:
        table = self.trees.to_arrow(
            sample_rows=[self.sample_rows] * len(self.trees.roots)
        )
        self.spark.createDataFrame(table).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IsolationForest":
        table = spark.read.parquet(filesystem.literal_path(folder)).toArrow()
        return cls(spark, Trees.from_arrow(table), table["sample_rows"][0].as_py())


def fit_isolation_forest(
    normal: DataFrame,
    num_trees: int = ISOLATION_TREES,
    seed: int = 42,
    sample_rows: int = SAMPLE_ROWS,
) -> IsolationForest:
    """Fit each tree on the ``features`` of ``sample_rows`` rows, sampled uniformly without replacement."""
    spark = normal.sparkSession
    num_rows = normal.count()
    if not num_rows:
        raise ValueError("An isolation forest needs at least one row to learn from.")
    sample_rows = min(sample_rows, num_rows)
    num_buckets = max(1, num_rows // _BUCKET_ROWS)
    buckets_per_tree = min(
        num_buckets, math.ceil((2 * sample_rows + _SPARE_ROWS) / _BUCKET_ROWS)
    )
    sampled_buckets = [
        make_rng(seed, "buckets", tree).choice(
            num_buckets, buckets_per_tree, replace=False
        )
        for tree in range(num_trees)
    ]
    assignments = pa.table(
        {
            "tree": np.repeat(np.arange(num_trees), buckets_per_tree),
            "bucket": np.concatenate(sampled_buckets),
        }
    )

    def fit_tree(candidates: pa.Table) -> pa.Table:
        rng = make_rng(seed, "isolation", candidates["tree"][0].as_py())
        points = to_matrix(candidates.sort_by("row_index")["features"])
        return _build_isolation_tree(
            rng.choice(points, sample_rows, replace=False), rng
        ).to_arrow()

    bucket = F.floor(uniform(seed, "isolation", "row_index") * num_buckets).alias(
        "bucket"
    )
    candidates_df = normal.select("row_index", "features", bucket).join(
        F.broadcast(spark.createDataFrame(assignments)), "bucket"
    )
    num_partitions = min(num_trees, spark.sparkContext.defaultParallelism)
    trees_df = (
        candidates_df.repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, TREE_COLUMNS)
    )
    return IsolationForest(spark, Trees.from_arrow(trees_df.toArrow()), sample_rows)


def _build_isolation_tree(points: np.ndarray, rng: np.random.Generator) -> Trees:
    """Split on random non-constant features at uniform thresholds, breadth first, to depth ceil(log2(len(points)))."""
    max_depth = math.ceil(math.log2(len(points)))
    queue, nodes = [(points, 0)], []
    for node_id, (node_points, depth) in enumerate(queue):
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_axes = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_axes.size:
            nodes.append(
                (
                    0,
                    np.inf,
                    0,
                    round((depth + expected_depth(len(node_points))) * VALUE_SCALE),
                )
            )
            continue
        axis = splittable_axes[rng.integers(splittable_axes.size)]
        fraction = rng.random()
        threshold = min(
            max((1 - fraction) * low[axis] + fraction * high[axis], low[axis]),
            math.nextafter(high[axis], -math.inf),
        )
        right_mask = node_points[:, axis] > threshold
        nodes.append((axis, threshold, len(queue) - node_id, 0))
        queue += [
            (node_points[~right_mask], depth + 1),
            (node_points[right_mask], depth + 1),
        ]
    return Trees(np.zeros(1, dtype=np.intp), *map(np.array, zip(*nodes)))
