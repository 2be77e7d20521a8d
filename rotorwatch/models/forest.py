"""Random forests of fully grown trees, for one training set or for thousands of groups in one job.

Trees are trained in batches called *groves*, each within one task. Each grove takes its own sample of at most
``max_rows`` rows from its group, and each of its trees bootstraps that sample and is split by Gini impurity from the
root. Model size therefore does not grow with the data, while the forest still sees many more rows than any one tree.

A group's groves are assigned round-robin to *bundles*, work units of bounded size. A row is shuffled once per bundle
that needs it, so the rows of a small group are shuffled once regardless of the number of trees.

MLlib's forest is limited to depth 30, needs a cluster-wide pass per batch of nodes and fits one group at a time.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.draws import lowest_draws_filter, make_rng, uniform
from rotorwatch.functions.vectors import (
    group_key,
    map_vectors,
    build_output_schema,
    to_matrix,
    to_vectors,
    with_group_key,
)
from rotorwatch.models.gini import GROWN_TREE_COLUMNS, grow_trees
from rotorwatch.models.trees import (
    MAX_FIT_ROWS,
    NODE_TYPES,
    VALUE_SCALE,
    PackedTrees,
    Trees,
)
from rotorwatch.names import FOREST
from rotorwatch.operators.skew import fits_broadcast, skew_aware_join, sliced_cogroup
from rotorwatch.parallel import task_count
from rotorwatch.sources import filesystem
from rotorwatch.workspace import materialize_small, materialize, measure_size

FOREST_TREES = 400
TREES_PER_GROVE = 25
SCORED_PER_SLICE = 200_000
# Target number of bootstrap rows, summed over all trees in a bundle.
BUNDLE_ROWS = 5_000_000


@dataclass(frozen=True)
class RandomForest:
    """One forest per ``by`` group. ``trees`` has one row per group and tree.

    A single forest is broadcast once and applied map-side. Grouped forests, or one too large to broadcast, stay
    distributed and are cogrouped with the input rows, which need a unique ``key``. Both paths give identical results.
    """

    by: tuple[str, ...]
    num_trees: int
    trees: DataFrame

    def score(self, df: DataFrame, key: Sequence[str] = ("row_index",)) -> DataFrame:
        """Add ``prob_rf``, the trees' mean probability of label 1; null for rows without ``features`` or a forest."""
        scored_df = self._average(
            df,
            key,
            lambda trees, features: trees.total(features)[:, None],
            width=1,
            packed=True,
        )
        return scored_df.select(
            *df.columns, F.col("_means")[0].alias(FOREST.score_column)
        )

    def explain(self, df: DataFrame, key: Sequence[str] = ("row_index",)) -> DataFrame:
        """Add ``base_value`` and per-feature ``contributions``, which sum to ``prob_rf``."""
        num_features = self.trees.agg(F.max(F.size("gains"))).first()[0] or 0
        explained_df = self._average(df, key, Trees.explain, width=1 + num_features)
        output_cols = F.col("_means")[0].alias("base_value"), F.slice(
            "_means", 2, num_features
        ).alias("contributions")
        return explained_df.select(*df.columns, *output_cols)

    def gains(self) -> DataFrame:
        """Return the total Gini gain of the splits on each feature: ``by, axis, gain``."""
        gains_df = self.trees.select(
            *self.by, F.posexplode("gains").alias("axis", "gain")
        )
        return gains_df.groupBy(*self.by, "axis").agg(F.sum("gain").alias("gain"))

    def _average(
        self,
        df: DataFrame,
        key: Sequence[str],
        sum_fn: Callable[..., np.ndarray],
        width: int,
        packed: bool = False,
    ) -> DataFrame:
        """Add ``_means``: the ``width`` values that ``sum_fn`` sums over a subset of trees, averaged over the forest.

        ``sum_fn`` takes the trees and a feature matrix. With ``packed``, broadcast trees are :class:`PackedTrees`.
        """
        trees_cls, broadcast_trees = (
            (PackedTrees, self._shared_packed_trees)
            if packed
            else (Trees, self._shared_trees)
        )
        if broadcast_trees:
            sums_df = df.withColumn(
                "_sums",
                map_vectors(
                    lambda features: sum_fn(trees_cls(*broadcast_trees.value), features)
                ),
            )
        else:

            def score_bundle(batch: pa.Table, trees: pa.Table) -> pa.Table:
                sums = sum_fn(Trees.from_arrow(trees), to_matrix(batch["features"]))
                return batch.select(key).append_column(
                    "_sums", to_vectors(sums.astype(float))
                )

            bundle_keys = [*self.by, "bundle"]
            schema = build_output_schema(df, key, "_sums array<double>")
            features_df = df.filter("features IS NOT NULL").select(
                *key, *self.by, "features"
            )
            replicated_df = _replicate_per_bundle(self._with_bundles(features_df)).drop(
                "bundles"
            )
            nodes_df = self._with_bundles(self.trees).select(
                *self.by, F.expr("grove % bundles AS bundle"), *NODE_TYPES
            )
            partial_sums_df = sliced_cogroup(
                replicated_df,
                nodes_df,
                bundle_keys,
                key,
                SCORED_PER_SLICE,
                score_bundle,
                schema,
            )
            totals = F.array(
                *(F.sum(F.col("_sums")[position]) for position in range(width))
            )
            sums_df = df.join(
                partial_sums_df.groupBy(*key).agg(totals.alias("_sums")),
                list(key),
                "left",
            )
        return sums_df.withColumn(
            "_means",
            F.transform("_sums", lambda total: total / (self.num_trees * VALUE_SCALE)),
        )

    def _with_bundles(self, df: DataFrame) -> DataFrame:
        """Add the number of ``bundles`` in each row's forest."""
        if self.by:
            return skew_aware_join(df, self._bundle_counts, self.by, "inner")
        return df.withColumn("bundles", F.lit(self._bundle_counts.first().bundles))

    @cached_property
    def _bundle_counts(self) -> DataFrame:
        return materialize_small(
            self.trees.groupBy(*self.by).agg(
                _bundle_count(F.sum("weight"), self.num_trees).alias("bundles")
            )
        )

    @cached_property
    def _shared_trees(self) -> Broadcast | None:
        return self._broadcast(tuple)

    @cached_property
    def _shared_packed_trees(self) -> Broadcast | None:
        return self._broadcast(PackedTrees.crowned)

    def _broadcast(self, convert_fn: Callable[[Trees], tuple]) -> Broadcast | None:
        nodes_df = self.trees.select(*NODE_TYPES)
        if self.by or not fits_broadcast(nodes_df) or not (table := nodes_df.toArrow()):
            return None
        return nodes_df.sparkSession.sparkContext.broadcast(
            tuple(convert_fn(Trees.from_arrow(table)))
        )

    def save(self, folder: str) -> None:
        self.trees.write.parquet(f"{folder}/trees")
        settings = {"by": self.by, "num_trees": self.num_trees}
        filesystem.write_text(
            self.trees.sparkSession, f"{folder}/forest.json", json.dumps(settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RandomForest":
        settings = json.loads(filesystem.read_text(spark, f"{folder}/forest.json"))
        trees_df = spark.read.parquet(filesystem.literal_path(f"{folder}/trees"))
        return cls(tuple(settings["by"]), settings["num_trees"], trees_df)


def fit_random_forest(
    train_df: DataFrame,
    num_trees: int = FOREST_TREES,
    seed: int = 42,
    by: Sequence[str] = (),
    max_rows: int = MAX_FIT_ROWS,
    tasks: int | None = None,
) -> RandomForest:
    """Fit a forest to ``features`` and ``true_label`` of a materialized table, or one forest per ``by`` group.

    Each tree trains on at most ``max_rows`` rows, sampled by ``row_index``. A group's forest depends only on its own
    rows and the seed, not on row order, other groups or the number of ``tasks``.
    """
    if min(num_trees, max_rows) < 1:
        raise ValueError(
            f"A forest needs at least one tree and one row, not {num_trees} and {max_rows}."
        )
    labeled_df = train_df.select(*by, "row_index", "true_label", "features")
    num_groves = math.ceil(num_trees / TREES_PER_GROVE)
    bundle_keys = ["task", *by, "bundle"]
    if by:
        labeled_df = skew_aware_join(
            labeled_df, materialize(labeled_df.groupBy(*by).count()), by, "inner"
        )
        labeled_df = labeled_df.withColumn(
            "bundles",
            _bundle_count(F.least("count", F.lit(max_rows)) * num_trees, num_trees),
        )
    else:
        labeled_df = labeled_df.withColumns(
            {"count": F.lit(measure_size(train_df).rows), "bundles": F.lit(num_groves)}
        )
    draws = F.transform(
        F.sequence("bundle", F.lit(num_groves - 1), "bundles"),
        lambda grove_id: _draw(seed, grove_id),
    )
    # A single forest has one grove per bundle, so its filter needs no lambda and is fused with the scan by codegen.
    min_draw = F.array_min(draws) if by else _draw(seed, F.col("bundle"))
    sampled_df = (
        _replicate_per_bundle(labeled_df)
        .filter(lowest_draws_filter(min_draw, max_rows, F.col("count")))
        .drop("count")
    )

    def fit_bundle(sample: pa.Table) -> pa.Table:
        features = to_matrix(sample["features"])
        labels = np.asarray(sample["true_label"])
        tree_tables = []
        *group, bundle_id, num_bundles = group_key(sample, [*by, "bundle", "bundles"])
        for grove_id, grove_draws in zip(
            range(bundle_id, num_groves, num_bundles), to_matrix(sample["draws"]).T
        ):
            indices = np.lexsort((labels, grove_draws))[:max_rows]
            grove_size = min(TREES_PER_GROVE, num_trees - TREES_PER_GROVE * grove_id)
            trees = grow_trees(
                features[indices],
                labels[indices],
                grove_size,
                make_rng(seed, "trees", *group, grove_id),
            )
            tree_tables.append(
                trees.add_column(
                    0, "grove", pa.array([grove_id] * grove_size, pa.int32())
                )
            )
        return with_group_key(pa.concat_tables(tree_tables), sample, by)

    # Assign a group's bundles to consecutive tasks; hashing each would give some tasks several and leave others idle.
    tasks = tasks or task_count(train_df.sparkSession)
    assigned_df = sampled_df.withColumn(
        "task",
        (F.pmod(F.xxhash64(F.lit(0), *by), F.lit(tasks)) + F.col("bundle")).cast("int"),
    )
    # Add the random draws last to keep them out of the shuffle and sort.
    partitioned_df = (
        assigned_df.repartitionById(tasks, "task")
        .sortWithinPartitions(*bundle_keys)
        .withColumn("draws", draws)
    )
    trees_df = partitioned_df.groupBy(*bundle_keys).applyInArrow(
        fit_bundle,
        build_output_schema(assigned_df, by, f"grove int, {GROWN_TREE_COLUMNS}"),
    )
    return RandomForest(tuple(by), num_trees, materialize(trees_df))


def lowest_forest_draw(num_trees: int, seed: int) -> Column:
    """Return each row's minimum random draw across all groves. Each grove trains on the rows with its lowest draws."""
    return F.array_min(
        F.array(
            *(
                _draw(seed, F.lit(grove_id))
                for grove_id in range(math.ceil(num_trees / TREES_PER_GROVE))
            )
        )
    )


def _draw(seed: int, grove_id: Column) -> Column:
    return uniform(seed, "grove", grove_id, "row_index")


def _bundle_count(bootstrap_rows: Column, num_trees: int) -> Column:
    required_bundles = F.greatest(F.ceil(bootstrap_rows / BUNDLE_ROWS), F.lit(1))
    return F.least(
        required_bundles, F.lit(math.ceil(num_trees / TREES_PER_GROVE))
    ).cast("int")


def _replicate_per_bundle(df: DataFrame) -> DataFrame:
    return df.withColumn("bundle", F.expr("explode(sequence(0, bundles - 1))"))
