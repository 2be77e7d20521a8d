"""Gradient-boosted trees with log loss, configured by preset, and positive-class scores for any MLlib classifier.

First-order boosting uses MLlib. Second-order boosting, which MLlib lacks, is in :mod:`rotorwatch.models.second_order`.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.functions.vectors import map_vectors
from rotorwatch.models.growth import SecondOrderBoosting
from rotorwatch.models.losses import staged_losses
from rotorwatch.models.second_order import (
    SETTINGS_FILE,
    SecondOrderTrees,
    fit_second_order_trees,
)
from rotorwatch.models.trees import MAX_FIT_ROWS, Trees
from rotorwatch.names import BOOSTED
from rotorwatch.operators.scores import rescale
from rotorwatch.operators.split import bounded_sample
from rotorwatch.sources import filesystem
from rotorwatch.workspace import (
    ensure_checkpoint_folder,
    materialize,
    measure_size,
    new_scratch_path,
    scratch_scope,
)

log = logging.getLogger(__name__)

# Every tree level is a Spark job. Below this many rows per task, task startup overhead exceeds the compute time.
TASK_ROWS = 10_000
BINS = 64


@dataclass(frozen=True)
class Boosting:
    """First-order hyperparameters: tree count, max depth, learning rate, and row and feature subsampling rates."""

    rounds: int
    depth: int
    rate: float
    row_share: float = 1.0
    feature_share: float = 1.0


# The three supported hyperparameter presets, each named after the library it resembles.
PRESETS = {
    "xgb": SecondOrderBoosting(
        rounds=600, rate=0.05, depth=6, row_share=0.8, feature_share=0.8
    ),
    "lgbm": SecondOrderBoosting(
        rounds=700,
        rate=0.05,
        leaves=31,
        feature_share=0.8,
        min_rows=20,
        min_hessian=0.001,
    ),
    "sklearn": Boosting(rounds=300, depth=3, rate=0.08),
}
DEFAULT_PRESET = "sklearn"

Preset = str | Boosting | SecondOrderBoosting


def resolve_preset(preset: Preset) -> Boosting | SecondOrderBoosting:
    if not isinstance(preset, str):
        return preset
    if preset not in PRESETS:
        raise ValueError(
            f"Unknown boosting preset {preset!r}; choose from {', '.join(PRESETS)}."
        )
    return PRESETS[preset]


@dataclass(frozen=True)
class BoostedTrees:
    spark: SparkSession
    model: GBTClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob_gbdt``, the probability of label 1; null where ``features`` is null."""
        return positive_score(self.model, df, BOOSTED.score_column)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` and per-feature ``contributions``, which sum to the log-odds of ``prob_gbdt``."""
        explained_df = df.withColumn(
            "_parts", map_vectors(self._log_odds_trees().explain)
        )
        contributions = F.slice("_parts", 2, self.model.numFeatures)
        return explained_df.select(
            *df.columns,
            F.col("_parts")[0].alias("base_value"),
            contributions.alias("contributions"),
        )

    def _log_odds_trees(self) -> Trees:
        """Read the fitted trees from a saved copy of the model, because MLlib does not expose their nodes to Python."""
        with scratch_scope(self.spark):
            folder = new_scratch_path(self.spark)
            self.save(folder)
            nodes_by_id = {
                (tree_id, node.id): node
                for tree_id, node in self.spark.read.parquet(f"{folder}/data").collect()
            }
        # MLlib's margin is half the log-odds.
        weights = [2 * weight for weight in self.model.treeWeights]
        queue = [(tree_id, nodes_by_id[tree_id, 0]) for tree_id in range(len(weights))]
        nodes = []
        for tree_id, node in queue:
            if node.leftChild < 0:
                split = 0, math.inf, -1
            else:
                split = (
                    node.split.featureIndex,
                    node.split.leftCategoriesOrThreshold[0],
                    len(queue),
                )
                queue += [
                    (tree_id, nodes_by_id[tree_id, child_id])
                    for child_id in (node.leftChild, node.rightChild)
                ]
            nodes.append((tree_id, *split, weights[tree_id] * node.prediction))
        return Trees.from_levels(*map(np.array, zip(*nodes)))

    def gains(self) -> DataFrame:
        """Return each feature's fraction of the total split gain: ``axis, gain``."""
        importances = F.lit(self.model.featureImportances.toArray().tolist())
        return self.spark.tvf.posexplode(importances).toDF("axis", "gain")

    def loss_by_round(self, labeled_df: DataFrame, every: int = 1) -> list[float]:
        """Compute the mean log loss at intervals of ``every`` boosting rounds, in a single pass."""
        return staged_losses(self._log_odds_trees(), 0.0, labeled_df, every)

    def save(self, folder: str) -> None:
        self.model.write().session(self.spark).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        return cls(
            spark,
            GBTClassificationModel.read()
            .session(spark)
            .load(filesystem.literal_path(folder)),
        )


Booster = BoostedTrees | SecondOrderTrees


def load_boosted_trees(spark: SparkSession, folder: str) -> Booster:
    """Load a saved first-order or second-order model."""
    model_cls = (
        SecondOrderTrees
        if filesystem.exists(spark, f"{folder}/{SETTINGS_FILE}")
        else BoostedTrees
    )
    return model_cls.load(spark, folder)


def boosting_draw(seed: int) -> Column:
    """Return each row's uniform random draw. Boosting trains on the rows with the lowest draws."""
    return uniform(seed, "boosting", "row_index")


def fit_boosted_trees(
    train_df: DataFrame,
    preset: Preset = DEFAULT_PRESET,
    seed: int = 42,
    max_rows: int = MAX_FIT_ROWS,
) -> Booster:
    """Fit boosted trees to ``features`` and ``true_label`` of a materialized table, with a preset or custom settings.

    Boosting scans the training data once per tree level, so it uses at most ``max_rows`` rows, sampled by
    ``row_index``. The model does not depend on row order or partitioning.
    """
    spark = train_df.sparkSession
    settings = resolve_preset(preset)
    log.info(
        "Boosting preset: %s, %s",
        preset if isinstance(preset, str) else "custom",
        settings,
    )
    if isinstance(settings, SecondOrderBoosting):
        with scratch_scope(spark):
            sample_df = materialize(
                bounded_sample(train_df, max_rows, boosting_draw(seed))
            )
            return fit_second_order_trees(sample_df, settings, seed)
    ensure_checkpoint_folder(spark)
    estimator = GBTClassifier(
        labelCol="true_label",
        maxIter=settings.rounds,
        maxDepth=settings.depth,
        stepSize=settings.rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=(
            "all" if settings.feature_share == 1 else str(settings.feature_share)
        ),
        maxBins=BINS,
        seed=seed,
    )
    with scratch_scope(spark):
        return BoostedTrees(
            spark, estimator.fit(_deterministic_sample(train_df, max_rows, seed))
        )


def boosting_task_count(num_rows: int) -> int:
    """Return the number of tasks per pass over a sample of ``num_rows`` rows."""
    return max(1, math.ceil(num_rows / TASK_ROWS))


def _deterministic_sample(train_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample, partition and sort by each row's draw, because MLlib bins and subsamples by partition and position."""
    draws_df = train_df.select(
        "features", "true_label", boosting_draw(seed).alias("draw")
    )
    sample_df = materialize(bounded_sample(draws_df, max_rows, F.col("draw")))
    num_partitions = boosting_task_count(measure_size(sample_df).rows)
    # Checkpoint to truncate the lineage; otherwise each of the many small jobs would carry the whole query plan.
    return _with_vectors(
        sample_df.repartition(num_partitions, "draw").sortWithinPartitions(
            "draw", "true_label"
        )
    ).checkpoint()


def _with_vectors(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.select(
        array_to_vector(F.col("features")).alias("features"), "true_label"
    )


def positive_score(model: Model, df: DataFrame, name: str = "score") -> DataFrame:
    """Add a score in [0, 1] from any binary MLlib model with default column names; null where ``features`` is null.

    The score is the probability of class 1 if the model provides one. Otherwise it falls back to the margin, min-max
    scaled over ``df`` in one extra pass, and finally to the prediction itself.
    """
    filled_features = F.coalesce(
        "features", F.array_repeat(F.lit(0.0), model.numFeatures)
    )
    predictions_df = model.transform(
        df.withColumns(
            {
                "_features": F.col("features"),
                "features": array_to_vector(filled_features),
            }
        )
    )
    has_features = F.col("_features").isNotNull()
    if "probability" in predictions_df.columns:
        score = vector_to_array(F.col("probability"))[1]
    elif "rawPrediction" in predictions_df.columns:
        margin = vector_to_array(F.col("rawPrediction"))[1]
        min_margin, max_margin = (
            predictions_df.filter(has_features)
            .agg(F.min(margin), F.max(margin))
            .first()
        )
        score = rescale(margin, F.lit(min_margin), F.lit(max_margin))
    else:
        score = F.col("prediction")
    scored_df = predictions_df.withColumns(
        {name: F.when(has_features, score), "features": F.col("_features")}
    )
    return scored_df.select(*df.columns, name)
