"""Approximate ranking metrics without a global sort, for very large score logs.

Scores are counted in a few thousand bins whose edges are quantiles of the positive-class scores, so that no bin of
mixed scores spans more than 0.1% of recall. The quantiles are denser at high scores, where precision changes fastest,
and every edge has its own bin, so a heavily tied score is counted exactly. Each bin's lower end is an exact point on
the curve; only the order within a bin is lost.
"""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.operators.metrics import aggregate_class_counts
from rotorwatch.operators.ranking import curve_areas

EDGES_PER_MODEL = 2048
SKETCH_ACCURACY = 100_000


def binned_points(
    scored: DataFrame, edges_per_model: int = EDGES_PER_MODEL
) -> DataFrame:
    """Compute a curve point at each bin's minimum score. ``tied`` marks bins with a single distinct score."""
    levels = 1 - np.square(np.linspace(0, 1, edges_per_model + 1))
    # One JSON literal is far cheaper to plan than an array of thousands of literals.
    quantiles = F.percentile_approx(
        "score",
        F.from_json(F.lit(str(levels.tolist())), "array<double>"),
        SKETCH_ACCURACY,
    )
    model_quantiles = (
        scored.filter("true_label = 1").groupBy("model").agg(quantiles).collect()
    )
    edges = np.array(
        [0.0, *(edge for _, model_edges in model_quantiles for edge in model_edges)]
    )
    # Adding 0.0 normalizes -0.0 to 0.0; the bucketizer would otherwise treat them as distinct.
    splits = np.unique([-np.inf, *edges, *np.nextafter(edges, np.inf), np.inf]) + 0.0
    bucketizer = Bucketizer(splits=splits.tolist(), inputCol="score", outputCol="bin")
    bins = aggregate_class_counts(
        bucketizer.transform(
            scored.withColumn("score", F.col("score") + 0.0)
        ).withMetadata("bin", {}),
        ["model", "bin"],
        F.min("score").alias("score"),
        F.expr("min(score) = max(score) AS tied"),
    )
    model_window = Window.partitionBy("model")
    cumulative_window = model_window.orderBy(F.desc("bin"))
    return bins.withColumns(
        {
            "tp": F.sum("pos").over(cumulative_window),
            "fp": F.sum("neg").over(cumulative_window),
            "positives": F.sum("pos").over(model_window),
            "negatives": F.sum("neg").over(model_window),
        }
    )


def approx_ranking_quality(
    scored: DataFrame, edges_per_model: int = EDGES_PER_MODEL
) -> DataFrame:
    """Return each model's exact class counts, with ``roc_auc`` within 0.002 and ``pr_auc`` within 0.005 by default."""
    # In a bin of mixed scores, assume that the average positive ranks at the midpoint.
    precision_sql = "if(tied OR pos = 0, tp / (tp + fp), (tp - (pos - 1) / 2) / (tp + fp - (pos + neg - 1) / 2))"
    auc_metrics = curve_areas(
        binned_points(scored, edges_per_model), ["model"], precision_sql
    )
    return auc_metrics.select("model", "positives", "negatives", "roc_auc", "pr_auc")


def plot_sized_curves(scored: DataFrame, steps: int = 200) -> DataFrame:
    """Downsample each model's ROC and PR curves to ``steps + 1`` evenly spaced rates; null if a class is missing.

    ``tpr_at_fpr`` is the best true-positive rate at a false-positive rate of at most ``rate``, and
    ``precision_at_recall`` the best precision at a recall of at least ``rate``.
    """
    # A point applies to the ROC curve from its FPR step onwards, and to the PR curve up to its recall step.
    points_sql = f"""array(
        struct(ceil({steps} * fp / greatest(negatives, 1)), try_divide(tp, positives), double(NULL)),
        struct(floor({steps} * tp / greatest(positives, 1)), double(NULL), tp / (tp + fp)))"""
    grid_sql = (
        f"transform(sequence(0L, {steps}L), step -> struct(step + 0, 0D, double(NULL)))"
    )
    step_points = binned_points(scored).selectExpr(
        "model",
        "positives > 0 AND negatives > 0 AS both_classes",
        f"inline(if(tp + fp = pos + neg, concat({points_sql}, {grid_sql}), {points_sql})) AS (step, tpr, precision)",
    )
    per_step = step_points.groupBy("model", "both_classes", "step").agg(
        F.max("tpr").alias("tpr"), F.max("precision").alias("precision")
    )
    return per_step.selectExpr(
        "model",
        "int(step) AS step",
        f"step / {steps} AS rate",
        "if(both_classes, max(tpr) OVER (PARTITION BY model ORDER BY step), NULL) AS tpr_at_fpr",
        "if(both_classes, max(precision) OVER (PARTITION BY model ORDER BY step DESC), NULL) AS precision_at_recall",
    )
