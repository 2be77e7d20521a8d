"""Queries that evaluate logged scores: ROC and precision-recall curves, AUC, threshold sweeps and threshold tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.operators import binned, metrics, ranking, scores, sweeps, thresholds
from rotorwatch.operators.metrics import METRICS
from rotorwatch.operators.thresholds import BEST_F1, AlertPolicy
from rotorwatch.parallel import run_concurrently
from rotorwatch.plans import exports
from rotorwatch.queries.inputs import (
    PRECISION_FLOOR,
    all_scores,
    all_sweeps,
    classifier_scores,
    export,
    materialized_detector_scores,
)
from rotorwatch.sources.tables import read_table
from rotorwatch.workspace import materialize_small


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each classifier's confusion matrix counts and metrics at ``threshold``."""
    return metrics.classification_metrics(classifier_scores(spark, data_dir), threshold)


def predicted_labels(
    spark: SparkSession, data_dir: str, policy: AlertPolicy = BEST_F1
) -> DataFrame:
    """Return each classifier score with its binary prediction at the model's tuned threshold."""
    scores_df = classifier_scores(spark, data_dir)
    cutoffs = thresholds.tuned_cutoffs(sweeps.probability_sweep(scores_df), policy)
    predictions = metrics.apply_threshold(
        scores_df, {model: cutoff.threshold for model, cutoff in cutoffs.items()}
    )
    return predictions.select(
        "model", "row_index", "true_label", "score", "threshold", "predicted_label"
    )


def probability_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each classifier's precision-recall trade-off across 19 thresholds."""
    sweep = materialize_small(
        sweeps.probability_sweep(classifier_scores(spark, data_dir))
    )
    export(spark, exports.classifier_sweeps(sweep), out_dir, "probability_sweep")
    return sweep.select("model", "step", "threshold", *METRICS)


def _unlabelled_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.distinct_scores(
        read_table(spark, data_dir, "detector_scores").drop("true_label")
    )


def percentile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 31 candidate cutoffs per detector between its exact 5th and 95th score percentiles. Requires no labels."""
    return sweeps.percentile_grid(materialized_detector_scores(spark, data_dir))


def score_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each detector's precision-recall trade-off across its 31 cutoffs."""
    sweep = materialize_small(
        sweeps.score_sweep(materialized_detector_scores(spark, data_dir))
    )
    export(spark, exports.detector_sweeps(sweep), out_dir, "score_sweep")
    return sweep.select("model", "step", "threshold", *METRICS)


def approx_score_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`score_sweep` with approximate percentiles, which saves a pass over a very large score log."""
    sweep = sweeps.approx_score_sweep(materialized_detector_scores(spark, data_dir))
    return sweep.select(
        "model", "step", F.expr("tp + fp + fn + tn AS row_count"), "threshold", *METRICS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each detector's scores in 40 equal-width bins to show the anomalous right tail."""
    return scores.score_histogram(_unlabelled_detector_scores(spark, data_dir))


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each detector's scores to the range [0, 1]."""
    return scores.minmax_scores(_unlabelled_detector_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for all four models."""
    return ranking.roc_curve(all_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score for all four models."""
    return ranking.precision_recall_curve(all_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, which measures how well it ranks failing readings above healthy ones."""
    return ranking.ranking_quality(all_scores(spark, data_dir)).select(
        "model", "positives", "negatives", "roc_auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact PR AUC, the more informative ranking metric when failures are rare."""
    return ranking.ranking_quality(all_scores(spark, data_dir)).select(
        "model", "row_count", "positives", "pr_auc"
    )


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC (within 0.002) and PR AUC (within 0.005) without a sort."""
    return binned.approx_ranking_quality(all_scores(spark, data_dir))


def plot_sized_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each model's ROC and precision-recall curves at 201 rates for plotting."""
    return binned.plot_sized_curves(all_scores(spark, data_dir))


def exact_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all scores for each model's best cutoffs for F1, a precision target of 0.5 and a recall target of 0.9."""
    return ranking.exact_operating_points(all_scores(spark, data_dir))


def capacity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cutoff and detected failures at inspection capacities of 1%, 2%, 5% and 10% of readings."""
    return ranking.capacity_cutoffs(all_scores(spark, data_dir))


def cheapest_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum-cost cutoff when a missed failure costs as much as 2, 5, 10 or 50 inspections."""
    return ranking.min_cost_cutoffs(all_scores(spark, data_dir))


def top_thresholds_supervised(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend three thresholds per classifier: best F1, and best recall at a minimum precision of 0.3 and 0.5."""
    top_df = materialize_small(
        thresholds.top_thresholds(
            sweeps.probability_sweep(classifier_scores(spark, data_dir))
        )
    )
    export(
        spark,
        exports.threshold_recommendations(top_df, "supervised"),
        out_dir,
        "top_thresholds_supervised",
    )
    return top_df


def top_thresholds_anomaly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend three cutoffs per detector: best F1, and best recall at a minimum precision of 0.3 and 0.5."""
    top_df = materialize_small(
        thresholds.top_thresholds(
            sweeps.score_sweep(materialized_detector_scores(spark, data_dir))
        )
    )
    export(
        spark,
        exports.threshold_recommendations(top_df, "anomaly"),
        out_dir,
        "top_thresholds_anomaly",
    )
    return top_df


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-F1 threshold and its confusion matrix counts for all four models."""
    return thresholds.pick_alert_threshold(all_sweeps(spark, data_dir)).drop("policy")


def min_precision_threshold(
    spark: SparkSession, data_dir: str, floor: float = 0.5
) -> DataFrame:
    """Return each model's highest-recall threshold with precision of at least ``floor``, omitting models with none."""
    return thresholds.min_precision_threshold(all_sweeps(spark, data_dir), floor)


def pick_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's alert threshold under three policies: best F1 and minimum precision of 0.5 and 0.99."""
    policies = {
        "best_f1": BEST_F1,
        "floor_0.5": PRECISION_FLOOR,
        "floor_0.99": AlertPolicy("min_precision", 0.99),
    }
    thresholds_df = thresholds.compare_policies(
        sweeps.probability_sweep(classifier_scores(spark, data_dir)), policies
    )
    return thresholds_df.select(
        "model", "setting", "threshold", "policy", "precision", "recall", "f1"
    )


def supervised_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate both classifiers on six metrics at the default and tuned thresholds."""
    results = materialize_small(_classifier_results(spark, data_dir))
    export(spark, exports.classifier_results(results), out_dir, "supervised_results")
    return results


def rounded_results(spark: SparkSession, data_dir: str, digits: int = 4) -> DataFrame:
    """Return :func:`supervised_results` rounded for display, using half-even rounding."""
    return metrics.round_metrics(_classifier_results(spark, data_dir), digits)


def _classifier_results(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = ranking.Ranking(classifier_scores(spark, data_dir))
    return thresholds.supervised_results(
        sweeps.probability_sweep(ranked.tallies), ranking.ranking_quality(ranked)
    )


def anomaly_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate both detectors on six metrics, each at its best cutoff."""
    scores_df = materialized_detector_scores(spark, data_dir)
    sweep, auc_df = run_concurrently(
        spark,
        [
            lambda: sweeps.score_sweep(scores_df),
            lambda: ranking.ranking_quality(scores_df),
        ],
    )
    results = materialize_small(thresholds.anomaly_results(sweep, auc_df))
    export(spark, exports.detector_results(results), out_dir, "anomaly_results")
    return results
