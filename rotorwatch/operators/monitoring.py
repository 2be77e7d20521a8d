"""Monitor model performance by site, by day and across models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import bucket_index, flag, safe_divide
from rotorwatch.names import CLASSIFIERS, DETECTORS
from rotorwatch.operators.metrics import (
    CONFUSION_COLUMNS,
    apply_threshold,
    meets_threshold,
)
from rotorwatch.operators.prepare import sensor_values
from rotorwatch.operators.ranking import Ranking, ranking_quality
from rotorwatch.operators.scores import wide_scores
from rotorwatch.operators.sweeps import probability_sweep
from rotorwatch.operators.thresholds import AlertPolicy, Cutoff, pick_alert_threshold

_SITE_MODEL_KEYS = ["site_name", "model"]
_MODEL_DAY_KEYS = ["model", "read_day"]


def site_alert_thresholds(scored: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Tune a threshold per ``site_name`` and model, using only that site's rows."""
    thresholds = pick_alert_threshold(
        probability_sweep(scored, _SITE_MODEL_KEYS), policy, _SITE_MODEL_KEYS
    )
    count_exprs = "tp + fp + fn + tn AS row_count", "tp + fp AS alerts"
    return thresholds.selectExpr(
        *_SITE_MODEL_KEYS,
        "threshold",
        "policy",
        *count_exprs,
        "precision",
        "recall",
        "f1"
    )


def site_model_ranking(scored: DataFrame) -> DataFrame:
    """Compute each model's AUCs per ``site_name``, ranked by ``pr_auc``. Values equal to nine decimals are ties."""
    rank = F.row_number().over(
        Window.partitionBy("site_name").orderBy(F.round("pr_auc", 9).desc(), "model")
    )
    metrics = ranking_quality(Ranking(scored, _SITE_MODEL_KEYS))
    return metrics.select(
        *_SITE_MODEL_KEYS,
        "row_count",
        "positives",
        "roc_auc",
        "pr_auc",
        rank.alias("rank_no")
    )


def _with_read_day(scored: DataFrame) -> DataFrame:
    return scored.filter("read_at IS NOT NULL").withColumn(
        "read_day", F.col("read_at").cast("date")
    )


def daily_quality(scored: DataFrame) -> DataFrame:
    """Compute each model's AUCs and mean score per day of ``read_at``. A downward drift calls for retraining."""
    metrics = ranking_quality(Ranking(_with_read_day(scored), _MODEL_DAY_KEYS))
    return metrics.select(
        *_MODEL_DAY_KEYS, "row_count", "positives", "mean_score", "roc_auc", "pr_auc"
    )


def threshold_backtest(scored: DataFrame) -> DataFrame:
    """Run a walk-forward backtest: evaluate each day out of sample at the best-F1 threshold of all earlier days.

    Rows are first aggregated to one threshold sweep per day, so the window functions run over days, not readings.
    """
    prior_days = (
        Window.partitionBy("model", "step")
        .orderBy("read_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tp, fp, fn, tn = (F.sum(name).over(prior_days) for name in CONFUSION_COLUMNS)
    sweeps = probability_sweep(_with_read_day(scored), _MODEL_DAY_KEYS).withColumns(
        {
            "tuning_rows": tp + fp + fn + tn,
            "tuning_f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
    outcome = F.struct(
        "threshold", "tuning_rows", *CONFUSION_COLUMNS, "precision", "recall", "f1"
    )
    best = F.max_by(outcome, F.expr("struct(tuning_f1, -step)")).alias("outcome")
    return (
        sweeps.filter("tuning_rows > 0")
        .groupBy(*_MODEL_DAY_KEYS)
        .agg(best)
        .select(*_MODEL_DAY_KEYS, "outcome.*")
    )


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per model and non-empty probability bin.

    Classifiers trained on rebalanced data overestimate the risk; this shows by how much.
    """
    with_edges = scored.withColumn(
        "edges", F.lit([i / num_bins for i in range(1, num_bins)])
    )
    bin_start = (bucket_index("score", "edges", num_bins - 1) / num_bins).alias(
        "band_start"
    )
    return with_edges.groupBy("model", bin_start).agg(
        F.count("*").alias("row_count"),
        F.avg("score").alias("mean_probability"),
        F.avg("true_label").alias("positive_share"),
    )


def model_overlap(
    classifier_scores: DataFrame, detector_log: DataFrame, cutoffs: Mapping[str, Cutoff]
) -> DataFrame:
    """Count readings and positives for each observed combination of the four models' triggers."""
    models = (*CLASSIFIERS, *DETECTORS)
    thresholds = {
        model.name: cutoffs.get(model.name, Cutoff()).threshold for model in models
    }
    # Only detector scores that meet their threshold affect a combination, so filter before the shuffle.
    flagged = wide_scores(
        apply_threshold(detector_log, thresholds).filter("predicted_label = 1")
    ).drop("true_label")
    triggers = [
        flag(meets_threshold(model.score_column, thresholds[model.name])).alias(
            model.trigger_column
        )
        for model in models
    ]
    return (
        classifier_scores.join(flagged, "row_index", "left")
        .groupBy(*triggers)
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(true_label = 1) AS positives"),
        )
    )


def sensor_label_contrast(labelled: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute each sensor's class means and univariate ROC AUC from its raw values, as model-free feature importance.

    An AUC below 0.5 means that the sensor reads lower when maintenance is needed.
    """
    metrics = ranking_quality(
        Ranking(sensor_values(labelled, sensors, ["true_label"], "score"), ["sensor"])
    )
    all_sensors = labelled.sparkSession.tvf.explode(F.lit(list(sensors))).toDF("sensor")
    sensor_stats = all_sensors.join(F.broadcast(metrics), "sensor", "left").fillna(
        0, ["positives", "negatives"]
    )
    return sensor_stats.select(
        "sensor", "positives", "negatives", "positive_mean", "negative_mean", "roc_auc"
    )


def sensor_drift(
    baseline: DataFrame, recent: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Measure the drift of each sensor's finite ``recent`` values from the training ``baseline``.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between the two empirical
    CDFs. It is null if either sample is empty, and a sensor with no values in both samples is omitted.
    """
    recent_values, baseline_values = (
        sensor_values(df, sensors, [], "score").withColumn("true_label", F.lit(label))
        for df, label in ((recent, 1), (baseline, 0))
    )
    curve_points = Ranking(
        recent_values.unionByName(baseline_values), ["sensor"]
    ).points()
    aggs = (
        "sum(neg) AS baseline_values",
        "sum(pos) AS recent_values",
        "try_divide(sum(score * neg), sum(neg)) AS baseline_mean",
        "try_divide(sum(score * pos), sum(pos)) AS recent_mean",
        "max(abs(try_divide(tp, positives) - try_divide(fp, negatives))) AS distance",
    )
    return curve_points.groupBy("sensor").agg(*map(F.expr, aggs))
