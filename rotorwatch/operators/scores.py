"""Score table transformations.

Evaluation uses a long-format table, ``model, row_index, true_label, score``, that holds each finite score once.
Higher scores mean higher risk. These functions convert logged scores to and from that format.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import bucket_index, linspace, is_finite
from rotorwatch.names import CLASSIFIERS, DETECTORS, Classifier, Detector
from rotorwatch.operators.prepare import existing_columns

# Prevents division by zero when rescaling constant scores.
RESCALE_EPSILON = 1e-9


def long_scores(
    wide_df: DataFrame,
    models: Sequence[Classifier | Detector] = CLASSIFIERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot a table with one score column per model, retaining finite scores and the ``keep`` columns."""
    score_cols = [F.col(model.score_column).alias(model.name) for model in models]
    return wide_df.unpivot(
        ["row_index", "true_label", *keep], score_cols, "model", "score"
    ).filter(is_finite("score"))


def distinct_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate a score log and return its finite scores in long format."""
    return (
        score_log.select(
            "model", "row_index", *existing_columns(score_log, "true_label"), "score"
        )
        .filter(is_finite("score"))
        .distinct()
    )


def wide_scores(
    score_log: DataFrame, models: Sequence[Classifier | Detector] = DETECTORS
) -> DataFrame:
    """Pivot a score log to one row per reading and one column per model. Missing and non-finite scores are null."""
    is_finite_score = is_finite("score")
    score_cols = [
        F.max(
            F.when((F.col("model") == m.name) & is_finite_score, F.col("score"))
        ).alias(m.score_column)
        for m in models
    ]
    return score_log.groupBy("row_index").agg(
        F.max("true_label").alias("true_label"), *score_cols
    )


def attach_readings(
    df: DataFrame, readings: DataFrame, columns: Sequence[str] = ("turbine_id",)
) -> DataFrame:
    """Left join ``columns`` from ``readings`` on ``row_index``. Columns missing from ``readings`` are skipped."""
    columns = existing_columns(readings, *columns)
    return (
        df.join(readings.select("row_index", *columns), "row_index", "left")
        if columns
        else df
    )


def join_model_stats(scores_df: DataFrame, model_stats: DataFrame) -> DataFrame:
    """Broadcast join per-model statistics, whose size scales with the number of models rather than readings."""
    return scores_df.join(F.broadcast(model_stats), "model")


def score_range(scores_df: DataFrame) -> DataFrame:
    return scores_df.groupBy("model").agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )


def rescale(score: Column, low: Column, high: Column) -> Column:
    return (score - low) / (high - low + RESCALE_EPSILON)


def minmax_scores(scores_df: DataFrame) -> DataFrame:
    """Add ``scaled_score``, min-max scaled to [0, 1] per model so that probability thresholds can be applied."""
    scaled_score = rescale(F.col("score"), F.col("low"), F.col("high"))
    return (
        join_model_stats(scores_df, score_range(scores_df))
        .withColumn("scaled_score", scaled_score)
        .drop("low", "high")
    )


def score_histogram(scores_df: DataFrame, bins: int = 40) -> DataFrame:
    """Count each model's scores in equal-width bins over their range. The last bin is closed; empty bins are kept."""
    bounds = score_range(scores_df).selectExpr(
        "model",
        "if(low = high, low - 0.5, low) AS low",
        "if(low = high, high + 0.5, high) AS high",
    )
    bin_edges = bounds.select("model", linspace("low", "high", bins + 1).alias("edges"))
    bin_no = (bucket_index("score", "edges", bins) - 1).alias("bin_no")
    counts = join_model_stats(scores_df, bin_edges).groupBy("model", bin_no).count()
    all_bins = bin_edges.selectExpr(
        "model", "edges", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return all_bins.join(F.broadcast(counts), ["model", "bin_no"], "left").selectExpr(
        "model",
        "bin_no",
        "edges[bin_no] AS bin_low",
        "edges[bin_no + 1] AS bin_high",
        "coalesce(count, 0) AS row_count",
    )
