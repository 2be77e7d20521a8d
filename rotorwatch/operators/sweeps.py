"""Threshold sweeps: confusion counts and metrics at every threshold of a grid, from a single aggregation.

Input rows are never replicated per threshold. Each is counted once, bucketed by the number of thresholds its score
meets, and the sweep is then summed from those few bucket counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import bucket_index, linspace
from rotorwatch.operators.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    aggregate_class_counts,
    with_flagged_metrics,
)
from rotorwatch.operators.ranking import Ranking
from rotorwatch.operators.scores import join_model_stats
from rotorwatch.workspace import materialize_small

# Classifier thresholds 0.05, 0.10, ..., 0.95, each the closest double to its decimal value.
PROBABILITY_GRID = tuple(step / 20 for step in range(1, 20))

# Number of detector thresholds, evenly spaced between the scores at these two percentiles.
SCORE_CUTOFFS = 31
SCORE_PERCENTILES = (5, 95)

SKETCH_ACCURACY = 10_000
# With at least SKETCH_ACCURACY scores, approximate quantiles this far to either side bracket the exact percentile.
_QUANTILE_MARGIN = 10 / SKETCH_ACCURACY


def _literal_grid(grid: Sequence[float]) -> Column:
    return F.expr(
        f"array({', '.join(f'{float(threshold)!r}D' for threshold in sorted(grid))})"
    )


def probability_levels(
    scores_df: DataFrame,
    by: Sequence[str] = ("model",),
    grid: Sequence[float] = PROBABILITY_GRID,
) -> DataFrame:
    """Return class counts per group and ``level`` (the number of thresholds met). ``scores_df`` may be a stream."""
    return _levels(scores_df.withColumn("grid", _literal_grid(grid)), by, len(grid))


def sweep_probability_levels(
    level_counts: DataFrame,
    by: Sequence[str] = ("model",),
    grid: Sequence[float] = PROBABILITY_GRID,
) -> DataFrame:
    """Build the threshold sweep from the output of :func:`probability_levels`."""
    return _sweep(
        _collect_levels(level_counts, by).withColumn("grid", _literal_grid(grid)), by
    )


def probability_sweep(
    scores_df: DataFrame,
    by: Sequence[str] = ("model",),
    grid: Sequence[float] = PROBABILITY_GRID,
) -> DataFrame:
    """Return ``step, threshold``, confusion counts and metrics per group and threshold, even if nothing is flagged."""
    return sweep_probability_levels(probability_levels(scores_df, by, grid), by, grid)


def percentile_grid(
    scores_df: DataFrame,
    percentiles: tuple[float, float] = SCORE_PERCENTILES,
    num_thresholds: int = SCORE_CUTOFFS,
) -> DataFrame:
    """Return ``model, step, threshold``, evenly spaced between two exact, linearly interpolated percentiles."""
    grids = _exact_grids(scores_df, percentiles, num_thresholds)
    return grids.select("model", F.posexplode("grid").alias("step", "threshold"))


def score_sweep(
    scores_df: DataFrame,
    percentiles: tuple[float, float] = SCORE_PERCENTILES,
    num_thresholds: int = SCORE_CUTOFFS,
    ranking: Ranking | None = None,
) -> DataFrame:
    """Sweep each model over its :func:`percentile_grid` in three aggregation passes over ``scores_df``.

    Scores outside the grid's range are also counted. A precomputed ``ranking`` is reused for the percentiles if given.
    """
    return _sweep_grids(
        scores_df,
        _exact_grids(scores_df, percentiles, num_thresholds, ranking),
        num_thresholds,
    )


def approx_score_sweep(
    scores_df: DataFrame,
    percentiles: tuple[float, float] = SCORE_PERCENTILES,
    num_thresholds: int = SCORE_CUTOFFS,
) -> DataFrame:
    """Run a two-pass :func:`score_sweep` with approximate grid bounds. The counts at each threshold are exact."""
    approx_percentiles = F.percentile_approx(
        "score", [percent / 100 for percent in percentiles], SKETCH_ACCURACY
    )
    bounds = scores_df.groupBy("model").agg(approx_percentiles.alias("ends"))
    grids = bounds.select(
        "model", linspace("ends[0]", "ends[1]", num_thresholds).alias("grid")
    )
    return _sweep_grids(scores_df, grids, num_thresholds)


def _clamp_to_percentile_brackets(
    scores_df: DataFrame, percentiles: tuple[float, float]
) -> DataFrame:
    """Clamp scores that are far from both percentiles to the edge of a narrow bracket around one of them.

    This preserves sort order, and therefore the percentiles, while collapsing all but 0.4% of scores into a few values.
    """
    quantiles = [
        min(1.0, max(0.0, percent / 100 + offset))
        for percent in percentiles
        for offset in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    brackets = scores_df.groupBy("model").agg(
        F.percentile_approx("score", quantiles, SKETCH_ACCURACY).alias("ends"),
        F.count("*").alias("size"),
    )
    clamp_sql = f"""CASE WHEN size < {SKETCH_ACCURACY} THEN score
                        WHEN score > ends[1] AND score < ends[2] THEN ends[1]
                        ELSE least(greatest(score, ends[0]), ends[3]) END AS score"""
    return join_model_stats(scores_df, brackets).selectExpr("model", clamp_sql)


def _exact_grids(
    scores_df: DataFrame,
    percentiles: tuple[float, float],
    num_thresholds: int,
    ranking: Ranking | None = None,
) -> DataFrame:
    """Build each model's grid from cumulative counts, as Spark's exact ``percentile`` holds all values in one task."""
    if not 0 <= percentiles[0] <= percentiles[1] <= 100:
        raise ValueError(
            f"Percentiles must rise within 0 to 100, unlike {percentiles}."
        )

    def interpolate_percentile(percent: float) -> Column:
        position = f"(size - 1) * {float(percent)}D / 100"
        lower, upper = (
            f"max(score) FILTER (WHERE size - tp - fp <= {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
        )

    ranking = ranking or Ranking(_clamp_to_percentile_brackets(scores_df, percentiles))
    points = ranking.points().withColumn("size", F.expr("positives + negatives"))
    low, high = map(interpolate_percentile, percentiles)
    bounds = points.groupBy("model", "size").agg(low.alias("low"), high.alias("high"))
    return bounds.select("model", linspace("low", "high", num_thresholds).alias("grid"))


def _sweep_grids(
    scores_df: DataFrame, grids: DataFrame, num_thresholds: int
) -> DataFrame:
    # Materialize so both joins see the same thresholds: approximate percentiles can differ between evaluations.
    grids = materialize_small(grids)
    level_counts = _levels(
        join_model_stats(scores_df, grids), ["model"], num_thresholds
    )
    return _sweep(
        join_model_stats(_collect_levels(level_counts, ["model"]), grids), ["model"]
    )


def _levels(scores_df: DataFrame, by: Sequence[str], num_thresholds: int) -> DataFrame:
    return aggregate_class_counts(
        scores_df, [*by, bucket_index("score", "grid", num_thresholds).alias("level")]
    )


def _collect_levels(level_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect level counts into one row per group. The array length is at most the number of thresholds plus one."""
    return level_counts.groupBy(*by).agg(
        F.expr("collect_list(struct(level, pos, neg)) AS levels"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )


def _sweep(collected_levels: DataFrame, by: Sequence[str]) -> DataFrame:
    format_flagged_count = "aggregate(levels, 0L, (rows, entry) -> rows + if(entry.level > step, entry.{}, 0)) AS {}".format
    thresholds = collected_levels.selectExpr(
        "*", "posexplode(grid) AS (step, threshold)"
    )
    counts = thresholds.selectExpr(
        "*", format_flagged_count("pos", "tp"), format_flagged_count("neg", "fp")
    )
    return with_flagged_metrics(counts).select(
        *by, "step", "threshold", *CONFUSION_COLUMNS, *METRICS
    )
