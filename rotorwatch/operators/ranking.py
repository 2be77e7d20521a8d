"""Exact ranking metrics: ROC and precision-recall curves, their AUCs, and threshold selection.

All metrics derive from the curve *points*: for each distinct score, the number of positive (``tp``) and negative
(``fp``) rows at or above that score. Rows are aggregated by score before sorting, so ties share a single point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import safe_divide
from rotorwatch.operators.metrics import aggregate_class_counts, with_flagged_metrics
from rotorwatch.operators.ordered import SortedRanges


class Ranking:
    """The scores of each ``by`` group, aggregated, sorted and materialized once.

    Functions in this module accept a scored DataFrame or a ``Ranking``; pass a ``Ranking`` to reuse the sort.
    """

    def __init__(self, scored: DataFrame, by: Sequence[str] = ("model",)):
        self.by = list(by)
        self._ranges = SortedRanges(
            aggregate_class_counts(scored, [*by, "score"]), by, [F.desc("score")]
        )

    @classmethod
    def of(cls, scores: "Scores") -> "Ranking":
        return scores if isinstance(scores, cls) else cls(scores)

    @property
    def tallies(self) -> DataFrame:
        """Class counts per distinct score, as ``by, score, pos, neg``."""
        return self._ranges.rows

    def points(self) -> DataFrame:
        """Return the class counts with cumulative ``tp`` and ``fp``, class totals and the next lower score's counts."""
        ranges = self._ranges
        return ranges.with_columns(
            tp=ranges.running_sum("pos"),
            fp=ranges.running_sum("neg"),
            positives=ranges.total("pos"),
            negatives=ranges.total("neg"),
            next_pos=ranges.following("pos", F.negative("score")),
            next_neg=ranges.following("neg", F.negative("score")),
        )


Scores = DataFrame | Ranking

_IS_FIRST = "tp + fp = pos + neg"


def _with_origin(
    points: DataFrame, by: Sequence[str], origin_threshold: str
) -> DataFrame:
    """Return the points as ``threshold, tp, fp``, adding an origin with no predicted positives to each group."""
    return points.selectExpr(
        "*", f"explode(if({_IS_FIRST}, array(false, true), array(false))) AS origin"
    ).selectExpr(
        *by,
        f"if(origin, {origin_threshold}, score) AS threshold",
        "if(origin, 0, tp) AS tp",
        "if(origin, 0, fp) AS fp",
        "positives",
        "negatives",
    )


def roc_curve(scores: Scores, drop_intermediate: bool = True) -> DataFrame:
    """Return ``threshold, tp, fp, tpr, fpr`` for each ROC point, plus an origin with a null threshold.

    By default, an intermediate point is dropped when the steps before and after it are equal, which does not change
    the curve's shape. A rate is null if its class is absent.
    """
    ranking = Ranking.of(scores)
    points = ranking.points()
    if drop_intermediate:
        points = points.filter(
            f"{_IS_FIRST} OR next_pos IS NULL OR next_pos != pos OR next_neg != neg"
        )
    return _with_origin(points, ranking.by, "NULL").selectExpr(
        *ranking.by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
    )


def precision_recall_curve(scores: Scores) -> DataFrame:
    """Return ``threshold, tp, fp, precision, recall`` for each distinct score.

    The endpoint, with precision 1 and recall 0, repeats the highest threshold so that both metrics can also
    be plotted against the threshold.
    """
    ranking = Ranking.of(scores)
    precision = F.expr("coalesce(try_divide(tp, tp + fp), 1D) AS precision")
    return _with_origin(ranking.points(), ranking.by, "score").select(
        *ranking.by,
        "threshold",
        "tp",
        "fp",
        precision,
        safe_divide("tp", "positives").alias("recall"),
    )


def curve_areas(
    points: DataFrame, by: Sequence[str], precision_sql: str = "tp / (tp + fp)"
) -> DataFrame:
    """Aggregate curve points to one row per group; ``precision_sql`` gives the precision for a point's positives."""
    agg_exprs = (
        "sum(pos + neg) AS row_count",
        "sum(pos) AS positives",
        "sum(neg) AS negatives",
        "sum(score * (pos + neg)) / sum(pos + neg) AS mean_score",
        "try_divide(sum(score * pos), sum(pos)) AS positive_mean",
        "try_divide(sum(score * neg), sum(neg)) AS negative_mean",
        "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc",
        f"coalesce(try_divide(sum(pos * ({precision_sql})), sum(pos)), 0D) AS pr_auc",
    )
    return points.groupBy(*by).agg(*map(F.expr, agg_exprs))


def ranking_quality(scores: Scores) -> DataFrame:
    """Compute class counts, mean scores, ``roc_auc`` and ``pr_auc`` for each group.

    ``roc_auc`` is the fraction of positive-negative pairs where the positive scores higher, counting ties as half; it
    is null if either class is absent. ``pr_auc`` is average precision (a stepwise sum); it is 0 without positives.
    """
    ranking = Ranking.of(scores)
    return curve_areas(ranking.points(), ranking.by)


def exact_operating_points(
    scores: Scores, min_precision: float = 0.5, min_recall: float = 0.9
) -> DataFrame:
    """Select three thresholds per group: best F1, lowest meeting ``min_precision``, highest meeting ``min_recall``.

    Every distinct score is a candidate. A goal that no score meets still gets a row, with null values.
    """
    ranking = Ranking.of(scores)
    point_sql = "struct(score AS threshold, tp + fp AS alerts, precision, recall, f1)"
    goal_exprs = {
        "best_f1": f"max_by({point_sql}, struct(f1, -score))",
        f"precision_{min_precision}": f"min_by({point_sql}, score) FILTER (WHERE precision >= {float(min_precision)}D)",
        f"recall_{min_recall}": f"max_by({point_sql}, score) FILTER (WHERE recall >= {float(min_recall)}D)",
    }
    points_by_goal = F.expr(
        "map("
        + ", ".join(f"'{goal}', {agg_sql}" for goal, agg_sql in goal_exprs.items())
        + ") AS picks"
    )
    selected = (
        with_flagged_metrics(ranking.points()).groupBy(*ranking.by).agg(points_by_goal)
    )
    return selected.select(
        *ranking.by, F.explode("picks").alias("goal", "point")
    ).select(*ranking.by, "goal", "point.*")


def min_cost_cutoffs(
    scores: Scores, miss_costs: Sequence[int] = (2, 5, 10, 50)
) -> DataFrame:
    """Find the threshold that minimizes ``total_cost`` for each false-negative cost, measured in inspections.

    Each alert costs one inspection, and ties are broken by highest threshold. The threshold is null when
    raising no alerts is cheapest.
    """
    ranking = Ranking.of(scores)
    # Lowering the threshold can only reduce the cost at a score with at least one positive.
    points = _with_origin(
        ranking.points().filter(f"pos > 0 OR {_IS_FIRST}"), ranking.by, "NULL"
    )
    candidates = points.withColumn(
        "miss_cost", F.explode(F.lit(list(miss_costs)))
    ).selectExpr(
        "*",
        "tp + fp AS alerts",
        "positives - tp AS missed",
        "alerts + miss_cost * missed AS total_cost",
    )
    min_cost_point = F.min(
        F.struct("total_cost", "alerts", "missed", "threshold")
    ).alias("cheapest")
    return (
        candidates.groupBy(*ranking.by, "miss_cost")
        .agg(min_cost_point)
        .select(*ranking.by, "miss_cost", "cheapest.*")
    )


def capacity_cutoffs(
    scores: Scores, budgets: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Find the lowest threshold within each alert budget (a percentage of the group's rows), with precision and recall.

    Tied scores are included or excluded together. The threshold is null if the top score alone exceeds the budget.
    """
    ranking = Ranking.of(scores)
    candidates = ranking.points().filter(
        f"{_IS_FIRST} OR 100 * (tp + fp) <= {max(budgets)} * (positives + negatives)"
    )
    candidates = candidates.withColumn("budget_pct", F.explode(F.lit(list(budgets))))
    capacity_filter = "FILTER (WHERE tp + fp <= capacity)"
    cutoffs = (
        candidates.withColumn(
            "capacity", F.expr("(positives + negatives) * budget_pct div 100")
        )
        .groupBy(*ranking.by, "budget_pct", "capacity", "positives")
        .agg(
            F.expr(f"min(score) {capacity_filter} AS threshold"),
            F.expr(f"coalesce(max(tp + fp) {capacity_filter}, 0) AS alerts"),
            F.expr(f"coalesce(max(tp) {capacity_filter}, 0) AS tp"),
        )
    )
    metrics = {
        "precision": safe_divide("tp", "alerts"),
        "recall": safe_divide("tp", "positives"),
    }
    return cutoffs.withColumns(metrics).drop("positives")
