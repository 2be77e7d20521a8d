"""Select thresholds from a sweep and compare models at the selected thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.names import CLASSIFIERS
from rotorwatch.operators.metrics import CONFUSION_COLUMNS, METRICS
from rotorwatch.operators.scores import join_model_stats
from rotorwatch.operators.sweeps import PROBABILITY_GRID

POLICIES = ("best_f1", "min_precision")
DEFAULT_THRESHOLD = 0.5
PRECISION_FLOORS = (0.3, 0.5)

_SWEEP_ROW = f"struct(step, threshold, {', '.join(CONFUSION_COLUMNS + METRICS)})"


def _best_f1() -> Column:
    """Aggregate a sweep to the row with the highest F1, breaking ties by lowest threshold."""
    return F.expr(f"max_by({_SWEEP_ROW}, struct(f1, -step))")


def _best_recall(floor: float) -> Column:
    """Aggregate a sweep to the row with the highest recall at precision >= ``floor``, or null if none qualifies.

    Recall never increases with the threshold, so this is the lowest qualifying threshold.
    """
    return F.expr(
        f"min_by({_SWEEP_ROW}, step) FILTER (WHERE precision >= {float(floor)!r}D)"
    )


@dataclass(frozen=True)
class AlertPolicy:
    """Threshold selection policy: ``best_f1``, or ``min_precision`` to maximise recall subject to a precision floor."""

    name: str = "best_f1"
    min_precision: float = 0.5

    def __post_init__(self) -> None:
        if self.name not in POLICIES:
            raise ValueError(
                f"Unknown alert policy {self.name!r}; choose from {', '.join(POLICIES)}."
            )

    @property
    def f1_tag(self) -> str:
        """The policy tag recorded when the threshold is selected by F1."""
        return "best_f1" if self.name == "best_f1" else "fallback_best_f1"

    def pick(self) -> Column:
        """Aggregate a sweep to the selected row, tagged with the ``policy`` that was actually applied."""
        best_f1_row = _best_f1().withField("policy", F.lit(self.f1_tag))
        if self.name == "best_f1":
            return best_f1_row
        policy_tag = F.lit(f"min_precision>={float(self.min_precision)}")
        return F.coalesce(
            _best_recall(self.min_precision).withField("policy", policy_tag),
            best_f1_row,
        )


BEST_F1 = AlertPolicy()


class Cutoff(NamedTuple):
    """A model's alert threshold and the policy that selected it. A model with no threshold never alerts."""

    threshold: float | None = None
    policy: str | None = None


def pick_alert_threshold(
    sweep: DataFrame,
    policy: AlertPolicy = BEST_F1,
    group_cols: Sequence[str] = ("model",),
) -> DataFrame:
    """Return each group's selected sweep row, falling back to best F1 if no threshold meets the precision floor."""
    return (
        sweep.groupBy(*group_cols)
        .agg(policy.pick().alias("pick"))
        .select(*group_cols, "pick.*")
    )


def min_precision_threshold(
    sweep: DataFrame, floor: float, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Return each group's sweep row with the highest recall at precision >= ``floor``, omitting groups with none."""
    selected = sweep.groupBy(*group_cols).agg(_best_recall(floor).alias("pick"))
    return selected.filter("pick IS NOT NULL").select(*group_cols, "pick.*")


def compare_policies(
    sweep: DataFrame, policies: Mapping[str, AlertPolicy]
) -> DataFrame:
    """Return the selected sweep row for each model and policy, with the policy's key in ``setting``."""
    return _select_named_thresholds(
        sweep, "setting", {name: policy.pick() for name, policy in policies.items()}
    )


def _select_named_thresholds(
    sweep: DataFrame, name_column: str, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    rows_by_name = F.map_from_arrays(
        F.lit(list(agg_exprs)), F.array(*agg_exprs.values())
    ).alias("picks")
    selected = (
        sweep.groupBy("model")
        .agg(rows_by_name)
        .select("model", F.explode("picks").alias(name_column, "pick"))
    )
    return selected.select("model", name_column, "pick.*")


def tuned_cutoffs(sweep: DataFrame, policy: AlertPolicy = BEST_F1) -> dict[str, Cutoff]:
    """Collect each model's cutoff to the driver so that the alert filter can be pushed down to the scan."""
    rows = (
        pick_alert_threshold(sweep, policy)
        .select("model", "threshold", "policy")
        .collect()
    )
    return {row.model: Cutoff(row.threshold, row.policy) for row in rows}


def classifier_cutoffs(
    sweep: DataFrame, policy: AlertPolicy = BEST_F1
) -> dict[str, Cutoff]:
    """Return :func:`tuned_cutoffs` for both classifiers. If one has no scores, all thresholds tie and the lowest is used."""
    default_cutoffs = {
        model.name: Cutoff(PROBABILITY_GRID[0], policy.f1_tag) for model in CLASSIFIERS
    }
    return default_cutoffs | tuned_cutoffs(sweep, policy)


def floor_prefix(floor: float) -> str:
    """Return the column prefix that :func:`top_thresholds` uses for a precision floor, e.g. ``p30`` for 0.3."""
    return f"p{floor * 100:g}".replace(".", "_")


def top_thresholds(
    sweep: DataFrame, floors: Sequence[float] = PRECISION_FLOORS
) -> DataFrame:
    """Return one row of recommendations per model: best F1 and best recall at each precision floor (null if unmet)."""
    best_recall_exprs = [
        _best_recall(floor).alias(floor_prefix(floor)) for floor in floors
    ]
    return (
        sweep.groupBy("model")
        .agg(_best_f1().alias("best"), *best_recall_exprs)
        .selectExpr(
            "model",
            "best.threshold AS best_f1_threshold",
            "best.f1 AS best_f1",
            "best.precision AS best_f1_precision",
            "best.recall AS best_f1_recall",
            *(
                f"{p}.{name} AS {p}_{name}"
                for p in map(floor_prefix, floors)
                for name in ("threshold", "recall", "f1")
            ),
        )
    )


def mark_best(sweep: DataFrame) -> DataFrame:
    """Add an ``is_best`` flag that is 1 on each model's best-F1 row."""
    f1_rank = F.row_number().over(
        Window.partitionBy("model").orderBy(F.desc("f1"), "step")
    )
    return sweep.withColumn("is_best", (f1_rank == 1).cast("int"))


def supervised_results(sweep: DataFrame, auc_metrics: DataFrame) -> DataFrame:
    """Return six metrics per classifier at the default and best-F1 thresholds, ranked by F1.

    ``auc_metrics`` is the output of ``ranking_quality``. Both rows are kept even if the two thresholds are equal.
    """
    default_row = F.expr(
        f"max({_SWEEP_ROW}) FILTER (WHERE threshold = {DEFAULT_THRESHOLD})"
    )
    operating_points = _select_named_thresholds(
        sweep, "operating_point", {"default": default_row, "best_f1": _best_f1()}
    )
    # Cast to DECIMAL so that the separator is a point in every locale, which %.2f does not guarantee.
    result_name = F.expr(
        "concat(model, '@', CAST(threshold AS DECIMAL(3, 2))) AS result_name"
    )
    return _rank_by_f1(
        operating_points, auc_metrics, ["model", "operating_point"]
    ).select(
        "model",
        "operating_point",
        result_name,
        *METRICS,
        "roc_auc",
        "pr_auc",
        "rank_no",
    )


def anomaly_results(sweep: DataFrame, auc_metrics: DataFrame) -> DataFrame:
    """Return six metrics per detector at its best-F1 threshold ``best_thr``, ranked by F1."""
    return _rank_by_f1(pick_alert_threshold(sweep), auc_metrics, ["model"]).select(
        "model",
        *METRICS,
        "roc_auc",
        "pr_auc",
        F.col("threshold").alias("best_thr"),
        "rank_no",
    )


def _rank_by_f1(
    operating_points: DataFrame, auc_metrics: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add ROC AUC, PR AUC and ``rank_no`` by descending F1. The sorted array has at most two rows per model."""
    results = join_model_stats(
        operating_points, auc_metrics.select("model", "roc_auc", "pr_auc")
    )
    entry = F.struct(
        F.negative("f1"), *tie_breakers, F.struct(*results.columns).alias("result")
    )
    sorted_entries = results.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return sorted_entries.select(F.posexplode("entries.result")).selectExpr(
        "col.*", "pos + 1 AS rank_no"
    )
