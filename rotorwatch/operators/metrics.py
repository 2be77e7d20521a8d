"""Confusion counts and the quality measures that follow from them."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rotorwatch.functions.numbers import ColumnOrName, flag, quoted, round_half_even

_METRIC_RATIOS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = tuple(_METRIC_RATIOS)
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to rows of ``tp, fp, fn, tn``. A zero denominator gives 0."""
    quotients = [
        f"coalesce(try_divide({top}, {bottom}), 0D) AS {name}"
        for name, (top, bottom) in _METRIC_RATIOS.items()
    ]
    return confusion.selectExpr("*", *quotients)


def with_flagged_metrics(flagged: DataFrame) -> DataFrame:
    """:func:`with_metrics` for rows of ``tp`` and ``fp`` with the class sizes ``positives`` and ``negatives``."""
    return with_metrics(
        flagged.selectExpr("*", "positives - tp AS fn", "negatives - fp AS tn")
    )


def aggregate_class_counts(
    scored: DataFrame, keys: Sequence[ColumnOrName], *more: Column
) -> DataFrame:
    """Count the positive (``pos``) and other (``neg``) rows per key. The input may itself be such a tally."""
    if "pos" in scored.columns:
        counts = "sum(pos) AS pos", "sum(neg) AS neg"
    else:
        label = "true_label" if "true_label" in scored.columns else "0"
        counts = f"count_if({label} = 1) AS pos", f"count_if({label} = 0) AS neg"
    return scored.groupBy(*keys).agg(*map(F.expr, counts), *more)


def meets_threshold(score: str, threshold: float | Column | None) -> Column:
    """Whether a finite score is at or above a finite threshold. Null, which never fires, if either is missing."""
    # Two plain comparisons, which a Parquet scan can take over. NaN is ordered above infinity.
    return (F.col(score) >= threshold) & (F.col(score) < math.inf)


def threshold_of_model(thresholds: float | Mapping[str, float | None]) -> Column:
    """One threshold for all rows, or each row's by its ``model``; null for a model that has none."""
    if not isinstance(thresholds, Mapping):
        return F.lit(float(thresholds))
    choices = [
        F.when(F.col("model") == model, threshold)
        for model, threshold in thresholds.items()
    ]
    return F.coalesce(*choices, F.lit(None)).cast("double")


def apply_threshold(
    scored: DataFrame, thresholds: float | Mapping[str, float | None]
) -> DataFrame:
    """Add the ``threshold`` and the 0/1 ``predicted_label`` that it gives each score."""
    with_threshold = scored.withColumn("threshold", threshold_of_model(thresholds))
    return with_threshold.withColumn(
        "predicted_label", flag(meets_threshold("score", F.col("threshold")))
    )


def classification_metrics(
    scored: DataFrame, thresholds: float | Mapping[str, float] = 0.5
) -> DataFrame:
    """Each model's confusion counts and quality measures at its threshold."""
    counts = [
        F.expr(
            f"count_if(predicted_label = {predicted} AND true_label = {actual}) AS {name}"
        )
        for name, predicted, actual in (
            ("tp", 1, 1),
            ("fp", 1, 0),
            ("fn", 0, 1),
            ("tn", 0, 0),
        )
    ]
    return with_metrics(
        apply_threshold(scored, thresholds).groupBy("model", "threshold").agg(*counts)
    )


def round_metrics(table: DataFrame, digits: int = 4) -> DataFrame:
    """Round every floating-point column for display, halves to even."""
    floats = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return table.withColumns(
        {name: round_half_even(quoted(name), digits) for name in floats}
    )
