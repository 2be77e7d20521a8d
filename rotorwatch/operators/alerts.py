"""Maintenance alerts from classifier scores. Applying precomputed cutoffs is stateless, so it also works on streams."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.messages import triggered_by
from rotorwatch.functions.numbers import finite_or_null, flag, quoted
from rotorwatch.names import BOOSTED, CLASSIFIERS, FOREST, Classifier
from rotorwatch.operators.metrics import apply_threshold, meets_threshold
from rotorwatch.operators.prepare import existing_columns
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.sweeps import probability_sweep
from rotorwatch.operators.thresholds import (
    BEST_F1,
    DEFAULT_THRESHOLD,
    AlertPolicy,
    Cutoff,
    classifier_cutoffs,
)

Cutoffs = Mapping[str, Cutoff]

DEFAULT_CUTOFFS = {
    model.name: Cutoff(DEFAULT_THRESHOLD, "default") for model in CLASSIFIERS
}

# An alert is identified by its run and its row index in that run's export.
ALERT_KEY_COLUMNS = ("run_id", "row_index")


def tune_classifier_cutoffs(
    scores: DataFrame, policy: AlertPolicy = BEST_F1
) -> dict[str, Cutoff]:
    """Tune both classifiers' cutoffs in one pass over a table with ``true_label, prob_rf, prob_gbdt``."""
    return classifier_cutoffs(probability_sweep(long_scores(scores)), policy)


def model_alert_condition(model: Classifier, cutoffs: Cutoffs) -> Column:
    return meets_threshold(
        model.score_column, cutoffs.get(model.name, Cutoff()).threshold
    )


def any_model_alert_condition(cutoffs: Cutoffs) -> Column:
    return model_alert_condition(FOREST, cutoffs) | model_alert_condition(
        BOOSTED, cutoffs
    )


def with_triggers(scores: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add each classifier's 0/1 trigger, threshold and policy, and ``triggered_by``, which is null if none fires."""
    conditions = {
        model.short: model_alert_condition(model, cutoffs) for model in CLASSIFIERS
    }
    columns = {"triggered_by": triggered_by(conditions)}
    for model in CLASSIFIERS:
        cutoff = cutoffs.get(model.name, Cutoff())
        columns[model.trigger_column] = flag(conditions[model.short])
        columns[model.threshold_column] = F.lit(cutoff.threshold).cast("double")
        columns[model.policy_column] = F.lit(cutoff.policy).cast("string")
    return scores.withColumns(columns)


def union_alerts(scores: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return one row per reading flagged by either classifier, with the triggering models, thresholds and policies."""
    return with_triggers(
        scores.filter(any_model_alert_condition(cutoffs)), cutoffs
    ).select(
        "row_index",
        "true_label",
        *(
            finite_or_null(model.score_column).alias(model.score_column)
            for model in CLASSIFIERS
        ),
        *(model.trigger_column for model in CLASSIFIERS),
        *existing_columns(scores, "turbine_id"),
        "triggered_by",
        *(model.threshold_column for model in CLASSIFIERS),
        *(model.policy_column for model in CLASSIFIERS),
    )


def model_alerts(scores: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return one row per classifier and flagged reading."""
    turbine_columns = existing_columns(scores, "turbine_id")
    thresholds = {model: cutoff.threshold for model, cutoff in cutoffs.items()}
    predictions = apply_threshold(
        long_scores(
            scores.filter(any_model_alert_condition(cutoffs)), keep=turbine_columns
        ),
        thresholds,
    )
    return predictions.filter("predicted_label = 1").selectExpr(
        "model",
        "row_index",
        "score AS predicted_prob",
        "predicted_label",
        "true_label",
        *turbine_columns,
    )


def trigger_counts() -> list[Column]:
    """Return aggregate expressions that count each classifier's alerts: ``rf_alerts`` and ``gbdt_alerts``."""
    return [
        F.expr(f"count_if({model.trigger_column} = 1) AS {model.key}_alerts")
        for model in CLASSIFIERS
    ]


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Return one row of union alert counts: per model, for both models, and in total (the number of messages)."""
    both_count = F.expr("count_if(rf_trigger = 1 AND gbdt_trigger = 1) AS both_alerts")
    return alerts.agg(*trigger_counts(), both_count, F.count("*").alias("union_alerts"))


def latest_alerts(feed: DataFrame) -> DataFrame:
    """Deduplicate alerts, keeping the latest export. Duplicates and older exports are dropped before the shuffle."""
    value_columns = [
        quoted(name) for name in feed.columns if name not in ALERT_KEY_COLUMNS
    ]
    latest = feed.groupBy(*ALERT_KEY_COLUMNS).agg(
        F.max_by(F.struct(*value_columns), "exported_at").alias("latest")
    )
    return latest.select(*ALERT_KEY_COLUMNS, "latest.*")
