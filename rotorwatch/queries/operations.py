"""Queries that monitor production models by site, over time, and against inspection results."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators import alerts, feedback, monitoring, policies
from rotorwatch.operators.prepare import numeric_features
from rotorwatch.operators.scores import attach_readings, long_scores
from rotorwatch.operators.sites import with_site
from rotorwatch.operators.thresholds import tuned_cutoffs
from rotorwatch.operators.uploads import readable_uploads, typed_records
from rotorwatch.plans import stores
from rotorwatch.queries.inputs import (
    PRECISION_FLOOR,
    RUN_TIME,
    all_sweeps,
    classifier_scores,
    detector_scores,
    output_folder,
)
from rotorwatch.sources.tables import read_table


def site_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select an alert threshold per classifier and site, targeting a minimum precision of 0.5."""
    scores_df = with_site(
        classifier_scores(spark, data_dir, ["turbine_id"]),
        read_table(spark, data_dir, "turbines"),
    )
    return monitoring.site_alert_thresholds(scores_df, PRECISION_FLOOR)


def site_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four models by PR AUC at each site."""
    readings_df = read_table(spark, data_dir, "classifier_scores")
    detector_df = attach_readings(detector_scores(spark, data_dir), readings_df)
    scores_df = long_scores(readings_df, keep=["turbine_id"]).unionByName(detector_df)
    return monitoring.site_model_ranking(
        with_site(scores_df, read_table(spark, data_dir, "turbines"))
    )


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ROC AUC and PR AUC for each classifier."""
    return monitoring.daily_quality(classifier_scores(spark, data_dir, ["read_at"]))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's metrics using the threshold tuned on all preceding days."""
    return monitoring.threshold_backtest(
        classifier_scores(spark, data_dir, ["read_at"])
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted probabilities with the observed positive rate in ten bins."""
    return monitoring.calibration(classifier_scores(spark, data_dir))


def upload_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-sensor drift between the training readings and readable uploads, as an early retraining signal."""
    readings_df = read_table(spark, data_dir, "readings")
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    sensors = numeric_features(readings_df)
    return monitoring.sensor_drift(
        readings_df, typed_records(readable_uploads(uploads_df), sensors), sensors
    )


def detector_classifier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert overlap among the four models at their best-F1 thresholds, showing failures only detectors flag."""
    classifier_df = read_table(spark, data_dir, "classifier_scores")
    detector_df = read_table(spark, data_dir, "detector_scores")
    return monitoring.model_overlap(
        classifier_df, detector_df, tuned_cutoffs(all_sweeps(spark, data_dir))
    )


def alert_inspection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to its turbine's next inspection and report whether the alert was confirmed."""
    alerts_df = read_table(spark, data_dir, "alert_feed")
    inspections_df = read_table(spark, data_dir, "inspections")
    return feedback.inspection_outcomes(alerts_df, inspections_df)


def fault_warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifiers' warning lead time for each confirmed fault, retaining faults with no warning."""
    scores_df = read_table(spark, data_dir, "classifier_scores")
    warnings_df = scores_df.filter(
        alerts.any_model_alert_condition(alerts.tune_classifier_cutoffs(scores_df))
    )
    return feedback.warning_lead_times(
        read_table(spark, data_dir, "inspections"), warnings_df
    )


def policy_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that triggered an alert under the threshold in effect at their event time."""
    scores_df = classifier_scores(spark, data_dir, ["turbine_id", "read_at"])
    alerts_df = policies.replay_policies(
        scores_df, read_table(spark, data_dir, "policy_changes")
    )
    return alerts_df.select(
        "model",
        "row_index",
        "turbine_id",
        "true_label",
        "score",
        "change_id",
        "threshold",
        "policy",
    )


def policy_changelog_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert retuned thresholds into the stored production policy history and return the result."""
    scores_df = read_table(spark, data_dir, "classifier_scores")
    changes_df = read_table(spark, data_dir, "policy_changes")
    path = f"{output_folder(spark, out_dir, 'policies')}/policy_history"
    return stores.retune_policy_history(scores_df, changes_df, path, RUN_TIME)
