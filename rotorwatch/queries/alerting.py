"""Queries that turn logged scores into alerts, messages and lists of readings to inspect."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators import alerts, anomalies, messages
from rotorwatch.operators.ordered import number_rows
from rotorwatch.operators.scores import attach_readings
from rotorwatch.operators.thresholds import BEST_F1, AlertPolicy
from rotorwatch.plans import exports, notify, stores
from rotorwatch.queries.inputs import (
    PRECISION_FLOOR,
    RUN_TIME,
    detector_scores,
    export,
    output_folder,
)
from rotorwatch.sources.tables import read_table, table_path
from rotorwatch.workspace import cached, materialize


def model_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: AlertPolicy = BEST_F1,
) -> DataFrame:
    """Return the readings that each classifier flags at its tuned threshold."""
    scores = read_table(spark, data_dir, "classifier_scores")
    alerts_df = alerts.model_alerts(
        scores, alerts.tune_classifier_cutoffs(scores, policy)
    )
    export(spark, exports.classifier_alerts(alerts_df), out_dir, "model_alerts")
    return alerts_df


def union_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: AlertPolicy = BEST_F1,
) -> DataFrame:
    """Return the readings that at least one classifier flags at its tuned threshold."""
    scores = read_table(spark, data_dir, "classifier_scores")
    alerts_df = alerts.union_alerts(
        scores, alerts.tune_classifier_cutoffs(scores, policy)
    )
    export(spark, {exports.UNION_ALERTS: alerts_df}, out_dir, "union_alerts")
    return alerts_df


def alert_counts(
    spark: SparkSession, data_dir: str, policy: AlertPolicy = BEST_F1
) -> DataFrame:
    """Count the alerts per classifier and in their union, which determines the number of messages."""
    scores = read_table(spark, data_dir, "classifier_scores")
    return alerts.alert_counts(
        alerts.union_alerts(scores, alerts.tune_classifier_cutoffs(scores, policy))
    )


def sms_alert_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the message export job on the alert feed and return the messages read back from its output file."""
    export_dir = output_folder(spark, out_dir, "messages")
    export_result = notify.export_messages(
        spark, table_path(data_dir, "alert_feed"), export_dir, generated_at=RUN_TIME
    )
    return export_result.read(spark)


def retune_and_notify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retune thresholds for a minimum precision of 0.5, without retraining, and return the alerts and messages."""
    scores = read_table(spark, data_dir, "classifier_scores")
    export_dir = output_folder(spark, out_dir, "retune")
    messages_df = notify.retune_and_notify(
        scores, export_dir, PRECISION_FLOOR, generated_at=RUN_TIME
    )
    return messages_df.select(
        "row_index", "turbine_id", "rf_policy", "gbdt_policy", "message"
    )


def site_alert_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a message with the turbine's site name for each row of the alert feed."""
    feed = read_table(spark, data_dir, "alert_feed")
    turbines = read_table(spark, data_dir, "turbines")
    messages_df = notify.export_site_messages(
        feed, turbines, output_folder(spark, out_dir, "site_messages"), RUN_TIME
    )
    return messages_df.select(
        *alerts.ALERT_KEY_COLUMNS, "turbine_id", "site_name", "message"
    )


def turbine_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one message per turbine, with a summary of its alerts."""
    return messages.turbine_digest(
        read_table(spark, data_dir, "alert_feed"), generated_at=RUN_TIME
    )


def alert_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the entire alert feed in batches and return the stored table of current alerts."""
    path = f"{output_folder(spark, out_dir, 'alert_store')}/current_alerts"
    return stores.backfill_alerts(read_table(spark, data_dir, "alert_feed"), path)


def top_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each detector's 50 most anomalous readings with their turbine IDs."""
    top_df = anomalies.top_anomalies(read_table(spark, data_dir, "detector_scores"))
    top_df = materialize(
        anomalies.enrich_top_anomalies(
            top_df, read_table(spark, data_dir, "classifier_scores")
        )
    )
    export(spark, exports.top_anomaly_tables(top_df), out_dir, "top_anomalies")
    return top_df.select(
        "model", "rank_no", "row_index", "score", "true_label", "turbine_id"
    )


def turbine_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each detector score with its reading's ``turbine_id``, which is null if no reading matches."""
    enriched_df = attach_readings(
        detector_scores(spark, data_dir),
        read_table(spark, data_dir, "classifier_scores"),
    )
    return enriched_df.select("model", "row_index", "turbine_id", "true_label", "score")


def combined_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per reading with both detectors' scores, ranked from most to least anomalous."""
    scores = read_table(spark, data_dir, "detector_scores")
    readings = read_table(spark, data_dir, "classifier_scores")
    with cached(anomalies.combined_anomaly_scores(scores, readings)) as sorted_df:
        export(
            spark,
            exports.detector_scores(sorted_df),
            out_dir,
            "combined_anomaly_scores",
        )
        return number_rows(sorted_df, "rank_no", start=1)


def inspection_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most anomalous turbines per detector, site and day."""
    readings = read_table(spark, data_dir, "classifier_scores")
    turbines = read_table(spark, data_dir, "turbines")
    return anomalies.inspection_shortlist(
        detector_scores(spark, data_dir), readings, turbines
    )


def top_anomaly_sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turbine vibration and temperatures in the 24 hours up to each top anomaly with earlier readings."""
    top_df = anomalies.top_anomalies(read_table(spark, data_dir, "detector_scores"))
    enriched_df = anomalies.enrich_top_anomalies(
        top_df,
        read_table(spark, data_dir, "classifier_scores"),
        ["turbine_id", "read_at"],
    )
    return anomalies.sensor_trends(enriched_df, read_table(spark, data_dir, "readings"))
