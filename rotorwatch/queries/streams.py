"""Streaming queries that process all of a table's available files, then stop. Pass the same ``out_dir`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.operators.policies import current_cutoffs
from rotorwatch.queries.inputs import RUN_TIME, output_folder
from rotorwatch.sources.tables import read_table, stream_table, table_path
from rotorwatch.streaming import alerts, monitors, readings


def stream_reading_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest uploads incrementally and return the typed records of all accepted files."""
    uploads = stream_table(spark, data_dir, "csv_uploads")
    return readings.ingest_uploads(
        uploads, output_folder(spark, out_dir, "live_ingest")
    ).result()


def stream_model_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming reading with the four saved models."""
    readings_stream = stream_table(spark, data_dir, "readings")
    output_dir = output_folder(spark, out_dir, "live_scoring")
    return readings.score_readings(
        readings_stream, table_path(data_dir, "readings"), output_dir
    ).result()


def stream_union_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate alerts from incoming scores using the current production thresholds."""
    thresholds = current_cutoffs(read_table(spark, data_dir, "policy_changes"))
    scores = stream_table(spark, data_dir, "classifier_scores")
    return alerts.raise_alerts(
        scores, thresholds, output_folder(spark, out_dir, "live_alerts")
    ).result()


def stream_sms_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write alerts to the SMS outbox and return it, deduplicated by alert and message text."""
    feed = stream_table(spark, data_dir, "alert_feed")
    return alerts.write_alerts_to_outbox(
        feed, output_folder(spark, out_dir, "live_messages"), generated_at=RUN_TIME
    ).result()


def stream_alert_episodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each turbine's alerts into episodes. A gap of more than six hours starts a new episode."""
    feed = stream_table(spark, data_dir, "alert_feed")
    return alerts.track_episodes(
        feed, output_folder(spark, out_dir, "live_episodes")
    ).result()


def stream_probability_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each classifier's threshold sweep and best-F1 threshold over all scores received so far."""
    scores = stream_table(spark, data_dir, "classifier_scores")
    return monitors.track_threshold_sweep(
        scores, output_folder(spark, out_dir, "live_sweep")
    ).result()


def stream_site_alert_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count readings and alerts per site and hour."""
    scores = stream_table(spark, data_dir, "classifier_scores")
    turbines = read_table(spark, data_dir, "turbines")
    return monitors.track_site_load(
        scores, turbines, output_folder(spark, out_dir, "live_site_load")
    ).result()


def stream_turbine_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each turbine's latest risk scores and whether it currently needs inspection."""
    scores = stream_table(spark, data_dir, "classifier_scores")
    return monitors.track_turbines(
        scores, output_folder(spark, out_dir, "live_turbines")
    ).result()


def stream_top_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each detector's 50 most anomalous readings received so far."""
    scores = stream_table(spark, data_dir, "detector_scores")
    return monitors.track_top_anomalies(
        scores, output_folder(spark, out_dir, "live_anomalies")
    ).result()
