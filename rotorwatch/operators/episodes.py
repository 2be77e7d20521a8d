"""Sessionize each turbine's alerts into episodes, so that a developing fault produces a single ticket."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import flag

# Maximum gap between consecutive alerts in the same episode.
EPISODE_GAP = timedelta(hours=6)


def alert_spans(alerts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Aggregate alerts to ``turbine_id, first_read_at, last_read_at, alerts`` per tumbling window of length ``gap``.

    A turbine's alerts in one window always share an episode, so it has at most one span per window at any alert volume.
    """
    since_epoch = "(read_at - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    window_id = F.expr(
        f"floor(CAST({since_epoch} AS DECIMAL(24, 6)) / CAST({gap.total_seconds()} AS DECIMAL(14, 6)))"
    )
    spans = alerts.groupBy("turbine_id", window_id.alias("slot")).agg(
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
        F.count("*").alias("alerts"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Merge a turbine's spans, or existing episodes, that overlap or are at most ``gap`` apart."""
    turbine_window = Window.partitionBy("turbine_id").orderBy(
        "first_read_at", "last_read_at"
    )
    max_previous_end = F.max("last_read_at").over(
        turbine_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", flag(F.col("first_read_at") > max_previous_end + gap)
    )
    episodes = (
        flagged_spans.withColumn("episode", F.sum("opens").over(turbine_window))
        .groupBy("turbine_id", "episode")
        .agg(
            F.min("first_read_at").alias("first_read_at"),
            F.max("last_read_at").alias("last_read_at"),
            F.sum("alerts").alias("alerts"),
        )
    )
    return episodes.drop("episode")
