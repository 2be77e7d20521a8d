"""Streaming jobs that derive alerts, messages and episodes from incoming scores and exports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.names import DEFAULT_SITE
from rotorwatch.operators.alerts import ALERT_KEY_COLUMNS, Cutoffs, union_alerts
from rotorwatch.operators.episodes import EPISODE_GAP, alert_spans, merge_spans
from rotorwatch.operators.messages import (
    alert_messages,
    firing_models,
    with_string_turbine_id,
)
from rotorwatch.sources.stored import Batch, KeyedTable, StoredTable
from rotorwatch.streaming.runner import (
    StreamingJob,
    start_parquet_sink,
    start_foreach_batch,
)


def raise_alerts(
    scores: DataFrame, cutoffs: Cutoffs, folder: str, interval: str | None = None
) -> StreamingJob:
    """Append a union alert to ``alerts`` for each incoming reading that triggers a classifier. The job is stateless."""
    return start_parquet_sink(union_alerts(scores, cutoffs), folder, "alerts", interval)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. The result must be written in update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, which is unchanged on replay.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    distinct_rows = grouped.agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return distinct_rows.filter("_is_new").drop("_is_new")


def write_alerts_to_outbox(
    alerts: DataFrame,
    folder: str,
    site_name: str = DEFAULT_SITE,
    generated_at: datetime | None = None,
    interval: str | None = None,
) -> StreamingJob:
    """Append a message to ``outbox`` for each incoming alert, unless that alert already has one with the same content.

    Deduplication ignores the message timestamp, so restarting at a different time does not queue a duplicate.
    """
    message_fields = with_string_turbine_id(alerts).select(
        *ALERT_KEY_COLUMNS, "turbine_id", firing_models(alerts).alias("triggered_by")
    )
    messages = alert_messages(
        deduplicate_stream(message_fields), site_name, generated_at
    ).drop("triggered_by")
    outbox = StoredTable(alerts.sparkSession, f"{folder}/outbox", messages.schema)
    return StreamingJob(
        start_foreach_batch(messages, "update", outbox.write, folder, interval),
        outbox.read,
    )


def track_episodes(
    feed: DataFrame,
    folder: str,
    gap: timedelta = EPISODE_GAP,
    interval: str | None = None,
) -> StreamingJob:
    """Incrementally update each turbine's ``episodes``. A late alert may extend an episode or merge two into one.

    Session windows would need a watermark and send all alerts of a high-volume turbine to one task. Instead, each
    batch is reduced to spans, which are merged with the stored episodes of only the affected turbines.
    """
    alerts = deduplicate_stream(
        feed.select(*ALERT_KEY_COLUMNS, "turbine_id", "read_at").dropna(
            subset=["turbine_id", "read_at"]
        )
    )
    episodes = KeyedTable(
        feed.sparkSession,
        f"{folder}/episodes",
        alert_spans(alerts, gap).schema,
        ["turbine_id"],
    )

    def upsert_episodes(batch_df: DataFrame, batch: Batch) -> None:
        spans = alert_spans(batch_df, gap).persist()
        try:
            spans.count()
            episodes.write(
                merge_spans(episodes.read_keys(spans).unionByName(spans), gap), batch
            )
        finally:
            spans.unpersist()

    return StreamingJob(
        start_foreach_batch(alerts, "update", upsert_episodes, folder, interval),
        episodes.read,
    )
