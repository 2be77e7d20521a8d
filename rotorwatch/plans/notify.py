"""Notification jobs: export alerts as message files for an SMS gateway. No messages are sent."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rotorwatch.names import DEFAULT_SITE, ID_HEADER
from rotorwatch.operators.alerts import union_alerts
from rotorwatch.operators.messages import alert_messages, site_alert_messages
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.sweeps import probability_sweep
from rotorwatch.operators.thresholds import AlertPolicy, classifier_cutoffs
from rotorwatch.plans import exports
from rotorwatch.sources.files import read_alerts, read_written_csv, write_table
from rotorwatch.workspace import materialize_small

log = logging.getLogger(__name__)

# A directory name that is readable, unique per site, and valid on every file system for any site name.
_SITE_FOLDER = "concat(left(regexp_replace(site_name, '[^A-Za-z0-9]+', '_'), 60), '-', lower(hex(xxhash64(site_name))))"


class MessageFile(NamedTuple):
    path: str
    messages: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read ``turbine_id, message`` exactly as written to the file."""
        return read_written_csv(
            spark, self.path, f"{ID_HEADER} string, Message string"
        ).toDF("turbine_id", "message")


def export_messages(
    spark: SparkSession,
    alerts_path: str,
    out_dir: str,
    site_name: str = DEFAULT_SITE,
    generated_at: datetime | None = None,
) -> MessageFile:
    """Read alerts from Parquet or CSV with a header, and write one message per alert to ``sms_alert_recipients``.

    Alerts are not materialized or shuffled unless they are multiline CSV records. Messages are counted during the write.
    """
    messages = exports.message_layout(
        alert_messages(read_alerts(spark, alerts_path), site_name, generated_at)
    )
    observation = Observation()
    path = write_table(
        messages.observe(observation, F.count("*").alias("messages")),
        out_dir,
        exports.MESSAGES,
    )
    message_file = MessageFile(path, observation.get["messages"])
    log.info("Prepared %d messages in %s", message_file.messages, message_file.path)
    return message_file


def export_site_messages(
    alerts: DataFrame,
    turbines: DataFrame,
    out_dir: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Write a fleet's messages to ``site_alert_recipients``, partitioned by site, and return them.

    The rebalance hint coalesces a small site's messages into one file and splits a large site's across several tasks.
    """
    messages = site_alert_messages(alerts, turbines, generated_at)
    by_site = exports.message_layout(messages, F.expr(_SITE_FOLDER).alias("site")).hint(
        "rebalance", "site"
    )
    write_table(by_site, out_dir, "site_alert_recipients", divide_by=["site"])
    return messages


def retune_and_notify(
    scores: DataFrame,
    out_dir: str,
    policy: AlertPolicy,
    site_name: str = DEFAULT_SITE,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Change policy without retraining: write new sweeps, union alerts and messages from logged classifier scores.

    Returns the alerts with their messages.
    """
    sweep = materialize_small(probability_sweep(long_scores(scores)))
    cutoffs = classifier_cutoffs(sweep, policy)
    alerts = union_alerts(scores, cutoffs)
    messages = alert_messages(alerts, site_name, generated_at)
    tables = {
        exports.UNION_ALERTS: alerts,
        exports.MESSAGES: exports.message_layout(messages),
    }
    exports.write_tables(
        exports.classifier_sweeps(sweep) | tables,
        out_dir,
        "retune",
        {"cutoffs": cutoffs},
    )
    return messages
