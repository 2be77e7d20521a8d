"""Format alerts as text messages. All messages in a run share one timestamp; nothing is sent."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.messages import (
    MESSAGE_FORMAT,
    format_alert_message,
    empty_as_null,
    format_model_names,
    triggered_by,
)
from rotorwatch.names import CLASSIFIERS, DEFAULT_SITE
from rotorwatch.operators.alerts import ALERT_KEY_COLUMNS, latest_alerts, trigger_counts
from rotorwatch.operators.sites import with_site


def alert_messages(
    alerts: DataFrame,
    site_name: str | Column = DEFAULT_SITE,
    generated_at: datetime | None = None,
    template: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Add a ``message`` to each alert, stamped with ``generated_at`` or the current time. ``alerts`` may be a stream.

    Empty strings count as null. ``triggered_by`` is optional; a missing ``turbine_id`` column raises ``ValueError``.
    """
    turbine_id = _turbine_id_as_string(alerts)
    models = firing_models(alerts)
    timestamp = generated_at or datetime.now()
    return alerts.withColumn(
        "message",
        format_alert_message(turbine_id, F.lit(site_name), models, timestamp, template),
    )


def firing_models(alerts: DataFrame) -> Column:
    """Return the names of the models that triggered each alert, formatted for its message."""
    model_names = (
        F.col("triggered_by") if "triggered_by" in alerts.columns else F.lit(None)
    )
    return format_model_names(model_names.cast("string"))


def with_string_turbine_id(alerts: DataFrame) -> DataFrame:
    """Cast ``turbine_id`` to a string, or null if empty, to match the message file format."""
    return alerts.withColumn("turbine_id", _turbine_id_as_string(alerts))


def _turbine_id_as_string(alerts: DataFrame) -> Column:
    if "turbine_id" not in alerts.columns:
        raise ValueError(
            f"Messages need a turbine id column; the alerts have: {', '.join(alerts.columns)}"
        )
    return empty_as_null(F.col("turbine_id").cast("string"))


def site_alert_messages(
    alerts: DataFrame, turbines: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Apply :func:`alert_messages` across a fleet, looking up each turbine's ``site_name`` in the registry."""
    site_lookup = turbines.withColumn("site_name", empty_as_null("site_name"))
    return alert_messages(
        with_site(with_string_turbine_id(alerts), site_lookup),
        F.col("site_name"),
        generated_at,
    )


def turbine_digest(
    feed: DataFrame, site_name: str = DEFAULT_SITE, generated_at: datetime | None = None
) -> DataFrame:
    """Build one digest message per turbine, with the counts and time span of its deduplicated alerts."""
    trigger_columns = [model.trigger_column for model in CLASSIFIERS]
    alerts = latest_alerts(
        feed.select(
            *ALERT_KEY_COLUMNS, "exported_at", "turbine_id", "read_at", *trigger_columns
        )
    )
    digest = (
        alerts.filter("turbine_id != ''")
        .groupBy("turbine_id")
        .agg(
            F.count("*").alias("alerts"),
            *trigger_counts(),
            F.min("read_at").alias("first_read_at"),
            F.max("read_at").alias("last_read_at"),
        )
    )
    models = triggered_by(
        {model.short: F.col(f"{model.key}_alerts") > 0 for model in CLASSIFIERS}
    )
    return alert_messages(
        digest.withColumn("triggered_by", models), site_name, generated_at
    ).drop("triggered_by")
