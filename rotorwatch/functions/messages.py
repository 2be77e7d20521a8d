"""Column expressions for formatting alert messages."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import ColumnOrName

# SMS gateway message template (turbine, site, models, time), timestamp format and fallbacks for missing values.
MESSAGE_FORMAT = "⚠️ Maintenance Alert: Turbine %s at %s requires inspection. Triggered by %s model(s). Generated on %s."
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
UNKNOWN_TURBINE = "nan"
UNKNOWN_MODELS = "model"


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def triggered_by(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in mapping order, or null if there are none."""
    return empty_as_null(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        )
    )


def format_model_names(models: ColumnOrName) -> Column:
    """Format a comma-separated list of model names for display, e.g. ``RF & GBDT``."""
    return F.coalesce(
        F.replace(empty_as_null(models), F.lit(","), F.lit(" & ")),
        F.lit(UNKNOWN_MODELS),
    )


def format_alert_message(
    turbine_id: ColumnOrName,
    site_name: ColumnOrName,
    models: ColumnOrName,
    generated_at: datetime,
    template: str = MESSAGE_FORMAT,
) -> Column:
    """Format an alert message, with ``models`` from :func:`format_model_names`. Whitespace and case are preserved."""
    return F.format_string(
        template,
        F.coalesce(empty_as_null(turbine_id), F.lit(UNKNOWN_TURBINE)),
        site_name,
        models,
        F.lit(generated_at.strftime(TIME_FORMAT)),
    )
