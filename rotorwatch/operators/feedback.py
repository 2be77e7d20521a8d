"""Evaluate alerts against inspection results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.alerts import ALERT_KEY_COLUMNS, latest_alerts
from rotorwatch.operators.asof import as_of_join
from rotorwatch.operators.ordered import SortedRanges

# Maximum time between an alert and an inspection for both to be attributed to the same fault.
HORIZON = timedelta(hours=72)


def inspection_outcomes(
    feed: DataFrame, inspections: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Match each alert to its turbine's next inspection within ``horizon``; ties go to the lower ``inspection_id``.

    ``outcome`` is ``confirmed``, ``false_alarm`` or ``undecided`` based on the result, or ``uninspected`` if unmatched.
    """
    alerts = latest_alerts(
        feed.select(*ALERT_KEY_COLUMNS, "exported_at", "turbine_id", "read_at")
    ).drop("exported_at")
    # Deduplicate inspections per turbine and timestamp, since only the lowest ID can match.
    first_inspection = F.min(F.struct("inspection_id", "fault_found")).alias("first")
    deduped = inspections.groupBy("turbine_id", "inspected_at").agg(first_inspection)
    deduped = deduped.select("turbine_id", "inspected_at", "first.*")
    matched = as_of_join(
        alerts,
        deduped,
        "turbine_id",
        "read_at",
        "inspected_at",
        ALERT_KEY_COLUMNS,
        forward=True,
    )
    event_within_horizon = F.when(
        F.col("event.inspected_at") <= F.col("read_at") + horizon, F.col("event")
    )
    outcome_sql = """CASE WHEN event IS NULL THEN 'uninspected'
                      WHEN event.fault_found THEN 'confirmed'
                      WHEN NOT event.fault_found THEN 'false_alarm'
                      ELSE 'undecided' END AS outcome"""
    return matched.withColumn("event", event_within_horizon).selectExpr(
        *ALERT_KEY_COLUMNS,
        "turbine_id",
        "read_at",
        "event.inspection_id",
        "event.inspected_at",
        outcome_sql,
    )


def warning_lead_times(
    inspections: DataFrame, warnings: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """For each fault found, count its turbine's ``warnings`` in the preceding ``horizon`` and compute the lead time.

    Marker rows for the start and end of each fault's window are unioned with the turbine's warnings. Running aggregates
    in descending time order give each marker the number of warnings at or after it and the earliest of them. The two
    counts differ by the number of warnings in the window, which avoids a range join between faults and warnings.
    """
    keys = ["inspection_id", "turbine_id", "inspected_at"]
    bounds = F.posexplode(
        F.array("inspected_at", F.col("inspected_at") - horizon)
    ).alias("is_start", "moment")
    markers = (
        inspections.filter("fault_found")
        .select(*keys)
        .distinct()
        .select(*keys, bounds, F.lit(0).alias("raised"))
    )
    warning_counts = (
        warnings.filter("turbine_id IS NOT NULL AND read_at IS NOT NULL")
        .groupBy("turbine_id", "read_at")
        .agg(F.count("*").alias("raised"))
        .withColumn("moment", F.col("read_at"))
    )
    timeline = markers.unionByName(warning_counts, allowMissingColumns=True)
    ranges = SortedRanges(
        timeline,
        ["turbine_id"],
        [F.desc_nulls_first("moment"), F.asc_nulls_first("inspection_id")],
    )
    cumulative = ranges.with_columns(
        later=ranges.running_sum("raised"), next_warning=ranges.running_min("read_at")
    )
    fault_stats = (
        cumulative.filter("inspection_id IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("sum(if(is_start = 1, later, -later)) AS warnings"),
            F.min("next_warning").alias("earliest"),
        )
    )
    return fault_stats.selectExpr(
        *keys,
        "warnings",
        "if(warnings > 0, earliest, NULL) AS first_warning_at",
        "double(CAST(inspected_at - first_warning_at AS DECIMAL(24, 6))) / 3600 AS lead_hours",
    )
