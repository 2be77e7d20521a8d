"""Streaming monitors over incoming scores. All of them use partial aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import finite_or_null, flag
from rotorwatch.names import CLASSIFIERS
from rotorwatch.operators.alerts import (
    DEFAULT_CUTOFFS,
    Cutoffs,
    any_model_alert_condition,
    trigger_counts,
    with_triggers,
)
from rotorwatch.operators.anomalies import TOP_ANOMALIES, top_anomalies
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.sites import with_site
from rotorwatch.operators.sweeps import probability_levels, sweep_probability_levels
from rotorwatch.operators.thresholds import mark_best
from rotorwatch.sources.stored import Batch, KeyedTable, SnapshotTable
from rotorwatch.streaming.runner import StreamingJob, start_foreach_batch

# date_trunc would convert through the session time zone and lose the hour skipped at the start of daylight saving time.
_HOUR_START_EXPR = "CAST(CAST(read_at AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(read_at)) AS hour_start"


def track_threshold_sweep(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Refresh the classifiers' ``sweep`` and its best-F1 flag after each batch. The state is 20 rows per model."""

    def compute_sweep(levels: DataFrame) -> DataFrame:
        return mark_best(sweep_probability_levels(levels))

    running_levels = probability_levels(long_scores(scores))
    table = SnapshotTable(
        scores.sparkSession, f"{folder}/sweep", compute_sweep(running_levels).schema
    )

    def refresh_sweep(levels: DataFrame, batch: Batch) -> None:
        table.write(compute_sweep(levels.repartition(1)), batch)

    return StreamingJob(
        start_foreach_batch(
            running_levels, "complete", refresh_sweep, folder, interval
        ),
        table.read,
    )


def track_site_load(
    scores: DataFrame,
    turbines: DataFrame,
    folder: str,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert reading and alert counts per site and hour into ``site_hours``. A late row updates its event-time hour."""
    site_scores = with_site(
        with_triggers(scores.filter("read_at IS NOT NULL"), cutoffs), turbines
    )
    hourly_counts = site_scores.groupBy("site_name", F.expr(_HOUR_START_EXPR)).agg(
        F.count("*").alias("reading_count"),
        *trigger_counts(),
        F.count("triggered_by").alias("union_alerts"),
    )
    table = KeyedTable(
        scores.sparkSession,
        f"{folder}/site_hours",
        hourly_counts.schema,
        ["site_name", "hour_start"],
    )
    return StreamingJob(
        start_foreach_batch(hourly_counts, "update", table.write, folder, interval),
        table.read,
    )


def track_turbines(
    scores: DataFrame,
    folder: str,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert each turbine's counts and latest reading (by event time, not arrival order) into ``turbine_status``."""
    probabilities = [
        finite_or_null(model.score_column).alias(model.score_column)
        for model in CLASSIFIERS
    ]
    reading = F.struct(
        "row_index",
        "read_at",
        *probabilities,
        flag(any_model_alert_condition(cutoffs)).alias("needs_inspection"),
    )
    updates = (
        scores.filter("turbine_id IS NOT NULL AND read_at IS NOT NULL")
        .groupBy("turbine_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(any_model_alert_condition(cutoffs)).alias("alerts"),
            F.max_by(reading, F.struct("read_at", "row_index")).alias("latest"),
        )
        .select("turbine_id", "reading_count", "alerts", "latest.*")
    )
    table = KeyedTable(
        scores.sparkSession, f"{folder}/turbine_status", updates.schema, ["turbine_id"]
    )
    return StreamingJob(
        start_foreach_batch(updates, "update", table.write, folder, interval),
        table.read,
    )


def track_top_anomalies(
    score_log: DataFrame,
    folder: str,
    top_n: int = TOP_ANOMALIES,
    interval: str | None = None,
) -> StreamingJob:
    """Refresh each detector's ``top_anomalies`` after each batch. The stored rankings are the only state."""
    scores = score_log.select("model", "row_index", "score", "true_label")
    schema = scores.select(
        "model", F.lit(0).alias("rank_no"), "row_index", "score", "true_label"
    ).schema
    table = SnapshotTable(score_log.sparkSession, f"{folder}/top_anomalies", schema)

    def refresh_rankings(batch_df: DataFrame, batch: Batch) -> None:
        table.write(
            top_anomalies(table.read().drop("rank_no").unionByName(batch_df), top_n),
            batch,
        )

    return StreamingJob(
        start_foreach_batch(scores, "append", refresh_rankings, folder, interval),
        table.read,
    )
