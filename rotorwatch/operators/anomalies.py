"""Rank, flag and enrich anomaly scores to prioritize inspections."""

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import flag, is_finite
from rotorwatch.names import DETECTORS, ISOLATION
from rotorwatch.operators.ordered import top_n_per_group, with_position
from rotorwatch.operators.prepare import sensor_values
from rotorwatch.operators.scores import attach_readings, wide_scores, join_model_stats
from rotorwatch.operators.sites import with_site
from rotorwatch.operators.sweeps import SKETCH_ACCURACY
from rotorwatch.parallel import run_concurrently
from rotorwatch.workspace import materialize, measure_size

TOP_ANOMALIES = 50
TREND_SENSORS = ("gear_vibration", "oil_temp", "stator_temp")

_BUCKETS_PER_RANK = 4


def top_anomalies(score_log: DataFrame, top_n: int = TOP_ANOMALIES) -> DataFrame:
    """Return each model's ``top_n`` highest finite scores with their ``rank_no``; ties go to the lower ``row_index``.

    Duplicate rows count once. A first pass hashes readings into a fixed number of buckets and finds each bucket's
    maximum score. The maxima come from different readings, so the ``top_n``-th largest is a lower bound on the top
    scores. Only scores at or above that bound are deduplicated and sorted.
    """
    scores = score_log.filter(is_finite("score"))
    bucket = F.pmod(F.xxhash64("row_index"), F.lit(_BUCKETS_PER_RANK * top_n))
    bucket_maxima = scores.groupBy("model", bucket).agg(F.max("score").alias("peak"))
    maxima_desc = F.sort_array(F.collect_list("peak"), asc=False)
    lower_bounds = bucket_maxima.groupBy("model").agg(
        F.get(maxima_desc, top_n - 1).alias("_floor")
    )
    candidates = (
        join_model_stats(scores, lower_bounds)
        .filter("_floor IS NULL OR score >= _floor")
        .drop("_floor")
    )
    return top_n_per_group(
        candidates.distinct(), ["model"], [F.desc("score"), "row_index"], top_n
    )


def enrich_top_anomalies(
    top_df: DataFrame, readings: DataFrame, columns: Sequence[str] = ("turbine_id",)
) -> DataFrame:
    """Apply ``attach_readings`` to top-N rows, whose bounded size lets ``readings`` be filtered without a shuffle."""
    top_df = materialize(top_df)
    matched_readings = readings.join(
        F.broadcast(top_df.select("row_index")), "row_index", "left_semi"
    )
    return attach_readings(top_df, F.broadcast(matched_readings), columns)


def combined_anomaly_scores(score_log: DataFrame, readings: DataFrame) -> DataFrame:
    """Return both detectors' scores in wide format with each reading's turbine, most anomalous first."""
    return sort_by_anomaly_score(attach_readings(wide_scores(score_log), readings))


def sort_by_anomaly_score(scores: DataFrame) -> DataFrame:
    """Sort by ``iso_score`` descending, nulls last; ties go to the lower ``row_index``."""
    return scores.orderBy(F.desc_nulls_last(ISOLATION.score_column), "row_index")


def flag_top_anomalies(scores: DataFrame, fraction: float) -> DataFrame:
    """Add ``iso_flag`` and ``ocsvm_flag``, set to 1 for exactly the top ``ceil(fraction * row_count)`` scores.

    Ties go to the lower ``row_index``. Approximate percentiles bound the cutoff score, and only the rows within those
    bounds are sorted to find it. Each row is then flagged by comparison with the cutoff.
    """
    row_count = measure_size(scores).rows
    flag_count = math.ceil(Fraction(fraction).limit_denominator(10**6) * row_count)

    def build_flag_column(score_column: str) -> Column:
        if not flag_count:
            return F.lit(0)
        margin = 10 / SKETCH_ACCURACY + 2 / row_count
        quantile_levels = [
            min(1.0, max(0.0, 1 - flag_count / row_count + offset))
            for offset in (-margin, margin)
        ]
        low, high = scores.agg(
            F.percentile_approx(score_column, quantile_levels, SKETCH_ACCURACY)
        ).first()[0]
        candidates = scores.filter(F.col(score_column).between(low, high)).select(
            score_column, "row_index"
        )
        first_rank = 1 + scores.filter(F.col(score_column) > high).count()
        ranked = with_position(
            candidates, [F.desc(score_column), "row_index"], "rank_no", first_rank
        )
        cutoff = ranked.filter(F.col("rank_no") == flag_count).first()
        wins_tiebreak = (F.col(score_column) == cutoff[score_column]) & (
            F.col("row_index") <= cutoff.row_index
        )
        return flag((F.col(score_column) > cutoff[score_column]) | wins_tiebreak)

    flags = run_concurrently(
        scores.sparkSession,
        [partial(build_flag_column, model.score_column) for model in DETECTORS],
    )
    return scores.withColumns(
        {f"{model.key}_flag": column for model, column in zip(DETECTORS, flags)}
    )


def inspection_shortlist(
    scored: DataFrame, readings: DataFrame, turbines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` turbines by ``peak_score`` per model, site and day, with each peak's ``row_index``."""
    valid_readings = readings.filter("turbine_id IS NOT NULL AND read_at IS NOT NULL")
    valid_readings = valid_readings.selectExpr(
        "row_index", "turbine_id", "CAST(read_at AS DATE) AS read_day"
    )
    peaks = (
        scored.join(valid_readings, "row_index")
        .groupBy("model", "turbine_id", "read_day")
        .agg(F.expr("min(struct(-score AS negated, row_index)) AS peak"))
        .selectExpr(
            "model",
            "turbine_id",
            "read_day",
            "peak.row_index",
            "-peak.negated AS peak_score",
        )
    )
    group_keys = ["model", "site_name", "read_day"]
    shortlist = top_n_per_group(
        with_site(peaks, turbines),
        group_keys,
        [F.desc("peak_score"), "row_index"],
        top_n,
    )
    return shortlist.select(
        *group_keys, "rank_no", "turbine_id", "row_index", "peak_score"
    )


def sensor_trends(
    top_df: DataFrame,
    readings: DataFrame,
    sensors: Sequence[str] = TREND_SENSORS,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """For each top-N anomaly and sensor, compute the turbine's mean within and before the ``lookback`` window.

    Window boundaries split a turbine's timeline into a few segments. Readings are pre-aggregated per segment, so each
    is counted once however many anomalies its turbine has. All broadcasts are bounded by the size of ``top_df``.
    """
    window_start = (F.col("read_at") - lookback).alias("start")
    top_df = materialize(
        top_df.select("model", "row_index", "turbine_id", "read_at", window_start)
    )
    bounds = top_df.groupBy("turbine_id").agg(
        F.expr("array_union(collect_set(start), collect_set(read_at)) AS ends")
    )
    segmented = readings.join(F.broadcast(bounds), "turbine_id").withColumn(
        "segment_end", F.expr("array_min(filter(ends, moment -> moment >= read_at))")
    )
    segment_totals = (
        sensor_values(segmented, sensors, ["turbine_id", "segment_end"], "value")
        .groupBy("turbine_id", "sensor", "segment_end")
        .agg(F.count("*").alias("values"), F.sum("value").alias("total"))
    )
    period_filters = {
        "recent": "segment_end > start AND segment_end <= read_at",
        "earlier": "segment_end <= start",
    }
    aggs = []
    for name, condition in period_filters.items():
        count, total = (
            f"sum({column}) FILTER (WHERE {condition})"
            for column in ("`values`", "total")
        )
        aggs += [
            F.expr(f"coalesce({count}, 0) AS {name}_count"),
            F.expr(f"{total} / {count} AS {name}_mean"),
        ]
    return (
        top_df.withColumn("sensor", F.explode(F.lit(list(sensors))))
        .join(F.broadcast(segment_totals), ["turbine_id", "sensor"], "left")
        .groupBy("model", "row_index", "sensor", "turbine_id", "read_at")
        .agg(*aggs)
    )
