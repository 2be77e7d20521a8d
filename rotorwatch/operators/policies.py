"""The changelog of alert thresholds used in production."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import is_finite
from rotorwatch.names import CLASSIFIERS
from rotorwatch.operators.asof import as_of_join
from rotorwatch.operators.thresholds import Cutoff

# Up to this many changelog rows, a broadcast join against the validity periods is cheaper than sorting the scores.
MAX_BROADCAST_ENTRIES = 500


def valid_entries(changes: DataFrame) -> DataFrame:
    """Drop drafts and deduplicate by model and effective time, keeping the highest ``change_id``."""
    finalized = changes.filter(
        F.col("effective_at").isNotNull() & is_finite("threshold")
    )
    latest = finalized.groupBy("model", F.col("effective_at").alias("valid_from")).agg(
        F.expr("max(struct(change_id, threshold, policy)) AS entry")
    )
    return latest.select("model", "valid_from", "entry.*")


def with_valid_to(entries: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the model's next ``valid_from``, or null for its latest entry."""
    return entries.withColumn(
        "valid_to",
        F.lead("valid_from").over(Window.partitionBy("model").orderBy("valid_from")),
    )


def current_cutoffs(changes: DataFrame) -> Mapping[str, Cutoff]:
    """Return the latest cutoff for each classifier that has a valid changelog entry."""
    entries = valid_entries(
        changes.filter(F.col("model").isin([model.name for model in CLASSIFIERS]))
    )
    latest = entries.groupBy("model").agg(
        F.expr("max_by(struct(threshold, policy), valid_from)")
    )
    return {model: Cutoff(*entry) for model, entry in latest.collect()}


def replay_policies(
    scored: DataFrame,
    changes: DataFrame,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return scores at or above the threshold in effect at ``read_at``, adding ``change_id, threshold, policy``."""
    entries = valid_entries(changes)
    if changes.count() <= broadcast_entries:
        joined = scored.join(F.broadcast(with_valid_to(entries)), "model")
        matched = joined.filter(
            "read_at >= valid_from AND (valid_to IS NULL OR read_at < valid_to)"
        )
    else:
        matched = as_of_join(
            scored, entries, "model", "read_at", "valid_from", ["row_index"]
        ).select("*", "event.*")
    return matched.filter("score >= threshold").select(
        *scored.columns, "change_id", "threshold", "policy"
    )


def merge_history(history: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Upsert ``new_entries`` by ``model, valid_from``, flag them ``is_new`` and recompute the validity periods."""
    columns = ["model", "valid_from", "threshold", "policy"]
    combined = history.selectExpr(*columns, "0 AS is_new").unionByName(
        new_entries.selectExpr(*columns, "1 AS is_new")
    )
    merged = combined.groupBy("model", "valid_from").agg(
        F.expr("max(struct(is_new, threshold, policy)) AS entry")
    )
    periods = with_valid_to(merged.select("model", "valid_from", "entry.*"))
    return periods.select(
        "model", "valid_from", "valid_to", "threshold", "policy", "is_new"
    )
