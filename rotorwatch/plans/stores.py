"""Tables that are updated incrementally across runs: current alerts and the production threshold history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.operators.alerts import ALERT_KEY_COLUMNS, latest_alerts
from rotorwatch.operators.policies import merge_history, valid_entries
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.sweeps import probability_sweep
from rotorwatch.operators.thresholds import BEST_F1, AlertPolicy, pick_alert_threshold
from rotorwatch.sources.stored import KeyedTable
from rotorwatch.workspace import materialize


def _timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal, which avoids time zone conversion."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def alert_store(exports: DataFrame, path: str) -> KeyedTable:
    """Return the keyed table of current alerts at ``path``, using the schema of ``exports``."""
    return KeyedTable(
        exports.sparkSession,
        path,
        exports.schema,
        ALERT_KEY_COLUMNS,
        version="exported_at",
    )


def upsert_alerts(exports: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of exported alerts into the table at ``path`` and return the updated table.

    A newer export replaces the alert's entire row; older and duplicate exports are ignored. The upsert is therefore
    idempotent, and batches may arrive out of order.
    """
    store = alert_store(exports, path)
    store.write(latest_alerts(exports))
    return store.read()


def backfill_alerts(feed: DataFrame, path: str, num_batches: int = 3) -> DataFrame:
    """Upsert a feed in ``num_batches`` equal ``exported_at`` intervals. Each batch is readable once written."""
    min_ts, max_ts = feed.agg(F.min("exported_at"), F.max("exported_at")).first()
    if min_ts is not None:
        batch_starts = sorted(
            {min_ts + (max_ts - min_ts) * i / num_batches for i in range(num_batches)}
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], None]):
            batch_df = feed.filter(
                F.col("exported_at") >= _timestamp_ntz_literal(start)
            )
            upsert_alerts(
                (
                    batch_df.filter(F.col("exported_at") < _timestamp_ntz_literal(end))
                    if end
                    else batch_df
                ),
                path,
            )
    return alert_store(feed, path).read()


def retune_policy_history(
    scores: DataFrame,
    changelog: DataFrame,
    path: str,
    effective_at: datetime,
    policy: AlertPolicy = BEST_F1,
) -> DataFrame:
    """Tune the classifiers' thresholds on ``scores`` and merge them into the history stored at ``path``.

    The history contains valid changelog entries and entries from previous retuning runs. Retuned entries have
    ``is_new`` set to 1 and take precedence when timestamps tie. Only added, replaced or closed validity periods are
    written, so the merge is idempotent. Returns the updated history.
    """
    thresholds = pick_alert_threshold(probability_sweep(long_scores(scores)), policy)
    updates = thresholds.select(
        "model",
        _timestamp_ntz_literal(effective_at).alias("valid_from"),
        "threshold",
        "policy",
    )
    log_entries = valid_entries(changelog)
    store = KeyedTable(
        scores.sparkSession,
        path,
        merge_history(log_entries, updates).schema,
        ["model", "valid_from"],
    )
    history = store.read()
    updates = materialize(updates)
    retained = (
        history.filter("is_new = 1")
        .join(updates, ["model", "valid_from"], "left_anti")
        .select(*updates.columns)
    )
    changed_df = materialize(
        merge_history(log_entries, updates.unionByName(retained)).exceptAll(history)
    )
    if not changed_df.isEmpty():
        store.write(changed_df)
    return store.read()
