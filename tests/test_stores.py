"""Tests for persistent tables that are updated across runs."""

import random
from datetime import datetime

import pytest

from rotorwatch.plans.stores import retune_policy_history, upsert_alerts
from rotorwatch.queries import alerting_sql, operations
from rotorwatch.sources.stored import Batch, KeyedTable, SnapshotTable, StoredTable
from rotorwatch.sources.tables import read_table
from tests.fleet import make_edge_case_rows, make_spark_df
from tests.support import assert_matches_sql, collect_sorted_rows, settings


def test_alert_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_fleet, tmp_path
):
    rows = make_edge_case_rows()["alert_feed"]
    batches = [make_spark_df(spark, "alert_feed", rows[n::5]) for n in range(5)]
    for batch_df in random.Random(1).sample(batches + batches[:2], 7):
        alerts_df = upsert_alerts(batch_df, str(tmp_path))
    assert_matches_sql(alerts_df, alerting_sql.ALERT_STORE_UPSERT, awkward_fleet)


def test_interrupted_write_preserves_last_committed_state(spark, tmp_path):
    keys_df = spark.range(0, 40, numPartitions=4)
    table = KeyedTable(
        spark, str(tmp_path), keys_df.selectExpr("id", "'' AS state").schema, ["id"]
    )
    assert table.read().count() == 0
    table.write(keys_df.selectExpr("id", "'old' AS state"), Batch("stream", 0))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="power cut"):
        table.write(
            keys_df.selectExpr(
                "id", "if(id = 39, raise_error('power cut'), 'lost') AS state"
            )
        )
    table.write(
        keys_df.selectExpr("id", "'written but not marked as finished' AS state")
    )
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(n, "old") for n in range(40)]

    table.write(
        keys_df.filter("id >= 30").selectExpr("id", "'new' AS state"),
        Batch("stream", 1),
    )
    table.write(keys_df.selectExpr("id", "'replayed' AS state"), Batch("stream", 1))
    assert collect_sorted_rows(table.read()) == [
        (n, "new" if n >= 30 else "old") for n in range(40)
    ]
    assert collect_sorted_rows(snapshot_df) == [(n, "old") for n in range(40)]


def test_rejects_batches_out_of_order_or_from_another_stream(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), spark.range(1).schema)
    with pytest.raises(ValueError, match="expects batch 0"):
        table.write(spark.range(1), Batch("stream", 5))
    for batch_id in range(2):
        table.write(spark.range(1), Batch("stream", batch_id))
    for stream_id, batch_id, expected_error in [
        ("other", 0, "another stream"),
        ("stream", 0, "batch 2"),
        ("stream", 3, "batch 2"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            table.write(spark.range(1), Batch(stream_id, batch_id))
    assert table.read().count() == 2


def test_snapshot_reads_only_latest_batch_even_with_success_markers_disabled(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path / "odd [name]"), spark.range(1).schema)
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        for batch_id in range(12):
            table.write(
                table.read().union(spark.range(batch_id, batch_id + 1)).coalesce(1),
                Batch("stream", batch_id),
            )
    assert (
        collect_sorted_rows(table.read()) == [(n,) for n in range(12)]
        and len(table.read().inputFiles()) == 1
    )


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    initial_df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS state")
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["id"])
    table.write(initial_df)
    for version in range(5):
        table.write(
            spark.range(version, 5, numPartitions=1).selectExpr(
                "id", f"'{version}' AS state"
            )
        )
    assert spark.read.parquet(f"{tmp_path}/batch_*").count() == 20_000 + 15
    assert table.read().count() == 20_000 and collect_sorted_rows(
        table.read().filter("id < 5")
    ) == [(n, str(n)) for n in range(5)]


def test_policy_merge_is_idempotent_and_later_retune_expires_previous_version(
    spark, awkward_fleet, tmp_path
):
    initial_rows = collect_sorted_rows(
        operations.policy_changelog_merge(spark, str(awkward_fleet), str(tmp_path))
    )
    initial_files = sorted(tmp_path.rglob("*"))
    assert (
        collect_sorted_rows(
            operations.policy_changelog_merge(spark, str(awkward_fleet), str(tmp_path))
        )
        == initial_rows
    )
    assert sorted(tmp_path.rglob("*")) == initial_files

    scores_df, changes_df = (
        read_table(spark, str(awkward_fleet), name)
        for name in ("classifier_scores", "policy_changes")
    )
    retuned_at = datetime(2025, 4, 1)
    history_df = retune_policy_history(
        scores_df, changes_df, f"{tmp_path}/policy_history", retuned_at
    )
    assert (
        history_df.count() == len(initial_rows) + 2
        and history_df.filter("is_new = 1").count() == 4
    )
    current_df = history_df.filter("valid_to IS NULL AND model != 'gbdt'")
    assert collect_sorted_rows(current_df, "model", "valid_from") == [
        ("GBDT", retuned_at),
        ("RandomForest", retuned_at),
    ]
