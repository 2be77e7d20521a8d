"""Test that running totals, row numbers, lookups and as-of joins match reference results regardless of partitioning."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rotorwatch.operators import skew
from rotorwatch.operators.asof import as_of_join
from rotorwatch.operators.ordered import SortedRanges, number_rows, with_position
from rotorwatch.operators.policies import replay_policies
from rotorwatch.operators.prepare import with_row_index
from rotorwatch.operators.scores import long_scores
from tests.fleet import make_edge_case_rows, make_spark_df
from tests.support import assert_same_rows, collect_sorted_rows, settings


@pytest.fixture
def uneven(spark):
    """Return skewed data: a third of the rows on one hot key, a sixth on null and the rest spread over many keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 101) END AS key"
    return spark.range(0, 3000, numPartitions=5).selectExpr(
        "id", key_expr, "pmod(hash(id), 1000) AS value"
    )


def test_sorted_ranges_match_native_window_functions(as_if_large, uneven):
    ranges = SortedRanges(uneven, ["key"], [F.desc("id")])
    assert len(ranges.rows.inputFiles()) > 4
    actual_df = ranges.with_columns(
        running=ranges.running_sum("value"),
        least=ranges.running_min("value"),
        greatest=ranges.running_max("value"),
        total=ranges.total("value"),
        next=ranges.following("value", F.negative("id")),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(F.desc("id"))
    running_cols = [
        aggregate("value").over(ordered_window) for aggregate in (F.sum, F.min, F.max)
    ]
    expected_df = uneven.select(
        "*",
        *running_cols,
        F.sum("value").over(key_window),
        F.lead("value").over(ordered_window)
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_hot_key_is_split_across_partitions(as_if_large, uneven):
    ranges = SortedRanges(uneven, ["key"], ["id"])
    by_partition = ranges.with_columns(running=ranges.running_sum("value")).groupBy(
        F.spark_partition_id()
    )
    assert (
        max(
            row.rows
            for row in by_partition.agg(F.count("running").alias("rows")).collect()
        )
        < 600
    )


def test_positions_have_no_gaps(spark, as_if_large, uneven):
    numbered_df = with_position(uneven, [F.desc("id")], "position", start=1)
    assert collect_sorted_rows(numbered_df, "position", "id") == [
        (n + 1, 2999 - n) for n in range(3000)
    ]
    assert number_rows(spark.range(0), "position").count() == 0


def test_row_index_follows_input_or_key_order_and_is_preserved_if_present(uneven):
    sparse_df = uneven.filter("id % 7 = 0")
    assert collect_sorted_rows(with_row_index(sparse_df), "row_index", "id") == list(
        enumerate(range(0, 3000, 7))
    )
    shuffled_df = sparse_df.repartition(3)
    assert collect_sorted_rows(
        with_row_index(shuffled_df, ["id"]), "row_index", "id"
    ) == list(enumerate(range(0, 3000, 7)))
    indexed_df = sparse_df.withColumnRenamed("id", "row_index")
    assert with_row_index(indexed_df) is indexed_df


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_distributes_hot_and_null_keys_without_broadcast(
    spark, as_if_large, uneven, how
):
    lookup_df = spark.createDataFrame(
        pa.table({"key": ["hot", "hot", "2", "5", None], "fact": [1, 2, 3, 4, 5]})
    )
    joined_df = skew.skew_aware_join(uneven, lookup_df, ["key"], how)
    assert_same_rows(joined_df.collect(), uneven.join(lookup_df, "key", how).collect())
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task"))
    )
    assert all(
        count > 4
        for key, count in partition_counts_df.collect()
        if key in ("hot", None)
    )


def test_broadcast_size_check_accounts_for_strings_arrays_and_structs(spark):
    with settings(spark, {skew.BROADCAST_SETTING: "10000"}):
        assert skew.fits_broadcast(spark.range(100))
        assert not skew.fits_broadcast(spark.range(100).selectExpr("repeat('x', 200)"))
        assert not skew.fits_broadcast(
            spark.range(100).selectExpr("array_repeat(id, 200)")
        )
        assert not skew.fits_broadcast(
            spark.range(100).selectExpr("struct(id, repeat('x', 200))")
        )


@pytest.mark.parametrize(
    ("slice_rows", "largest_key"), [(100, None), (100, 3000), (3000, 3000)]
)
def test_sliced_cogroup_processes_each_matched_row_once_in_bounded_batches(
    spark, uneven, slice_rows, largest_key
):
    def describe_batch(rows: pa.Table, entries: pa.Table) -> pa.Table:
        return pa.table(
            {"ids": [rows["id"].to_pylist()], "entries": [entries.num_rows]}
        )

    lookup_df = spark.createDataFrame(pa.table({"key": ["hot", "hot", "unused"]}))
    schema = "ids array<bigint>, entries bigint"
    batches = skew.sliced_cogroup(
        uneven,
        lookup_df,
        ["key"],
        ["id"],
        slice_rows,
        describe_batch,
        schema,
        largest_key,
    ).collect()
    assert sorted(row_id for batch in batches for row_id in batch.ids) == list(
        range(0, 3000, 3)
    )
    assert all(
        len(batch.ids) < 1.5 * slice_rows and batch.entries == 2 for batch in batches
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, as_if_large, forward):
    rng = random.Random(3)

    def make_timestamped_rows(count: int) -> list[tuple]:
        times = [
            None,
            *(datetime(2025, 3, 1) + timedelta(hours=hour) for hour in range(30)),
        ]
        return [
            (rng.choice(["a", "a", "b", None]), rng.choice(times), row_id)
            for row_id in range(count)
        ]

    rows = make_timestamped_rows(300)
    events = make_timestamped_rows(40)
    expected = []
    for key, row_time, row_id in rows:
        candidates = [
            (event_time, event_id)
            for event_key, event_time, event_id in events
            if key and event_key == key and event_time and row_time
        ]
        eligible = sorted(
            pair
            for pair in candidates
            if (pair[0] >= row_time if forward else pair[0] <= row_time)
        )
        expected.append(
            (row_id, eligible[0 if forward else -1][1] if eligible else None)
        )
    joined_df = as_of_join(
        spark.createDataFrame(rows, "key string, time timestamp_ntz, row int"),
        spark.createDataFrame(events, "key string, at timestamp_ntz, number int"),
        key="key",
        row_time="time",
        event_time="at",
        row_identity=["row"],
        forward=forward,
    )
    assert collect_sorted_rows(joined_df, "row", "event.number") == expected


def test_changelog_replay_matches_with_and_without_broadcast(spark, as_if_large):
    rows_by_table = make_edge_case_rows()
    scores_df, changes_df = (
        make_spark_df(spark, name, rows_by_table[name])
        for name in ("classifier_scores", "policy_changes")
    )
    long_scores_df = long_scores(scores_df, keep=["read_at"])
    broadcast_result = replay_policies(long_scores_df, changes_df).collect()
    assert broadcast_result
    assert_same_rows(
        replay_policies(long_scores_df, changes_df, broadcast_entries=0).collect(),
        broadcast_result,
    )
