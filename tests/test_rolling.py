"""Tests for rolling statistics with a turbine's readings split into many slices, and for the output table."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from rotorwatch.names import SENSORS
from rotorwatch.operators import rolling
from rotorwatch.operators.rolling import rolling_features
from rotorwatch.operators.skew import BROADCAST_SETTING
from rotorwatch.plans.dataset import Dataset
from rotorwatch.queries import preparation
from tests.support import assert_same_rows, get_physical_plan, settings

DAY = timedelta(hours=24)
SCHEMA = (
    "row_index long, turbine_id string, read_at timestamp_ntz, features array<double>"
)


def reference_features(rows: list[tuple]) -> list[tuple]:
    results = []
    for row_index, turbine_id, read_at, values in rows:
        turbine_rows = [
            row
            for row in rows
            if None not in (turbine_id, read_at, row[2]) and row[1] == turbine_id
        ]
        window = np.array(
            [row[3] for row in turbine_rows if read_at - DAY < row[2] <= read_at]
            or [values]
        )
        previous = max(
            (row for row in turbine_rows if row[2] < read_at),
            key=lambda row: (row[2], row[0]),
            default=None,
        )
        change = np.subtract(values, previous[3]).tolist() if previous else None
        elapsed_hours = (
            (read_at - previous[2]) / timedelta(hours=1) if previous else None
        )
        stddevs = (window - window[0]).std(axis=0)
        results.append(
            (
                row_index,
                len(window),
                window.mean(axis=0).tolist(),
                stddevs.tolist(),
                change,
                elapsed_hours,
            )
        )
    return results


@pytest.mark.parametrize("slice_rows", [7, 150, 10_000])
def test_rolling_features_match_reference_for_any_slice_size(
    spark, as_if_large, slice_rows
):
    rng = np.random.default_rng(slice_rows)
    # Half-hour steps around a DST transition, with ties, exact 24-hour gaps, a long gap and pre-1970 timestamps.
    steps = rng.choice(
        [*range(200), *range(900, 930), *range(-1_000_000, -999_990)], 600
    )
    timestamps = [
        datetime(2025, 3, 7) + timedelta(minutes=30 * step) for step in steps.tolist()
    ]
    values = (rng.normal(size=(600, 2)) * [1, 0] + 1234.1).tolist()
    rows = list(
        zip(
            range(600), ["busy", "busy", "busy", "calm", None] * 120, timestamps, values
        )
    )
    rows += [
        (600, "busy", None, [1.0, 2.0]),
        (601, "busy", datetime(2025, 3, 6), [1e12, 1234.1]),
    ]
    readings_df = spark.createDataFrame(rows, SCHEMA)
    features_df = rolling_features(readings_df, slice_rows=slice_rows).drop(
        "turbine_id", "read_at", "features"
    )
    assert_same_rows(features_df.collect(), reference_features(rows))


def test_burst_of_readings_is_split_into_bounded_slices(spark, monkeypatch):
    describe_slice = rolling._describe_slice

    def describe_with_row_limit(table, *args):
        if table.num_rows > 1000:
            raise MemoryError(f"A slice has {table.num_rows} rows.")
        return describe_slice(table, *args)

    monkeypatch.setattr(rolling, "_describe_slice", describe_with_row_limit)
    read_at_expr = "timestampadd(MILLISECOND, 50 * id, timestamp_ntz'2025-03-07 10:00:00') AS read_at"
    burst_df = spark.range(20_000).selectExpr(
        "id AS row_index", "'T1' AS turbine_id", read_at_expr, "array(1D * id) features"
    )
    assert (
        rolling_features(burst_df, slice_rows=1000)
        .filter("window_rows = row_index + 1")
        .count()
        == 20_000
    )


def test_slice_assignment_avoids_sort_merge_join_with_many_distinct_times_of_day(spark):
    read_at_expr = (
        "timestampadd(SECOND, 4 * id, timestamp_ntz'2025-03-07 10:00:00') AS read_at"
    )
    skewed_df = spark.range(20_000).selectExpr(
        "id AS row_index", "'T1' AS turbine_id", read_at_expr, "array(1D * id) features"
    )
    with settings(spark, {BROADCAST_SETTING: "20000"}):
        features_df = rolling_features(skewed_df, slice_rows=1000)
    assert "SortMergeJoin" not in get_physical_plan(features_df)
    assert features_df.filter("window_rows = row_index + 1").count() == 20_000


def test_training_dataset_includes_all_features_from_output_table(
    spark, data_root, tmp_path
):
    features_df = preparation.rolling_sensor_features(
        spark, str(data_root / "sf0.001"), str(tmp_path)
    )
    dataset = Dataset.prepare(spark, str(tmp_path / "rolling_readings.parquet"))
    sensor_columns = {
        sensor + suffix
        for sensor in SENSORS
        for suffix in ("", "_mean", "_deviation", "_change")
    }
    assert set(dataset.sensors) == {
        "window_rows",
        "hours_since_previous",
        *sensor_columns,
    }
    assert (
        dataset.split.count() == features_df.count()
        and dataset.test.filter("true_label = 1").count() > 0
    )


def test_rolling_features_are_read_only_from_output_table(spark, data_root, tmp_path):
    files = preparation.rolling_sensor_features(
        spark, str(data_root / "sf0.001"), str(tmp_path)
    ).inputFiles()
    assert files and all(
        f"{tmp_path}/rolling_readings.parquet/" in file for file in files
    )
