"""Tests for cluster-specific behaviour: query plan efficiency, the shared folder, and task retries."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rotorwatch import workspace
from rotorwatch.operators import alerts, messages, sweeps
from rotorwatch.operators.ordered import top_n_per_group
from rotorwatch.operators.scores import long_scores
from rotorwatch.queries import alerting, evaluation, files, operations, preparation
from rotorwatch.sources import filesystem
from rotorwatch.sources.tables import read_table
from rotorwatch.workspace import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def scores(spark, data_root):
    return read_table(spark, str(data_root / "sf0.001"), "classifier_scores")


def find_plan_line(plan: str, prefix: str) -> str:
    return next(line for line in plan.splitlines() if line.startswith(prefix))


def test_alert_messages_use_filter_pushdown_without_shuffle(scores):
    plan = get_physical_plan(
        messages.alert_messages(alerts.union_alerts(scores, alerts.DEFAULT_CUTOFFS))
    )
    assert (
        "Exchange" not in plan
        and "GreaterThanOrEqual(prob_rf,0.5)" in find_plan_line(plan, "PushedFilters")
    )


def test_sweep_scans_three_columns_once_and_aggregates_before_shuffle(scores):
    plan = get_physical_plan(sweeps.probability_sweep(long_scores(scores)))
    assert plan.count("ReadSchema") == 1
    assert (
        find_plan_line(plan, "ReadSchema")
        == "ReadSchema: struct<true_label:int,prob_rf:double,prob_gbdt:double>"
    )
    assert plan.index("partial_count") < plan.index("hashpartitioning")


def test_top_n_per_group_applies_partial_limit_before_shuffle(scores):
    plan = get_physical_plan(top_n_per_group(scores, ["turbine_id"], ["row_index"], 3))
    assert plan.index("row_number(), 3, Partial") < plan.index("hashpartitioning")


def test_stratified_split_does_not_shuffle(spark, data_root):
    assert "partitioning" not in get_physical_plan(
        preparation.stratified_split(spark, str(data_root / "sf0.001"))
    )


def test_combined_scores_reuse_cached_sort_for_export_and_ranking(
    spark, awkward_fleet, tmp_path, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        if "iso_score" in df.columns:
            plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    ranked_df = alerting.combined_anomaly_scores(
        spark, str(awkward_fleet), str(tmp_path)
    )
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert not any(
        "Sort" in plan.partition("InMemoryRelation")[0]
        for plan in [*plans, get_physical_plan(ranked_df)]
    )


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="application", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_setting_is_required_on_cluster():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
            get_shared_folder(make_fake_session(master, {}))


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(10)).inputFiles())


@pytest.mark.parametrize("figures_arrive", [True, False])
def test_materialized_table_stats_are_correct_even_without_observed_metrics(
    spark, monkeypatch, figures_arrive
):
    if not figures_arrive:
        monkeypatch.setattr(workspace, "_arrives", lambda _: False)
    df = spark.range(10).selectExpr(
        "id", "array('ab', 'c') AS texts", "named_struct('ints', array(1, 2)) AS nested"
    )
    materialized_df, max_id = workspace.materialize_with_aggregates(df, F.max("id"))
    assert max_id == 9 and workspace.measure_size(
        materialized_df
    ) == workspace.measure_size(df) == (10, 10 * (8 + 27 + 24))


@pytest.mark.parametrize(
    ("rows", "expected_rows", "stored"),
    [
        (0, 0, False),
        (workspace.HELD_ROWS, 0, False),
        (workspace.HELD_ROWS + 1, 0, True),
        (3, 10**6, True),
    ],
)
def test_materialize_small_keeps_only_small_results_in_memory_and_preserves_rows(
    spark, rows, expected_rows, stored
):
    exprs = (
        "timestamp_ntz'2025-03-09 02:30:00' AS skipped_hour",
        "array(double('NaN'), 0.1D * id, NULL) AS odd",
    )
    summary_df = spark.range(rows, numPartitions=5).selectExpr("id", *exprs)
    materialized_df, max_id = workspace.materialize_small_with_aggregates(
        summary_df, F.max("id"), expected_rows=expected_rows
    )
    assert bool(materialized_df.inputFiles()) == stored and max_id == max(
        range(rows), default=None
    )
    assert workspace.measure_size(materialized_df) == workspace.measure_size(summary_df)
    assert (
        materialized_df.count() == rows
        and summary_df.exceptAll(materialized_df).isEmpty()
    )


def test_select_materialized_inherits_source_size_as_upper_bound(spark):
    materialized_df = materialize(
        spark.range(4).selectExpr("id", "-id AS `a.b`", "'text' AS unused")
    )
    selected_df = workspace.select_materialized(materialized_df, "id", negated="a.b")
    assert selected_df.filter("id = 3").first().asDict() == {"id": 3, "negated": -3}
    assert workspace.measure_size(selected_df) == workspace.measure_size(
        materialized_df
    )


def test_materialize_from_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 1")

    assert workspace.materialize_from(spark, build).count() == 3
    assert not any(
        filesystem.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        preparation.smote_rebalance,
        files.load_reading_files,
        evaluation.roc_curve,
        alerting.combined_anomaly_scores,
        operations.site_model_ranking,
    ],
)
def test_results_are_unchanged_after_write_task_retries(
    spark, as_if_large, awkward_fleet, monkeypatch, query
):
    def fail_after_last_batch(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2 == 0:
            raise RuntimeError("executor lost")

    def init_flaky_writer(writer, df):
        original_init(writer, df.mapInArrow(fail_after_last_batch, df.schema))

    expected = query(spark, str(awkward_fleet)).collect()
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(DataFrameWriter, "__init__", init_flaky_writer)
    assert_same_rows(query(spark, str(awkward_fleet)).collect(), expected)
