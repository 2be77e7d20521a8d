"""What makes neighbour search and rebalancing scale: pruning, waves, projection trees and building only drawn rows."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rotorwatch.models.boosting import fit_boosted_trees
from rotorwatch.models.forest import fit_random_forest
from rotorwatch.operators import balls, neighbors, projections, rebalance
from rotorwatch.operators.prepare import normal_rows
from rotorwatch.operators.projections import projected_neighbors
from rotorwatch.plans.dataset import Dataset
from rotorwatch.queries import preparation, preparation_sql, training
from rotorwatch.queries.inputs import usable_examples
from tests.support import (
    SMALL_MODEL_OPTIONS,
    make_examples_df,
    get_physical_plan,
    compute_roc_auc,
    collect_sorted_rows,
    sql_to_pandas,
)
from tests.test_preparation import brute_force_neighbors, make_point_clouds


@pytest.mark.parametrize("ball_rows", [3, 40])
@pytest.mark.parametrize("cloud", make_point_clouds())
def test_ball_index_pruning_matches_brute_force(monkeypatch, cloud, ball_rows):
    monkeypatch.setattr(balls, "BALL_ROWS", ball_rows)
    monkeypatch.setattr(balls, "_BLOCK_VISITORS", 170)
    points = make_point_clouds()[cloud][:600]
    index = balls.BallIndex(
        pa.table({"row_index": range(len(points)), "features": list(points)})
    )
    neighbor_lists = index.nearest_to_own(5, np.ones(len(points), bool)).to_pylist()
    actual = [
        (entry["neighbor_row"], entry["distance"])
        for entries in neighbor_lists
        for entry in entries
    ]
    assert actual == [pair[2:] for pair in brute_force_neighbors(points)]


@pytest.mark.parametrize("scale", [1e-30, 1e-21, 1e-19, 1.0, 1e18, 1e25])
def test_neighbors_are_exact_below_float32_precision(monkeypatch, scale):
    monkeypatch.setattr(balls, "BALL_ROWS", 40)
    rng = np.random.default_rng(1)
    points = scale * (rng.integers(4, size=(400, 4)) + rng.normal(0, 1e-9, (400, 4)))
    index = balls.BallIndex(
        pa.table({"row_index": range(400), "features": list(points)})
    )
    actual = index.nearest_to_own(5, np.ones(400, bool)).flatten().field("neighbor_row")
    assert actual.to_pylist() == [pair[2] for pair in brute_force_neighbors(points)]


def test_shrinking_search_radius_limits_distance_computations(monkeypatch):
    monkeypatch.setattr(balls, "BALL_ROWS", 50)
    points = np.random.default_rng(2).normal(size=(3000, 6))
    index = balls.BallIndex(
        pa.table({"row_index": range(3000), "features": list(points)})
    )
    distance_spy = Mock(wraps=balls.squared_distances)
    monkeypatch.setattr(balls, "squared_distances", distance_spy)
    assert (
        len(
            index.nearest(
                np.arange(100), points[:100], np.full(100, np.inf), 5
            ).flatten()
        )
        == 500
    )
    assert (
        sum(len(call.args[0]) for call in distance_spy.call_args_list) < 100 * 3000 / 10
    )


def test_filter_restricts_query_rows_but_not_candidates(spark):
    points = make_point_clouds()["ties and copies"]
    neighbors_df = neighbors.nearest_neighbors(
        make_examples_df(spark, points), cell_rows=16, only=F.expr("row_index % 7 = 0")
    )
    assert collect_sorted_rows(neighbors_df) == [
        pair for pair in brute_force_neighbors(points) if pair[0] % 7 == 0
    ]


def test_cell_probes_grow_less_than_25x_for_10x_points(spark, data_root, monkeypatch):
    readings_df = normal_rows(usable_examples(spark, str(data_root / "sf0.1")))

    def count_probes(points_df) -> int:
        cogroup_spy = Mock(wraps=neighbors.sliced_cogroup)
        with monkeypatch.context() as patch:
            patch.setattr(neighbors, "sliced_cogroup", cogroup_spy)
            neighbors.nearest_neighbors(points_df)
        return points_df.count() + sum(
            call.args[0].count() for call in cogroup_spy.call_args_list
        )

    assert count_probes(readings_df) < 25 * count_probes(
        readings_df.where("row_index % 10 = 0")
    )


def test_projection_trees_are_added_until_target_recall_is_reached(spark, monkeypatch):
    search_spy = Mock(wraps=projections._search_trees)
    monkeypatch.setattr(projections, "_search_trees", search_spy)
    monkeypatch.setattr(projections, "RECALL_SAMPLE_ROWS", 400)
    points = np.random.default_rng(3).normal(size=(3000, 8))
    points[::3] = points[0]
    actual = np.array(
        collect_sorted_rows(
            projected_neighbors(make_examples_df(spark, points), cell_rows=150)
        )
    ).reshape(3000, 5, 4)
    row_idx, _, neighbor_idx, distance = actual.transpose(2, 0, 1)
    kth_distance = np.array(brute_force_neighbors(points))[4::5, 3:]
    assert (
        search_spy.call_count > 1
        and 0.9 <= (distance <= kth_distance)[kth_distance[:, 0] > 0].mean() < 1
    )
    assert (
        (row_idx != neighbor_idx).all()
        and (np.diff(np.sort(neighbor_idx)) > 0).all()
        and (np.diff(distance) >= 0).all()
    )
    assert np.allclose(
        distance,
        np.linalg.norm(
            points[row_idx.astype(int)] - points[neighbor_idx.astype(int)], axis=2
        ),
    )


def test_projection_search_splits_rounding_ties_and_raises_on_unreachable_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(projections, "MAX_TREES", 1)
    examples_df = make_examples_df(spark, [[1e150, n] for n in range(400)])
    assert projected_neighbors(examples_df.limit(0)).count() == 0
    with pytest.raises(RuntimeError, match="projection trees"):
        projected_neighbors(examples_df, cell_rows=50)


def test_projection_search_has_high_recall_on_fleet_data(spark, data_root):
    fleet_dir = data_root / "sf0.1"
    actual_pdf = preparation.projected_minority_neighbors(
        spark, str(fleet_dir)
    ).toPandas()
    expected_pdf = sql_to_pandas(preparation_sql.MINORITY_NEIGHBORS, fleet_dir)
    assert len(actual_pdf) == len(expected_pdf) and len(
        actual_pdf.merge(expected_pdf, on=["row_index", "neighbor_row"])
    ) >= 0.93 * len(expected_pdf)


def test_rebalancing_and_training_support_projection_search(
    spark, data_root, monkeypatch
):
    search_spy = Mock(wraps=projected_neighbors)
    fleet_dir = str(data_root / "sf0.001")
    monkeypatch.setattr(rebalance, "projected_neighbors", search_spy)
    assert (
        preparation.projected_smote_rebalance(spark, fleet_dir)
        .agg(F.avg("true_label"))
        .first()[0]
        == 0.5
    )
    result_df = training.run_supervised_alerting(
        spark,
        fleet_dir,
        options=replace(SMALL_MODEL_OPTIONS, neighbor_search="projections"),
    )
    test_pdf = result_df.where("split = 'test'").toPandas()
    assert (
        search_spy.call_count == 2
        and compute_roc_auc(test_pdf.true_label, test_pdf.prob_rf) > 0.85
    )


def test_smote_searches_once_when_minority_class_is_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan)
    examples_df = make_examples_df(
        spark, np.random.default_rng(0).normal(size=(100, 2)), [1] * 20 + [0] * 80
    )
    assert rebalance.smote(examples_df).count() == 160
    assert sum("FlatMapGroupsInArrow" in plan for plan in plans) == 1


def test_generating_only_sampled_rows_gives_identical_models(spark, data_root):
    options = replace(SMALL_MODEL_OPTIONS, forest_trees=30, max_fit_rows=500)
    dataset = Dataset.prepare(
        spark, str(data_root / "sf0.01" / "readings.parquet"), options
    )
    balanced_df = dataset.balanced()
    sampled_df = dataset.drawn()
    assert (
        sampled_df.count() < balanced_df.count() / 8
        and sampled_df.exceptAll(balanced_df).isEmpty()
    )

    def fit_and_score(train_df) -> list[tuple]:
        forest = fit_random_forest(train_df, options.forest_trees, max_rows=500)
        boosted = fit_boosted_trees(train_df, options.boosting, max_rows=500)
        return collect_sorted_rows(
            forest.score(boosted.score(dataset.test)),
            "row_index",
            "prob_rf",
            "prob_gbdt",
        )

    assert fit_and_score(sampled_df) == fit_and_score(balanced_df)
