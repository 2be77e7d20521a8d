"""Tests for tree bundling and shuffle volume in random forest training and scoring."""

from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F

from rotorwatch.models import forest
from rotorwatch.models.trees import VALUE_SCALE, Trees
from tests.support import (
    collect_column,
    make_examples_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.test_models import make_ring_data


def make_two_site_examples(spark):
    return make_examples_df(
        spark,
        *make_ring_data(600, seed=3),
        site=np.repeat(["large", "small"], [500, 100])
    )


def test_small_groups_are_shuffled_once_for_training_and_once_for_scoring(
    spark, monkeypatch
):
    df = make_two_site_examples(spark)
    repartition_spy = Mock(wraps=type(df).repartitionById)
    cogroup_spy = Mock(wraps=forest.sliced_cogroup)
    monkeypatch.setattr(
        type(df), "repartitionById", lambda *args: repartition_spy(*args)
    )
    monkeypatch.setattr(forest, "sliced_cogroup", cogroup_spy)
    model = forest.fit_random_forest(df, num_trees=110, by=["site"])
    assert (
        model.trees.count() == 220
        and model.score(df).filter("prob_rf BETWEEN 0 AND 1").count() == 600
    )
    assert (
        repartition_spy.call_args.args[0].count()
        == cogroup_spy.call_args.args[0].count()
        == 600
    )


def test_trees_and_scores_are_independent_of_bundle_size(spark, monkeypatch):
    def fit_and_score(bundle_rows: int) -> tuple[list, list]:
        monkeypatch.setattr(forest, "BUNDLE_ROWS", bundle_rows)
        model = forest.fit_random_forest(
            make_two_site_examples(spark), num_trees=110, by=["site"], max_rows=150
        )
        return collect_sorted_rows(model.trees), collect_sorted_rows(
            model.score(make_two_site_examples(spark))
        )

    assert fit_and_score(1) == fit_and_score(6000) == fit_and_score(10**9)


def test_single_forest_packed_broadcast_matches_unpacked_scores(spark, monkeypatch):
    features, labels = make_ring_data(600, seed=3)
    df = make_examples_df(spark, features, labels)
    model = forest.fit_random_forest(df, num_trees=30)
    expected = Trees.from_arrow(model.trees.toArrow()).leaf_values(features).sum(
        axis=0
    ) / (30 * VALUE_SCALE)
    monkeypatch.delattr(Trees, "_leaves")
    assert np.array_equal(collect_column(model.score(df), "prob_rf"), expected)


def test_single_forest_sampling_avoids_higher_order_functions_and_keeps_required_rows(
    spark, monkeypatch
):
    df = make_examples_df(spark, *make_ring_data(3000, seed=3))
    repartition_spy = Mock(wraps=type(df).repartitionById)
    monkeypatch.setattr(
        type(df), "repartitionById", lambda *args: repartition_spy(*args)
    )
    forest.fit_random_forest(df, num_trees=60, max_rows=100)
    bundled_df = repartition_spy.call_args.args[0]
    assert "lambdafunction" not in get_physical_plan(bundled_df)
    for tree_group_id in range(3):
        required_rows = collect_sorted_rows(
            df.orderBy(forest._draw(42, F.lit(tree_group_id))).limit(100), "row_index"
        )
        sampled_rows = collect_sorted_rows(
            bundled_df.filter(F.col("bundle") == tree_group_id), "row_index"
        )
        assert set(required_rows) < set(sampled_rows) and len(sampled_rows) < 400
