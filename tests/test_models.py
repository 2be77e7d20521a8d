"""Test the four models against hand-computed cases, single-node reference implementations and holdout data."""

import math
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from rotorwatch.functions.draws import uniform
from rotorwatch.models import boosting, one_class, passes
from rotorwatch.models.boosting import (
    PRESETS,
    BoostedTrees,
    Boosting,
    fit_boosted_trees,
    positive_score,
)
from rotorwatch.models.forest import RandomForest, fit_random_forest
from rotorwatch.models.gini import grow_trees
from rotorwatch.models.importance import top_features
from rotorwatch.models.isolation import (
    IsolationForest,
    expected_depth,
    fit_isolation_forest,
)
from rotorwatch.models.one_class import (
    fit_one_class_svm,
    fit_one_class_svms,
    contamination_to_nu,
    rbf_gamma,
)
from rotorwatch.models.trees import VALUE_SCALE, Trees
from rotorwatch.operators.prepare import normal_rows
from rotorwatch.operators.skew import BROADCAST_SETTING
from rotorwatch.plans.anomaly import Detectors
from rotorwatch.plans.supervised import Classifiers
from rotorwatch.queries.inputs import usable_examples
from rotorwatch.workspace import ensure_checkpoint_folder
from tests.support import (
    SMALL_MODEL_OPTIONS,
    collect_column,
    make_examples_df,
    get_physical_plan,
    compute_roc_auc,
    collect_sorted_rows,
    settings,
)


def make_ring_data(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate points labelled 1 outside a circle in features 0 and 1; feature 2 is noise and 3 is constant."""
    points = np.random.default_rng(seed).normal(size=(num_rows, 4))
    points[:, 3] = 7.0
    return points, (np.hypot(points[:, 0], points[:, 1]) > 1.3).astype(int)


def with_null_features(df):
    return df.withColumn("features", F.expr("if(row_index % 10 = 0, NULL, features)"))


@pytest.fixture(scope="module")
def forest(spark):
    """Fit a forest on more than max_rows rows, with a tree count that does not divide evenly into batches."""
    return fit_random_forest(
        make_examples_df(spark, *make_ring_data(3000, seed=1)),
        num_trees=51,
        max_rows=2000,
    )


@pytest.fixture(scope="module")
def fleet(spark, data_root):
    """Return the smallest fleet's usable readings as a DataFrame, a feature matrix and a label array."""
    examples_df = usable_examples(spark, str(data_root / "sf0.001"))
    return (
        examples_df,
        np.stack(collect_column(examples_df, "features")),
        collect_column(examples_df, "true_label"),
    )


def test_trees_grow_to_pure_leaves_with_mostly_constant_features():
    points = np.zeros((6000, 25))
    points[:, 13] = np.nextafter(1, 2) ** (np.arange(6000) % 300)
    labels = np.arange(6000) % 2
    arrow_trees = grow_trees(points, labels, 3, np.random.default_rng(0))
    assert np.array_equal(
        Trees.from_arrow(arrow_trees).total(points), 3 * VALUE_SCALE * labels
    )


def test_root_split_minimises_impurity_on_bootstrap_sample():
    values = np.random.default_rng(1).normal(size=500)
    labels = (values + np.random.default_rng(2).normal(size=500) > 0.5).astype(int)
    sample_idx = np.random.default_rng(3).integers(500, size=500)
    distinct = np.unique(values[sample_idx])

    def compute_impurity(threshold: float) -> float:
        return sum(
            mask.sum() * labels[sample_idx][mask].var()
            for mask in (
                values[sample_idx] <= threshold,
                values[sample_idx] > threshold,
            )
        )

    trees = Trees.from_arrow(
        grow_trees(values[:, None], labels, 1, np.random.default_rng(3))
    )
    assert trees.cut[0] == min((distinct[1:] + distinct[:-1]) / 2, key=compute_impurity)


def test_leaf_predicts_positive_rate_for_inseparable_rows():
    arrow_trees = grow_trees(
        np.ones((40_000, 3)),
        np.repeat([0, 1], [30_000, 10_000]),
        20,
        np.random.default_rng(0),
    )
    assert Trees.from_arrow(arrow_trees).total(np.ones((1, 3))) / (
        20 * VALUE_SCALE
    ) == pytest.approx(0.25, abs=0.005)


def test_single_row_tree_predicts_training_label():
    arrow_trees = grow_trees(
        np.ones((1, 2)), np.array([1]), 1, np.random.default_rng(0)
    )
    assert Trees.from_arrow(arrow_trees).total(np.zeros((1, 2))) == VALUE_SCALE


def test_forest_scores_are_accurate_and_match_between_broadcast_and_shuffle(
    spark, forest, tmp_path
):
    points, labels = make_ring_data(1000, seed=2)
    test_df = with_null_features(make_examples_df(spark, points, labels))
    scores = collect_column(forest.score(test_df), "prob_rf")
    non_null = np.arange(1000) % 10 != 0
    assert "Exchange" not in get_physical_plan(forest.score(test_df))
    assert (
        np.isnan(scores[~non_null]).all()
        and 0 <= scores[non_null].min()
        and scores[non_null].max() <= 1
    )
    assert compute_roc_auc(labels[non_null], scores[non_null]) > 0.97

    forest.save(str(tmp_path / "forest"))
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        shuffled_df = RandomForest.load(spark, str(tmp_path / "forest")).score(
            test_df.repartition(3)
        )
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(shuffled_df)
    assert np.array_equal(
        collect_column(shuffled_df, "prob_rf"), scores, equal_nan=True
    )


def test_trees_use_distinct_capped_bootstraps_and_gains_sum_to_root_impurity(forest):
    trees = forest.trees.selectExpr(
        "struct(axis[0], cut[0])", "weight", "positive_weight"
    ).collect()
    assert [weight for _, weight, _ in trees] == [2000] * 51 and len(
        {root for root, *_ in trees}
    ) > 35
    gains = dict(forest.gains().collect())
    assert sum(gains.values()) == pytest.approx(
        sum(positive - positive**2 / weight for _, weight, positive in trees)
    )
    assert min(gains[0], gains[1]) > 3 * gains[2] and gains[3] == 0


def test_forest_is_identical_when_fitted_in_single_task(spark, forest):
    single_task_forest = fit_random_forest(
        make_examples_df(spark, *make_ring_data(3000, seed=1)),
        num_trees=51,
        max_rows=2000,
        tasks=1,
    )
    assert collect_sorted_rows(single_task_forest.trees) == collect_sorted_rows(
        forest.trees
    )


def test_per_group_forest_is_independent_of_other_groups(spark):
    points, labels = make_ring_data(1200, seed=3)
    sites = np.repeat(["large", "contrary", "unseen"], [900, 200, 100])
    df = make_examples_df(
        spark, points, np.where(sites == "contrary", 1 - labels, labels), site=sites
    )
    multi_site_scores, single_site_scores = (
        collect_column(
            fit_random_forest(train_df, num_trees=20, by=["site"], max_rows=500).score(
                df
            ),
            "prob_rf",
        )
        for train_df in (
            df.where("site != 'unseen'"),
            df.where("site = 'large'").repartition(5),
        )
    )
    assert np.array_equal(multi_site_scores[:900], single_site_scores[:900])
    assert (
        compute_roc_auc(labels[900:1100], multi_site_scores[900:1100]) < 0.05
        and np.isnan(multi_site_scores[1100:]).all()
    )


def test_boosted_trees_accuracy_loss_and_save_load_round_trip(spark, tmp_path):
    params = Boosting(rounds=12, depth=4, rate=0.2, row_share=0.8, feature_share=0.8)
    model = fit_boosted_trees(
        make_examples_df(spark, *make_ring_data(2000, seed=1)), params
    )
    points, labels = make_ring_data(500, seed=2)
    test_df = make_examples_df(spark, points, labels)
    scores = collect_column(model.score(test_df), "prob_gbdt")
    assert compute_roc_auc(labels, scores) > 0.97
    losses = model.loss_by_round(test_df)
    assert len(losses) == 12
    assert losses[-1] == pytest.approx(
        -np.log(np.where(labels == 1, scores, 1 - scores)).mean()
    )

    model.save(str(tmp_path / "boosted"))
    reloaded_scores = collect_column(
        BoostedTrees.load(spark, str(tmp_path / "boosted")).score(
            with_null_features(test_df)
        ),
        "prob_gbdt",
    )
    assert np.array_equal(
        reloaded_scores, np.where(np.arange(500) % 10, scores, np.nan), equal_nan=True
    )


def test_classifiers_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 4000)
    df = make_examples_df(spark, *make_ring_data(15_000, seed=4))
    params = Boosting(4, 3, 0.3, row_share=0.8, feature_share=0.8)

    def fit_and_score(train_df) -> list[tuple]:
        boosted = fit_boosted_trees(train_df, params, max_rows=12_000)
        forest = fit_random_forest(train_df, 3, max_rows=900)
        return collect_sorted_rows(
            forest.score(boosted.score(df.limit(500))),
            "row_index",
            "prob_rf",
            "prob_gbdt",
        )

    assert (
        fit_and_score(df.repartition(3))
        == fit_and_score(df.repartition(8))
        == fit_and_score(df.repartition(40))
    )


def test_contributions_sum_to_prediction_and_identify_top_feature(spark, forest):
    boosted = fit_boosted_trees(
        make_examples_df(spark, *make_ring_data(2000, seed=1)),
        Boosting(rounds=8, depth=4, rate=0.2),
    )
    df = with_null_features(
        make_examples_df(
            spark,
            [
                [0, 0, 0, 7],
                [3, 0, 0, 7],
                [0, -3, 0, 99],
                *make_ring_data(50, seed=2)[0],
            ],
        )
    )
    explanations_pdf = (
        Classifiers(forest, boosted)
        .explain(df, ["x", "y", "noise", "constant"])
        .toPandas()
    )
    for model, model_pdf in explanations_pdf.sort_values("row_index").groupby("model"):
        assert (
            list(model_pdf.top_sensor[:3]) == [None, "x", "y"]
            and model_pdf.base_value.nunique() == 1
        )
        model_pdf = model_pdf.dropna(subset="probability")
        total = model_pdf.base_value + np.stack(model_pdf.contributions).sum(axis=1)
        assert list(model_pdf.probability) == pytest.approx(
            list(1 / (1 + np.exp(-total)) if model == "GBDT" else total)
        )
        assert not np.stack(model_pdf.contributions)[:, 3].any()
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        shuffled_df = RandomForest((), forest.num_trees, forest.trees).explain(df)
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(forest.explain(df))


def test_boosting_presets(spark):
    preset_params = {
        name: (preset.rounds, preset.rate) for name, preset in PRESETS.items()
    }
    assert preset_params == {
        "xgb": (600, 0.05),
        "lgbm": (700, 0.05),
        "sklearn": (300, 0.08),
    }
    with pytest.raises(ValueError, match="Unknown boosting preset"):
        fit_boosted_trees(
            make_examples_df(spark, *make_ring_data(10, seed=1)), "fastest"
        )


def test_feature_importances_sum_to_one_and_skip_unsupported_models(forest, caplog):
    feature_names = ["x", "y", "noise", "constant"]
    ranked = collect_sorted_rows(
        top_features({"forest": forest, "opaque": object()}, feature_names, count=3)
    )
    assert [(model, rank) for model, rank, *_ in ranked] == [
        ("forest", 1),
        ("forest", 2),
        ("forest", 3),
    ]
    assert ranked[2][2] == "noise" and sum(
        importance for *_, importance in ranked
    ) == pytest.approx(1)
    assert (
        "opaque" in caplog.text
        and top_features({"opaque": object()}, feature_names) is None
    )


@pytest.mark.parametrize(
    "learner", [LogisticRegression, LinearSVC, DecisionTreeRegressor]
)
def test_positive_score_uses_probability_margin_or_prediction(spark, learner):
    df = make_examples_df(spark, np.arange(40.0)[:, None], np.arange(40) >= 20)
    params = {"maxBins": 64} if learner is DecisionTreeRegressor else {"maxIter": 3}
    estimator = learner(labelCol="true_label", **params)
    model = estimator.fit(df.withColumn("features", array_to_vector("features")))
    scores = collect_column(positive_score(model, df), "score")
    assert (
        0 <= scores.min() < 0.1
        and 0.9 < scores.max() <= 1
        and (np.diff(scores) >= 0).all()
    )
    if learner is LinearSVC:
        assert scores == pytest.approx(np.linspace(0, 1, 40), abs=1e-6)


def test_isolation_scores_match_hand_computed_values(spark):
    assert [expected_depth(num_rows) for num_rows in (1, 2)] == [
        0,
        1,
    ] and expected_depth(256) == pytest.approx(10.2447709)
    path_lengths = np.rint(
        np.array([0, 1 + expected_depth(3), 1, expected_depth(4)]) * VALUE_SCALE
    ).astype(int)
    thresholds = np.array([5, np.inf, np.inf, np.inf])
    child_offsets = np.array([1, 0, 0, 0])
    model = IsolationForest(
        spark,
        Trees(
            np.array([0, 3]), np.zeros(4, int), thresholds, child_offsets, path_lengths
        ),
        sample_rows=4,
    )
    mean_path_lengths = (np.array([1 + expected_depth(3), 1]) + expected_depth(4)) / 2
    scores = collect_column(
        model.score(make_examples_df(spark, [[5.0], [5.1]])), "iso_score"
    )
    assert scores == pytest.approx(2 ** (-mean_path_lengths / expected_depth(4)))


def reference_isolation_scores(
    train_points: np.ndarray, points: np.ndarray, num_trees: int
) -> np.ndarray:
    rng = np.random.default_rng(0)

    def compute_path_lengths(
        sample: np.ndarray, queries: np.ndarray, depth: int
    ) -> np.ndarray:
        lengths = np.full(len(queries), depth + expected_depth(len(sample)))
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth < 8 and varying_features.size:
            feature = rng.choice(varying_features)
            threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
            for compare in (np.less_equal, np.greater):
                mask = compare(queries[:, feature], threshold)
                lengths[mask] = compute_path_lengths(
                    sample[compare(sample[:, feature], threshold)],
                    queries[mask],
                    depth + 1,
                )
        return lengths

    mean_path_lengths = np.mean(
        [
            compute_path_lengths(
                rng.choice(train_points, 256, replace=False), points, 0
            )
            for _ in range(num_trees)
        ],
        axis=0,
    )
    return 2 ** (-mean_path_lengths / expected_depth(256))


def test_isolation_forest_matches_reference_regardless_of_partitioning(fleet):
    examples_df, points, labels = fleet
    scores, repartitioned_scores = (
        collect_column(fit_isolation_forest(train_df).score(examples_df), "iso_score")
        for train_df in (
            normal_rows(examples_df),
            normal_rows(examples_df).repartition(3),
        )
    )
    assert np.array_equal(scores, repartitioned_scores)
    assert (
        np.abs(
            scores - reference_isolation_scores(points[labels == 0], points, 300)
        ).mean()
        < 0.01
    )


def exact_one_class_scores(
    train_points: np.ndarray, points: np.ndarray, nu: float
) -> np.ndarray:
    """Return reference scores by solving the exact-kernel dual with SMO (maximal violating pair selection)."""
    squared_norms = np.square(train_points).sum(1)
    gamma = 1 / (train_points.shape[1] * train_points.var())

    def rbf_kernel(queries: np.ndarray, rows=slice(None)) -> np.ndarray:
        return np.exp(
            -gamma
            * (
                np.square(queries).sum(1)[:, None]
                + squared_norms[rows]
                - 2 * queries @ train_points[rows].T
            )
        )

    weights = np.clip(nu * len(train_points) - np.arange(len(train_points)), 0, 1)
    gradient = rbf_kernel(train_points, weights > 0) @ weights[weights > 0]
    while True:
        i = np.where(weights < 1, gradient, np.inf).argmin()
        j = np.where(weights > 0, gradient, -np.inf).argmax()
        if gradient[j] - gradient[i] < 1e-5:
            return (gradient[j] + gradient[i]) / 2 - rbf_kernel(
                points, weights > 0
            ) @ weights[weights > 0]
        kernel_i, kernel_j = rbf_kernel(train_points[[i, j]])
        step = min(
            (gradient[j] - gradient[i]) / max(2 - 2 * kernel_i[j], 1e-12),
            1 - weights[i],
            weights[j],
        )
        weights[[i, j]] += step, -step
        gradient += step * (kernel_i - kernel_j)


def test_one_class_svm_fits_rare_regime_missing_from_pilot_sample(spark, data_root):
    train_points = np.stack(
        collect_column(
            normal_rows(usable_examples(spark, str(data_root / "sf0.01"))), "features"
        )
    )
    draws = collect_column(
        make_examples_df(spark, train_points).withColumn(
            "draw", uniform(42, "pilot", "row_index")
        ),
        "draw",
    )
    rare_idx = np.flatnonzero(draws * len(train_points) >= one_class.PILOT_ROWS)[:250]
    train_points[rare_idx] = (
        train_points[0] + 150 + 0.1 * (train_points[rare_idx] - train_points[0])
    )
    examples_df = make_examples_df(spark, train_points)
    scores = collect_column(
        fit_one_class_svm(examples_df, 0.02).score(examples_df), "ocsvm_score"
    )
    expected = exact_one_class_scores(train_points, train_points, 0.02)
    assert (
        len(rare_idx) == 250
        and pd.Series(scores).rank().corr(pd.Series(expected).rank()) > 0.99
    )
    assert np.abs(scores - expected)[rare_idx].max() < 0.1 * np.abs(expected).mean()


@pytest.mark.parametrize(
    ("limit", "problem"),
    [("max_passes", "still moving"), ("max_landmarks", "landmarks")],
)
def test_one_class_svm_raises_on_non_convergence(fleet, limit, problem):
    with pytest.raises(RuntimeError, match=problem):
        Detectors.fit(normal_rows(fleet[0]), replace(SMALL_MODEL_OPTIONS, **{limit: 2}))


def test_one_class_svms_match_exact_solution(fleet):
    examples_df, points, labels = fleet
    contaminations = [0.005, 0.05, 0.2, 0.6]
    assert [contamination_to_nu(rate) for rate in contaminations] == [
        0.01,
        0.05,
        0.2,
        0.49,
    ]
    for rate, model in zip(
        contaminations, fit_one_class_svms(normal_rows(examples_df), contaminations)
    ):
        scores = collect_column(model.score(examples_df), "ocsvm_score")
        expected = exact_one_class_scores(
            points[labels == 0], points, contamination_to_nu(rate)
        )
        assert pd.Series(scores).rank().corr(pd.Series(expected).rank()) > 0.99
        assert np.abs(scores - expected).mean() < 0.1 * np.abs(expected).mean()
        assert (scores[labels == 0] > 0).mean() == pytest.approx(
            contamination_to_nu(rate), abs=0.005
        )
        assert (scores[labels == 1] > 0).mean() == pytest.approx(
            (expected[labels == 1] > 0).mean(), abs=0.025
        )


@pytest.mark.parametrize("scale", [1.0, 1.5])
def test_duplicate_readings_do_not_slow_one_class_svm_convergence(
    spark, fleet, monkeypatch, scale
):
    _, points, labels = fleet
    train_points = np.tile(points[labels == 0], (15, 1))
    train_points *= np.random.default_rng(3).normal(1, 0.01, train_points.shape)
    train_points[::3] = scale * train_points[1]
    sum_spy = Mock(wraps=one_class._sum_over_rows)
    monkeypatch.setattr(one_class, "_sum_over_rows", sum_spy)
    fit_one_class_svms(make_examples_df(spark, train_points), [0.01, 0.05, 0.49])
    assert sum_spy.call_count <= 15


def test_one_class_svm_fits_standardised_features_across_many_partitions(spark):
    train_points = np.random.default_rng(4).normal(size=(1500, 10))
    ensure_checkpoint_folder(spark)
    examples_df = make_examples_df(spark, train_points).repartition(70).checkpoint()
    scores = collect_column(
        fit_one_class_svm(examples_df, 0.2).score(examples_df), "ocsvm_score"
    )
    assert (
        pd.Series(scores)
        .rank()
        .corr(pd.Series(exact_one_class_scores(train_points, train_points, 0.2)).rank())
        > 0.95
    )


def test_many_landmarks_and_partitions_stay_within_default_max_result_size(
    spark, monkeypatch
):
    kernel_spy, sum_spy = (
        Mock(wraps=function)
        for function in (one_class._kernel_features, one_class._sum_over_rows)
    )
    monkeypatch.setattr(one_class, "_kernel_features", kernel_spy)
    monkeypatch.setattr(one_class, "_sum_over_rows", sum_spy)
    train_points = np.random.default_rng(7).normal(size=(20_000, 18))
    examples_df = make_examples_df(spark, train_points).repartition(64, "row_index")
    model = fit_one_class_svm(examples_df)
    scores = collect_column(model.score(examples_df), "ocsvm_score")
    assert len(model.landmarks) >= 1024 and 0.04 < (scores > 0).mean() < 0.06
    assert (
        pd.Series(scores)
        .rank()
        .corr(
            pd.Series(exact_one_class_scores(train_points, train_points, 0.05)).rank()
        )
        > 0.95
    )
    landmark_counts = [
        len(call.args[1].landmarks) for call in kernel_spy.call_args_list
    ]
    assert len(set(landmark_counts)) == len(landmark_counts) < sum_spy.call_count


def test_one_class_svm_aggregates_all_rows_without_persisting_rdds(
    spark, fleet, monkeypatch
):
    examples_df, points, labels = fleet
    sum_over_rows = one_class._sum_over_rows
    new_rdd_ids_per_pass = []

    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def sum_and_verify(features, trials):
        sums, products = sum_over_rows(features, trials)
        new_rdd_ids_per_pass.append(get_persisted_rdd_ids() - initial_rdd_ids)
        assert not new_rdd_ids_per_pass[-1]
        kernel_features = features.basis.expand(points[labels == 0]).astype(np.float32)
        for actual, expected in zip(
            (sums, products), one_class._sum_over_pilot(kernel_features, trials)
        ):
            assert np.allclose(actual, expected, rtol=0, atol=1e-6)
        return sums, products

    initial_rdd_ids = get_persisted_rdd_ids()
    monkeypatch.setattr(one_class, "_sum_over_rows", sum_and_verify)
    fit_one_class_svms(normal_rows(examples_df), [0.05, 0.2])
    assert new_rdd_ids_per_pass


def test_hessian_aggregation_on_executors_and_driver_gives_same_scores(
    fleet, monkeypatch
):
    def fit_and_score() -> np.ndarray:
        models = fit_one_class_svms(
            normal_rows(fleet[0]).repartition(5, "row_index"), [0.05, 0.2]
        )
        return np.array(
            [collect_column(model.score(fleet[0]), "ocsvm_score") for model in models]
        )

    driver_scores = fit_and_score()
    monkeypatch.setattr(one_class, "_FETCHED_BAND_ROWS", 0)
    monkeypatch.setattr(passes, "FETCHED_BYTES", 1 << 21)
    assert fit_and_score() == pytest.approx(driver_scores, abs=1e-5)


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_isolation_forest, "iso_score"), (fit_one_class_svm, "ocsvm_score")],
)
class TestDetectors:
    def test_injected_outliers_rank_highest_and_scores_match_after_reload(
        self, spark, tmp_path, fit, score
    ):
        rng = np.random.default_rng(6)
        points = np.vstack(
            [rng.normal(size=(1000, 4)), rng.choice([-12, 12], size=(10, 4))]
        )
        model = fit(make_examples_df(spark, points[:1000]))
        scores = collect_column(model.score(make_examples_df(spark, points)), score)
        assert set(np.argsort(scores)[-10:]) == set(range(1000, 1010))

        model.save(str(tmp_path / "model"))
        reloaded = type(model).load(spark, str(tmp_path / "model"))
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
            unbatched_scores = collect_column(
                reloaded.score(with_null_features(make_examples_df(spark, points))),
                score,
            )
        assert np.array_equal(
            unbatched_scores,
            np.where(np.arange(1010) % 10, scores, np.nan),
            equal_nan=True,
        )

    @pytest.mark.parametrize("rows", [1, 50])
    def test_identical_rows_give_finite_scores(self, spark, fit, score, rows):
        model = fit(make_examples_df(spark, np.full((rows, 3), 0.1)))
        inlier_score, outlier_score = collect_column(
            model.score(make_examples_df(spark, [[0.1] * 3, [9.0] * 3])), score
        )
        assert (
            math.isfinite(inlier_score)
            and math.isfinite(outlier_score)
            and inlier_score <= outlier_score
        )

    def test_rejects_empty_input(self, spark, fit, score):
        with pytest.raises(ValueError, match="at least one row"):
            fit(make_examples_df(spark, [[1.0]]).limit(0))


def test_small_one_class_svm_fit_completes_in_fresh_spark_process(data_root):
    script = f"""
from rotorwatch.queries.training import one_class_svm_scores
from rotorwatch.session import build_session

one_class_svm_scores(build_session("local[2]"), {str(data_root / "sf0.001")!r})
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=120,
    )


def test_rbf_gamma_uses_variance_of_all_feature_values(spark):
    assert collect_sorted_rows(
        rbf_gamma(make_examples_df(spark, [[0, 4], [0, 4]]))
    ) == [(2, 4.0, 0.125)]
    assert collect_sorted_rows(
        rbf_gamma(make_examples_df(spark, np.full((9, 3), 0.1)))
    ) == [(9, 0.0, 1.0)]
