"""Tests for second-order gradient boosting and the block operations it uses."""

import math
import operator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from rotorwatch.models import passes
from rotorwatch.models.boosting import PRESETS, fit_boosted_trees, load_boosted_trees
from rotorwatch.models.passes import Blocks
from rotorwatch.queries import training
from tests.support import (
    SMALL_MODEL_OPTIONS,
    collect_column,
    make_examples_df,
    read_exported_table,
    compute_roc_auc,
)

FEATURE_NAMES = ["x", "y", "count", "noise", "constant"]


def make_noisy_ring_data(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(num_rows, 5))
    points[:, 2], points[:, 4] = rng.poisson(1, num_rows), 7
    return points, (
        np.hypot(*points.T[:2]) + 0.3 * points[:, 2] + rng.normal(0, 0.3, num_rows)
        > 2.2
    ).astype(int)


def reference_bin_edges(values: np.ndarray) -> np.ndarray:
    quantiles = np.sort(values)[
        [math.ceil(len(values) * step / 256) - 1 for step in range(1, 257)]
    ]
    return np.unique(values if len(np.unique(values)) <= 256 else quantiles)


def test_scores_are_consistent_with_losses_explanations_and_reloaded_model(
    spark, tmp_path
):
    model = fit_boosted_trees(
        make_examples_df(spark, *make_noisy_ring_data(3000, 1)),
        replace(PRESETS["xgb"], rounds=15, rate=0.3),
    )
    points, labels = make_noisy_ring_data(600, 2)
    test_df = make_examples_df(spark, points, labels)
    scores = collect_column(model.score(test_df), "prob_gbdt")
    losses = model.loss_by_round(test_df)
    gains = dict(model.gains().collect())
    assert (
        compute_roc_auc(labels, scores) > 0.93
        and min(gains[0], gains[1]) > 2 * gains[3]
        and gains[4] == 0
    )
    assert len(losses) == 15 and losses[-1] == pytest.approx(
        -np.log(np.where(labels, scores, 1 - scores)).mean()
    )
    explanations_df = model.explain(test_df)
    log_odds = collect_column(explanations_df, "base_value") + np.stack(
        collect_column(explanations_df, "contributions")
    ).sum(axis=1)
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))

    model.save(str(tmp_path / "boosted"))
    with_nulls_df = test_df.withColumn(
        "features", F.expr("if(row_index % 10 = 0, NULL, features)")
    ).repartition(50)
    reloaded_scores = collect_column(
        load_boosted_trees(spark, str(tmp_path / "boosted")).score(with_nulls_df),
        "prob_gbdt",
    )
    assert np.array_equal(
        reloaded_scores, np.where(np.arange(600) % 10, scores, np.nan), equal_nan=True
    )


@pytest.mark.parametrize("preset", ["xgb", "lgbm"])
def test_training_supports_both_boosting_presets(spark, data_root, tmp_path, preset):
    options = replace(SMALL_MODEL_OPTIONS, boosting=replace(PRESETS[preset], rounds=20))
    result_df = training.run_supervised_alerting(
        spark, str(data_root / "sf0.01"), str(tmp_path), options
    )
    test_pdf = result_df.where("split = 'test'").toPandas()
    assert (
        compute_roc_auc(test_pdf.true_label, test_pdf.prob_gbdt) > 0.93
        and len(read_exported_table(tmp_path, "feature_importances")) == 30
    )


def test_blocks_merge_in_order_recover_from_task_failures_and_clean_up_checkpoint(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "_MERGE_FAN_IN", 2)

    def flatten_or_fail_first_attempt(partition_blocks) -> list:
        if not TaskContext.get().attemptNumber():
            raise RuntimeError("executor lost")
        return [np.concatenate(list(partition_blocks)).tolist()]

    with Blocks.of(
        spark.range(0, 50, 1, 5),
        lambda batches: (np.asarray(batch["id"]) for batch in batches),
    ) as blocks:
        for _ in range(2):
            blocks.update(lambda block: 2 * block)
        checkpoint = Path(
            blocks._rdd.unpersist(blocking=True)
            .getCheckpointFile()
            .removeprefix("file:")
        )
        assert checkpoint.exists()
        assert blocks.merge(
            flatten_or_fail_first_attempt, operator.add, passes.FETCHED_BYTES
        ) == [list(range(0, 200, 4))]
    assert not checkpoint.exists()
