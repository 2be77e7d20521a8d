"""Tests that compare per-round boosting losses with MLlib's evaluation."""

import pytest
from pyspark.ml.functions import array_to_vector

from rotorwatch.models.boosting import Boosting, fit_boosted_trees
from tests.support import make_examples_df
from tests.test_models import make_ring_data


def test_loss_by_round_evaluates_only_requested_rounds_and_matches_mllib(spark):
    df = make_examples_df(spark, *make_ring_data(400, seed=1))
    gbdt = fit_boosted_trees(df, Boosting(rounds=7, depth=3, rate=0.3))
    mllib_losses = gbdt.model.evaluateEachIteration(
        df.withColumn("features", array_to_vector("features"))
    )
    assert gbdt.loss_by_round(df, every=3) == pytest.approx(
        [mllib_losses[2] / 2, mllib_losses[5] / 2], rel=1e-12
    )
    assert gbdt.loss_by_round(df, every=10) == []
