"""Test packed trees (one integer per node) against standard node-by-node traversal."""

import numpy as np
import pytest

from rotorwatch.models.crowns import traverse_top_levels
from rotorwatch.models.gini import grow_trees
from rotorwatch.models.isolation import expected_depth, fit_isolation_forest
from rotorwatch.models.trees import VALUE_SCALE, PackedTrees, Trees
from tests.support import collect_column, make_examples_df
from tests.test_models import make_ring_data


@pytest.mark.parametrize("width", [1, 2, 5])
@pytest.mark.parametrize("values", [1, 2, 4, 5, 1000])
def test_packed_trees_match_unpacked_at_split_boundaries(width, values):
    rng = np.random.default_rng(width)
    train_points = rng.integers(values, size=(400, width)) - 0.5
    trees = Trees.from_arrow(
        grow_trees(train_points, rng.integers(2, size=400), 20, rng)
    )
    adjacent_values = [
        np.nextafter(trees.cut, direction) for direction in (-np.inf, np.inf)
    ]
    points = rng.choice(
        np.concatenate([trees.cut, *adjacent_values, [np.nan, -np.inf, -0.0] * 20]),
        (2500, width + 1),
    )
    assert np.array_equal(
        PackedTrees.of(trees).total(points), trees.leaf_values(points).sum(axis=0)
    )


def test_isolation_forest_scores_with_packed_trees(spark, monkeypatch):
    points, _ = make_ring_data(500, seed=1)
    examples_df = make_examples_df(spark, points)
    model = fit_isolation_forest(examples_df, num_trees=10)
    expected = np.exp2(
        -model.trees.leaf_values(points).sum(axis=0)
        / (VALUE_SCALE * 10 * expected_depth(256))
    )
    monkeypatch.delattr(Trees, "_leaves")
    assert np.array_equal(
        collect_column(model.score(examples_df), "iso_score"), expected
    )


@pytest.mark.parametrize("width", [1, 5])
@pytest.mark.parametrize("values", [1, 2, 5, 1000])
def test_packed_trees_with_top_level_lookup_match_unpacked_at_split_boundaries(
    width, values
):
    rng = np.random.default_rng(width)
    train_points = rng.integers(values, size=(800, width)) - 0.5
    trees = Trees.from_arrow(
        grow_trees(train_points, rng.integers(2, size=800), 37, rng)
    )
    adjacent_values = [
        np.nextafter(trees.cut, direction) for direction in (-np.inf, np.inf)
    ]
    points = rng.choice(
        np.concatenate([trees.cut, *adjacent_values, [np.nan, -np.inf, -0.0] * 20]),
        (2500, width + 1),
    )
    assert np.array_equal(
        PackedTrees.crowned(trees).total(points), trees.leaf_values(points).sum(axis=0)
    )


def test_top_level_lookup_skips_first_63_splits_of_unbalanced_tree():
    split_nodes = np.append(0, np.arange(1, 199, 2))
    child_offsets = np.zeros(201, int)
    thresholds = np.full(201, np.inf)
    child_offsets[split_nodes], thresholds[split_nodes] = [1, *[2] * 99], -np.arange(
        100
    )
    trees = Trees(
        np.zeros(1, int), np.zeros(201, int), thresholds, child_offsets, np.arange(201)
    )
    points = 0.5 - np.arange(101.0)[:, None]
    packed = PackedTrees.crowned(trees)
    assert traverse_top_levels(packed.crowns, points.T).tolist() == [
        [*range(2, 127, 2), *[125] * 38]
    ]
    assert packed.total(points).tolist() == [*range(2, 201, 2), 199]
