"""Tests for labeling, feature extraction, train/test splitting, nearest neighbors and SMOTE."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorwatch.operators import neighbors, prepare
from rotorwatch.operators.cells import partition_into_cells
from rotorwatch.operators.rebalance import smote
from rotorwatch.operators.split import held_out, holdout_row_count, stratified_split
from rotorwatch.queries import preparation, preparation_sql
from rotorwatch.queries.inputs import usable_examples
from tests.support import (
    assert_same_rows,
    make_examples_df,
    collect_sorted_rows,
    sql_to_pandas,
)

POSITIVE_LABELS = [
    "1",
    "2",
    "0.5",
    ".5",
    "5.",
    " 1",
    "2 ",
    "\t1\r\n",
    "+1",
    "01",
    "1e0",
    "1E-3",
    "inf",
    "+Infinity",
]
OTHER_LABELS = ["0", "-1", "-inf", "NaN", "yes", "True", "1d", "1f", "0x1p3"]
OTHER_LABELS += ["1,0", "１", "1 1", "\xa01", "e1", "", None]


def test_binarize_label_maps_only_positive_numbers_to_one(spark):
    raw_df = spark.createDataFrame(
        [(label,) for label in POSITIVE_LABELS + OTHER_LABELS],
        "maintenance_label string",
    )
    expected = dict.fromkeys(POSITIVE_LABELS, 1) | dict.fromkeys(OTHER_LABELS, 0)
    assert dict(prepare.binarize_label(raw_df).collect()) == expected


def test_binarize_label_handles_numbers_and_booleans_and_requires_label_column(spark):
    numeric_df = spark.sql(
        "SELECT explode(array(2D, 0.5, 0, -1, double('nan'), NULL)) AS maintenance_label"
    )
    assert [row.true_label for row in prepare.binarize_label(numeric_df).collect()] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    boolean_df = spark.sql(
        "SELECT explode(array(true, false, NULL)) AS maintenance_label"
    )
    assert [row.true_label for row in prepare.binarize_label(boolean_df).collect()] == [
        1,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="maintenance_label"):
        prepare.binarize_label(spark.range(1))


def test_numeric_features_are_inferred_from_schema(spark):
    schema = """row_index long, turbine_id int, `oil.temp (°C)` float, on boolean, note string, at timestamp,
        `it's` decimal(4, 1), maintenance_label int"""
    non_numeric = (True, "x", datetime(2025, 1, 1))
    readings_df = spark.createDataFrame(
        [
            (0, 7, 1.5, *non_numeric, Decimal("2.5"), 1),
            (1, 8, math.inf, *non_numeric, None, 0),
        ],
        schema,
    )
    assert prepare.numeric_features(readings_df) == [
        "turbine_id",
        "oil.temp (°C)",
        "it's",
    ]
    assert prepare.numeric_features(readings_df, exclude=["turbine_id"]) == [
        "oil.temp (°C)",
        "it's",
    ]
    assert collect_sorted_rows(
        prepare.to_examples(readings_df), "row_index", "features", "bad_sensors"
    ) == [
        (0, [7.0, 1.5, 2.5], None),
        (1, None, "oil.temp (°C),it's"),
    ]
    with pytest.raises(ValueError, match="no numeric column"):
        prepare.numeric_features(
            readings_df.select("row_index", "note", "maintenance_label")
        )


def test_to_examples_handles_wide_tables(spark):
    readings_df = spark.range(2).selectExpr(
        "id AS row_index", *(f"nullif(id + {n}, 400) AS s{n}" for n in range(400))
    )
    examples_df = prepare.to_examples(readings_df)
    assert collect_sorted_rows(examples_df, "row_index", "features", "bad_sensors") == [
        (0, list(range(400)), None),
        (1, None, "s399"),
    ]


def expected_holdout_counts(
    negatives: int, positives: int, parts: int = 5
) -> list[int]:
    """Return per-class row counts for a ``1 / parts`` holdout, using the largest remainder method."""
    row_count = negatives + positives
    holdout_size = -(-row_count // parts)
    (neg_quota, neg_remainder), (pos_quota, pos_remainder) = (
        divmod(holdout_size * size, row_count) for size in (negatives, positives)
    )
    unallocated = holdout_size - neg_quota - pos_quota
    return (
        [neg_quota + unallocated, pos_quota]
        if neg_remainder >= pos_remainder
        else [neg_quota, pos_quota + unallocated]
    )


def test_holdout_row_count_handles_small_and_large_classes(spark):
    sizes = [(a, b) for a in range(25) for b in range(25) if a + b] + [
        (9 * 10**12 + 1, 10**12 + 7)
    ]
    sizes_df = spark.createDataFrame(sizes, "a long, b long")
    counts_df = sizes_df.select(
        "*",
        *(
            holdout_row_count(size_col, "a + b", label, 0.2)
            for label, size_col in enumerate("ab")
        ),
    )
    assert all(
        [neg_count, pos_count] == expected_holdout_counts(a, b)
        for a, b, neg_count, pos_count in counts_df.collect()
    )


def test_stratified_split_is_exact_uniform_and_deterministic(spark):
    df = spark.range(20_003).selectExpr(
        "id AS row_index", "int(id % 12 = 0) AS true_label"
    )
    test_rows = collect_sorted_rows(
        held_out(stratified_split(df)), "row_index", "true_label"
    )
    assert Counter(label for _, label in test_rows) == dict(
        enumerate(expected_holdout_counts(18_336, 1667))
    )
    assert all(
        320 < count < 480
        for count in Counter(row_index // 2001 for row_index, _ in test_rows).values()
    )
    reordered_df = df.orderBy(F.desc("row_index")).repartition(7)
    assert (
        collect_sorted_rows(
            held_out(stratified_split(reordered_df)), "row_index", "true_label"
        )
        == test_rows
    )
    reseeded_rows = collect_sorted_rows(
        held_out(stratified_split(df, seed=1)), "row_index", "true_label"
    )
    assert (
        len(reseeded_rows) == len(test_rows)
        and len(set(reseeded_rows) & set(test_rows)) < len(test_rows) / 4
    )


def test_stratified_split_handles_groups_independently(spark, as_if_large):
    df = spark.range(9, 900).selectExpr(
        "id AS row_index", "int(sqrt(id)) AS site", "int(id % 3 = 0) AS true_label"
    )
    split_pdf = stratified_split(df, test_size=0.25, by=["site"]).toPandas()
    assert sorted(split_pdf.row_index) == list(range(9, 900))
    for _, site_pdf in split_pdf.groupby("site"):
        test_pdf = site_pdf[site_pdf.split == "test"]
        assert list(
            np.bincount(test_pdf.true_label, minlength=2)
        ) == expected_holdout_counts(*np.bincount(site_pdf.true_label), parts=4)


def test_stratified_split_rejects_single_row_class_and_invalid_test_size(spark):
    df = spark.range(10).selectExpr("id AS row_index", "int(id = 0) AS true_label")
    with pytest.raises(ValueError, match="single row"):
        stratified_split(df)
    with pytest.raises(ValueError, match="test share"):
        stratified_split(df, test_size=1.0)
    assert held_out(stratified_split(df.where("true_label = 0"))).count() == 2


def test_stratified_split_rejects_duplicate_row_index(spark):
    with pytest.raises(ValueError, match="row_index must be unique"):
        stratified_split(
            spark.range(2012).selectExpr("id % 1006 AS row_index", "0 AS true_label")
        )


def test_fleet_split_sizes_match_sql_label_counts(spark, data_root):
    expected_pdf = sql_to_pandas(preparation_sql.LABEL_COUNTS, data_root / "sf0.01")
    counts_df = (
        preparation.stratified_split(spark, str(data_root / "sf0.01"))
        .groupBy("split", "true_label")
        .count()
    )
    assert_same_rows(
        counts_df.collect(),
        expected_pdf[expected_pdf.stage.isin(["train", "test"])].itertuples(
            index=False
        ),
    )


def brute_force_neighbors(points: np.ndarray, k: int = 5) -> list[tuple]:
    results = []
    for row_index, point in enumerate(points):
        distances = np.sqrt(
            sum(np.square(values - value) for values, value in zip(points.T, point))
        )
        nearest = [
            neighbor
            for neighbor in np.argsort(distances, kind="stable")[: k + 1]
            if neighbor != row_index
        ][:k]
        results += [
            (row_index, rank, int(neighbor), float(distances[neighbor]))
            for rank, neighbor in enumerate(nearest, 1)
        ]
    return results


def make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    gaussian = rng.normal(size=(3000, 4)) * [1, 5, 0.1, 2] + 1e6
    gaussian[:3] += [[1e4, 0, 0, 0], [0, -1e9, 0, 0], [0, 0, 1e150, 0]]
    lattice = rng.integers(-2, 3, size=(600, 3)) * rng.choice(
        [-1.0, 1.0], size=(600, 3)
    )
    lattice[rng.random(600) < 1 / 3] = 1.0
    return {
        "far outliers": gaussian,
        "ties and copies": lattice,
        "one-hot": np.eye(40)[rng.integers(40, size=200)],
    }


@pytest.mark.parametrize("cloud", make_point_clouds())
def test_neighbors_across_many_cells_match_brute_force(spark, cloud):
    points = make_point_clouds()[cloud]
    neighbors_df = neighbors.nearest_neighbors(
        make_examples_df(spark, points), cell_rows=8
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_neighbors(points)


def test_neighbors_stay_within_their_group_without_broadcasts(spark, as_if_large):
    points = make_point_clouds()["ties and copies"]
    examples_df = make_examples_df(
        spark, np.vstack([points, points]), site=np.repeat(["a", "b"], len(points))
    )
    neighbors_df = neighbors.nearest_neighbors(examples_df, by=["site"], cell_rows=32)
    expected = brute_force_neighbors(points)
    assert collect_sorted_rows(neighbors_df) == expected + [
        (row + 600, rank, neighbor + 600, distance)
        for row, rank, neighbor, distance in expected
    ]


def test_cell_sizes_are_bounded(spark):
    points_df = make_examples_df(
        spark, np.random.default_rng(0).lognormal(sigma=3, size=(8000, 3))
    )
    partitioned_df, num_passes = partition_into_cells(points_df, ["true_label"], 20)
    assignments = collect_sorted_rows(partitioned_df, "row_index", "cell")
    assert (
        num_passes >= 2
        and len(assignments) == 8000
        and max(Counter(cell for _, cell in assignments).values()) <= 40
    )


def test_approximate_minority_neighbors_have_at_least_90_percent_recall(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    approx_pdf = preparation.approx_minority_neighbors(spark, str(data_dir)).toPandas()
    kth_distance = (
        sql_to_pandas(preparation_sql.MINORITY_NEIGHBORS, data_dir)
        .groupby("row_index")
        .distance.max()
    )
    assert approx_pdf.groupby(
        "row_index"
    ).neighbor_row.nunique().to_dict() == dict.fromkeys(kth_distance.index, 5)
    assert (approx_pdf.row_index != approx_pdf.neighbor_row).all()
    assert (
        approx_pdf.distance
        <= kth_distance[approx_pdf.row_index].to_numpy() * (1 + 1e-12)
    ).mean() >= 0.9


def test_approximate_neighbors_meet_recall_and_distance_bounds_on_fleet_data(
    spark, data_root
):
    readings_df = usable_examples(spark, str(data_root / "sf0.01")).withColumn(
        "true_label", F.lit(1)
    )

    def compute_distances(tolerance: float) -> np.ndarray:
        neighbors_df = neighbors.nearest_neighbors(
            readings_df, tolerance=tolerance, cell_rows=256
        )
        return np.array(collect_sorted_rows(neighbors_df))[:, 3].reshape(-1, 5)

    exact = compute_distances(0.0)
    approx = compute_distances(neighbors.APPROXIMATE)
    assert (approx <= exact[:, -1:]).mean() >= 0.9
    assert (exact <= approx).all() and (
        approx <= exact * (1 + neighbors.APPROXIMATE)
    ).all()


def test_minority_class_is_label_one_on_tie_and_requires_six_rows(spark):
    points = np.arange(12.0)[:, None]
    neighbors_df = neighbors.minority_neighbors(
        make_examples_df(spark, points, [0] * 6 + [1] * 6)
    )
    assert {row.row_index for row in neighbors_df.collect()} == set(range(6, 12))
    with pytest.raises(ValueError, match="at least 6"):
        neighbors.minority_neighbors(make_examples_df(spark, points, [0] * 5 + [1] * 7))


@pytest.mark.parametrize("rare_label", [1, 0])
def test_smote_interpolates_between_neighbors_and_balances_classes(spark, rare_label):
    points = np.random.default_rng(1).integers(0, 9, size=(3020, 3)).astype(float)
    points[:8] = 4.0
    train_df = make_examples_df(
        spark, points, [rare_label] * 20 + [1 - rare_label] * 3000
    )
    balanced_pdf = smote(train_df).toPandas().sort_values(["synthetic", "sample_no"])
    original_pdf = balanced_pdf[balanced_pdf.synthetic == 0]
    synthetic_pdf = balanced_pdf[balanced_pdf.synthetic == 1]

    assert (
        np.array_equal(np.stack(original_pdf.features), points)
        and original_pdf.gap.isna().all()
    )
    assert list(synthetic_pdf.sample_no) == list(range(2980)) and set(
        synthetic_pdf.true_label
    ) == {rare_label}
    base_rows = synthetic_pdf.base_row.astype(int)
    neighbor_rows = synthetic_pdf.neighbor_row.astype(int)
    gap = synthetic_pdf.gap.to_numpy()
    assert np.array_equal(
        np.stack(synthetic_pdf.features),
        points[base_rows] + gap[:, None] * (points[neighbor_rows] - points[base_rows]),
    )
    pair_counts = Counter(zip(base_rows, neighbor_rows))
    assert set(pair_counts) == {
        (row, neighbor) for row, _, neighbor, _ in brute_force_neighbors(points[:20])
    }
    assert (
        max(pair_counts.values()) < 60
        and 0 <= gap.min()
        and gap.max() < 1
        and abs(gap.mean() - 0.5) < 0.03
    )


def test_smote_is_independent_of_row_order_partitioning_and_other_groups(
    spark, as_if_large
):
    points = np.random.default_rng(2).normal(size=(200, 2))
    train_df = make_examples_df(
        spark, points, np.arange(200) % 5 == 0, site=np.tile(["a", "b"], 100)
    )
    from_all_sites_df = smote(train_df, by=["site"]).where("site = 'b'")
    from_one_site_df = smote(
        train_df.where("site = 'b'").orderBy(F.desc("row_index")).repartition(3),
        by=["site"],
    )
    assert collect_sorted_rows(from_all_sites_df) == collect_sorted_rows(
        from_one_site_df
    )


def test_smote_requires_six_minority_rows_unless_already_balanced(spark):
    points = np.arange(20.0)[:, None]
    assert smote(make_examples_df(spark, points[:4], [0, 0, 1, 1])).count() == 4
    assert smote(make_examples_df(spark, points, [1] * 6 + [0] * 14)).count() == 28
    for minority_count in (5, 0):
        with pytest.raises(ValueError, match="at least 6"):
            smote(
                make_examples_df(
                    spark, points, [1] * minority_count + [0] * (20 - minority_count)
                )
            )


def test_smote_balances_fleet_data_using_exact_neighbors(spark, data_root):
    balanced_pdf = (
        preparation.smote_rebalance(spark, str(data_root / "sf0.01"))
        .drop("features")
        .toPandas()
    )
    synthetic_pdf = balanced_pdf[balanced_pdf.synthetic == 1]
    neighbors_pdf = sql_to_pandas(
        preparation_sql.MINORITY_NEIGHBORS, data_root / "sf0.01"
    )
    assert balanced_pdf.true_label.mean() == 0.5
    assert set(zip(synthetic_pdf.base_row, synthetic_pdf.neighbor_row)) <= set(
        zip(neighbors_pdf.row_index, neighbors_pdf.neighbor_row)
    )
