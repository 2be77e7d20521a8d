"""Tests for column pruning when scanning a training job's materialized examples."""

import re

from rotorwatch.operators.prepare import label_counts
from rotorwatch.operators.split import stage_counts
from rotorwatch.plans.dataset import Dataset
from tests.support import get_physical_plan, collect_sorted_rows


def test_key_and_label_scans_prune_features_column(spark):
    oil_expr = "array(NULL, double('NaN'), double('-infinity'), double(id))[least(int(id % 10), 3)] AS oil"
    dataset = Dataset.prepare(
        spark,
        spark.range(100).selectExpr(
            "id AS row_index", oil_expr, "id % 2 AS maintenance_label"
        ),
    )
    assert collect_sorted_rows(dataset.split, "row_index") == [
        (i,) for i in range(100) if i % 10 >= 3
    ]
    (read_schema,) = re.findall(
        "ReadSchema.*", get_physical_plan(label_counts(dataset.train))
    )
    assert "features" not in read_schema


def test_class_balance_prunes_features_column(spark):
    oil_expr = "array(NULL, double('NaN'), double(id))[least(int(id % 10), 2)] AS oil"
    dataset = Dataset.prepare(
        spark,
        spark.range(100).selectExpr(
            "id AS row_index", oil_expr, "id % 2 AS maintenance_label"
        ),
    )
    (read_schema,) = re.findall(
        "ReadSchema.*", get_physical_plan(dataset.class_balance())
    )
    assert "features" not in read_schema
    counts = collect_sorted_rows(dataset.class_balance())
    assert counts == collect_sorted_rows(stage_counts(dataset.examples)) and {
        ("full", 1, 50),
        ("usable", 1, 40),
    } < set(counts)
