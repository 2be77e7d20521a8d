"""Tests for merging the partial results of scan tasks."""

import operator

import numpy as np
import pytest
from pyspark import RDD

from rotorwatch.models import passes
from rotorwatch.models.one_class import fit_one_class_svm
from tests.support import collect_column, make_examples_df


@pytest.mark.parametrize(
    "task_bytes", [1, passes.FETCHED_BYTES // 4, passes.FETCHED_BYTES]
)
def test_merge_scan_preserves_task_order_at_any_merge_depth(spark, task_bytes):
    def summarize(batches) -> list:
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return [ids, len(ids), *([ids] if ids[0] % 20 == 0 else [])]

    merged = passes.merge_scan(
        spark.range(0, 80, 1, 40), 40, summarize, operator.add, task_bytes
    )
    assert merged == [list(range(80)), 80, [0, 1, 20, 21, 40, 41, 60, 61]]


def test_one_class_svm_fit_avoids_python_rdd_operations(spark, monkeypatch):
    normal_df = make_examples_df(spark, np.random.default_rng(1).normal(size=(1000, 3)))
    monkeypatch.delattr(RDD, "mapPartitionsWithIndex")
    scores = collect_column(
        fit_one_class_svm(normal_df).score(normal_df), "ocsvm_score"
    )
    assert 0.04 < (scores > 0).mean() < 0.06
