"""Tests for cross-validation grouped by turbine and anomaly detectors trained on standardized features."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rotorwatch.names import SENSORS
from rotorwatch.operators.split import group_folds
from rotorwatch.plans.deploy import Deployment
from rotorwatch.plans.exports import read_manifest
from rotorwatch.plans.supervised import Classifiers
from rotorwatch.plans.validation import cross_validate
from rotorwatch.queries import training
from rotorwatch.queries.inputs import usable_examples
from tests.support import (
    SMALL_MODEL_OPTIONS,
    collect_column,
    read_exported_table,
    compute_roc_auc,
    collect_sorted_rows,
)
from tests.test_models import exact_one_class_scores


def test_group_folds_are_balanced_deterministic_and_disjoint_by_turbine(
    spark, as_if_large
):
    turbine_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id = 1 THEN '' ELSE concat(if(id % 2 = 0, 'T', 't'), id % 25) END"
    df = spark.range(3000).selectExpr("id", f"{turbine_expr} AS turbine_id")
    assigned_df = group_folds(df, "turbine_id", 5)
    folds_pdf = assigned_df.toPandas().drop(columns="id").drop_duplicates()
    assert assigned_df.count() == 3000 and folds_pdf.turbine_id.is_unique
    assert folds_pdf.fold.value_counts().to_dict() == {
        0: 11,
        1: 11,
        2: 10,
        3: 10,
        4: 10,
    }
    assert collect_sorted_rows(
        group_folds(df.orderBy(F.desc("id")).repartition(7), "turbine_id", 5)
    ) == collect_sorted_rows(assigned_df)
    assert collect_sorted_rows(
        group_folds(df, "turbine_id", 5, seed=1)
    ) != collect_sorted_rows(assigned_df)


def test_cross_validation_scores_every_reading_without_turbine_leakage(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    fit_spy = Mock(wraps=Classifiers.fit)
    monkeypatch.setattr(Classifiers, "fit", fit_spy)
    scores_pdf = training.cross_validate_by_turbine(
        spark, data_dir, str(tmp_path), SMALL_MODEL_OPTIONS
    ).toPandas()
    assert sorted(scores_pdf.row_index) == [
        row_index
        for (row_index,) in collect_sorted_rows(
            usable_examples(spark, data_dir), "row_index"
        )
    ]
    assert (scores_pdf.groupby("turbine_id", dropna=False).fold.nunique() == 1).all()
    training_folds = [
        collect_sorted_rows(call.args[0].train.select("fold").distinct())
        for call in fit_spy.call_args_list
    ]
    assert sorted(training_folds) == sorted(
        [(fold,) for fold in range(5) if fold != test_fold] for test_fold in range(5)
    )

    auc_pdf = (
        read_exported_table(tmp_path, "cross_validation_areas")
        .set_index(["model", "fold"])
        .astype(float)
    )
    assert (
        len(auc_pdf) == 12
        and auc_pdf.roc_auc.between(0.85, 0.998).all()
        and auc_pdf.pr_auc.between(0.3, 1).all()
    )
    for model, score_col in (("RandomForest", "prob_rf"), ("GBDT", "prob_gbdt")):
        for fold, fold_pdf in [*scores_pdf.groupby("fold"), ("all", scores_pdf)]:
            assert auc_pdf.roc_auc[model, str(fold)] == pytest.approx(
                compute_roc_auc(fold_pdf.true_label, fold_pdf[score_col])
            )


def test_cross_validation_rejects_too_few_training_rows_and_missing_turbine_id(
    spark, tmp_path
):
    label_expr = "int(id % 5 = 0 OR id < 5) AS maintenance_label"
    readings_df = spark.range(200).selectExpr(
        "id AS row_index", "string(id % 5) AS turbine_id", "id AS oil", label_expr
    )
    with pytest.raises(ValueError, match="at least 6 training rows"):
        cross_validate(spark, readings_df, str(tmp_path))
    with pytest.raises(ValueError, match="turbine id"):
        cross_validate(spark, readings_df.drop("turbine_id"), str(tmp_path))


def test_standardized_detectors_match_exact_solution_and_export_scales(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    result_pdf = (
        training.run_standardized_anomaly_detection(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_index")
    )
    points = np.stack(collect_column(usable_examples(spark, data_dir), "features"))
    normal_points = points[(result_pdf.split == "train") & (result_pdf.true_label == 0)]
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert (
        result_pdf.iso_score.count() == result_pdf.ocsvm_score.count() == len(test_pdf)
    )
    assert (
        compute_roc_auc(test_pdf.true_label, test_pdf.ocsvm_score) > 0.8
        and compute_roc_auc(test_pdf.true_label, test_pdf.iso_score) > 0.7
    )
    assert 0.03 < (test_pdf.ocsvm_score[test_pdf.true_label == 0] > 0).mean() < 0.08

    scaled = [
        (rows - normal_points.mean(axis=0)) / normal_points.std(axis=0)
        for rows in (normal_points, points[result_pdf.split == "test"])
    ]
    exact_scores = pd.Series(exact_one_class_scores(*scaled, 0.05), test_pdf.index)
    assert test_pdf.ocsvm_score.rank().corr(exact_scores.rank()) > 0.95
    scales_pdf = (
        read_exported_table(tmp_path, "sensor_scales").set_index("sensor").astype(float)
    )
    assert tuple(scales_pdf.index) == SENSORS and np.allclose(
        scales_pdf.T, [normal_points.mean(axis=0), normal_points.std(axis=0)]
    )
    assert len(
        read_manifest(spark, str(tmp_path), "detectors")["sensor_scales"]
    ) == len(SENSORS)


def test_standardized_detectors_are_scale_invariant_and_persist_scales(spark, tmp_path):
    readings_pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(400, 2)), columns=["a", "b"]
    ).assign(stuck=0.1)
    readings_pdf = readings_pdf.assign(
        row_index=range(400), maintenance_label=(readings_pdf.a > 1.3).astype(int)
    )
    readings_df, rescaled_df = map(
        spark.createDataFrame,
        (readings_pdf, readings_pdf.assign(b=1024 * readings_pdf.b)),
    )
    options = replace(SMALL_MODEL_OPTIONS, standardize=True)
    fitted = Deployment.fit(spark, readings_df, options)
    assert fitted.detectors.scales.deviations[2] == 0
    Deployment.fit(spark, rescaled_df, options).save(spark, str(tmp_path))
    loaded = Deployment.load(spark, str(tmp_path))
    for score_col in ("iso_score", "ocsvm_score"):
        expected = collect_column(fitted.score_readings(readings_df), score_col)
        assert collect_column(
            loaded.score_readings(rescaled_df), score_col
        ) == pytest.approx(expected, abs=1e-6)
