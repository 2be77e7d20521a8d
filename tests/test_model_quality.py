"""Tests for the training queries on fleet readings. Model quality checks use the full default model sizes."""

import numpy as np
import pytest

from rotorwatch.names import SENSORS
from rotorwatch.plans.exports import read_manifest
from rotorwatch.queries import files_sql, preparation, streams, training
from tests.support import (
    SMALL_MODEL_OPTIONS,
    assert_matches_sql,
    read_exported_table,
    compute_roc_auc,
    collect_sorted_rows,
    sql_to_pandas,
)


@pytest.fixture(scope="module")
def fleet(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def split(spark, fleet):
    return (
        preparation.stratified_split(spark, fleet)
        .toPandas()
        .set_index("row_index")
        .sort_index()
    )


def collect_and_validate_rows(df, split):
    """Collect ``df`` to pandas, asserting it has exactly one row per usable reading and matches ``split`` on shared columns."""
    result = df.toPandas().set_index("row_index").sort_index()
    shared_columns = result.columns.intersection(split.columns)
    assert result[shared_columns].equals(split[shared_columns])
    return result


def compute_holdout_auc(result, score_col: str) -> float:
    test_df = result[result.split == "test"]
    assert result[score_col].count() == test_df[score_col].count() == len(test_df)
    return compute_roc_auc(test_df.true_label, test_df[score_col])


def test_classifiers_meet_min_holdout_auc_and_rank_relevant_sensors_highly(
    spark, fleet, split, tmp_path
):
    result = collect_and_validate_rows(
        training.run_supervised_alerting(spark, fleet, str(tmp_path)), split
    )
    assert (
        compute_holdout_auc(result, "prob_rf") > 0.95
        and compute_holdout_auc(result, "prob_gbdt") > 0.95
    )
    alert_indices = read_exported_table(
        tmp_path, "supervised_alerts_union"
    ).row_index.astype(int)
    assert sorted(alert_indices) == list(result.index[result.triggered_by.notna()])
    for _, importances in read_exported_table(tmp_path, "feature_importances").groupby(
        "model"
    ):
        assert "oil_temp" in set(importances.sensor[:8]) and not {
            "grid_hz",
            "humidity",
        } & set(importances.sensor[:3])
        assert 15 / 18 <= importances.importance.astype(float).sum() <= 1 + 1e-12
    assert collect_and_validate_rows(
        training.random_forest_scores(spark, fleet), split
    ).prob_rf.equals(result.prob_rf)


def test_detectors_meet_min_holdout_auc(spark, fleet, split):
    result = collect_and_validate_rows(
        training.run_anomaly_detection(spark, fleet), split
    )
    assert (
        compute_holdout_auc(result, "iso_score") > 0.8
        and compute_holdout_auc(result, "ocsvm_score") > 0.8
    )
    assert (
        0.03 < (result[result.true_label == 0].ocsvm_score.dropna() > 0).mean() < 0.07
    )
    normal_train_indices = split.index[
        (split.split == "train") & (split.true_label == 0)
    ]
    assert collect_sorted_rows(
        preparation.normal_training_rows(spark, fleet), "row_index"
    ) == [(row_index,) for row_index in normal_train_indices]


def test_detectors_trained_on_all_normal_readings_meet_min_auc(spark, fleet, split):
    iso_scores = collect_and_validate_rows(
        training.compute_isolation_forest_scores(spark, fleet), split
    ).iso_score
    assert (
        iso_scores.between(0, 1, "right").all()
        and compute_roc_auc(split.true_label, iso_scores) > 0.8
    )
    ocsvm_scores = collect_and_validate_rows(
        training.one_class_svm_scores(spark, fleet), split
    ).ocsvm_score
    assert compute_roc_auc(split.true_label, ocsvm_scores) > 0.8

    comparison = (
        training.compare_contamination_rates(spark, fleet).toPandas().sort_values("nu")
    )
    assert list(comparison.flagged_normal / comparison.normal_rows) == pytest.approx(
        [0.01, 0.05, 0.2, 0.49], abs=0.002
    )
    assert comparison.flagged_positive.is_monotonic_increasing
    assert (
        comparison.flagged_positive.iloc[1]
        == (ocsvm_scores[split.true_label == 1] > 0).sum()
    )


def test_screening_detects_failures_without_labels(spark, fleet, split):
    result = collect_and_validate_rows(
        training.detect_unlabeled_anomalies(spark, fleet), split
    )
    assert (
        compute_roc_auc(split.true_label, result.iso_score) > 0.75
        and compute_roc_auc(split.true_label, result.ocsvm_score) > 0.65
    )
    assert result.iso_flag.sum() == result.ocsvm_flag.sum() == -(-len(split) // 20)


def test_per_site_forests_meet_min_holdout_auc(spark, fleet, split):
    result = collect_and_validate_rows(
        training.run_training_per_site(spark, fleet), split.drop(columns="split")
    )
    assert compute_holdout_auc(result, "prob_rf") > 0.9


def test_training_loss_decreases_over_boosting_rounds(spark, fleet, split):
    losses = (
        training.compute_boosting_loss_by_round(spark, fleet)
        .toPandas()
        .sort_values("rounds")
    )
    assert (
        list(losses.rounds) == list(range(10, 301, 10))
        and (losses.train_loss.diff()[1:] < 0).all()
    )
    assert (
        0 < losses.train_loss.iloc[-1] < 0.25 and 0 < losses.test_loss.iloc[-1] < 0.45
    )
    assert set(losses.train_rows) == {
        2 * split[split.split == "train"].true_label.value_counts().max()
    }
    assert set(losses.test_rows) == {(split.split == "test").sum()}


def test_full_pipeline_holdout_alert_rate_is_within_expected_range(
    spark, fleet, split, tmp_path
):
    sizes = (
        training.train_and_export_all(spark, fleet, str(tmp_path))
        .toPandas()
        .set_index("table_name")
    )
    assert all(
        read_exported_table(tmp_path, name).shape == (num_rows, num_columns)
        for name, num_columns, num_rows in sizes.itertuples()
    )
    num_test_rows = (split.split == "test").sum()
    alert_counts = sizes.row_count.filter(like="supervised_alerts_").sort_index()
    assert len(sizes) == 14 and sizes.row_count["anomaly_scores_test"] == num_test_rows
    assert (
        len(alert_counts) == 3
        and (alert_counts / num_test_rows).between(0.03, 0.25).all()
    )
    assert (
        alert_counts[:2].max()
        <= alert_counts["supervised_alerts_union"]
        <= alert_counts[:2].sum()
    )
    assert (
        read_manifest(spark, str(tmp_path), "training")["options"]["max_fit_rows"]
        == 50_000
    )


def test_saved_classifiers_meet_min_auc_on_uploads(spark, fleet):
    scored = training.saved_model_scoring(spark, fleet).toPandas()
    labelled = scored[(scored.usable == 1) & scored.true_label.notna()]
    assert labelled.true_label.sum() >= 50
    for score_col in ("prob_rf", "prob_gbdt"):
        assert (scored[score_col].notna() == (scored.usable == 1)).all()
        assert compute_roc_auc(labelled.true_label, labelled[score_col]) >= 0.85


def test_all_models_meet_min_auc_on_streaming_data(spark, fleet, split):
    scored = collect_and_validate_rows(
        streams.stream_model_scoring(spark, fleet).where("usable = 1"), split
    )
    min_aucs = {
        "prob_rf": 0.9,
        "prob_gbdt": 0.9,
        "iso_score": 0.78,
        "ocsvm_score": 0.78,
    }
    assert all(
        compute_roc_auc(scored.true_label, scored[score_col]) >= min_auc
        for score_col, min_auc in min_aucs.items()
    )


def test_explanations_attribute_misalignment_to_yaw_sensors(spark, fleet, split):
    yaw_error = (
        sql_to_pandas("SELECT row_index, yaw_error_deg FROM readings", fleet)
        .set_index("row_index")
        .yaw_error_deg
    )
    explanations_df = training.explain_predictions(spark, fleet)
    for model in ("RandomForest", "GBDT"):
        model_result = collect_and_validate_rows(
            explanations_df.where(explanations_df.model == model), split
        )
        assert compute_holdout_auc(model_result, "probability") > 0.95
        positives = model_result[
            (model_result.split == "test") & (model_result.true_label == 1)
        ]
        raw_prediction = positives.base_value + np.stack(positives.contributions).sum(
            axis=1
        )
        assert np.allclose(
            positives.probability,
            1 / (1 + np.exp(-raw_prediction)) if model == "GBDT" else raw_prediction,
            0,
            1e-9,
        )
        attributed_to_yaw = positives.top_sensor.isin(
            ["yaw_error_deg", "tower_vibration"]
        )
        misalignment = yaw_error[positives.index]
        assert (
            attributed_to_yaw[misalignment > 12].mean() > 0.8
            and attributed_to_yaw[misalignment < 5].mean() < 0.2
        )


def test_upload_pipeline_ingests_and_trains_on_sensor_features_only(
    spark, fleet, tmp_path
):
    result = training.run_training_from_uploads(spark, fleet, str(tmp_path))
    reference_sql = f"SELECT row_index, upload_id, record_no, turbine_id, true_label FROM ({files_sql.LOAD_READING_FILES})"
    assert_matches_sql(result.select(result.columns[:5]), reference_sql, fleet)
    records = result.toPandas()
    assert (records.split.isna() == (records.usable == 0)).all()
    assert (records.split == "test").sum() == -(-records.usable.sum() // 5)
    min_aucs = {
        "prob_rf": 0.85,
        "prob_gbdt": 0.85,
        "iso_score": 0.7,
        "ocsvm_score": 0.7,
    }
    assert all(
        compute_holdout_auc(records, score_col) >= min_auc
        for score_col, min_auc in min_aucs.items()
    )
    assert read_manifest(spark, f"{tmp_path}/training", "training")["features"] == list(
        SENSORS
    )
    assert (
        len(read_exported_table(tmp_path / "training", "supervised_alerts_union"))
        == records.triggered_by.count()
    )


def test_upload_training_is_reported_as_skipped_with_too_few_usable_records(
    spark, awkward_fleet, tmp_path
):
    records = training.run_training_from_uploads(
        spark, str(awkward_fleet), str(tmp_path)
    ).toPandas()
    assert len(records) and records.iloc[:, 7:].isna().all(axis=None)
    assert ((records.split == "skipped") == (records.usable == 1)).all()
    assert set(read_manifest(spark, f"{tmp_path}/training", "training")["skipped"]) == {
        "negatives",
        "positives",
    }


def test_other_training_queries_handle_edge_case_rows(spark, awkward_fleet):
    fleet = str(awkward_fleet)
    gbdt_scores = training.boosted_tree_scores(
        spark, fleet, SMALL_MODEL_OPTIONS.boosting
    ).toPandas()
    assert (gbdt_scores.prob_gbdt.between(0, 1) == (gbdt_scores.split == "test")).all()
    importances = training.get_top_feature_importances(
        spark, fleet, SMALL_MODEL_OPTIONS
    ).toPandas()
    assert len(importances) == 30 and set(importances.sensor) <= set(SENSORS)
    assert (
        training.train_and_export_all(spark, fleet, options=SMALL_MODEL_OPTIONS).count()
        == 14
    )
    assert (
        training.saved_model_scoring(spark, fleet, options=SMALL_MODEL_OPTIONS)
        .where("prob_rf IS NOT NULL")
        .isEmpty()
    )
