"""End-to-end job tests, from input files to output files, mostly run through the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rotorwatch import cli
from rotorwatch.models.boosting import PRESETS
from rotorwatch.names import SENSORS
from rotorwatch.operators.prepare import LABEL
from rotorwatch.plans import exports
from rotorwatch.plans.anomaly import detect_unlabelled_anomalies
from rotorwatch.plans.deploy import Deployment
from rotorwatch.plans.options import TrainingOptions
from rotorwatch.plans.training import CORE_TABLES, table_sizes, train_and_export
from rotorwatch.queries import alerting, alerting_sql, evaluation_sql, training
from rotorwatch.queries.catalog import QUERIES
from rotorwatch.sources.tables import read_table
from tests.support import (
    SMALL_MODEL_OPTIONS,
    assert_matches_sql,
    assert_same_rows,
    read_exported_table,
    collect_sorted_rows,
    sql_to_pandas,
)

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1"]
BEST_THRESHOLD_COLUMNS = [
    "model",
    "best_f1_threshold",
    "best_f1",
    "best_f1_precision",
    "best_f1_recall",
]
BEST_THRESHOLD_COLUMNS += [
    f"prec>={min_precision}_{metric}"
    for min_precision in (0.3, 0.5)
    for metric in ("threshold", "recall", "f1")
]
MODEL_ALERT_COLUMNS = ["predicted_prob", "predicted_label", "true_label", "Turbine_ID"]
UNION_ALERT_COLUMNS = [
    "row_index",
    "true_label",
    "prob_rf",
    "prob_gbdt",
    "rf_trigger",
    "gbdt_trigger",
    "Turbine_ID",
]
UNION_ALERT_COLUMNS += [
    "triggered_by",
    "rf_threshold_used",
    "gbdt_threshold_used",
    "rf_policy",
    "gbdt_policy",
]
TOP_ANOMALY_COLUMNS = ["row_index", "score", "true_label", "Turbine_ID"]
ANOMALY_SCORE_COLUMNS = [
    "row_index",
    "true_label",
    "iso_score",
    "ocsvm_score",
    "Turbine_ID",
]


def build_model_query(
    sql: str, model: str, columns: list[str]
) -> tuple[list[str], str]:
    select_list = ", ".join(f'"{name}"' for name in columns)
    return columns, f"SELECT {select_list} FROM ({sql}) WHERE model = '{model}'"


# Maps each core table to its header and the SQL query that derives its rows from a run's test scores.
EXPORTS = {
    "threshold_sweep_rf": build_model_query(
        evaluation_sql.PROBABILITY_SWEEP, "RandomForest", ["threshold", *METRIC_COLUMNS]
    ),
    "threshold_sweep_gbdt": build_model_query(
        evaluation_sql.PROBABILITY_SWEEP, "GBDT", ["threshold", *METRIC_COLUMNS]
    ),
    "top_thresholds_supervised": (
        BEST_THRESHOLD_COLUMNS,
        evaluation_sql.TOP_THRESHOLDS_SUPERVISED,
    ),
    "results_balanced_thresholds": (
        ["model", *METRIC_COLUMNS, "roc_auc", "pr_auc"],
        f"SELECT * EXCLUDE (model, operating_point, rank_no) FROM ({evaluation_sql.SUPERVISED_RESULTS})",
    ),
    "supervised_alerts_RF": build_model_query(
        alerting_sql.MODEL_ALERTS, "RandomForest", MODEL_ALERT_COLUMNS
    ),
    "supervised_alerts_GBDT": build_model_query(
        alerting_sql.MODEL_ALERTS, "GBDT", MODEL_ALERT_COLUMNS
    ),
    "supervised_alerts_union": (UNION_ALERT_COLUMNS, alerting_sql.UNION_ALERTS),
    "top_thresholds_anomaly": (
        BEST_THRESHOLD_COLUMNS,
        evaluation_sql.TOP_THRESHOLDS_ANOMALY,
    ),
    "anomaly_results": (
        ["model", *METRIC_COLUMNS, "roc_auc", "pr_auc", "best_thr"],
        f"SELECT * EXCLUDE (rank_no) FROM ({evaluation_sql.ANOMALY_RESULTS})",
    ),
    "anomaly_scores_test": (
        ANOMALY_SCORE_COLUMNS,
        f"SELECT * EXCLUDE (rank_no) FROM ({alerting_sql.COMBINED_ANOMALY_SCORES})",
    ),
}
for detector in ("IsolationForest", "OneClassSVM"):
    EXPORTS[f"top_anomalies_{detector}"] = build_model_query(
        alerting_sql.TOP_ANOMALIES, detector, TOP_ANOMALY_COLUMNS
    )
    EXPORTS[f"anomaly_threshold_sweep_{detector}"] = build_model_query(
        evaluation_sql.SCORE_SWEEP, detector, ["threshold", *METRIC_COLUMNS]
    )


@pytest.fixture(scope="module")
def fleet(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def readings(fleet) -> pd.DataFrame:
    """Return the readings in site export format, with CSV header names and no row index."""
    readings_df = pd.read_parquet(fleet / "readings.parquet").drop(columns="row_index")
    return readings_df.rename(
        columns={"turbine_id": "Turbine_ID", LABEL: "Maintenance_Label"}
    )


@pytest.fixture(scope="module")
def trained(spark, readings, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("trained")
    readings.to_csv(run_dir / "readings.csv", index=False)
    return run_dir, *train_and_export(
        spark, str(run_dir / "readings.csv"), str(run_dir / "out"), SMALL_MODEL_OPTIONS
    )


@pytest.fixture
def command(spark, monkeypatch, tmp_path):
    """Return a CLI runner that writes output to ``tmp_path`` and uses small models for training jobs."""
    monkeypatch.setitem(PRESETS, "small", SMALL_MODEL_OPTIONS.boosting)

    def run(job: str, *args) -> None:
        is_training_job = job in ("train", "workflow", "screen", "sites", "uploads")
        model_args = (
            ["--forest-trees", "20", "--isolation-trees", "20", "--boosting", "small"]
            if is_training_job
            else []
        )
        cli.main([job, *map(str, args), "--out", str(tmp_path), *model_args])

    return run


def test_core_tables_match_reference_sql_on_test_scores(spark, trained, tmp_path):
    run_dir, supervised, anomaly = trained
    supervised.scores.selectExpr("*", "date(NULL) AS read_at").write.parquet(
        f"{tmp_path}/classifier_scores.parquet"
    )
    unpivot_expr = "stack(2, 'IsolationForest', iso_score, 'OneClassSVM', ocsvm_score) AS (model, score)"
    anomaly.scores.selectExpr("row_index", "true_label", unpivot_expr).write.parquet(
        f"{tmp_path}/detector_scores.parquet"
    )
    assert set(EXPORTS) == set(CORE_TABLES)
    expected_sizes = []
    for name, (header, sql) in EXPORTS.items():
        actual, expected = read_exported_table(run_dir / "out", name), sql_to_pandas(
            sql, tmp_path
        )
        assert list(actual.columns) == header
        assert_same_rows(
            *(
                df.map(as_number_or_text).to_numpy().tolist()
                for df in (actual, expected)
            )
        )
        expected_sizes.append((name, len(header), len(expected)))
    assert collect_sorted_rows(table_sizes(spark, str(run_dir / "out"))) == sorted(
        expected_sizes
    )


def as_number_or_text(cell):
    try:
        return "" if pd.isna(cell) else float(cell)
    except ValueError:
        return cell


def test_training_run_accounts_for_all_readings_and_reports_metrics(
    spark, trained, readings
):
    run_dir, supervised, anomaly = trained
    invalid_mask = ~np.isfinite(readings[list(SENSORS)].astype(float))
    bad_sensors_by_row = {
        str(row_index): ",".join(invalid_mask.columns[flags])
        for row_index, flags in enumerate(invalid_mask.to_numpy())
        if flags.any()
    }
    assert (
        dict(
            read_exported_table(run_dir / "out", "set_aside_readings")[
                ["row_index", "bad_sensors"]
            ].to_numpy()
        )
        == bad_sensors_by_row
    )
    split_assignments = collect_sorted_rows(supervised.readings(), "row_index", "split")
    assert len(split_assignments) == len(readings) - len(
        bad_sensors_by_row
    ) and split_assignments == collect_sorted_rows(
        anomaly.readings(), "row_index", "split"
    )

    manifest = exports.read_manifest(spark, str(run_dir / "out"), "training")
    assert manifest["features"] == list(SENSORS) and len(manifest["label_counts"]) == 10
    assert manifest["alert_counts"][0]["union_alerts"] == len(
        read_exported_table(run_dir / "out", exports.UNION_ALERTS)
    )
    assert all(
        row["f1"] == round(row["f1"], 4)
        for row in manifest["results_balanced_thresholds"]
    )
    assert all(
        len(read_exported_table(run_dir / "out", name)) for name in manifest["tables"]
    )
    assert [
        len(read_exported_table(run_dir / "out", name))
        for name in ("feature_importances", "anomaly_histograms")
    ] == [30, 80]


def test_saved_models_reproduce_scores_and_alert_on_uploads(
    spark, trained, fleet, command, tmp_path
):
    _, supervised, anomaly = trained
    models_dir = str(tmp_path / "models [v2]")
    with pytest.raises(FileNotFoundError, match="No saved models"):
        Deployment.load(spark, models_dir)
    Deployment.of(supervised, anomaly.detectors).save(spark, models_dir)
    Path(models_dir, "version-9999-stopped-halfway").mkdir()
    deployment = Deployment.load(spark, models_dir)
    assert (deployment.sensors, deployment.cutoffs) == (
        list(SENSORS),
        supervised.cutoffs,
    )
    for loaded_models, run in (
        (deployment.classifiers, supervised),
        (deployment.detectors, anomaly),
    ):
        assert collect_sorted_rows(
            loaded_models.score(run.dataset.test).drop("features")
        ) == collect_sorted_rows(run.scores)

    command("score", "--models", models_dir, "--files", fleet / "csv_uploads.parquet")
    scored = pd.read_parquet(tmp_path / "scored_records.parquet")
    assert (scored.prob_rf.notna() == scored.usable).all() and (
        scored.prob_gbdt.notna() == scored.usable
    ).all()
    should_alert = (scored.prob_rf >= scored.rf_threshold_used) | (
        scored.prob_gbdt >= scored.gbdt_threshold_used
    )
    assert should_alert.any() and (scored.triggered_by.notna() == should_alert).all()


def test_training_with_custom_options_and_no_turbine_id(
    spark, readings, command, tmp_path
):
    input_df = readings[["oil_temp", "stator_temp", "oil_debris", "Maintenance_Label"]]
    input_df.to_csv(tmp_path / "readings.csv", index=False)
    options = "--test-size 0.3 --contamination 0.2 --policy min_precision --min-precision 0.3 --exclude oil_debris"
    command(
        "train",
        "--data",
        tmp_path / "readings.csv",
        "--save-models",
        tmp_path / "models",
        *options.split(),
    )
    for name, (header, _) in EXPORTS.items():
        assert list(read_exported_table(tmp_path, name).columns) == [
            column for column in header if column != "Turbine_ID"
        ]
    scores = read_exported_table(tmp_path, "anomaly_scores_test").astype(float)
    assert len(scores) == -(
        -3 * np.isfinite(input_df.iloc[:, :2]).all(axis=1).sum() // 10
    )
    assert (scores.ocsvm_score[scores.true_label == 0] > 0).mean() == pytest.approx(
        0.2, abs=0.07
    )
    assert set(read_exported_table(tmp_path, exports.UNION_ALERTS).rf_policy) == {
        "min_precision>=0.3"
    }
    assert Deployment.load(spark, str(tmp_path / "models")).sensors == [
        "oil_temp",
        "stator_temp",
    ]


@pytest.mark.parametrize(
    "wrong",
    [{"test_size": 1}, {"contamination": 0}, {"boosting": "fast"}, {"forest_trees": 0}],
)
def test_invalid_training_options_fail_fast(wrong):
    with pytest.raises(ValueError):
        TrainingOptions(**wrong)


def test_rerun_after_failure_writes_complete_consistent_output(
    spark, fleet, command, monkeypatch, tmp_path
):
    command(
        "retune",
        "--scores",
        fleet / "classifier_scores.parquet",
        "--min-precision",
        "0.1",
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(
            exports,
            "message_layout",
            lambda df: df.selectExpr("string(raise_error('power cut'))"),
        )
        alerting.retune_and_notify(spark, str(fleet), str(tmp_path))
    with pytest.raises(RuntimeError, match="run it again"):
        exports.read_manifest(spark, str(tmp_path), "retune")

    alerts = alerting.retune_and_notify(spark, str(fleet), str(tmp_path)).toPandas()
    assert len(exports.read_manifest(spark, str(tmp_path), "retune")["tables"]) == 4
    assert sorted(read_exported_table(tmp_path, exports.MESSAGES).Message) == sorted(
        alerts.message
    )
    assert sorted(
        read_exported_table(tmp_path, exports.UNION_ALERTS).row_index.astype(int)
    ) == sorted(alerts.row_index)


def test_standalone_training_on_ingested_table_matches_uploads_job(
    spark, fleet, command, tmp_path
):
    command(
        "uploads", "--files", fleet / "csv_uploads.parquet", "--max-fit-rows", "500"
    )
    command(
        "train",
        "--data",
        tmp_path / "ingest" / "typed_readings.parquet",
        "--max-fit-rows",
        "500",
    )
    standalone_manifest, uploads_manifest = (
        exports.read_manifest(spark, str(tmp_path / subdir), "training")
        for subdir in ("", "training")
    )
    assert (
        standalone_manifest["features"] == list(SENSORS)
        and standalone_manifest["options"]["max_fit_rows"] == 500
    )
    assert standalone_manifest == uploads_manifest


def test_screening_never_reads_the_label(spark, fleet, command, tmp_path):
    command("screen", "--data", fleet / "readings.parquet")
    screened_df = spark.read.parquet(str(tmp_path / "screened_readings.parquet"))
    failing_label_df = read_table(spark, str(fleet), "readings").withColumn(
        LABEL, F.expr("int(raise_error('label read'))")
    )
    result_df = detect_unlabelled_anomalies(
        spark, failing_label_df, SMALL_MODEL_OPTIONS
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(screened_df)


def test_sites_with_too_few_rows_are_reported_and_skipped(
    fleet, readings, command, tmp_path
):
    turbines = pd.read_parquet(fleet / "turbines.parquet")
    fewest_readings_idx = turbines.turbine_id.map(
        readings.Turbine_ID.value_counts()
    ).idxmin()
    turbines.loc[fewest_readings_idx, "site_name"] = "Outpost"
    turbines.to_parquet(tmp_path / "turbines.parquet")
    command(
        "sites",
        "--data",
        fleet / "readings.parquet",
        "--turbines",
        tmp_path / "turbines.parquet",
    )
    scores = pd.read_parquet(tmp_path / "site_scores.parquet")
    assert (scores.prob_rf.notna() == (scores.split == "test")).all()
    skipped_sites = []
    for site, site_df in scores.groupby("site_name"):
        class_counts = np.bincount(site_df.true_label, minlength=2)
        if class_counts.min() < 10:
            assert set(site_df.split) == {"skipped"}
            skipped_sites.append([site, *map(str, class_counts)])
        else:
            assert (site_df.split == "test").sum() == -(-len(site_df) // 5)
    assert (
        skipped_sites
        and sorted(read_exported_table(tmp_path, "skipped_sites").to_numpy().tolist())
        == skipped_sites
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"| `{name}` |" not in query_docs
    ] == []


def test_cli_runs_queries_by_name(spark, fleet, command, tmp_path):
    for name, sql in (
        ("alert_counts", alerting_sql.ALERT_COUNTS),
        ("union_alerts", alerting_sql.UNION_ALERTS),
    ):
        command("query", name, "--data-dir", fleet)
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}_result.parquet"), sql, fleet
        )
    assert len(read_exported_table(tmp_path / "union_alerts", exports.UNION_ALERTS))
