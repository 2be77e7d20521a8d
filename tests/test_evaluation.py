"""Test sweeps, curves, threshold tuning, alerts and top-N lists against hand-computed results and error bounds."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from rotorwatch.operators import alerts, anomalies, binned, ranking, sweeps, thresholds
from rotorwatch.operators.messages import alert_messages
from rotorwatch.operators.metrics import round_metrics
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.thresholds import AlertPolicy, Cutoff
from rotorwatch.queries import evaluation
from rotorwatch.queries.inputs import all_scores, detector_scores
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def worked(spark):
    """Return a worked example of ten readings with tied scores, small enough to verify by hand."""
    columns = {
        "row_index": range(10),
        "turbine_id": ["T1", "T2", "T1", "T3", "T2", "T3", "T4", "T4", "T5", "T5"],
        "true_label": [1, 0, 1, 1, 0, 0, 1, 0, 0, 0],
        "prob_rf": [0.92, 0.81, 0.81, 0.62, 0.43, 0.43, 0.33, 0.22, 0.12, 0.02],
        "prob_gbdt": [0.88, 0.11, 0.74, 0.28, 0.66, 0.18, 0.58, 0.13, 0.08, 0.03],
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def forest_scores(worked):
    return long_scores(worked).where("model = 'RandomForest'")


def test_probability_sweep_matches_worked_example(forest_scores):
    sweep_df = sweeps.probability_sweep(forest_scores)
    run_lengths = {
        (4, 5): 2,
        (4, 4): 2,
        (4, 3): 2,
        (3, 3): 2,
        (3, 1): 4,
        (2, 1): 4,
        (1, 0): 2,
        (0, 0): 1,
    }
    expected_counts = [
        counts for counts, num_steps in run_lengths.items() for _ in range(num_steps)
    ]
    assert collect_sorted_rows(sweep_df, "threshold", "tp", "fp") == [
        (round(0.05 * n, 2), *row) for n, row in enumerate(expected_counts, 1)
    ]
    metrics = collect_sorted_rows(
        sweep_df, "step", "accuracy", "precision", "recall", "f1"
    )
    assert metrics[0] == (0, 0.5, 4 / 9, 1, 8 / 13) and metrics[18] == (
        18,
        0.6,
        0,
        0,
        0,
    )


def test_auc_and_curves_match_worked_example(forest_scores):
    ranked = ranking.Ranking(forest_scores)
    metrics = ranking.ranking_quality(ranked).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx((0.8125, 251 / 336))
    assert collect_sorted_rows(ranking.roc_curve(ranked), "fp", "tp") == [
        (0, 0),
        (0, 1),
        (1, 2),
        (1, 3),
        (3, 3),
        (3, 4),
        (6, 4),
    ]
    assert ranking.roc_curve(ranked, drop_intermediate=False).count() == 9
    curve = collect_sorted_rows(
        ranking.precision_recall_curve(ranked), "threshold", "precision", "recall"
    )
    assert (
        len(curve) == 9
        and curve[0] == (0.02, 0.4, 1)
        and curve[-2:] == [(0.92, 1, 0), (0.92, 1, 0.25)]
    )


def test_each_alert_policy_selects_expected_cutoff(forest_scores):
    def select_cutoff(scores_df, *policy_args) -> Cutoff:
        return thresholds.tuned_cutoffs(
            sweeps.probability_sweep(scores_df), AlertPolicy(*policy_args)
        )["RandomForest"]

    assert select_cutoff(forest_scores, "best_f1") == (0.45, "best_f1")
    assert select_cutoff(forest_scores, "min_precision", 0.3) == (
        0.05,
        "min_precision>=0.3",
    )
    assert select_cutoff(forest_scores, "min_precision", 0.5) == (
        0.15,
        "min_precision>=0.5",
    )
    flipped_labels_df = forest_scores.selectExpr(
        "model", "score", "1 - true_label AS true_label"
    )
    assert select_cutoff(flipped_labels_df, "min_precision", 0.9) == (
        0.05,
        "fallback_best_f1",
    )
    with pytest.raises(ValueError, match="Unknown alert policy"):
        AlertPolicy("best_recall")


def test_alerts_and_messages_match_worked_example(worked):
    alerts_df = alerts.union_alerts(worked, alerts.tune_classifier_cutoffs(worked))
    expected = {0: "RF,GBDT", 1: "RF", 2: "RF,GBDT", 3: "RF,GBDT", 4: "GBDT", 6: "GBDT"}
    assert dict(collect_sorted_rows(alerts_df, "row_index", "triggered_by")) == expected
    assert collect_sorted_rows(alerts.alert_counts(alerts_df)) == [(4, 5, 3, 6)]
    messages = collect_sorted_rows(
        alert_messages(alerts_df, "North, 100%", datetime(2025, 1, 2, 3, 4, 5)),
        "row_index",
        "message",
    )
    assert messages[0][1] == (
        "⚠️ Maintenance Alert: Turbine T1 at North, 100% requires inspection. "
        "Triggered by RF & GBDT model(s). Generated on 2025-01-02 03:04:05."
    )


def test_turbine_id_is_optional_for_alerts_but_required_for_messages(worked):
    no_turbine_id_df = worked.drop("turbine_id")
    alerts_df = alerts.union_alerts(no_turbine_id_df, alerts.DEFAULT_CUTOFFS)
    assert (
        "turbine_id"
        not in alerts_df.columns
        + alerts.model_alerts(no_turbine_id_df, alerts.DEFAULT_CUTOFFS).columns
    )
    assert alerts_df.count() == 6
    with pytest.raises(ValueError, match="turbine id"):
        alert_messages(alerts_df)


def test_round_metrics_matches_numpy_and_preserves_other_columns(spark):
    values = np.array([0.00015, 0.00025, 0.12345, -0.99995, 2.5e-5, 1 / 3])
    df = spark.createDataFrame(pa.table({"n": range(6), "prec>=0.3_f1": values}))
    assert collect_sorted_rows(round_metrics(df)) == list(
        enumerate(np.round(values, 4))
    )


def make_score_log_df(spark, logs: dict[str, tuple[np.ndarray, np.ndarray]]):
    tables = [
        pa.table(
            {
                "model": [model] * len(scores),
                "row_index": range(len(scores)),
                "true_label": labels,
                "score": scores,
            }
        )
        for model, (labels, scores) in logs.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables)).repartition(5).checkpoint()


@pytest.fixture(scope="module")
def difficult(spark):
    """Return score distributions that stress sketches and binning, with enough rows that sketches are approximate."""
    rng, num_rows = np.random.default_rng(11), 40_000
    labels = (rng.random(num_rows) < 0.3) * 1
    rare_labels = (rng.random(num_rows) < 5e-4) * 1
    noise = rng.normal(size=num_rows)
    logs = {
        "heavy tail": (labels, np.exp(12 * (noise + labels))),
        "narrow": (labels, 1e6 + 1e-6 * (noise + labels)),
        "a third tied": (
            labels,
            np.where(rng.random(num_rows) < 1 / 3, 1.7, noise + labels),
        ),
        "few values": (labels, np.rint(noise + labels)),
        "rare positives": (rare_labels, noise + 3 * rare_labels),
        "inverted": (labels, noise - 2 * labels),
        "gap at the percentile": (
            labels,
            noise + 1e3 * (np.arange(num_rows) >= 0.95 * num_rows),
        ),
    }
    return make_score_log_df(spark, logs)


def collect_by_model(df, *sort_columns: str) -> dict:
    return {
        model: rows
        for model, rows in df.toPandas()
        .sort_values(["model", *sort_columns])
        .groupby("model")
    }


def test_percentile_grid_is_exact_for_large_score_logs(as_if_large, difficult):
    grids = collect_by_model(
        sweeps.percentile_grid(difficult.drop("true_label")), "step"
    )
    for model, rows in collect_by_model(difficult).items():
        expected = np.linspace(*np.percentile(rows.score, [5, 95]), 31)
        assert grids[model].threshold.to_numpy() == pytest.approx(
            expected, rel=0, abs=1e-9 * np.ptp(expected)
        )
    with pytest.raises(ValueError, match="must rise"):
        sweeps.percentile_grid(difficult, (95, 5))


def assert_sweep_within_bounds(sweep_df, scores_df) -> None:
    sweep_by_model = collect_by_model(sweep_df, "step")
    for model, rows in collect_by_model(scores_df, "score").items():
        scores = rows.score.to_numpy()
        is_positive = rows.true_label.to_numpy() == 1
        cutoffs = sweep_by_model[model].threshold
        rank_tolerance = 0.001 * len(scores) + 1
        for cutoff, rank in zip(
            cutoffs.iloc[[0, 30]], (len(scores) - 1) * np.array([0.05, 0.95])
        ):
            assert (
                scores[int(np.ceil(rank - rank_tolerance))]
                <= cutoff
                <= scores[int(rank + rank_tolerance)]
            )
        is_flagged = scores >= cutoffs.to_numpy()[:, None]
        assert list(sweep_by_model[model].f1) == list(
            2
            * (is_flagged & is_positive).sum(1)
            / (is_flagged.sum(1) + is_positive.sum())
        )


def assert_auc_within_bounds(auc_df, scores_df) -> None:
    exact_by_model = {
        row.model: row for row in ranking.ranking_quality(scores_df).collect()
    }
    for approx in auc_df.collect():
        exact = exact_by_model.pop(approx.model)
        assert (approx.positives, approx.negatives) == (
            exact.positives,
            exact.negatives,
        )
        assert (
            abs(approx.roc_auc - exact.roc_auc) <= 0.002
            and abs(approx.pr_auc - exact.pr_auc) <= 0.005
        )
    assert not exact_by_model


def assert_curves_within_bounds(curves_df, scores_df) -> None:
    curves_by_model = collect_by_model(curves_df, "step")
    for model, points in collect_by_model(ranking.Ranking(scores_df).points()).items():
        recall, fpr = (points.tp / points.positives).to_numpy(), (
            points.fp / points.negatives
        ).to_numpy()
        precision = (points.tp / (points.tp + points.fp)).to_numpy()
        assert list(curves_by_model[model].step) == list(range(201))
        assert curves_by_model[model].tpr_at_fpr.is_monotonic_increasing
        assert curves_by_model[model].precision_at_recall.is_monotonic_decreasing
        for row in curves_by_model[model].itertuples():
            rate_bounds = max(0, row.rate - 0.005), min(1, row.rate + 0.005)
            lower, upper = (recall[fpr <= rate].max(initial=0) for rate in rate_bounds)
            assert lower - 0.005 <= row.tpr_at_fpr <= upper + 0.005
            upper, lower = (precision[recall >= rate].max() for rate in rate_bounds)
            assert lower - 0.005 <= row.precision_at_recall <= upper + 0.005


def test_approximations_stay_within_error_bounds_on_pathological_scores(difficult):
    assert_sweep_within_bounds(sweeps.approx_score_sweep(difficult), difficult)
    assert_auc_within_bounds(binned.approx_ranking_quality(difficult), difficult)
    assert_curves_within_bounds(binned.plot_sized_curves(difficult), difficult)


def test_approximations_stay_within_error_bounds_on_fleet_data(
    spark, data_root, awkward_fleet
):
    for data_dir in map(str, (data_root / "sf0.1", awkward_fleet)):
        assert_sweep_within_bounds(
            evaluation.approx_score_sweep(spark, data_dir),
            detector_scores(spark, data_dir),
        )
        assert_auc_within_bounds(
            evaluation.approx_ranking_quality(spark, data_dir),
            all_scores(spark, data_dir),
        )
        assert_curves_within_bounds(
            evaluation.plot_sized_curves(spark, data_dir), all_scores(spark, data_dir)
        )


def test_approximations_handle_single_class(spark):
    scores_df = make_score_log_df(
        spark,
        {
            "none": (np.full(9, 0), np.arange(9.0)),
            "only": (np.full(9, 1), np.arange(9.0)),
        },
    )
    assert collect_sorted_rows(binned.approx_ranking_quality(scores_df)) == [
        ("none", 0, 9, None, 0),
        ("only", 9, 0, None, 1),
    ]
    assert (
        collect_sorted_rows(
            binned.plot_sized_curves(scores_df), "tpr_at_fpr", "precision_at_recall"
        )
        == [(None, None)] * 402
    )


def test_roc_auc_matches_unbinned_mllib_evaluator(as_if_large, difficult):
    scores_df = difficult.where("model = 'a third tied'")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="true_label", numBins=0
    )
    assert ranking.ranking_quality(scores_df).first().roc_auc == pytest.approx(
        evaluator.evaluate(scores_df)
    )


def test_top_anomalies_breaks_ties_by_row_index_and_deduplicates(difficult):
    top_row_df = (
        difficult.where("model = 'narrow'").orderBy("score", ascending=False).limit(1)
    )
    with_duplicates_df = difficult.unionByName(
        top_row_df.selectExpr("*", "explode(sequence(1, 5000)) AS copy").drop("copy")
    )
    top_by_model = collect_by_model(
        anomalies.top_anomalies(with_duplicates_df), "rank_no"
    )
    for model, rows in collect_by_model(difficult).items():
        expected = rows.sort_values(
            ["score", "row_index"], ascending=[False, True]
        ).row_index[:50]
        assert list(top_by_model[model].row_index) == list(expected) and list(
            top_by_model[model].rank_no
        ) == list(range(1, 51))


def test_flag_top_anomalies_flags_exact_top_fraction(spark, as_if_large):
    scores_df = spark.range(101).selectExpr(
        "id AS row_index", "0.5D AS iso_score", "double(id div 4) AS ocsvm_score"
    )
    flagged = (
        anomalies.flag_top_anomalies(scores_df, 0.05)
        .toPandas()
        .set_index("row_index")
        .sort_index()
    )
    assert list(flagged.index[flagged.iso_flag == 1]) == [0, 1, 2, 3, 4, 5]
    assert list(flagged.index[flagged.ocsvm_flag == 1]) == [92, 96, 97, 98, 99, 100]
