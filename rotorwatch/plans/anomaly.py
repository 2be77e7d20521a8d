"""Unsupervised training: fit two anomaly detectors on readings from normal operation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.models.isolation import IsolationForest, fit_isolation_forest
from rotorwatch.models.one_class import OneClassSVM, fit_one_class_svm
from rotorwatch.models.scaling import Standardizer, fit_standardizer
from rotorwatch.names import DETECTORS
from rotorwatch.operators.anomalies import (
    flag_top_anomalies,
    sort_by_anomaly_score,
    top_anomalies,
)
from rotorwatch.operators.prepare import normal_rows, existing_columns, usable_rows
from rotorwatch.operators.ranking import (
    Ranking,
    precision_recall_curve,
    ranking_quality,
    roc_curve,
)
from rotorwatch.operators.scores import long_scores, score_histogram
from rotorwatch.operators.sweeps import score_sweep
from rotorwatch.operators.thresholds import anomaly_results, top_thresholds
from rotorwatch.parallel import run_concurrently
from rotorwatch.plans import exports
from rotorwatch.plans.dataset import Dataset, load_examples
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.workspace import materialize_small, materialize


@dataclass(frozen=True)
class Detectors:
    """Both fitted detectors. If they were trained on standardised features, ``scales`` is applied before scoring."""

    isolation: IsolationForest
    one_class: OneClassSVM
    scales: Standardizer | None = None

    @classmethod
    def fit(
        cls, normal_examples: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
    ) -> "Detectors":
        scaler = fit_standardizer(normal_examples) if options.standardize else None
        train = scaler.transform(normal_examples) if scaler else normal_examples
        svm_limits = {
            "max_landmarks": options.max_landmarks,
            "max_passes": options.max_passes,
        }
        fit_jobs = [
            lambda: fit_isolation_forest(train, options.isolation_trees, options.seed),
            lambda: fit_one_class_svm(
                train, options.contamination, options.seed, **svm_limits
            ),
        ]
        return cls(*run_concurrently(normal_examples.sparkSession, fit_jobs), scaler)

    @classmethod
    def fit_to_train_rows(cls, dataset: Dataset) -> "Detectors":
        """Fit on training rows with label 0 only, excluding synthetic and test rows."""
        return cls.fit(normal_rows(dataset.train), dataset.options)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``iso_score`` and ``ocsvm_score`` to a DataFrame with a ``features`` column."""
        if not self.scales:
            return self.one_class.score(self.isolation.score(df))
        scaled = self.scales.transform(df.withColumn("_unscaled", F.col("features")))
        scored = self.one_class.score(self.isolation.score(scaled))
        return scored.withColumn("features", F.col("_unscaled")).drop("_unscaled")


@dataclass(frozen=True)
class AnomalyRun:
    """Fitted detectors with their test ``scores``."""

    dataset: Dataset
    detectors: Detectors
    scores: DataFrame

    @classmethod
    def fit(cls, dataset: Dataset) -> "AnomalyRun":
        detectors = Detectors.fit_to_train_rows(dataset)
        return cls(
            dataset,
            detectors,
            materialize(detectors.score(dataset.test).drop("features")),
        )

    def readings(self) -> DataFrame:
        """Return all usable readings, with both detectors' scores on the test rows."""
        return self.dataset.with_train_rows(self.scores)

    def tables(self) -> exports.Tables:
        scored = long_scores(
            self.scores, DETECTORS, keep=existing_columns(self.scores, "turbine_id")
        )
        table_jobs = [
            lambda: _ranked_tables(scored),
            lambda: exports.top_anomaly_tables(
                materialize_small(top_anomalies(scored))
            ),
            lambda: exports.summary(
                materialize_small(score_histogram(scored)), "model", "bin_no"
            ),
        ]
        ranked_tables, top_tables, histograms = run_concurrently(
            scored.sparkSession, table_jobs
        )
        score_tables = exports.detector_scores(sort_by_anomaly_score(self.scores))
        scale_tables = (
            {"sensor_scales": self.detectors.scales.table(self.dataset.sensors)}
            if self.detectors.scales
            else {}
        )
        return {
            **ranked_tables,
            **top_tables,
            **score_tables,
            "anomaly_histograms": histograms,
            **scale_tables,
        }


def _ranked_tables(scored: DataFrame) -> exports.Tables:
    """Build the sweep, threshold, result and curve tables from a single sort of the scores."""
    spark = scored.sparkSession
    ranking = Ranking(scored)
    ranking_jobs = [
        lambda: materialize_small(score_sweep(scored, ranking=ranking)),
        lambda: materialize_small(ranking_quality(ranking)),
        lambda: roc_curve(ranking),
        lambda: precision_recall_curve(ranking),
    ]
    sweep, auc_metrics, roc, precision_recall = run_concurrently(spark, ranking_jobs)
    sweep_jobs = [
        lambda: materialize_small(top_thresholds(sweep)),
        lambda: materialize_small(anomaly_results(sweep, auc_metrics)),
    ]
    recommendations, results = run_concurrently(spark, sweep_jobs)
    return {
        **exports.detector_sweeps(sweep),
        **exports.threshold_recommendations(recommendations, "anomaly"),
        **exports.detector_results(results),
        "anomaly_roc_curves": roc,
        "anomaly_precision_recall_curves": precision_recall,
    }


def detect_unlabelled_anomalies(
    spark: SparkSession,
    data: DataFrame | str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Fit both detectors on all usable readings, without labels, and flag each one's top ``contamination`` fraction."""
    _, examples = load_examples(spark, data, options, labelled=False)
    usable = usable_rows(examples)
    scores = materialize(Detectors.fit(usable, options).score(usable).drop("features"))
    return flag_top_anomalies(scores, options.contamination)
