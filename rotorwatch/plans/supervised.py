"""Supervised training: fit two classifiers, tune their thresholds and generate alerts."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.models.boosting import Booster, boosting_task_count, fit_boosted_trees
from rotorwatch.models.forest import RandomForest, fit_random_forest
from rotorwatch.models.importance import top_features
from rotorwatch.names import BOOSTED, FOREST
from rotorwatch.operators.alerts import (
    alert_counts,
    model_alerts,
    union_alerts,
    with_triggers,
)
from rotorwatch.operators.ranking import (
    Ranking,
    precision_recall_curve,
    ranking_quality,
    roc_curve,
)
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.sweeps import probability_sweep
from rotorwatch.operators.thresholds import (
    Cutoff,
    classifier_cutoffs,
    supervised_results,
    top_thresholds,
)
from rotorwatch.parallel import run_concurrently
from rotorwatch.plans import exports
from rotorwatch.plans.dataset import Dataset
from rotorwatch.workspace import materialize_small, materialize, measure_size

log = logging.getLogger(__name__)

ATTRIBUTION = "decision-path contributions (Saabas)"


@dataclass(frozen=True)
class Classifiers:
    forest: RandomForest
    boosted: Booster

    @classmethod
    def fit(cls, dataset: Dataset) -> "Classifiers":
        """Fit both classifiers concurrently on the same rebalanced training set.

        Boosting runs many short sequential jobs, which are starved when the forest's long tasks occupy every core. The
        forest is therefore limited to the cores that boosting leaves idle, with a minimum of one third of all cores.
        """
        train_df = dataset.drawn()
        options = dataset.options
        cores = train_df.sparkSession.sparkContext.defaultParallelism
        max_rows = options.max_fit_rows
        rf_tasks = max(
            cores - boosting_task_count(min(measure_size(train_df).rows, max_rows)),
            math.ceil(cores / 3),
        )
        fit_fns = [
            lambda: fit_random_forest(
                train_df,
                options.forest_trees,
                options.seed,
                max_rows=max_rows,
                tasks=rf_tasks,
            ),
            lambda: fit_boosted_trees(
                train_df, options.boosting, options.seed, max_rows
            ),
        ]
        return cls(*run_concurrently(train_df.sparkSession, fit_fns))

    def score(
        self, df: DataFrame, key_columns: Sequence[str] = ("row_index",)
    ) -> DataFrame:
        """Add ``prob_rf`` and ``prob_gbdt``. ``df`` must have ``features`` and be unique on ``key_columns``."""
        return self.boosted.score(self.forest.score(df, key_columns))

    def explain(self, df: DataFrame, sensors: Sequence[str]) -> DataFrame:
        """Return ``probability``, ``base_value``, ``contributions`` and ``top_sensor`` per input row and ``model``.

        The base value and contributions sum to the probability for the forest and to the log-odds for the boosted
        trees. The attribution method is logged and stored in the metadata of the ``contributions`` column.
        """
        log.info("Attribution: %s", ATTRIBUTION)
        forest_df, boosted_df = (
            model.explain(model.score(df))
            .withColumnRenamed(names.score_column, "probability")
            .withColumn("model", F.lit(names.name))
            for names, model in ((FOREST, self.forest), (BOOSTED, self.boosted))
        )
        top_index = F.expr(
            "int(array_position(contributions, array_max(contributions))) - 1"
        )
        top_sensor = F.when(
            F.isnotnull("contributions"), F.lit(list(sensors))[top_index]
        )
        explanations = forest_df.unionByName(boosted_df).withColumn(
            "top_sensor", top_sensor
        )
        return explanations.withMetadata("contributions", {"attribution": ATTRIBUTION})

    def top_features(self, sensors: Sequence[str]) -> DataFrame:
        return top_features(
            {FOREST.name: self.forest, BOOSTED.name: self.boosted}, sensors
        )


@dataclass(frozen=True)
class SupervisedRun:
    """Fitted classifiers, their test ``scores``, and the ``cutoffs`` that the alert policy selects from those scores.

    Thresholds are tuned and evaluated on the same rows, so the metrics at those thresholds are optimistically biased.
    """

    dataset: Dataset
    classifiers: Classifiers
    scores: DataFrame
    sweep: DataFrame
    cutoffs: dict[str, Cutoff]

    @classmethod
    def fit(cls, dataset: Dataset) -> "SupervisedRun":
        classifiers = Classifiers.fit(dataset)
        scores = materialize(classifiers.score(dataset.test).drop("features"))
        sweep = materialize_small(probability_sweep(long_scores(scores)))
        return cls(
            dataset,
            classifiers,
            scores,
            sweep,
            classifier_cutoffs(sweep, dataset.options.policy),
        )

    def readings(self) -> DataFrame:
        """Return all usable readings, with probabilities, thresholds and triggers populated on the test rows."""
        return self.dataset.with_train_rows(with_triggers(self.scores, self.cutoffs))

    def tables(self) -> exports.Tables:
        ranking = Ranking(long_scores(self.scores))
        alerts = union_alerts(self.scores, self.cutoffs)
        importances = self.classifiers.top_features(self.dataset.sensors)
        return {
            **exports.classifier_sweeps(self.sweep),
            **exports.threshold_recommendations(
                top_thresholds(self.sweep), "supervised"
            ),
            **exports.classifier_results(
                materialize_small(
                    supervised_results(self.sweep, ranking_quality(ranking))
                )
            ),
            **exports.classifier_alerts(model_alerts(self.scores, self.cutoffs)),
            exports.UNION_ALERTS: alerts,
            "alert_counts": materialize_small(alert_counts(alerts)),
            "supervised_roc_curves": roc_curve(ranking),
            "supervised_precision_recall_curves": precision_recall_curve(ranking),
            "feature_importances": exports.summary(importances, "model", "rank_no"),
        }
