"""Group k-fold cross-validation by turbine, which measures how well the classifiers generalise to unseen turbines.

A random split puts readings from the same turbine in both the train and test sets. This leakage inflates the metrics
of a model that learns turbine identity rather than faults. Holding out whole turbines ensures that every reading is
scored by models trained on none of its turbine's rows.
"""

from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.operators.prepare import label_counts, usable_rows
from rotorwatch.operators.ranking import Ranking, ranking_quality
from rotorwatch.operators.rebalance import NEIGHBORS
from rotorwatch.operators.scores import long_scores
from rotorwatch.operators.split import group_folds
from rotorwatch.parallel import run_concurrently
from rotorwatch.plans import exports
from rotorwatch.plans.dataset import Dataset, load_examples
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.plans.supervised import Classifiers
from rotorwatch.workspace import materialize_small, materialize_from

FOLDS = 5
VALIDATION_JOB = "validation"


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results.

    ``scores`` holds each usable reading's fold and out-of-fold scores. ``areas`` holds each model's ROC AUC and PR AUC,
    per fold and pooled under fold 'all'.
    """

    scores: DataFrame
    areas: DataFrame


def cross_validate(
    spark: SparkSession,
    data: DataFrame | str,
    out_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    num_folds: int = FOLDS,
) -> CrossValidation:
    """Rebalance and fit both classifiers for each fold concurrently, and write ``cross_validation_areas``.

    Raises ``ValueError`` if ``turbine_id`` is missing or a fold has too few training rows of either label to rebalance.
    """
    sensors, examples = load_examples(spark, data, options)
    if "turbine_id" not in examples.columns:
        raise ValueError("Cross-validation by turbine needs a turbine id column.")
    folds_df = materialize_from(
        spark,
        lambda: group_folds(
            usable_rows(examples), "turbine_id", num_folds, options.seed
        ),
    )
    counts_by_fold = {
        fold: counts for fold, *counts in label_counts(folds_df, ["fold"]).collect()
    }
    for fold in range(num_folds):
        train_counts = [
            sum(counts[label] for i, counts in counts_by_fold.items() if i != fold)
            for label in (0, 1)
        ]
        if min(train_counts) <= NEIGHBORS:
            raise ValueError(
                f"Fold {fold} needs at least {NEIGHBORS + 1} training rows per label, not {train_counts}."
            )

    def fit_and_score(fold: int) -> DataFrame:
        split_df = folds_df.withColumn(
            "split", F.when(F.col("fold") == fold, "test").otherwise("train")
        )
        dataset = Dataset(options, sensors, examples, split_df)
        return Classifiers.fit(dataset).score(dataset.test).drop("features", "split")

    fit_fns = [
        partial(materialize_from, spark, partial(fit_and_score, fold))
        for fold in sorted(counts_by_fold)
    ]
    scores = reduce(DataFrame.unionByName, run_concurrently(spark, fit_fns))
    auc_df = materialize_small(_areas(scores))
    tables = {"cross_validation_areas": exports.summary(auc_df, "model", "fold")}
    exports.write_tables(
        tables,
        out_dir,
        VALIDATION_JOB,
        {"options": asdict(options), "folds": num_folds},
    )
    return CrossValidation(scores, auc_df)


def _areas(scores: DataFrame) -> DataFrame:
    fold_labels = F.explode(F.array(F.col("fold").cast("string"), F.lit("all")))
    ranking = Ranking(
        long_scores(scores, keep=["fold"]).withColumn("fold", fold_labels),
        ["model", "fold"],
    )
    return ranking_quality(ranking).select(
        "model", "fold", "row_count", "positives", "roc_auc", "pr_auc"
    )
