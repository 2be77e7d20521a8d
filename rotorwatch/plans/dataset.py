"""The first stage of every training job: materialize readings as examples and split them into train and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.draws import lowest_draws_filter
from rotorwatch.models.boosting import boosting_draw
from rotorwatch.models.forest import lowest_forest_draw
from rotorwatch.operators.prepare import (
    LABEL,
    STORED_USABLE,
    numeric_features,
    materialize_usable_rows,
    to_examples,
    unusable_rows,
)
from rotorwatch.operators.rebalance import balanced_examples
from rotorwatch.operators.split import (
    held_out,
    stage_counts,
    stratified_split,
    train_rows,
)
from rotorwatch.parallel import ensure_min_partitions
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.sources.readings import load_readings
from rotorwatch.workspace import materialize


def load_examples(
    spark: SparkSession,
    data: DataFrame | str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    labelled: bool = True,
) -> tuple[list[str], DataFrame]:
    """Return the feature names and all readings as materialized examples. The label is read only if ``labelled``."""
    readings = load_readings(spark, data, labelled)
    if not labelled:
        readings = readings.drop(LABEL, "true_label")
    sensors = numeric_features(readings, options.exclude)
    return sensors, materialize(ensure_min_partitions(to_examples(readings, sensors)))


def sample_balanced_examples(
    train: DataFrame, options: TrainingOptions, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build only the rebalanced rows that either classifier may sample.

    The row count is bounded by ``max_fit_rows`` and the number of trees, regardless of the size of ``train``.
    """

    def is_sample_candidate(balanced_count: Column) -> Column:
        min_draw = F.least(
            lowest_forest_draw(options.forest_trees, options.seed),
            boosting_draw(options.seed),
        )
        return lowest_draws_filter(min_draw, options.max_fit_rows, balanced_count)

    return balanced_examples(
        train, options.seed, group_cols, options.neighbor_search, is_sample_candidate
    )


@dataclass(frozen=True)
class Dataset:
    """Prepared data: ``examples`` holds all readings and ``split`` the usable ones, marked 'train' or 'test'."""

    options: TrainingOptions
    sensors: list[str]
    examples: DataFrame
    split: DataFrame

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data: DataFrame | str,
        options: TrainingOptions = DEFAULT_OPTIONS,
    ) -> "Dataset":
        """Load and split a DataFrame, Parquet table or CSV with a header. Fails if it or its label column is missing."""
        sensors, examples = load_examples(spark, data, options)
        split = stratified_split(
            materialize_usable_rows(examples), options.test_size, options.seed
        )
        return cls(options, sensors, examples, split)

    @property
    def train(self) -> DataFrame:
        return train_rows(self.split)

    @property
    def test(self) -> DataFrame:
        return held_out(self.split)

    @property
    def set_aside(self) -> DataFrame:
        """The readings that no model can use, with the sensors whose values are invalid."""
        return unusable_rows(self.examples)

    def class_balance(self) -> DataFrame:
        return stage_counts(self.examples, self.options.test_size, STORED_USABLE)

    def balanced(self) -> DataFrame:
        """Rebalance the training rows and materialize the result. Test rows are not used."""
        return balanced_examples(
            self.train, self.options.seed, search=self.options.neighbor_search
        )

    def drawn(self) -> DataFrame:
        """Return only the :meth:`balanced` rows that a classifier may sample. Fitting on them yields the same models."""
        return sample_balanced_examples(self.train, self.options)

    def with_train_rows(self, scored_test: DataFrame) -> DataFrame:
        """Return all usable readings: the union of the scored test rows and the training rows with null scores."""
        return scored_test.drop("features").unionByName(
            self.train.drop("features"), allowMissingColumns=True
        )
