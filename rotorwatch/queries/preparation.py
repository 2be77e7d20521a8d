"""Queries that prepare training data from the readings table and run data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.models import histograms, one_class
from rotorwatch.operators import (
    monitoring,
    neighbors,
    prepare,
    projections,
    rebalance,
    rolling,
    split,
)
from rotorwatch.queries.inputs import READING_COLUMNS, output_folder, usable_examples
from rotorwatch.sources.files import write_table
from rotorwatch.sources.tables import read_parquet, read_table
from rotorwatch.workspace import materialize

log = logging.getLogger(__name__)


def readings_in_delivery_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous, zero-based ``row_index`` in arrival order, keeping the original as ``source_row``."""
    readings_df = read_table(spark, data_dir, "readings")
    arrivals_df = readings_df.selectExpr(
        "row_index AS source_row", "turbine_id", "read_at", "received_at"
    )
    return prepare.with_row_index(arrivals_df, ["received_at", "source_row"]).select(
        "row_index", *arrivals_df.columns
    )


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw label and the binary target derived from it."""
    labelled_df = prepare.binarize_label(read_table(spark, data_dir, "readings"))
    return labelled_df.select("row_index", prepare.LABEL, "true_label")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's feature vector, or the invalid sensors that prevent it from being built.

    The feature names are logged and stored in order in the metadata of the ``features`` column.
    """
    readings_df = read_table(spark, data_dir, "readings")
    sensors = prepare.numeric_features(readings_df)
    log.info("Features: %s", ", ".join(sensors))
    features_df = prepare.with_features(readings_df, sensors).select(
        "row_index", "features", "bad_sensors"
    )
    return features_df.withMetadata("features", {"names": sensors})


def sensor_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extreme values per turbine and sensor."""
    readings_df = read_table(spark, data_dir, "readings")
    return prepare.sensor_quality(readings_df, prepare.numeric_features(readings_df))


def sensor_label_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's values between the positive (maintenance needed) and negative classes."""
    readings_df = read_table(spark, data_dir, "readings")
    return monitoring.sensor_label_contrast(
        prepare.binarize_label(readings_df), prepare.numeric_features(readings_df)
    )


def sensor_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin usable readings into up to 256 quantiles per sensor; edges are split candidates for second-order boosting."""
    readings_df = read_table(spark, data_dir, "readings")
    sensors = prepare.numeric_features(readings_df)
    bins_df = histograms.quantile_bins(prepare.to_examples(readings_df, sensors))
    return bins_df.select(
        F.lit(sensors)[F.col("axis")].alias("sensor"), "bin_no", "cut", "row_count"
    )


def rolling_sensor_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-turbine 24-hour rolling statistics and deltas from the previous reading for each usable reading.

    Also writes them, with the label and sensors, to the Parquet table ``rolling_readings`` for use as training input.
    """
    readings_df = read_table(spark, data_dir, "readings")
    sensors = prepare.numeric_features(readings_df)
    id_columns = ("row_index", "turbine_id", "read_at")
    valid_df = prepare.usable_rows(prepare.with_features(readings_df, sensors)).select(
        *id_columns, prepare.LABEL, "features"
    )
    training_df = rolling.as_training_table(rolling.rolling_features(valid_df), sensors)
    path = write_table(
        training_df,
        output_folder(spark, out_dir, "features"),
        "rolling_readings",
        "parquet",
    )
    return rolling.from_training_table(read_parquet(spark, path), sensors).drop(
        prepare.LABEL, "features"
    )


def label_counts(
    spark: SparkSession, data_dir: str, test_size: float = 0.2
) -> DataFrame:
    """Count rows per class at each stage: loaded, usable, train, test and rebalanced."""
    return split.stage_counts(
        prepare.to_examples(read_table(spark, data_dir, "readings")), test_size
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign each usable reading to 'train' or 'test', stratified by label."""
    valid_df = prepare.usable_rows(
        prepare.to_examples(read_table(spark, data_dir, "readings"))
    )
    return split.stratified_split(
        materialize(valid_df.select(*READING_COLUMNS)), test_size, seed
    )


def normal_training_rows(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return the anomaly detectors' training data: negative-class rows of the train split, before rebalancing."""
    train_df = split.train_rows(
        split.stratified_split(usable_examples(spark, data_dir), test_size, seed)
    )
    return prepare.normal_rows(train_df).select("row_index", "turbine_id", "features")


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class reading."""
    return neighbors.minority_neighbors(usable_examples(spark, data_dir))


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`minority_neighbors`, trading a small loss of recall for a much smaller shuffle."""
    return neighbors.minority_neighbors(
        usable_examples(spark, data_dir), tolerance=neighbors.APPROXIMATE
    )


def projected_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`minority_neighbors` from random projection trees, added until 95% of a sample's neighbours are found."""
    return projections.projected_neighbors(
        neighbors.select_minority_class(usable_examples(spark, data_dir))
    )


def smote_rebalance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return the usable readings plus enough synthetic minority-class samples (SMOTE) to balance the classes."""
    return rebalance.smote(usable_examples(spark, data_dir), seed=seed)


def projected_smote_rebalance(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """:func:`smote_rebalance` between neighbours from random projection trees, for a very large rare class."""
    return rebalance.smote(
        usable_examples(spark, data_dir), seed=seed, search="projections"
    )


def rbf_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-class detector's RBF kernel gamma from the pooled variance of the normal readings."""
    readings_df = read_table(spark, data_dir, "readings")
    sensors = prepare.numeric_features(readings_df)
    gamma_df = one_class.rbf_gamma(
        prepare.normal_rows(prepare.to_examples(readings_df, sensors))
    )
    return gamma_df.select(
        "normal_rows",
        F.lit(len(sensors)).alias("feature_count"),
        "pooled_variance",
        "gamma",
    )
