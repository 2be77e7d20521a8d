"""Queries that fit models on the readings table, from single models to end-to-end training pipelines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.models.boosting import DEFAULT_PRESET, PRESETS, fit_boosted_trees
from rotorwatch.models.forest import fit_random_forest
from rotorwatch.models.isolation import fit_isolation_forest
from rotorwatch.models.one_class import fit_one_class_svm
from rotorwatch.models.second_order import fit_second_order_trees
from rotorwatch.names import CLASSIFIERS
from rotorwatch.operators.messages import alert_messages
from rotorwatch.operators.prepare import normal_rows, usable_rows
from rotorwatch.plans import diagnostics, training
from rotorwatch.plans.anomaly import detect_unlabelled_anomalies
from rotorwatch.plans.dataset import Dataset, load_examples
from rotorwatch.plans.deploy import Deployment, score_with_saved_models
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.plans.sites import train_site_forests
from rotorwatch.plans.supervised import Classifiers
from rotorwatch.plans.uploads import train_on_uploads
from rotorwatch.plans.validation import cross_validate
from rotorwatch.plans.workflow import WORKFLOW_OPTIONS, run_workflow
from rotorwatch.queries.inputs import (
    READING_COLUMNS,
    RUN_TIME,
    output_folder,
    usable_examples,
)
from rotorwatch.sources.tables import read_table, table_path


def _readings_path(data_dir: str) -> str:
    return table_path(data_dir, "readings")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 400-tree random forest on the rebalanced training set and predict probabilities for the test set."""
    dataset = Dataset.prepare(spark, _readings_path(data_dir))
    scored = fit_random_forest(dataset.drawn()).score(dataset.test)
    return dataset.with_train_rows(scored).select(*READING_COLUMNS, "split", "prob_rf")


def boosted_tree_scores(
    spark: SparkSession, data_dir: str, preset: str = DEFAULT_PRESET
) -> DataFrame:
    """Fit boosted trees on the rebalanced training set and predict probabilities for the test set.

    The preset is logged and stored in the metadata of the ``prob_gbdt`` column.
    """
    dataset = Dataset.prepare(spark, _readings_path(data_dir))
    scored = dataset.with_train_rows(
        fit_boosted_trees(dataset.drawn(), preset).score(dataset.test)
    )
    return scored.select(*READING_COLUMNS, "split", "prob_gbdt").withMetadata(
        "prob_gbdt", {"preset": str(preset)}
    )


def depthwise_boosting_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 600 second-order trees of depth 6, subsampling readings and sensors per tree, and return their nodes."""
    return _boosting_trees(spark, data_dir, "xgb")


def leafwise_boosting_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 700 second-order trees, grown leaf-wise to 31 leaves, on all usable readings and return their nodes."""
    return _boosting_trees(spark, data_dir, "lgbm")


def _boosting_trees(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    sensors, examples = load_examples(spark, _readings_path(data_dir))
    return fit_second_order_trees(usable_rows(examples), PRESETS[preset]).node_table(
        sensors
    )


def get_top_feature_importances(
    spark: SparkSession, data_dir: str, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the top 15 sensors by feature importance for each classifier."""
    dataset = Dataset.prepare(spark, _readings_path(data_dir), options)
    return Classifiers.fit(dataset).top_features(dataset.sensors)


def explain_predictions(
    spark: SparkSession, data_dir: str, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per usable reading and classifier, with per-sensor feature contributions for test rows."""
    dataset = Dataset.prepare(spark, _readings_path(data_dir), options)
    test_explanations = Classifiers.fit(dataset).explain(dataset.test, dataset.sensors)
    train_rows = dataset.train.withColumn(
        "model", F.explode(F.lit([model.name for model in CLASSIFIERS]))
    )
    readings = test_explanations.unionByName(train_rows, allowMissingColumns=True)
    return readings.select(
        "model",
        *READING_COLUMNS,
        "split",
        "probability",
        "base_value",
        "contributions",
        "top_sensor",
    )


def compute_boosting_loss_by_round(
    spark: SparkSession, data_dir: str, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute training and holdout loss after every tenth boosting round."""
    return diagnostics.boosting_loss(
        Dataset.prepare(spark, _readings_path(data_dir), options)
    )


def compute_isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on normal readings and return an anomaly score for each usable reading."""
    examples = usable_examples(spark, data_dir)
    return fit_isolation_forest(normal_rows(examples)).score(examples).drop("features")


def one_class_svm_scores(
    spark: SparkSession, data_dir: str, contamination: float = 0.05
) -> DataFrame:
    """Fit a one-class SVM on normal readings and score usable readings by distance outside its decision boundary."""
    examples = usable_examples(spark, data_dir)
    return (
        fit_one_class_svm(normal_rows(examples), contamination)
        .score(examples)
        .drop("features")
    )


def compare_contamination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-class SVM's false positives and detected failures across four contamination rates."""
    return diagnostics.compare_contaminations(usable_examples(spark, data_dir))


def detect_unlabeled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both detectors on all usable readings, ignoring labels, and flag the most anomalous 5% per detector."""
    return detect_unlabelled_anomalies(spark, _readings_path(data_dir))


def run_supervised_alerting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the classifier job and return all usable readings, with scores, thresholds and triggers for test rows."""
    run = training.train_classifiers(
        spark,
        _readings_path(data_dir),
        output_folder(spark, out_dir, "classifiers"),
        options,
    )
    alert_columns = (
        "prob_rf",
        "prob_gbdt",
        "rf_threshold_used",
        "gbdt_threshold_used",
        "triggered_by",
    )
    return run.readings().select(*READING_COLUMNS, "split", *alert_columns)


def run_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the detector job and return all usable readings, with both anomaly scores for test rows."""
    run = training.train_detectors(
        spark,
        _readings_path(data_dir),
        output_folder(spark, out_dir, "detectors"),
        options,
    )
    return run.readings().select(*READING_COLUMNS, "split", "iso_score", "ocsvm_score")


def run_standardized_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the detector job on standardized features so that no sensor dominates. Also writes ``sensor_scales``."""
    return run_anomaly_detection(
        spark, data_dir, out_dir, replace(options, standardize=True)
    )


def cross_validate_by_turbine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run five-fold cross-validation grouped by turbine and return each usable reading's out-of-fold probabilities."""
    validation = cross_validate(
        spark,
        _readings_path(data_dir),
        output_folder(spark, out_dir, "validation"),
        options,
    )
    return validation.scores.select(*READING_COLUMNS, "fold", "prob_rf", "prob_gbdt")


def train_and_export_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the full training job, then read back its 14 core output tables and return their sizes."""
    output_dir = output_folder(spark, out_dir, "training")
    training.train_and_export(spark, _readings_path(data_dir), output_dir, options)
    return training.table_sizes(spark, output_dir)


def run_training_from_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest the uploads, run the full training job and return all records, with scores for test rows."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    output_dir = output_folder(spark, out_dir, "uploads")
    return train_on_uploads(spark, uploads, output_dir, options).records()


def run_readings_to_sms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = WORKFLOW_OPTIONS,
) -> DataFrame:
    """Train with a precision floor, generate the report and messages, and return usable readings with any message."""
    output_dir = output_folder(spark, out_dir, "workflow")
    run = run_workflow(
        spark, _readings_path(data_dir), output_dir, options, generated_at=RUN_TIME
    )
    message = F.when(F.col("triggered_by").isNotNull(), F.col("message")).alias(
        "message"
    )
    with_messages = alert_messages(run.readings(), generated_at=RUN_TIME)
    return with_messages.select(
        *READING_COLUMNS, "split", "prob_rf", "prob_gbdt", message
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Fit, tune and save both classifiers, then reload them to generate alerts for the uploaded files."""
    output_dir = output_folder(spark, out_dir, "deployment")
    Deployment.fit(spark, _readings_path(data_dir), options, detectors=False).save(
        spark, f"{output_dir}/models"
    )
    return score_with_saved_models(
        spark,
        f"{output_dir}/models",
        read_table(spark, data_dir, "csv_uploads"),
        output_dir,
    )


def run_training_per_site(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train one random forest per site and return all usable readings, with test rows scored by their site's model."""
    turbines = read_table(spark, data_dir, "turbines")
    output_dir = output_folder(spark, out_dir, "sites")
    runs = train_site_forests(
        spark, _readings_path(data_dir), turbines, output_dir, options
    )
    return runs.readings.select(
        "row_index", "turbine_id", "site_name", "true_label", "split", "prob_rf"
    )
