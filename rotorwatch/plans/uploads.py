"""End-to-end pipeline that ingests raw site files and trains on the result to produce alerts and ranked anomalies."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import flag
from rotorwatch.names import CLASSIFIERS, DETECTORS
from rotorwatch.operators import prepare
from rotorwatch.operators.alerts import with_triggers
from rotorwatch.plans import exports
from rotorwatch.plans.anomaly import AnomalyRun
from rotorwatch.plans.ingest import TYPED_READINGS, ingest_files
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.plans.sites import MIN_CLASS_ROWS
from rotorwatch.plans.supervised import SupervisedRun
from rotorwatch.plans.training import TRAINING_JOB, train_and_export
from rotorwatch.sources.files import table_location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UploadsRun:
    """The ``typed`` readings and their supervised and anomaly runs. Both runs are None if training was skipped."""

    typed: DataFrame
    sensors: list[str]
    supervised: SupervisedRun | None = None
    anomaly: AnomalyRun | None = None

    def records(self) -> DataFrame:
        """Return all records with ``usable`` and ``split``, plus all four scores and ``triggered_by`` on test rows."""
        score_cols = [model.score_column for model in (*CLASSIFIERS, *DETECTORS)]
        base_cols = ["row_index", "upload_id", "record_no", "turbine_id", "true_label"]
        usable_flag = flag(F.isnotnull("features")).alias("usable")
        records = prepare.with_features(self.typed, self.sensors).select(
            *base_cols, usable_flag
        )
        if self.supervised:
            alerts = with_triggers(
                self.supervised.scores, self.supervised.cutoffs
            ).drop("split")
            test_df = alerts.join(self.anomaly.scores, "row_index").select(
                "row_index", "split", *score_cols, "triggered_by"
            )
            records = records.join(test_df, "row_index", "left")
        else:
            column_types = {
                "split": "string",
                **dict.fromkeys(score_cols, "double"),
                "triggered_by": "string",
            }
            records = records.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
            )
        default_split = F.lit("train" if self.supervised else "skipped")
        return records.withColumn(
            "split", F.when(F.col("usable") == 1, F.coalesce("split", default_split))
        )


def train_on_uploads(
    spark: SparkSession,
    source: DataFrame | str,
    out_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> UploadsRun:
    """Ingest an uploads table or CSV directory into ``out_dir/ingest``, then train and export to ``out_dir/training``.

    If either label has too few usable rows, training is skipped and the training manifest records the label counts
    under ``skipped``.
    """
    ingest_dir = f"{out_dir}/ingest"
    training_dir = f"{out_dir}/training"
    typed_df = ingest_files(spark, source, ingest_dir)
    sensors = prepare.numeric_features(typed_df, options.exclude)
    examples = prepare.to_examples(typed_df, sensors)
    counts = prepare.label_counts(prepare.usable_rows(examples)).first()
    if min(counts) >= MIN_CLASS_ROWS:
        typed_path = table_location(ingest_dir, TYPED_READINGS, "parquet")
        return UploadsRun(
            typed_df,
            sensors,
            *train_and_export(spark, typed_path, training_dir, options),
        )
    log.warning(
        "Training is skipped: it needs %d usable rows of each label, not %s.",
        MIN_CLASS_ROWS,
        counts.asDict(),
    )
    metadata = {"features": sensors, "skipped": counts.asDict()}
    exports.write_tables(
        {"set_aside_readings": prepare.unusable_rows(examples)},
        training_dir,
        TRAINING_JOB,
        metadata,
    )
    return UploadsRun(typed_df, sensors)
