"""Streaming ingestion and scoring of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rotorwatch.names import SENSORS
from rotorwatch.operators.uploads import (
    with_upload_status,
    rejected_uploads,
    typed_records,
)
from rotorwatch.parallel import ensure_min_partitions
from rotorwatch.plans.deploy import Deployment
from rotorwatch.plans.options import DEFAULT_OPTIONS, TrainingOptions
from rotorwatch.sources.stored import Batch, StoredTable
from rotorwatch.streaming.runner import StreamingJob, start_foreach_batch


def ingest_uploads(
    uploads: DataFrame,
    folder: str,
    sensors: Sequence[str] = SENSORS,
    interval: str | None = None,
) -> StreamingJob:
    """Append uploaded records to ``typed_readings``. Invalid files go to ``rejected_files`` without failing the job."""

    def parse_valid_uploads(files: DataFrame) -> DataFrame:
        return typed_records(files.filter("status = 'ok'"), sensors)

    spark = uploads.sparkSession
    uploads_with_status = with_upload_status(uploads).drop("lines")
    readings = StoredTable(
        spark,
        f"{folder}/typed_readings",
        parse_valid_uploads(uploads_with_status).schema,
    )
    rejected = StoredTable(
        spark, f"{folder}/rejected_files", rejected_uploads(uploads_with_status).schema
    )

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df.persist()
        try:
            readings.write(parse_valid_uploads(batch_df), batch)
            rejected.write(rejected_uploads(batch_df), batch)
        finally:
            batch_df.unpersist()

    return StreamingJob(
        start_foreach_batch(
            uploads_with_status, "append", ingest_batch, folder, interval
        ),
        readings.read,
    )


def score_readings(
    readings: DataFrame,
    training_data: DataFrame | str,
    folder: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    interval: str | None = None,
) -> StreamingJob:
    """Score each incoming reading with all four models and append the results to ``scores``.

    The first run fits the models on ``training_data`` and saves them under ``models``; later runs load them.
    """
    spark = readings.sparkSession
    model_dir = f"{folder}/models"
    if not Deployment.is_saved(spark, model_dir):
        Deployment.fit(spark, training_data, options).save(spark, model_dir)
    models = Deployment.load(spark, model_dir)
    schema = models.score_readings(
        spark.createDataFrame([], readings.schema).limit(0)
    ).schema
    scores = StoredTable(spark, f"{folder}/scores", schema)

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        scores.write(models.score_readings(ensure_min_partitions(batch_df)), batch)

    return StreamingJob(
        start_foreach_batch(readings, "append", score_batch, folder, interval),
        scores.read,
    )
