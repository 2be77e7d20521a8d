"""Helpers for starting streaming jobs and reading their output."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rotorwatch.sources import filesystem
from rotorwatch.sources.stored import Batch
from rotorwatch.workspace import scratch_scope


@dataclass(frozen=True)
class StreamingJob:
    """A running query and a ``read`` function that returns its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Await termination and return the output table. Without a trigger interval, the query stops once caught up."""
        self.query.awaitTermination()
        return self.read()


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    batch_fn: Callable[[DataFrame, Batch], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch)`` for each micro-batch, every ``interval`` or until caught up.

    ``batch_fn`` must be idempotent, as batches may be replayed. Tables it materializes are deleted after each batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            filesystem.read_text(spark, f"{folder}/checkpoint/metadata")
        )["id"]
        with scratch_scope(spark):
            batch_fn(batch_df, Batch(stream_id, batch_id))

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        folder,
        interval,
    )


def start_parquet_sink(
    stream: DataFrame, folder: str, name: str, interval: str | None
) -> StreamingJob:
    """Append to the Parquet table ``name`` using Spark's file sink, whose metadata log ensures exactly-once output."""
    path = f"{folder}/{name}"
    query = _start_query(
        stream.writeStream.format("parquet").option("path", path), folder, interval
    )
    return StreamingJob(
        query, lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )
