"""Crash-safe, append-only Parquet tables written in batches.

Each batch is an ordinary Parquet write to its own sub-folder, and is committed once Spark writes its success marker.
Nothing is overwritten or deleted, so readers always see a consistent state. A table supports one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rotorwatch.sources import filesystem

_BATCH_COLUMN = "_batch"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Batch(NamedTuple):
    """A micro-batch identifier: the stream id, which is stable for the life of its checkpoint, and the batch number."""

    stream: str
    number: int


class StoredTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path = spark, str(path)
        self._schema = StructType([*schema, StructField(_BATCH_COLUMN, LongType())])

    def write(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append a batch. For a streaming ``batch``, a replay of the last committed batch is skipped.

        Any other batch that is not the next one from the same stream raises ``ValueError``: the checkpoint does not
        match the table, and continuing would lose or duplicate rows.
        """
        next_number = self._count_batches()
        if batch and self._count_batches(batch.stream) != next_number:
            raise ValueError(
                f"{self.path} was written by another stream. Restore its checkpoint or use a new folder."
            )
        if batch and batch.number == next_number - 1:
            # A stateful stream commits its state only when the batch is computed, so a replay must still run.
            df.write.format("noop").mode("append").save()
            return
        if batch and batch.number != next_number:
            raise ValueError(
                f"{self.path} expects batch {next_number}, but the checkpoint is at {batch.number}."
            )
        # Each attempt writes to a new folder, so partial output from a failed attempt needs no cleanup.
        folder = f"{self.path}/batch_{next_number:010d}_{batch.stream if batch else 'job'}_{uuid4().hex}"
        df.withColumn(_BATCH_COLUMN, F.lit(next_number).cast("long")).write.options(
            **_SUCCESS_MARKER_OPTIONS
        ).parquet(folder)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later batches do not change the returned DataFrame."""
        return self._scan().drop(_BATCH_COLUMN)

    def _count_batches(self, stream_id: str = "*") -> int:
        return filesystem.count_glob_matches(
            self.spark, self.path, f"batch_*_{stream_id}_*/{_SUCCESS_MARKER}"
        )

    def _scan(self, batch_pattern: str = "*") -> DataFrame:
        markers = filesystem.glob_paths(
            self.spark, self.path, f"batch_{batch_pattern}_*/{_SUCCESS_MARKER}"
        )
        folders = [
            filesystem.literal_path(marker.removesuffix(_SUCCESS_MARKER))
            for marker in markers
        ]
        return self.spark.read.schema(self._schema).parquet(*folders)


class SnapshotTable(StoredTable):
    """A table in which each batch fully replaces the previous one. A batch may be computed from :meth:`read`."""

    def read(self) -> DataFrame:
        return self._scan(f"{self._count_batches() - 1:010d}").drop(_BATCH_COLUMN)


class KeyedTable(StoredTable):
    """A merge-on-read table whose batches are upserts. The cost of a write depends only on the batch size.

    A key's rows come from the latest batch containing the key or, if a ``version`` column is given, from the batch
    with its highest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        version: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._precedence = [version, _BATCH_COLUMN] if version else [_BATCH_COLUMN]

    def read(self) -> DataFrame:
        return self._resolve(self._scan())

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys``."""
        return self._resolve(
            self._scan().join(keys.select(*self._key), self._key, "left_semi")
        )

    def _resolve(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._key).orderBy(
            *map(F.desc, self._precedence)
        )
        return (
            versions.withColumn("_age", F.rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age", _BATCH_COLUMN)
        )
