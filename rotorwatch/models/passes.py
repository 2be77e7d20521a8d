"""Cache rows on the executors as NumPy blocks and aggregate them across the passes of an iterative fit.

This is the library's only use of RDDs. A fit can take thousands of sequential passes, and with DataFrames each one
would repeat query planning and Arrow conversion, which costs more than the pass itself.
Fits that need only a few passes cache nothing and merge the partial results of a scan in the same order. They use only
DataFrames, because Spark keeps a second Python worker per core for RDDs.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rotorwatch.functions.vectors import block_slices
from rotorwatch.sources import filesystem
from rotorwatch.workspace import ensure_checkpoint_folder

# Partial results are merged on the executors until their total size is within this limit or only one remains.
FETCHED_BYTES = 32 << 20
_MERGE_FAN_IN = 32
_PIECE_VALUES = 1 << 17
_MODULE_OBJECTS = 10_000
_PIECES = "place bigint, task bigint, piece binary"

Merge = Callable[[Any, Any], Any]


def split_array(sums: np.ndarray) -> list[np.ndarray]:
    """Split a large array into flat chunks that can be summed on different executors."""
    return [sums.ravel()[chunk] for chunk in block_slices(sums.size, _PIECE_VALUES)]


class Blocks:
    """An RDD of blocks, cached until the ``with`` statement exits. Lost partitions are recomputed."""

    def __init__(self, spark: SparkSession, rdd: RDD):
        self._spark = spark
        self._rdd = rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self.tasks = rdd.getNumPartitions()

    @classmethod
    def of(
        cls, df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterable]
    ) -> "Blocks":
        """Create blocks by applying ``convert`` to each partition's Arrow batches."""
        return cls(df.sparkSession, _to_block_rdd(df, convert))

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Apply ``transform`` to every block and checkpoint the result, so lost blocks are reloaded, not recomputed."""
        ensure_checkpoint_folder(self._spark)
        updated_rdd = self._rdd.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        updated_rdd.checkpoint()
        updated_rdd.count()
        self._release()
        self._rdd = updated_rdd

    def merge(
        self, aggregate: Callable[[Iterator], Sequence], merge: Merge, task_bytes: int
    ) -> list:
        """Apply ``aggregate`` to each partition's blocks and merge the resulting chunks by index across partitions.

        Chunks are merged in partition order, so sums are bitwise reproducible. ``task_bytes`` bounds the size of one
        task's result, excluding rows whose total count across all tasks the caller knows to be small.
        """
        return _tree_aggregate(self._rdd, aggregate, merge, task_bytes)

    def _release(self) -> None:
        self._rdd.unpersist()
        if checkpoint_path := self._rdd.getCheckpointFile():
            filesystem.remove_folder(self._spark, checkpoint_path)


def merge_scan(
    df: DataFrame,
    tasks: int,
    aggregate: Callable[[Iterator[pa.RecordBatch]], Sequence],
    merge: Merge,
    task_bytes: int,
) -> list:
    """Aggregate like :meth:`Blocks.merge`, streaming the batches of a scan's ``tasks`` partitions without caching."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, chunk in enumerate(aggregate(batches)):
            yield pa.record_batch(
                {
                    "place": [index],
                    "task": [partition_id],
                    "piece": [cloudpickle.dumps(chunk)],
                }
            )

    def merge_group(group: pa.Table) -> pa.Table:
        merged = reduce(
            merge,
            (
                cloudpickle.loads(group["piece"][row].as_py())
                for row in np.argsort(group["task"])
            ),
        )
        return pa.table(
            {
                "place": group["place"][:1],
                "task": group["run"][:1],
                "piece": [cloudpickle.dumps(merged)],
            }
        )

    partials_df = df.mapInArrow(aggregate_partition, _PIECES)
    for num_reducers in _merge_task_counts(tasks, task_bytes):
        shuffled_df = partials_df.selectExpr(
            "*", f"task div {_MERGE_FAN_IN} AS run"
        ).repartition(num_reducers, "place", "run")
        partials_df = shuffled_df.groupBy("place", "run").applyInArrow(
            merge_group, _PIECES
        )
    chunk_groups = groupby(sorted(partials_df.collect()), itemgetter("place"))
    return [
        reduce(merge, (cloudpickle.loads(row.piece) for row in rows))
        for _, rows in chunk_groups
    ]


def _merge_task_counts(tasks: int, task_bytes: int) -> Iterator[int]:
    """Yield the number of reduce tasks for each executor-side level of the tree aggregation."""
    while tasks > 1 and tasks * task_bytes > FETCHED_BYTES:
        yield math.ceil(tasks * task_bytes / FETCHED_BYTES)
        tasks = math.ceil(tasks / _MERGE_FAN_IN)


def _to_block_rdd(
    df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterable]
) -> RDD:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [cloudpickle.dumps(block)]})
            for block in convert(batches)
        )

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: cloudpickle.loads(row.block)
    )


def _tree_aggregate(
    rdd: RDD, aggregate: Callable[[Iterator], Iterable], merge: Merge, task_bytes: int
) -> list:
    def aggregate_partition(partition_id: int, blocks: Iterator) -> Iterator[tuple]:
        # Freeze module objects: the worker's garbage collection after each task otherwise outlasts a short pass.
        if len(gc.get_objects()) > _MODULE_OBJECTS:
            gc.freeze()
        return (
            ((index, partition_id), chunk)
            for index, chunk in enumerate(aggregate(blocks))
        )

    def merge_in_order(entries: Iterable[tuple]) -> Any:
        return reduce(merge, map(itemgetter(1), sorted(entries, key=itemgetter(0))))

    partials_rdd = rdd.mapPartitionsWithIndex(aggregate_partition)
    for num_reducers in _merge_task_counts(rdd.getNumPartitions(), task_bytes):
        grouped_rdd = partials_rdd.groupBy(
            lambda entry: (entry[0][0], entry[0][1] // _MERGE_FAN_IN), num_reducers
        )
        partials_rdd = grouped_rdd.mapValues(merge_in_order)
    collected = sorted(partials_rdd.collect(), key=itemgetter(0))
    return [
        merge_in_order(entries)
        for _, entries in groupby(collected, lambda entry: entry[0][0])
    ]
