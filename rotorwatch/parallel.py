"""Parallelism helpers: partition counts for compute-heavy steps and concurrent submission of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
TASKS_PER_CORE = 4


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer partitions than cores. Other inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for shuffling a few expensive groups: several per core, to reduce hash skew."""
    return max(
        shuffle_partition_count(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Concurrently run functions that submit Spark jobs, inheriting the caller's job group and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]
