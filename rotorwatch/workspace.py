"""Materialize intermediate tables in the cluster's shared folder.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss, support
column pruning in later passes, and are measured as they are written. Small summaries are instead embedded in the query
plan as local relations, which also survive executor loss.
"""

import tempfile
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rotorwatch.functions.numbers import quoted
from rotorwatch.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
HELD_ROWS = 1024
# A task buffers a whole row group when writing or reading, and reading needs the same amount again off-heap.
ROW_GROUP_BYTES = 8 << 20

_OBSERVATION_SECONDS = 10
_NARROW_BYTES = {"smallint": 2, "int": 4, "float": 4}


class TableSize(NamedTuple):
    rows: int
    bytes: int


_lock = threading.RLock()
_local_folders: dict[str, str] = {}
_scratch_folders: dict[tuple[str, str], str] = {}
_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)
_table_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can access.

    It may be unset only in local mode, which falls back to a temporary folder deleted at exit unless it holds results.
    """
    sc = spark.sparkContext
    local_folder = _local_folders.get(sc.applicationId)
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or local_folder
        or sc.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
        )
    with _lock:
        if sc.applicationId not in _local_folders:
            _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="rotorwatch-")
            # Java's deleteOnExit only removes an empty folder, and runs after the scratch tables are deleted.
            spark._jvm.java.io.File(_local_folders[sc.applicationId]).deleteOnExit()
        return _local_folders[sc.applicationId]


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set a checkpoint directory in the shared folder, if none is set, so iterative MLlib fits can truncate lineage."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_scratch_folder(spark))


def new_output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path for a job that was given no output folder. It is not deleted at exit."""
    return f"{get_shared_folder(spark)}/rotorwatch-output/{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a scan of it.

    The table is deleted when the enclosing :func:`scratch_scope` exits or, without one, when the application does.
    """
    return materialize_with_aggregates(df)[0]


def materialize_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the result of :func:`materialize` followed by the scalar ``aggregates``, computed in the same pass."""
    return _store(df, new_scratch_path(df.sparkSession), *aggregates)


def materialize_from(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(build(), path)[0]


def materialize_small(df: DataFrame, expected_rows: int = 0) -> DataFrame:
    """:func:`materialize` a narrow DataFrame that usually has few rows, such as one row per class.

    Up to ``HELD_ROWS`` rows become a local relation, which avoids a write and a file scan per use. A larger result is
    recomputed and written out. If the row count grows with the data, pass ``expected_rows`` to write it out directly.
    """
    return materialize_small_with_aggregates(df, expected_rows=expected_rows)[0]


def materialize_small_with_aggregates(
    df: DataFrame, *aggregates: Column, expected_rows: int = 0
) -> tuple[Any, ...]:
    """Return the result of :func:`materialize_small` followed by the values of the scalar ``aggregates``."""
    if expected_rows <= HELD_ROWS:
        spark = df.sparkSession
        metrics = _ObservedMetrics(df, aggregates)
        # Keep the rows in the JVM so that every type is preserved exactly.
        rows = metrics.watched._jdf.takeAsList(HELD_ROWS + 1)
        if rows.size() <= HELD_ROWS:
            local_jdf = spark._jsparkSession.createDataFrame(
                rows, df._jdf.schema().toNullable()
            )
            return metrics.of(DataFrame(local_jdf, spark))
    return materialize_with_aggregates(df, *aggregates)


def select_materialized(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select columns from a materialized table, reusing its size as an upper bound to avoid measuring again."""
    selected_df = df.select(*map(quoted, (*columns, *aliases.values()))).toDF(
        *columns, *aliases
    )
    _table_sizes[selected_df] = measure_size(df)
    return selected_df


def measure_size(df: DataFrame) -> TableSize:
    """Return the uncompressed size of a table of scalars, strings, structs and arrays. Scans it unless materialized."""
    return _table_sizes.get(df) or TableSize(*df.agg(*_size_aggregates(df)).first())


def pin_partitions(scan: DataFrame) -> DataFrame:
    """Return a scan with the same file splits in every pass, even if the configuration or the cluster changes."""
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.javaRDD(), scan._jdf.schema()),
        spark,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits, preserving its partitioning and order. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized in this context. Results needed afterwards must be written elsewhere."""
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in paths:
            filesystem.remove_folder(spark, path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path with the same lifetime as a table from :func:`materialize`."""
    path = f"{_get_scratch_folder(spark)}/{uuid4().hex}"
    if (scoped_paths := _scoped_tables.get()) is not None:
        scoped_paths.append(path)
    return path


class _ObservedMetrics:
    """A DataFrame's size and extra aggregates, collected by running an action on ``watched`` instead of the original."""

    def __init__(self, df: DataFrame, aggregates: Sequence[Column]):
        self._observed = Observation()
        self._named = {
            f"figure_{i}": metric
            for i, metric in enumerate([*_size_aggregates(df), *aggregates])
        }
        self.watched = df.observe(
            self._observed,
            *(metric.alias(name) for name, metric in self._named.items()),
        )

    def of(self, materialized_df: DataFrame) -> tuple[Any, ...]:
        """Record the size of ``materialized_df`` and return the DataFrame followed by the aggregate values."""
        if _arrives(self._observed):
            row_count, size_bytes, *aggregate_values = map(
                self._observed.get.get, self._named
            )
        else:
            row_count, size_bytes, *aggregate_values = materialized_df.agg(
                *self._named.values()
            ).first()
        _table_sizes[materialized_df] = TableSize(row_count, size_bytes)
        return materialized_df, *aggregate_values


def _store(df: DataFrame, path: str, *aggregates: Column) -> tuple[Any, ...]:
    metrics = _ObservedMetrics(df, aggregates)
    metrics.watched.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return metrics.of(df.sparkSession.read.schema(df.schema).parquet(path))


def _arrives(observation: Observation) -> bool:
    """Return whether the observed metrics arrive before the timeout.

    They are delivered by Spark's listener bus, which drops events under load. ``get`` would then block forever.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return future.isCompleted()


def _size_aggregates(df: DataFrame) -> tuple[Column, Column]:
    row_bytes = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return F.count("*"), F.expr(f"coalesce(sum({row_bytes}), 0)")


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression for the size in bytes of a value in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if not isinstance(kind, ArrayType):
        return "8L"
    if (element_size := _byte_size_sql("element", kind.elementType)) != "8L":
        return f"8L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    return f"8L + {_NARROW_BYTES.get(kind.elementType.simpleString(), 8)}L * coalesce(array_size({value}), 0)"


def _get_scratch_folder(spark: SparkSession) -> str:
    root = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _scratch_folders:
            _scratch_folders[key] = filesystem.make_temporary_folder(
                spark, root, "rotorwatch-scratch"
            )
        return _scratch_folders[key]
