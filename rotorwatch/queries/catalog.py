"""Registry of predefined queries by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.queries import (
    alerting,
    evaluation,
    files,
    operations,
    preparation,
    streams,
    training,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        training,
        files,
        preparation,
        evaluation,
        alerting,
        operations,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> DataFrame:
    """Run a query by name, writing any output files and streaming checkpoints to ``out_dir/<name>``."""
    query = QUERIES[name]
    if "out_dir" in inspect.signature(query).parameters:
        return query(spark, data_dir, out_dir=f"{out_dir}/{name}")
    return query(spark, data_dir)
