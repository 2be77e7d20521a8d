"""SparkSession configuration tuned for these jobs. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams never drop late data, so state is unbounded. Store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A training run has hundreds of stages, many similar; the default codegen cache size causes repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` and the driver ``memory`` are for runs without ``spark-submit``."""
    builder = SparkSession.builder.appName("rotorwatch").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    return (builder.master(master) if master else builder).getOrCreate()
