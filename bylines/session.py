"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configs that must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single user needs no isolation, and per-session class loaders would make every stream recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loops and streams rerun the same plans, which do not fit in the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults that the cluster or the caller can override.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Streaming aggregations keep one state row per group. With RocksDB, that state does not have to fit in the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bylines").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_if_unset(spark, _DEFAULT_CONFIG | STATE_STORE_CONFIG)
    return spark


@contextmanager
def preferring(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    added_keys = _set_if_unset(spark, defaults)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def _set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
