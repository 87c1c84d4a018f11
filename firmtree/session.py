"""Spark session setup for the CLI, and settings that jobs need in any session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression slows down short lookups.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, and the default of 100 entries would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Streams never drop late rows, so their state keeps growing and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    # Joins on a hot key (head office or keyword) rely on AQE splitting skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

_settings_lock = threading.Lock()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and cluster config override recommended settings."""
    builder_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("firmtree")
        .config(map=builder_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if name not in builder_settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that are not set in the session."""
    with _settings_lock:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, defaults[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
