"""Spark session configuration tuned for the jobs. Job results do not depend on these settings."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state may exceed the heap, so keep it in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Delete checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing a table's monthly partitions on the driver is cheaper than launching a Spark job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # The jobs share most of their stages, so keep warmed-up generated code in the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Candles expand about 8x from Parquet to in-memory rows, so each task sorts about 1 GB.
_STORED_BYTES_PER_PARTITION = 128 * 1024 * 1024

_STATE_STORE = "spark.sql.streaming.stateStore"
_OFF_HEAP_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": SETTINGS[f"{_STATE_STORE}.providerClass"],
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}
_STATE_ROWS_PER_PARTITION = 250_000
# About 500,000 candles per split, which a task sorts after exploding them to one row per open edition.
_STREAM_SPLIT_SIZE = "4m"

# Streaming queries run on separate threads, which must not restore each other's config overrides.
_SETTING_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("pricesieve").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to fit ``input_bytes`` of Parquet. AQE coalesces any excess partitions."""
    required_partitions = math.ceil(input_bytes / _STORED_BYTES_PER_PARTITION)
    if required_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(required_partitions))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a runtime config value for the duration of a ``with`` block."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def create_stateful_session(spark: SparkSession, state_rows: int) -> SparkSession:
    """Clone ``spark`` and tune it for a stream that explodes its input into about ``state_rows`` rows of state.

    State is stored off-heap unless ``spark`` configures a state store provider. A streaming query keeps the provider
    and partition count from its first run.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs cannot be set at runtime, and already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    state_defaults = {
        key: value
        for key, value in _OFF_HEAP_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        state_rows // _STATE_ROWS_PER_PARTITION,
    )
    partition_settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.files.maxPartitionBytes": _STREAM_SPLIT_SIZE,
    }
    for key, value in (state_defaults | partition_settings).items():
        session.conf.set(key, value)
    return session
