"""SparkSession factory with the default configuration that the jobs are tuned for.

Results never depend on this configuration, so the jobs can run in any other session.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions and coalesces small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Silver and quarantine share one partitioned write; concurrent writers avoid sorting wide rows.
    MAX_FILE_WRITERS_KEY: "4",
    # The jobs share most of their generated classes, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression is slow for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_split_config_lock = threading.Lock()
# Per-session stack of config values saved by active split writes, with the original value first.
_active_split_writes: dict[SparkSession, list[str]] = {}


def build_session(
    app_name: str = "coverlake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size and ``spark.checkpoint.dir`` are left to the caller."""
    settings = {**DEFAULT_SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def unsorted_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so a partitioned write avoids a sort and spill.

    When writes overlap, the last one to finish restores the session's original setting.
    """
    with _split_config_lock:
        saved_values = _active_split_writes.setdefault(spark, [])
        saved_values.append(spark.conf.get(MAX_FILE_WRITERS_KEY))
        spark.conf.set(
            MAX_FILE_WRITERS_KEY,
            max(saved_values[0], DEFAULT_SPARK_CONFIG[MAX_FILE_WRITERS_KEY], key=int),
        )
    try:
        yield
    finally:
        with _split_config_lock:
            spark.conf.set(MAX_FILE_WRITERS_KEY, saved_values.pop())
            if not saved_values:
                del _active_split_writes[spark]
