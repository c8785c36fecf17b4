"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # This timestamp type has Parquet statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running streams from accumulating checkpoints of their micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # List a log's many partition directories in a few tasks rather than one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Let streams and loops reuse cached generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 16


def build_session(
    app_name: str = "timepoint", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session; ``settings`` override the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=_DEFAULT_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers, unless already configured.

    Without them, each task of a partitioned write first sorts all its rows by output partition,
    which takes many times the size of its input split. A task that exceeds the writer limit still
    sorts its remaining rows.
    """
    is_configured = spark.conf.get(_MAX_FILE_WRITERS_SETTING, None) is not None
    return overriding(
        spark,
        {} if is_configured else {_MAX_FILE_WRITERS_SETTING: str(_MAX_FILE_WRITERS)},
    )
