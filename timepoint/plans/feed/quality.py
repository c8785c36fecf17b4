"""Data quality checks on the feed: invalid messages, out-of-order events and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.times import DAY_S, to_epoch_seconds, utc_date
from timepoint.session import use_concurrent_writers
from timepoint.sources.pings import (
    CLOCK_SKEW_TOLERANCE_S,
    has_valid_position,
    ingestion_lag_seconds,
)
from timepoint.sources.tables import read_parquet
from timepoint.storage.workspace import checkpoint, checkpoint_with_metrics

_RAW_COLUMNS = ("msg_key", "msg_value")
_TYPED_SCHEMA = (
    "vehicle_id string, fleet_no string, ping_ts timestamp, lat double, lon double"
)
_TYPED_COLUMNS = schemas.column_names(_TYPED_SCHEMA)

# Offsets are unique within a partition, so this caps the number of messages one task has to sort.
_OFFSETS_PER_BLOCK = 2**17


def verdict() -> Column:
    """Return the first validation failure of a decoded ping, or ``ok``."""
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("vehicle_id").isNull() | (F.col("vehicle_id") == ""), "no_key")
        .when(F.col("ping_ts").isNull(), "no_time")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "no_position")
        .when(~has_valid_position(), "bad_position")
        .when(ingestion_lag_seconds() < -CLOCK_SKEW_TOLERANCE_S, "future")
        .when(ingestion_lag_seconds() > DAY_S, "stale")
        .otherwise("ok")
    )


def validate(pings: DataFrame, path: str) -> DataFrame:
    """Write valid pings and quarantined messages; return their counts per topic, day and verdict.

    Both partitions are written in one pass: ``status=accepted`` holds the typed pings and
    ``status=quarantined`` the raw bytes of invalid messages. Both keep the log position.
    """
    is_valid = F.col("verdict") == "ok"
    validated = pings.withColumn("verdict", verdict()).select(
        *schemas.LOG_POSITION_COLUMNS,
        "broker_ts",
        *(F.when(~is_valid, F.col(name)).alias(name) for name in _RAW_COLUMNS),
        *(F.when(is_valid, F.col(name)).alias(name) for name in _TYPED_COLUMNS),
        "verdict",
        F.when(is_valid, "accepted").otherwise("quarantined").alias("status"),
    )
    with use_concurrent_writers(pings.sparkSession):
        validated.write.partitionBy("status").parquet(path)
    return (
        _read_validated(pings.sparkSession, path)
        .groupBy("topic", utc_date("broker_ts").alias("broker_date"), "verdict")
        .agg(F.count("*").alias("messages"))
    )


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed pings accepted by :func:`validate`."""
    accepted = _read_validated(spark, path).filter(F.col("status") == "accepted")
    return accepted.drop(*_RAW_COLUMNS, "verdict", "status")


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw messages quarantined by :func:`validate`, each with its verdict."""
    quarantined = _read_validated(spark, path).filter(F.col("status") == "quarantined")
    return quarantined.drop(*_TYPED_COLUMNS, "status")


def compute_lateness_profile(
    pings: DataFrame, allowances_s: Sequence[int], block_size: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count late pings per topic and allowed lateness.

    A ping is late if its event time lags its partition's running maximum by at least the allowance.
    The running maximum is computed per block of offsets, then combined with the maximum of all
    preceding blocks.
    """
    partition_keys = ["topic", "msg_partition"]
    block_keys = ["topic", "msg_partition", "block"]
    event_times = checkpoint(
        pings.filter(F.col("ping_ts") <= F.col("broker_ts")).select(
            *schemas.LOG_POSITION_COLUMNS,
            F.floor(F.col("msg_offset") / block_size).alias("block"),
            to_epoch_seconds("ping_ts").alias("time"),
        )
    )
    preceding_blocks = (
        Window.partitionBy(partition_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_times = (
        event_times.groupBy(block_keys)
        .agg(F.max("time").alias("newest"))
        .select(
            *block_keys, F.max("newest").over(preceding_blocks).alias("newest_before")
        )
    )
    block_running_max = F.max("time").over(
        Window.partitionBy(block_keys).orderBy("msg_offset")
    )
    late_counts = (
        F.struct(
            F.lit(allowance).alias("allowance_s"),
            F.count_if(F.col("lateness") >= allowance).alias("late_pings"),
        )
        for allowance in allowances_s
    )
    return (
        event_times.join(preceding_max_times, block_keys)
        .withColumn(
            "lateness", F.greatest("newest_before", block_running_max) - F.col("time")
        )
        .groupBy("topic")
        .agg(F.count("*").alias("pings"), F.array(*late_counts).alias("counts"))
        .select("topic", "pings", F.inline("counts"))
        .select("topic", "allowance_s", "pings", "late_pings")
    )


def find_hot_keys(messages: DataFrame, min_percent: float) -> DataFrame:
    """Return the keys with at least ``min_percent`` of all keyed messages. Counts are exact."""
    messages_per_key = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy(F.col("msg_key").cast("string").alias("vehicle_id"))
        .agg(F.count("*").alias("messages"))
    )
    counts, metrics = checkpoint_with_metrics(messages_per_key, total=F.sum("messages"))
    total = F.lit(metrics["total"]).cast("bigint")
    hot_keys = counts.filter(100 * F.col("messages") >= min_percent * total)
    return hot_keys.withColumn("total_messages", total)


def _read_validated(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{schemas.MESSAGES}, {_TYPED_SCHEMA}, verdict string, status string"
    return read_parquet(spark, path, schema)
