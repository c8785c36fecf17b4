"""Streaming tables built from the position feed. By default, none of them drops late messages.

Each ``start_*`` function takes a message stream and the path of its target table. The function
defined just before it opens that table.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.sketches import distinct_sketch
from timepoint.functions.times import (
    HOUR_S,
    get_time_bucket,
    to_epoch_seconds,
    utc_date,
)
from timepoint.session import use_concurrent_writers
from timepoint.sources.pings import (
    CLOCK_SKEW_TOLERANCE_S,
    filter_complete_pings,
    decode_pings,
    ingestion_lag_seconds,
    filter_valid_pings,
)
from timepoint.sources.tables import read_parquet
from timepoint.storage.live import AppendTable, UpsertTable
from timepoint.streaming import sinks
from timepoint.streaming.runner import Stream, StreamRun, start


def summarise_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return an archive's message count, offset range and bytes per topic, date and partition."""
    return (
        read_parquet(spark, path, f"{schemas.MESSAGES}, broker_date date")
        # An empty string in a partition column is read back as null.
        .fillna("", ["topic"])
        .groupBy("topic", "broker_date", "msg_partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias(
                "value_bytes"
            ),
        )
    )


def start_archive(messages: DataFrame, path: str, run: StreamRun) -> Stream:
    """Write every raw message to a replayable archive partitioned by topic and date."""
    dated_messages = messages.withColumn("broker_date", utc_date("broker_ts"))
    writer = dated_messages.writeStream.format("parquet").partitionBy(
        "topic", "broker_date"
    )
    # The file sink reads the session config on every micro-batch, not the stream's copy of it.
    with ExitStack() as stack:
        stack.enter_context(use_concurrent_writers(messages.sparkSession))
        stream = start(messages.sparkSession, writer.option("path", path), run)
        stream.held.push(stack.pop_all())
    return stream


def decoded_pings_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the decoded pings table: one typed row per message, including malformed messages."""
    schema = (
        "topic string, msg_partition int, msg_offset bigint, vehicle_id string, lat double, "
        "lon double, ping_ts timestamp, ping_epoch bigint"
    )
    return AppendTable(spark, path, schema)


def start_decoded_pings(
    messages: DataFrame, path: str, run: StreamRun, name: str | None = None
) -> Stream:
    """Decode the feed into a table, optionally registered as the temp view ``name``."""
    pings = decode_pings(messages).withColumn("ping_epoch", to_epoch_seconds("ping_ts"))
    return sinks.start_append_sink(
        pings, decoded_pings_table(messages.sparkSession, path), run, name
    )


def distinct_pings_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of complete, deduplicated pings."""
    schema = (
        "topic string, vehicle_id string, fleet_no string, ping_ts timestamp, "
        "lat double, lon double"
    )
    return AppendTable(spark, path, schema)


def start_distinct_pings(
    messages: DataFrame, path: str, run: StreamRun, lateness: str | None = None
) -> Stream:
    """Deduplicate pings, appending each one in the micro-batch where it first appears.

    Uses an aggregation because ``dropDuplicates`` would shuffle every duplicate of a ping to one
    task, whereas partial aggregation combines them first. State holds one row per distinct ping,
    unless ``lateness`` sets a watermark that lets Spark evict old state and drop late pings.
    """
    table = distinct_pings_table(messages.sparkSession, path)
    pings = filter_complete_pings(decode_pings(messages))
    new_pings = (
        (pings.withWatermark("ping_ts", lateness) if lateness else pings)
        # In a stream this is the micro-batch timestamp, which is stable across retries.
        .withColumn("delivered_at", F.current_timestamp())
        .groupBy(table.columns)
        .agg((F.min("delivered_at") == F.max("delivered_at")).alias("is_new"))
        .filter("is_new")
    )
    return sinks.start_append_sink(new_pings, table, run, output_mode="update")


def last_positions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of each physical vehicle's last known position."""
    schema = (
        "fleet_no string, ping_ts timestamp, vehicle_id string, lat double, lon double"
    )
    return UpsertTable(spark, path, schema, ["fleet_no"])


def start_last_positions(messages: DataFrame, path: str, run: StreamRun) -> Stream:
    """Upsert each vehicle's latest ping. Skip future-dated pings, which would block updates."""
    order_columns = ("ping_ts", "broker_ts", *schemas.LOG_POSITION_COLUMNS)
    latest_ping = F.max(F.struct(*order_columns, "vehicle_id", "lat", "lon"))
    positions = (
        filter_valid_pings(decode_pings(messages))
        .filter(ingestion_lag_seconds() >= -CLOCK_SKEW_TOLERANCE_S)
        .groupBy("fleet_no")
        .agg(latest_ping.alias("newest"))
        .select("fleet_no", "newest.*")
    )
    return sinks.start_upsert_sink(
        positions, last_positions_table(messages.sparkSession, path), run
    )


def hourly_activity_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of message counts and vehicle and slot estimates by topic and arrival hour."""
    schema = "topic string, hour_start timestamp, messages bigint, vehicles bigint, slots bigint"
    return UpsertTable(spark, path, schema, ["topic", "hour_start"])


def start_hourly_activity(messages: DataFrame, path: str, run: StreamRun) -> Stream:
    """Aggregate hourly activity. Two HLL sketches keep each hour's state bounded at any volume."""
    hour_start = F.timestamp_seconds(get_time_bucket("broker_ts", HOUR_S) * HOUR_S)
    activity = (
        decode_pings(messages)
        .groupBy("topic", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_estimate(distinct_sketch("fleet_no")).alias("vehicles"),
            F.hll_sketch_estimate(distinct_sketch("vehicle_id")).alias("slots"),
        )
    )
    return sinks.start_upsert_sink(
        activity, hourly_activity_table(messages.sparkSession, path), run
    )
