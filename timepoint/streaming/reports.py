"""Streaming reports built from the delay topics. Late messages are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.matching import STOP_CALL_KEYS
from timepoint.plans.reports.punctuality import mean_of_minima, filter_reportable
from timepoint.sources.delays import (
    decode_delays,
    filter_plausible_delays,
    filter_timestamped_delays,
)
from timepoint.storage.live import UpsertTable, bucket_column
from timepoint.storage.workspace import checkpoint
from timepoint.streaming import sinks
from timepoint.streaming.runner import Delivery, Stream, StreamRun, start_foreach_batch


def line_windows_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of delay statistics per line and sliding window."""
    schema = "line bigint, window_start timestamp, records bigint, avg_delay double, max_delay bigint"
    return UpsertTable(spark, path, schema, ["line", "window_start"])


def start_line_windows(
    messages: DataFrame,
    path: str,
    run: StreamRun,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> Stream:
    """Upsert sliding-window delay statistics per line. Late records still update their windows."""
    window_stats = (
        filter_timestamped_delays(
            filter_plausible_delays(decode_delays(messages)), "line"
        )
        .groupBy("line", F.window("observed_at", length, slide))
        .agg(
            F.count("*").alias("records"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return sinks.start_upsert_sink(
        window_stats, line_windows_table(messages.sparkSession, path), run
    )


def stop_report_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the stop report: the mean of per-slot minimum delays by topic and stop name."""
    schema = "topic string, stop_name string, minima bigint, avg_delay double"
    return UpsertTable(spark, f"{path}/report", schema, ["topic", "stop_name"])


def start_stop_report(messages: DataFrame, path: str, run: StreamRun) -> Stream:
    """Incrementally update the stop report.

    Spark cannot chain streaming aggregations in update mode, so minimum delays are written to an
    intermediate table bucketed by stop name. Each micro-batch reads only the buckets of stops with
    a new or lower minimum and recomputes the averages for those stops.
    """
    spark = messages.sparkSession
    report_table = stop_report_table(spark, path)
    schema = (
        "topic string, vehicle_id string, stop_name string, stop_id string, line bigint, "
        "delay bigint"
    )
    partition_exprs = {"bucket": bucket_column(*report_table.keys)}
    min_delay_table = UpsertTable(
        spark,
        f"{path}/minima",
        schema,
        ["topic", *STOP_CALL_KEYS],
        parts=partition_exprs,
    )

    def upsert_batch(batch_df: DataFrame, batch: Delivery) -> None:
        batch_df = checkpoint(batch_df)
        min_delay_table.upsert(batch_df, batch.id)
        # Use a struct as the join key so the join is null-safe on stop names.
        stop_key = F.struct(*report_table.keys).alias("stop")
        changed_stops = batch_df.select(stop_key).distinct()
        bucket_rows = min_delay_table.read_parts_of(batch_df)
        affected_rows = bucket_rows.select("*", stop_key).join(
            changed_stops, "stop", "left_semi"
        )
        report_table.upsert(mean_of_minima(affected_rows, *report_table.keys), batch.id)

    changes = (
        filter_reportable(decode_delays(messages))
        # In a stream this is the micro-batch timestamp, which is stable across retries.
        .withColumn("delivered_at", F.current_timestamp())
        .groupBy(*min_delay_table.keys)
        .agg(
            F.min(F.struct("delay", "delivered_at")).alias("least"),
            F.max("delivered_at").alias("now"),
        )
        .filter(F.col("least.delivered_at") == F.col("now"))
        .select(*min_delay_table.keys, "least.delay")
    )
    return start_foreach_batch(changes, upsert_batch, run, "update")
