"""Streaming delays: match pings to the timetable, then publish and store the results."""

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import format_iso_timestamp
from timepoint.operators.matching import (
    STOP_CALL_KEYS,
    MATCH_TOLERANCE_DEG,
    compute_schedule_deviations,
    min_delay_by_key,
)
from timepoint.plans.store.documents import DelayStore
from timepoint.sources.broker import open_message_log, stream_messages
from timepoint.sources.delays import (
    DELAY_TOPICS,
    decode_delays,
    encode_delays,
    with_observed_at,
)
from timepoint.sources.pings import filter_complete_pings, decode_pings
from timepoint.sources.timetable import read_timetable
from timepoint.streaming import sinks
from timepoint.streaming.progress import ProgressLog
from timepoint.streaming.runner import (
    Delivery,
    RunResult,
    Stream,
    StreamRun,
    start_foreach_batch,
    await_streams,
    with_retries,
)

STORE_RETRIES = 3


@dataclass(frozen=True)
class DelayRules:
    """Stop-matching tolerance and watermark settings for a delay stream.

    By default, only pings that match a stop advance the watermark, which prevents most bad clocks
    from finalized rows being emitted early. With ``all_pings_advance_time``, any complete ping
    advances it. Rows then finalize sooner under low traffic, provided feed timestamps are reliable.
    """

    tolerance_deg: float = MATCH_TOLERANCE_DEG
    lateness: str = "1 minute"
    all_pings_advance_time: bool = False


DEFAULT_RULES = DelayRules()


def compute_finalized_delays(
    messages: DataFrame, timetable: DataFrame, rules: DelayRules = DEFAULT_RULES
) -> DataFrame:
    """Return the minimum delay per stop call and ping time, emitted once the watermark passes it.

    Pings that arrive behind the watermark are dropped.
    """
    pings = filter_complete_pings(decode_pings(messages))
    if rules.all_pings_advance_time:
        watermarked = pings.withWatermark("ping_ts", rules.lateness)
        return min_delay_by_key(
            compute_schedule_deviations(watermarked, timetable, rules.tolerance_deg),
            *STOP_CALL_KEYS,
            "ping_ts",
        )
    matched = (
        compute_schedule_deviations(pings, timetable, rules.tolerance_deg)
        # The watermark starts at the epoch. Clamp event time so pings from reset clocks aren't late.
        .withColumn(
            "event_time", F.greatest("ping_ts", F.timestamp_seconds(F.lit(1)))
        ).withWatermark("event_time", rules.lateness)
    )
    return min_delay_by_key(matched, *STOP_CALL_KEYS, "ping_ts", "event_time").drop(
        "event_time"
    )


def start_delay_stream(
    spark: SparkSession,
    transport: str,
    source: str,
    timetable: str,
    output: str,
    run: StreamRun,
    rules: DelayRules = DEFAULT_RULES,
) -> Stream:
    """Start publishing ``bus`` or ``tram`` delays. Source and output are Kafka or log addresses."""
    messages = stream_messages(spark, source, [transport], run.per_delivery)
    delays = compute_finalized_delays(
        messages, read_timetable(spark, timetable, transport), rules
    )
    formatted = delays.withColumn("ts_text", format_iso_timestamp("ping_ts"))
    return sinks.publish(encode_delays(formatted, F.lit(transport)), output, run)


def run_delay_stream(
    spark: SparkSession,
    transport: str,
    source: str,
    timetable: str,
    output: str,
    run: StreamRun,
    rules: DelayRules = DEFAULT_RULES,
    progress: str | None = None,
) -> RunResult:
    """Run a delay stream to completion or its time limit, logging to ``progress`` if set."""
    run = replace(run, count_state=True) if progress else run
    query = start_delay_stream(spark, transport, source, timetable, output, run, rules)
    record_progress = ProgressLog(spark, progress).record if progress else None
    return await_streams(query, on_poll=record_progress)


def read_published_delays(
    spark: SparkSession, log_path: str, *message_columns: str
) -> DataFrame:
    """Read and decode the delay messages in a Parquet log."""
    messages = open_message_log(spark, log_path).read()
    ping_ts = F.col("observed_at").alias("ping_ts")
    records = with_observed_at(decode_delays(messages))
    return records.select(*STOP_CALL_KEYS, ping_ts, "delay", *message_columns)


def replay_with_restart(
    messages: DataFrame,
    transport: str,
    timetable: str,
    stop_at: dt.datetime,
    work_dir: str,
    progress: str | None = None,
) -> DataFrame:
    """Replay archived pings with a simulated outage and return the delays tagged by run number.

    The first run processes messages that reached the broker before ``stop_at``. The second resumes
    from the checkpoint and processes the rest.
    """
    spark = messages.sparkSession
    output = f"{work_dir}/delays"
    ping_log = open_message_log(spark, f"{work_dir}/pings")
    run = StreamRun(f"{work_dir}/checkpoint", run_limit_s=None)

    def append_and_run(batch_df: DataFrame, batch_id: str) -> None:
        ping_log.append(batch_df.filter(F.col("topic") == transport), batch_id)
        run_delay_stream(
            spark, transport, ping_log.path, timetable, output, run, progress=progress
        )

    append_and_run(messages.filter(F.col("broker_ts") < stop_at), "before")
    last_offset = (
        open_message_log(spark, output).read().agg(F.max("msg_offset")).first()[0]
    )
    append_and_run(messages.filter(F.col("broker_ts") >= stop_at), "after")
    run_no = F.when(F.col("msg_offset") <= last_offset, 1).otherwise(2)
    published = read_published_delays(spark, output, "msg_offset")
    return published.withColumn("run_no", run_no).drop("msg_offset")


def start_store_sink(
    source: str,
    store: DelayStore,
    run: StreamRun,
    max_retries: int = STORE_RETRIES,
    pause_s: float = 1.0,
) -> Stream:
    """Start writing each parseable delay message to its collection exactly once."""

    def write_batch(batch_df: DataFrame, batch: Delivery) -> None:
        with_retries(lambda: store.load(batch_df, batch.id), max_retries, pause_s)

    messages = stream_messages(
        store.spark, source, list(DELAY_TOPICS.values()), run.per_delivery
    )
    docs = decode_delays(messages).filter("readable").drop("msg_key", "msg_value")
    return start_foreach_batch(docs, write_batch, run)
