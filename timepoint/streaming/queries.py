"""Streaming queries over a data directory. Each streams a table and returns the stored output."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timepoint import schemas
from timepoint.functions.codes import TRANSPORT_MODES
from timepoint.functions.times import HOUR_S
from timepoint.operators.matching import STOP_CALL_KEYS
from timepoint.plans.store.documents import DelayStore
from timepoint.sources.broker import stream_messages
from timepoint.sources.delays import DELAY_TOPICS, read_delay_docs
from timepoint.sources.payloads import Landing
from timepoint.sources.tables import read_table, spread, stream_parquet, table_path
from timepoint.sources.timetable import read_timetable, read_input_timetable
from timepoint.storage.workspace import new_temp_path
from timepoint.streaming import (
    alerts,
    backlog,
    board,
    connections,
    delays,
    end_to_end,
    feed,
    reports,
    sessions,
    tracking,
    words,
)
from timepoint.streaming.progress import ProgressLog
from timepoint.streaming.runner import Stream, StreamRun, await_streams

# Default time of the simulated outage in the restart queries.
DEFAULT_OUTAGE_AT = dt.datetime(2024, 2, 29, 16, tzinfo=dt.UTC)


def bus_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bus's delay at each stop. The watermark holds back the latest minute."""
    return _publish_and_read_delays(spark, data_dir, "bus")


def tram_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each tram's delay at each stop. The watermark holds back the latest minute."""
    return _publish_and_read_delays(spark, data_dir, "tram")


def delay_stream_restart(
    spark: SparkSession, data_dir: str, stop_at: dt.datetime = DEFAULT_OUTAGE_AT
) -> DataFrame:
    """Stop the tram delay stream, resume it, and show which run published each delay."""
    return _simulate_outage(spark, data_dir, stop_at, new_temp_path(spark, "restart"))


def delay_stream_progress(
    spark: SparkSession, data_dir: str, stop_at: dt.datetime = DEFAULT_OUTAGE_AT
) -> DataFrame:
    """Record per-batch metrics for the tram delay stream, before and after a restart."""
    work_dir = new_temp_path(spark, "progress")
    _simulate_outage(spark, data_dir, stop_at, work_dir, f"{work_dir}/progress")
    return ProgressLog(spark, f"{work_dir}/progress").read().orderBy("batch_no")


def delay_store_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published delay messages into the bus and tram collections."""
    work_dir = new_temp_path(spark, "delay-store")
    store = DelayStore(spark, f"{work_dir}/store")
    source = table_path(data_dir, "delay_messages")
    await_streams(
        delays.start_store_sink(source, store, StreamRun(f"{work_dir}/checkpoint"))
    )
    position_columns = ("store_name", "msg_partition", "msg_offset")
    return store.read().select(*position_columns, *STOP_CALL_KEYS, "ts_text", "delay")


def delay_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store in four-hour batches and show that compaction keeps few files per date."""
    work_dir = new_temp_path(spark, "compaction")
    store = DelayStore(spark, f"{work_dir}/store")
    source = f"{work_dir}/log"
    store.load(read_delay_docs(spark, data_dir), "documents")
    messages = read_table(spark, data_dir, "delay_messages")
    files_per_batch = backlog.batch_by_arrival_time(messages, 4 * HOUR_S, source)
    run = StreamRun(
        f"{work_dir}/checkpoint", run_limit_s=None, per_delivery=files_per_batch
    )
    await_streams(delays.start_store_sink(source, store, run))
    return store.summary()


def punctuality_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landed responses and raw pings to the hourly report."""
    landing = Landing.in_folder(spark, data_dir)
    ping_source = table_path(data_dir, "ping_messages")
    return end_to_end.run_end_to_end(
        landing, ping_source, new_temp_path(spark, "end-to-end")
    )


def ping_decode_stream(
    spark: SparkSession,
    data_dir: str,
    name: str = "decoded_pings",
    run_limit_s: float = StreamRun.run_limit_s,
) -> DataFrame:
    """Decode the position feed into a typed table registered as the temp view ``name``."""
    source = table_path(data_dir, "ping_messages")
    checkpoint = new_temp_path(spark, "decoded_pings")
    backlog.process_backlog(spark, source, name, checkpoint, run_limit_s)
    return spark.table(name)


def backlog_catch_up_stream(
    spark: SparkSession,
    data_dir: str,
    name: str = "caught_up_pings",
    run_limit_s: float = 0.0,
) -> DataFrame:
    """Process half-day batches of the feed in short runs, reporting the backlog after each run."""
    messages = read_table(spark, data_dir, "ping_messages")
    work_dir = new_temp_path(spark, "backlog")
    return backlog.simulate_backlog_processing(
        messages, 12 * HOUR_S, name, work_dir, run_limit_s
    )


def departure_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each stop's next three departures, adjusted by each slot's latest delay."""
    path = _run_to_completion(
        board.start_board,
        _read_ping_stream(spark, data_dir),
        read_input_timetable(spark, data_dir),
    )
    return board.board_table(spark, path).read()


def running_best_delay_stream(
    spark: SparkSession, data_dir: str, name: str = "best_tram_delays"
) -> DataFrame:
    """Maintain the running minimum schedule deviation per tram slot and stop."""
    timetable = read_timetable(spark, table_path(data_dir, "timetable"), "tram")
    _run_to_completion(
        tracking.start_best_delays,
        _read_ping_stream(spark, data_dir, "tram"),
        timetable,
        name=name,
    )
    return spark.table(name)


def scheduled_time_distance_stream(
    spark: SparkSession, data_dir: str, name: str = "due_distances"
) -> DataFrame:
    """Report a vehicle's distance from its stop at the exact second of its scheduled departure."""
    pings = _read_ping_stream(spark, data_dir, *TRANSPORT_MODES)
    timetable = read_input_timetable(spark, data_dir)
    _run_to_completion(tracking.start_due_distances, pings, timetable, name=name)
    return spark.table(name)


def delay_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all bus and tram delays into a snapshot table, including the latest minute."""
    pings = _read_ping_stream(spark, data_dir, *TRANSPORT_MODES)
    timetable = read_input_timetable(spark, data_dir)
    path = _run_to_completion(tracking.start_delay_snapshot, pings, timetable)
    return tracking.delay_snapshot_table(spark, path).read()


def raw_message_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw position feed and return a summary of each partition."""
    return feed.summarise_archive(
        spark,
        _run_to_completion(feed.start_archive, _read_ping_stream(spark, data_dir)),
    )


def ping_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate pings caused by repeated polling of the position feed."""
    path = _run_to_completion(
        feed.start_distinct_pings, _read_ping_stream(spark, data_dir)
    )
    return feed.distinct_pings_table(spark, path).read()


def vehicle_last_position_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each physical vehicle's last known position."""
    path = _run_to_completion(
        feed.start_last_positions, _read_ping_stream(spark, data_dir)
    )
    return feed.last_positions_table(spark, path).read()


def active_vehicles_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vehicles and slots reporting in each hour."""
    path = _run_to_completion(
        feed.start_hourly_activity, _read_ping_stream(spark, data_dir)
    )
    return feed.hourly_activity_table(spark, path).read()


def vehicle_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings by inactivity gap."""
    path = _run_to_completion(
        sessions.start_sessions, _read_ping_stream(spark, data_dir)
    )
    return sessions.sessions_table(spark, path).read()


def line_delay_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each line's delays over 15-minute windows that slide every 5 minutes."""
    path = _run_to_completion(reports.start_line_windows, _delays(spark, data_dir))
    return reports.line_windows_table(spark, path).read()


def stop_punctuality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stop punctuality report from the delay topics."""
    path = _run_to_completion(reports.start_stop_report, _delays(spark, data_dir))
    return reports.stop_report_table(spark, path).read()


def delay_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a slot is five minutes off schedule; clear it once back within two."""
    path = _run_to_completion(alerts.start_alerts, _delays(spark, data_dir))
    return alerts.alerts_table(spark, path).read()


def tram_bus_connection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait between each tram and the next bus at the same stop group."""
    trams, buses = (
        _delays(spark, data_dir, DELAY_TOPICS[transport])
        for transport in ("tram", "bus")
    )
    path = _run_to_completion(connections.start_connections, trams, buses)
    return connections.connections_table(spark, path).read()


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over a stream of text documents."""
    documents = stream_parquet(
        spark, table_path(data_dir, "documents"), schemas.TEXTS, "doc_id"
    )
    return words.word_counts_table(
        spark, _run_to_completion(words.start_word_counts, documents)
    ).read()


def _read_ping_stream(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return stream_messages(spark, table_path(data_dir, "ping_messages"), topics)


def _delays(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return stream_messages(spark, table_path(data_dir, "delay_messages"), topics)


def _run_to_completion(
    start_stream: Callable[..., Stream], *inputs: DataFrame, **options: str
) -> str:
    """Stream all available input into a new table and return the table's path."""
    work_dir = new_temp_path(
        inputs[0].sparkSession, start_stream.__name__.removeprefix("start_")
    )
    await_streams(
        start_stream(
            *inputs, f"{work_dir}/table", StreamRun(f"{work_dir}/checkpoint"), **options
        )
    )
    return f"{work_dir}/table"


def _publish_and_read_delays(
    spark: SparkSession, data_dir: str, transport: str
) -> DataFrame:
    work_dir = new_temp_path(spark, f"{transport}-delays")
    delays.run_delay_stream(
        spark,
        transport,
        source=table_path(data_dir, "ping_messages"),
        timetable=table_path(data_dir, "timetable"),
        output=f"{work_dir}/delays",
        run=StreamRun(f"{work_dir}/checkpoint", run_limit_s=None),
    )
    return delays.read_published_delays(spark, f"{work_dir}/delays")


def _simulate_outage(
    spark: SparkSession,
    data_dir: str,
    stop_at: dt.datetime,
    work_dir: str,
    progress_path: str | None = None,
) -> DataFrame:
    messages = spread(read_table(spark, data_dir, "ping_messages"), "msg_offset")
    timetable_path = table_path(data_dir, "timetable")
    return delays.replay_with_restart(
        messages, "tram", timetable_path, stop_at, work_dir, progress_path
    )
