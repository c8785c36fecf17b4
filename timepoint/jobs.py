"""Scheduler entry points. Each job reads from and writes to the locations passed to it.

A ``source`` or a stream's ``output`` is either ``kafka://host:port`` or the path of a Parquet log.
Streaming jobs take a ``run`` config with the checkpoint location and time limit (7200 seconds by
default), and report whether unprocessed input remains for the next run.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.codes import TRANSPORT_MODES
from timepoint.plans.feed import quality
from timepoint.plans.models import forecasts
from timepoint.plans.operations.delays import backfill
from timepoint.plans.store.documents import DelayStore
from timepoint.plans.store.observations import ObservationStore
from timepoint.plans.store.replay import replay_documents
from timepoint.plans.timetable import cleaning, editions, gtfs
from timepoint.plans.timetable.download import download
from timepoint.sources.broker import stream_messages
from timepoint.sources.delays import DELAY_TOPICS, read_stored_delays
from timepoint.sources.payloads import Landing
from timepoint.sources.pings import decode_pings
from timepoint.sources.tables import read_parquet
from timepoint.sources.timetable import read_timetable
from timepoint.storage.workspace import new_temp_path, observe
from timepoint.streaming import (
    alerts,
    backlog,
    board,
    connections,
    delays,
    feed,
    reports,
    sessions,
    sinks,
    tracking,
    words,
)
from timepoint.streaming.end_to_end import run_end_to_end
from timepoint.streaming.progress import ProgressLog
from timepoint.streaming.runner import RunResult, StreamRun, await_streams

_log = logging.getLogger(__name__)

Transport = Literal["bus", "tram"]

_STREAM_TABLE_READERS = {
    "decoded": feed.decoded_pings_table,
    "distinct": feed.distinct_pings_table,
    "last-positions": feed.last_positions_table,
    "activity": feed.hourly_activity_table,
    "sessions": sessions.sessions_table,
    "best-delays": tracking.best_delays_table,
    "snapshot": tracking.delay_snapshot_table,
    "due-distances": tracking.due_distances_table,
    "departure-board": board.board_table,
    "line-windows": reports.line_windows_table,
    "stop-report": reports.stop_report_table,
    "alerts": alerts.alerts_table,
    "connections": connections.connections_table,
    "progress": ProgressLog,
}


def download_timetable(
    spark: SparkSession,
    stops_url: str,
    lines_url: str,
    departures_url: str,
    folder: str,
    connections: int = 8,
) -> DataFrame:
    """Download missing timetable API responses to a landing folder and return the failed requests.

    The URL placeholders ``{zespol}``, ``{slupek}`` and ``{linia}`` are stop group, post and line.
    """
    return download(spark, stops_url, lines_url, departures_url, folder, connections)


def import_timetable(
    spark: SparkSession,
    stops: str,
    lines: str,
    departures: str,
    output: str,
    overwrite: bool = False,
    inherit: bool = False,
) -> None:
    """Build the bus, tram and combined timetables from the landed responses.

    Fails if the output is already in use, unless ``overwrite`` is set to replace it with a new
    edition. With ``inherit``, missing keys are forward-filled within each response.
    """
    landing = Landing.at(spark, stops, lines, departures, inherit)
    editions.import_timetable(landing, output, overwrite)


def refresh_timetable(
    spark: SparkSession,
    stops: str,
    lines: str,
    departures: str,
    timetable: str,
    changes: str,
) -> DataFrame:
    """Merge a new download into a stored timetable, write the changes and count them by kind."""
    landing = Landing.at(spark, stops, lines, departures)
    changes_df = editions.refresh_timetable(landing, timetable, changes)
    return changes_df.groupBy("change_kind").count()


def anchor_timetable(
    spark: SparkSession,
    timetable: str,
    output: str,
    service_date: dt.date | None = None,
) -> None:
    """Write the timetable with absolute timestamps for a service date, today by default."""
    anchored_df = cleaning.anchor(read_timetable(spark, timetable), service_date)
    observed_df, metrics = observe(
        anchored_df, rows=F.count("*"), bad=F.count_if(cleaning.has_invalid_clock())
    )
    observed_df.write.parquet(output)
    _log.info("%(bad)d of %(rows)d departures have a malformed clock", metrics.get)


def export_gtfs(
    spark: SparkSession, timetable: str, output: str, details: gtfs.FeedMetadata
) -> gtfs.ExportResult:
    """Export a timetable as a GTFS feed, validate its ids and count the dropped rows."""
    return gtfs.export_feed(read_timetable(spark, timetable), output, details)


def stream_delays(
    spark: SparkSession,
    transport: Transport,
    source: str,
    timetable: str,
    output: str,
    run: StreamRun,
    rules: delays.DelayRules = delays.DEFAULT_RULES,
    progress: str | None = None,
) -> RunResult:
    """Match bus or tram positions against the timetable and publish the delays.

    ``progress`` is the path of a table that records one row per micro-batch.
    """
    locations = source, timetable, output
    return delays.run_delay_stream(spark, transport, *locations, run, rules, progress)


def store_delays(
    spark: SparkSession, source: str, store: str, run: StreamRun
) -> RunResult:
    """Stream published delays into the bus and tram collections."""
    return await_streams(delays.start_store_sink(source, DelayStore(spark, store), run))


def describe_store(spark: SparkSession, store: str) -> DataFrame:
    """Summarize a store's documents, mean delay and data files by collection and date."""
    return DelayStore(spark, store).summary()


def end_to_end(
    spark: SparkSession,
    stops: str,
    lines: str,
    departures: str,
    source: str,
    folder: str,
    overwrite: bool = False,
) -> DataFrame:
    """Import the timetable, stream and store the delays, and return an hourly delay report."""
    return run_end_to_end(
        Landing.at(spark, stops, lines, departures), source, folder, overwrite
    )


def follow_pings(
    spark: SparkSession,
    table: Literal[
        "archive", "decoded", "distinct", "last-positions", "activity", "sessions"
    ],
    source: str,
    output: str,
    run: StreamRun,
    lateness: str | None = None,
    name: str | None = None,
) -> RunResult:
    """Maintain a streaming table derived only from the position feed.

    ``distinct`` keeps unbounded deduplication state unless ``lateness`` sets a watermark delay such
    as ``2 days``. Set ``name`` to query ``decoded`` with SQL while the stream is running.
    """
    start_stream = {
        "archive": feed.start_archive,
        "decoded": partial(feed.start_decoded_pings, name=name),
        "distinct": partial(feed.start_distinct_pings, lateness=lateness),
        "last-positions": feed.start_last_positions,
        "activity": feed.start_hourly_activity,
        "sessions": sessions.start_sessions,
    }[table]
    messages = stream_messages(spark, source, TRANSPORT_MODES, run.per_delivery)
    return await_streams(start_stream(messages, output, run))


def catch_up(
    spark: SparkSession,
    source: str,
    name: str,
    checkpoint: str,
    run_limit_s: float = backlog.RUN_LIMIT_S,
    per_delivery: int | None = None,
    output: str | None = None,
) -> RunResult:
    """Decode the position message backlog into a table queryable as ``name``, with a time limit.

    The table is stored at ``output``, or under the checkpoint directory by default.
    """
    return backlog.process_backlog(
        spark, source, name, checkpoint, run_limit_s, per_delivery, output
    )


def track_schedule(
    spark: SparkSession,
    table: Literal["best-delays", "snapshot", "due-distances", "departure-board"],
    source: str,
    timetable: str,
    output: str,
    run: StreamRun,
    transports: Sequence[Transport] = TRANSPORT_MODES,
    name: str | None = None,
) -> RunResult:
    """Maintain a streaming table that compares the position feed with the timetable.

    Set ``name`` to query the table with SQL while the stream is running.
    """
    start_stream = {
        "best-delays": tracking.start_best_delays,
        "snapshot": tracking.start_delay_snapshot,
        "due-distances": tracking.start_due_distances,
        "departure-board": board.start_board,
    }[table]
    messages = stream_messages(spark, source, transports, run.per_delivery)
    return await_streams(
        start_stream(messages, read_timetable(spark, timetable), output, run, name)
    )


def follow_delays(
    spark: SparkSession,
    table: Literal["line-windows", "stop-report", "alerts", "connections"],
    source: str,
    output: str,
    run: StreamRun,
) -> RunResult:
    """Maintain a streaming table derived from the delay topics."""
    tram = DELAY_TOPICS["tram"]
    bus = DELAY_TOPICS["bus"]
    start_stream, subscriptions = {
        "line-windows": (reports.start_line_windows, [[tram, bus]]),
        "stop-report": (reports.start_stop_report, [[tram, bus]]),
        "alerts": (alerts.start_alerts, [[tram, bus]]),
        "connections": (connections.start_connections, [[tram], [bus]]),
    }[table]
    input_streams = (
        stream_messages(spark, source, topics, run.per_delivery)
        for topics in subscriptions
    )
    return await_streams(start_stream(*input_streams, output, run))


def read_live(
    spark: SparkSession, table: Literal[*_STREAM_TABLE_READERS], path: str
) -> DataFrame:
    """Read the current rows of the streaming table at ``path``, even if its stream is stopped."""
    return _STREAM_TABLE_READERS[table](spark, path).read()


def watch_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    count_words: bool = False,
    follow: bool = False,
    run_limit_s: float = 60.0,
) -> None:
    """Print a topic's messages as they arrive, or a running word count."""
    messages = stream_messages(spark, source, [topic]).selectExpr(
        "string(msg_key) AS key", "string(msg_value) AS text"
    )
    output_df, output_mode = (
        (words.count_words(messages), "complete")
        if count_words
        else (messages, "append")
    )
    run = StreamRun(new_temp_path(spark, "watch"), follow, run_limit_s=run_limit_s)
    await_streams(sinks.start_console_sink(output_df, run, output_mode))


def insert_delay(
    spark: SparkSession,
    store: str,
    collection: Transport,
    vehicle_id: str | None = None,
    stop_name: str | None = None,
    stop_id: str | None = None,
    line: int | None = None,
    ts_text: str | None = None,
    delay: int | None = None,
) -> str:
    """Insert a single delay document and return its generated id. All fields are optional."""
    return DelayStore(spark, store).insert(
        collection,
        vehicle_id=vehicle_id,
        stop_name=stop_name,
        stop_id=stop_id,
        line=line,
        ts_text=ts_text,
        delay=delay,
    )


def merge_delays(
    spark: SparkSession,
    kind: Literal["documents", "messages"],
    source: str,
    store: str,
    delivery: str,
) -> DataFrame:
    """Deduplicate and upsert delay documents or messages into a store, and count by outcome.

    ``delivery`` identifies the input batch, which makes reruns idempotent.
    """
    observation_store = ObservationStore(spark, store)
    if kind == "documents":
        merged_df = observation_store.merge(read_stored_delays(spark, source), delivery)
    else:
        messages = read_parquet(spark, source, schemas.MESSAGES)
        merged_df = observation_store.merge_messages(messages, delivery)
    return merged_df.groupBy("outcome").count()


def replay_delays(spark: SparkSession, store: str, output: str) -> None:
    """Republish stored delays to the delay topics."""
    replay_documents(read_stored_delays(spark, store), output)


def validate_pings(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Split archived messages into typed pings and quarantined rows, and count by outcome."""
    return quality.validate(
        decode_pings(read_parquet(spark, archive, schemas.MESSAGES)), output
    )


def backfill_delays(
    spark: SparkSession,
    archive: str,
    timetable: str,
    output: str,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
) -> None:
    """Recompute signed delays from archived messages, overwriting the service dates they cover.

    Pass ``first_date`` and ``last_date`` unless the archive is complete. Otherwise a few stale or
    post-midnight pings would overwrite all data for an earlier service date.
    """
    pings = decode_pings(read_parquet(spark, archive, schemas.MESSAGES))
    backfill(pings, read_timetable(spark, timetable), output, first_date, last_date)


def train_model(
    spark: SparkSession,
    model: Literal["delay", "late-risk", "travel-time"],
    store: str,
    split_at: dt.datetime,
    folder: str,
) -> DataFrame:
    """Train a model on delays before ``split_at``, evaluate on the rest and return its metrics."""
    train = {
        "delay": forecasts.forecast_delays,
        "late-risk": forecasts.forecast_late_risk,
        "travel-time": forecasts.forecast_travel_times,
    }[model]
    train(read_stored_delays(spark, store), split_at, folder)
    return spark.read.parquet(f"{folder}/metrics")


def predict_delays(
    spark: SparkSession, timetable: str, service_date: dt.date, folder: str
) -> DataFrame:
    """Predict departure delays for a service date using the delay model saved in ``folder``."""
    return forecasts.predict_departure_delays(
        read_timetable(spark, timetable), service_date, folder
    )
