"""Streaming tables that compare the position feed with the timetable, without watermarks.

No data is dropped as late and no output waits on event time, but state is never evicted. Each
``start_*`` function takes the path of its output table, which the matching ``*_table`` function opens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.codes import get_transport_mode
from timepoint.functions.geo import STOP, VEHICLE, haversine_distance_m
from timepoint.functions.times import DAY_S, second_of_day
from timepoint.operators.joins import Lookup
from timepoint.operators.matching import (
    STOP_CALL_KEYS,
    compute_schedule_deviations,
    min_delay_by_key,
)
from timepoint.sources.pings import filter_complete_pings, decode_pings
from timepoint.sources.timetable import with_valid_clock
from timepoint.storage.live import AppendTable, UpsertTable
from timepoint.streaming import sinks
from timepoint.streaming.runner import Stream, StreamRun

_CALL_SCHEMA = "vehicle_id string, stop_name string, stop_id string, line bigint"


def best_delays_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the minimum schedule deviation seen so far for each slot and stop."""
    return UpsertTable(spark, path, f"{_CALL_SCHEMA}, delay bigint", STOP_CALL_KEYS)


def start_best_delays(
    messages: DataFrame,
    timetable: DataFrame,
    path: str,
    run: StreamRun,
    name: str | None = None,
) -> Stream:
    """Start a stream that upserts minimum delays into a table queryable in SQL as ``name``."""
    table = best_delays_table(messages.sparkSession, path)
    return sinks.start_upsert_sink(
        _compute_min_delays(messages, timetable, table), table, run, name
    )


def delay_snapshot_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of all delays computed so far, including the latest minute."""
    schema = f"{_CALL_SCHEMA}, ping_ts timestamp, delay bigint"
    return UpsertTable(spark, path, schema, [*STOP_CALL_KEYS, "ping_ts"])


def start_delay_snapshot(
    messages: DataFrame,
    timetable: DataFrame,
    path: str,
    run: StreamRun,
    name: str | None = None,
) -> Stream:
    """Start a stream that maintains a full delay snapshot, upserting only changed rows per micro-batch."""
    table = delay_snapshot_table(messages.sparkSession, path)
    return sinks.start_upsert_sink(
        _compute_min_delays(messages, timetable, table), table, run, name
    )


def due_distances_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of vehicle-to-stop distances for pings in the exact second of a scheduled departure."""
    schema = (
        "vehicle_id string, ping_ts timestamp, lat double, lon double, line bigint, "
        "stop_id string, stop_name string, distance_m double"
    )
    return AppendTable(spark, path, schema)


def start_due_distances(
    messages: DataFrame,
    timetable: DataFrame,
    path: str,
    run: StreamRun,
    name: str | None = None,
) -> Stream:
    """Start a stream that appends vehicle-to-stop distances at scheduled departure times.

    Pings are joined to departures on transport mode, slot and second of day. Duplicates are kept.
    """
    departures = (
        with_valid_clock(timetable)
        .filter(F.col("clock") < DAY_S)
        .withColumn("topic", get_transport_mode("line"))
        .select("topic", "clock", *STOP_CALL_KEYS, *STOP)
    )
    pings = decode_pings(messages).withColumn("clock", second_of_day("ping_ts"))
    matched_pings = Lookup(departures, ["topic", "vehicle_id", "clock"]).join(pings)
    distances = matched_pings.withColumn(
        "distance_m", haversine_distance_m(VEHICLE, STOP)
    )
    return sinks.start_append_sink(
        distances, due_distances_table(messages.sparkSession, path), run, name
    )


def _compute_min_delays(
    messages: DataFrame, timetable: DataFrame, table: UpsertTable
) -> DataFrame:
    return min_delay_by_key(
        compute_schedule_deviations(
            filter_complete_pings(decode_pings(messages)), timetable
        ),
        *table.keys,
    )
