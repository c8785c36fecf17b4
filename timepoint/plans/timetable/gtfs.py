"""Export the timetable as a GTFS feed, the format used by journey planners.

Lines map to routes and vehicle slots to blocks, under a single daily service. Each feed table is a
``<table>.txt`` directory of CSV files with headers, to avoid writing it through a single task.
"""

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.codes import FIRST_BUS_LINE
from timepoint.functions.times import clock_seconds, format_clock_seconds
from timepoint.plans.network.trips import TRIP_KEYS, build_trip_calls
from timepoint.schemas import column_names
from timepoint.sources.timetable import with_valid_clock
from timepoint.storage.workspace import checkpoint

# Route types and weekday columns from the GTFS reference.
_TRAM, _BUS = 0, 3
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_TABLE_SCHEMAS = {
    "agency": "agency_id string, agency_name string, agency_url string, agency_timezone string",
    "calendar": (
        f"service_id string, {' int, '.join(_WEEKDAYS)} int, start_date string, end_date string"
    ),
    "routes": "route_id string, agency_id string, route_short_name string, route_type int",
    "stops": "stop_id string, stop_name string, stop_lat double, stop_lon double",
    "trips": "trip_id string, route_id string, service_id string, block_id string",
    "stop_times": (
        "trip_id string, arrival_time string, departure_time string, stop_id string, "
        "stop_sequence int"
    ),
}

# Maps each key column to its (parent table, referencing table).
_FOREIGN_KEYS = {
    "agency_id": ("agency", "routes"),
    "service_id": ("calendar", "trips"),
    "route_id": ("routes", "trips"),
    "stop_id": ("stops", "stop_times"),
    "trip_id": ("trips", "stop_times"),
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class FeedMetadata:
    """Agency details and service date range of a feed."""

    agency_name: str
    agency_url: str
    first_date: dt.date
    last_date: dt.date
    agency_timezone: str = "Etc/UTC"


class ExportResult(NamedTuple):
    """Export metrics. ``left_out`` counts timetable rows dropped for a malformed stop time."""

    left_out: int


def export_feed(
    timetable: DataFrame, feed_dir: str, metadata: FeedMetadata
) -> ExportResult:
    """Write a new GTFS feed and raise unless every referenced ID is defined exactly once.

    Each stop gets its most frequent name and coordinates, with ties broken by the smallest value.
    """
    spark = timetable.sparkSession
    valid_df = with_valid_clock(timetable)
    stop_times = checkpoint(
        build_trip_calls(timetable).withColumn("trip_id", F.concat_ws(":", *TRIP_KEYS))
    )
    line = F.col("line")
    stop_cols = ("stop_name", "stop_lat", "stop_lon")
    column_exprs = {
        "agency_id": F.lit("1"),
        "agency_name": F.lit(metadata.agency_name),
        "agency_url": F.lit(metadata.agency_url),
        "agency_timezone": F.lit(metadata.agency_timezone),
        "service_id": F.lit("daily"),
        **dict.fromkeys(_WEEKDAYS, F.lit(1)),
        "start_date": F.lit(f"{metadata.first_date:%Y%m%d}"),
        "end_date": F.lit(f"{metadata.last_date:%Y%m%d}"),
        **dict.fromkeys(("route_id", "route_short_name"), line),
        "route_type": F.when(line < FIRST_BUS_LINE, _TRAM).otherwise(_BUS),
        "block_id": F.col("vehicle_id"),
        **dict.fromkeys(
            ("arrival_time", "departure_time"), format_clock_seconds("clock")
        ),
        "stop_sequence": F.col("call_no"),
    }
    variants_by_stop = (
        valid_df.groupBy("stop_id", *stop_cols).count().groupBy("stop_id")
    )
    most_frequent = variants_by_stop.agg(
        F.min(F.struct(-F.col("count"), *stop_cols)).alias("usual")
    )
    sources = {
        **dict.fromkeys(("agency", "calendar"), spark.range(1, numPartitions=1)),
        "routes": stop_times.select("line").distinct(),
        "stops": most_frequent.select("stop_id", "usual.*"),
        "trips": stop_times.filter(F.col("call_no") == 1),
        "stop_times": stop_times,
    }
    for table, df in sources.items():
        columns = column_names(_TABLE_SCHEMAS[table])
        df = df.select(
            *(column_exprs.get(name, F.col(name)).alias(name) for name in columns)
        )
        df.write.options(**_CSV_OPTIONS).csv(f"{feed_dir}/{table}.txt")
    if violations := find_broken_references(spark, feed_dir).take(5):
        raise ValueError(
            f"the feed at {feed_dir} has ids that are missing or doubled: {violations}"
        )
    return ExportResult(timetable.filter(clock_seconds("stop_time").isNull()).count())


def find_broken_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return ``field``, ``id`` and the ``definitions`` count for each undefined or duplicate ID."""
    key_dfs = (
        _read(spark, feed_dir, table).selectExpr(
            f"'{field}' AS field", f"{field} AS id", f"{table == tables[0]} AS defines"
        )
        for field, tables in _FOREIGN_KEYS.items()
        for table in tables
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("field", "id")
        .agg(F.count_if("defines").alias("definitions"))
        .filter(F.col("definitions") != 1)
    )


def read_departures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read GTFS stop times as timetable rows, assigning any shared by two trips to the later."""
    stop_times, trips, routes, stops = (
        _read(spark, feed_dir, table)
        for table in ("stop_times", "trips", "routes", "stops")
    )
    return (
        stop_times.join(trips, "trip_id")
        .groupBy("route_id", "block_id", "stop_id", "departure_time")
        .agg(F.min(F.struct("stop_sequence", "trip_id")).alias("call"))
        .join(routes, "route_id")
        .join(stops, "stop_id")
        .selectExpr(
            "bigint(route_short_name) AS line",
            "block_id AS vehicle_id",
            "stop_id",
            "departure_time AS stop_time",
            "route_type",
            "stop_name",
            "stop_lat",
            "stop_lon",
            "call.trip_id",
            "call.stop_sequence",
        )
    )


def _read(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    df = (
        spark.read.schema(_TABLE_SCHEMAS[table])
        .options(**_CSV_OPTIONS)
        .csv(f"{feed_dir}/{table}.txt")
    )
    return df.fillna("")
