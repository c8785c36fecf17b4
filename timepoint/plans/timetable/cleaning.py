"""Clean the timetable and audit the rows dropped during cleaning."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.codes import composite_id, decimal_number, line_number
from timepoint.functions.times import (
    clock_seconds,
    to_service_timestamp,
    to_epoch_seconds,
)
from timepoint.operators.joins import Lookup
from timepoint.sources.payloads import POST_LINE_KEYS, POST_KEYS, Landing

TIMETABLE_COLUMNS = schemas.column_names(schemas.TIMETABLE)


def build_timetable(landing: Landing, keep_repeats: bool = True) -> DataFrame:
    """Build a timetable with one row per valid combination of stop, line and departure record.

    Non-numeric lines, invalid coordinates and incomplete records are dropped before the joins.
    Duplicates fan out in the joins unless ``keep_repeats`` is false. Stop times are kept as received.
    """
    valid_dfs = [df.dropna() for df in _parse_typed_records(landing)]
    stops, lines, departures = (
        valid_dfs if keep_repeats else [df.distinct() for df in valid_dfs]
    )
    stop_line_lookup = Lookup(stops.join(lines, list(POST_KEYS)), POST_LINE_KEYS)
    return stop_line_lookup.join(departures).select(TIMETABLE_COLUMNS)


def audit_import(landing: Landing) -> DataFrame:
    """Return the raw timetable's ``row_count`` for each import ``outcome``.

    Records are counted per key and data quality issue, then the counts are multiplied, which avoids
    materialising the row-level join.
    """
    stops, lines, departures = _parse_typed_records(landing)
    stop_counts = stops.groupBy(
        *POST_KEYS,
        (F.col("stop_lat").isNull() | F.col("stop_lon").isNull()).alias("unplaced"),
        F.col("stop_name").isNull().alias("unnamed"),
    ).agg(F.count("*").alias("stops"))
    line_counts = lines.groupBy(*POST_LINE_KEYS, "line").agg(
        F.count("*").alias("lines")
    )
    departure_counts = departures.groupBy(
        *POST_LINE_KEYS,
        (F.col("vehicle_id").isNull() | F.col("stop_time").isNull()).alias(
            "incomplete"
        ),
        has_invalid_clock().alias("bad_clock"),
    ).agg(F.count("*").alias("departures"))

    missing_stop, missing_line, missing_departure = (
        F.isnull(name) for name in ("stops", "lines", "departures")
    )
    outcome = (
        F.when(missing_stop & missing_line, "departure_without_line")
        .when(missing_stop, "line_without_stop")
        .when(missing_line, "stop_without_lines")
        .when(missing_departure, "line_without_departures")
        .when(F.col("line").isNull(), "bad_line")
        .when(F.col("unplaced"), "bad_position")
        .when(F.col("unnamed") | F.col("incomplete"), "missing_field")
        .when(F.col("bad_clock"), "kept_bad_clock")
        .otherwise("kept")
    )
    row_count = F.expr(
        "coalesce(stops, 1) * coalesce(lines, 1) * coalesce(departures, 1)"
    )
    return (
        stop_counts.join(line_counts, list(POST_KEYS), "full")
        .join(departure_counts, list(POST_LINE_KEYS), "full")
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum(row_count).alias("row_count"))
    )


def anchor(timetable: DataFrame, service_date: dt.date | None = None) -> DataFrame:
    """Add ``scheduled_at`` and ``scheduled_epoch`` for a service date, today in UTC by default.

    The date is resolved at call time, so it does not change if a job runs past midnight. Rows with
    a malformed ``stop_time`` are kept, with nulls in both columns.
    """
    service_date = service_date or dt.datetime.now(dt.UTC).date()
    scheduled_at = to_service_timestamp(service_date, clock_seconds("stop_time"))
    return timetable.withColumn("scheduled_at", scheduled_at).withColumn(
        "scheduled_epoch", to_epoch_seconds("scheduled_at")
    )


def has_invalid_clock() -> Column:
    """Return a predicate that is true when ``stop_time`` is not a valid clock time."""
    return clock_seconds("stop_time").isNull()


def _parse_typed_records(landing: Landing) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse stop, line and departure records into timetable columns; invalid values become null."""
    stops = landing.stop_records().select(
        *POST_KEYS,
        composite_id(*POST_KEYS).alias("stop_id"),
        F.col("nazwa_zespolu").alias("stop_name"),
        decimal_number("szer_geo").alias("stop_lat"),
        decimal_number("dlug_geo").alias("stop_lon"),
    )
    lines = landing.line_records().select(
        *POST_LINE_KEYS, line_number("linia").alias("line")
    )
    departures = landing.departure_records().select(
        *POST_LINE_KEYS,
        composite_id("linia", "brygada").alias("vehicle_id"),
        F.col("czas").alias("stop_time"),
    )
    return stops, lines, departures
