"""Batch delay computation and backfill."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.arrays import offset_to_nearest
from timepoint.functions.times import DAY_S, second_of_day, to_epoch_seconds, utc_date
from timepoint.operators.matching import (
    STOP_CALL_KEYS,
    compute_schedule_deviations,
    min_delay_by_key,
    match_stops,
    collect_stop_schedules,
)
from timepoint.sources.pings import filter_complete_pings
from timepoint.storage.tables import VersionedTable

SIGNED_DELAYS_SCHEMA = (
    "vehicle_id string, stop_name string, stop_id string, line bigint, ping_ts timestamp, "
    "service_date date, scheduled_at timestamp, signed_delay bigint"
)


def compute_unsigned_delays(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute the delay streams' output in batch, with no late pings dropped or rows pending."""
    return min_delay_by_key(
        compute_schedule_deviations(filter_complete_pings(pings), timetable),
        *STOP_CALL_KEYS,
        "ping_ts",
    )


def compute_signed_delays(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute the delay of each ping at a stop relative to the nearest scheduled departure.

    Both the ping's date and the previous service date are searched, so a ping at 00:10 matches
    the previous date's 24:10. ``signed_delay`` is negative when early. Ties go to the earlier
    departure, then to the earlier service date.
    """
    offset_s = F.col("nearest.ahead_s")
    return (
        find_nearest_departures(pings, timetable)
        .groupBy(*STOP_CALL_KEYS, "ping_ts")
        .agg(F.min("nearest").alias("nearest"))
        .select(
            *STOP_CALL_KEYS,
            "ping_ts",
            F.date_add(utc_date("ping_ts"), "nearest.day_offset").alias("service_date"),
            F.timestamp_seconds(to_epoch_seconds("ping_ts") + offset_s).alias(
                "scheduled_at"
            ),
            (-offset_s).alias("signed_delay"),
        )
    )


def find_nearest_departures(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find the ``nearest`` departure for each ping and matched stop. Supports streaming input.

    ``nearest`` is a struct of ``apart_s``, ``ahead_s`` and the ``day_offset`` of its service date.
    """

    def build_candidate(day_offset: int) -> Column:
        offset_s = offset_to_nearest("clocks", f"clock - {day_offset} * {DAY_S}")
        return F.struct(
            F.abs(offset_s).alias("apart_s"),
            offset_s.alias("ahead_s"),
            F.lit(day_offset).alias("day_offset"),
        )

    return (
        match_stops(filter_complete_pings(pings), collect_stop_schedules(timetable))
        .withColumn("clock", second_of_day("ping_ts"))
        .select(
            *STOP_CALL_KEYS,
            "ping_ts",
            F.least(build_candidate(0), build_candidate(-1)).alias("nearest"),
        )
    )


def backfill(
    pings: DataFrame,
    timetable: DataFrame,
    path: str,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
) -> DataFrame:
    """Write signed delays partitioned by service date, and return the full updated table.

    Partitions computed by this run are overwritten atomically; others are unchanged. Only dates
    from ``first_date`` to ``last_date`` inclusive are written. Each service date requires pings
    from that date and the next.
    """
    spark = pings.sparkSession
    delays = compute_signed_delays(pings, timetable)
    if first_date:
        delays = delays.filter(F.col("service_date") >= first_date)
    if last_date:
        delays = delays.filter(F.col("service_date") <= last_date)
    _get_backfill_table(spark, path).publish(delays)
    return read_backfill(spark, path)


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each service date. Date filters use partition pruning."""
    return _get_backfill_table(spark, path).read_newest_partitions()


def _get_backfill_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SIGNED_DELAYS_SCHEMA, "service_date")
