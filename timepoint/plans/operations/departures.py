"""Schedule adherence and vehicle distance for each scheduled departure."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import STOP, VEHICLE
from timepoint.functions.times import (
    MAX_CLOCK_S,
    to_service_timestamp,
    to_epoch_seconds,
)
from timepoint.operators.matching import match_stops, get_slot_stop_positions
from timepoint.operators.proximity import find_nearest_in_cell
from timepoint.operators.sequences import as_of_join
from timepoint.plans.timetable.cleaning import anchor
from timepoint.sources.delays import ON_TIME_THRESHOLD_S
from timepoint.sources.pings import filter_complete_pings, filter_valid_pings
from timepoint.storage.workspace import checkpoint

DEPARTURE_KEYS = ("vehicle_id", "stop_id", "scheduled_at")

# Departures more than this many seconds ahead of schedule are classified as early.
EARLY_THRESHOLD_S = 60


def classify_adherence(
    pings: DataFrame,
    timetable: DataFrame,
    service_date: dt.date,
    search_s: int = 900,
    early_s: int = EARLY_THRESHOLD_S,
    late_s: int = ON_TIME_THRESHOLD_S,
) -> DataFrame:
    """Classify each departure as early, on time, late or unseen.

    Uses the slot's ping at the stop that is closest to the scheduled time.
    """
    join_keys = ["vehicle_id", "stop_id"]
    departures = _get_scheduled_departures(timetable, service_date).select(
        *join_keys, F.col("scheduled_at").alias("time")
    )
    service_pings = _filter_to_service_window(
        filter_complete_pings(pings), service_date, search_s
    )
    stop_pings = match_stops(
        service_pings, get_slot_stop_positions(timetable, "stop_id")
    ).select(*join_keys, F.col("ping_ts").alias("time"))
    prev_offset_s = to_epoch_seconds("before.time") - to_epoch_seconds("time")
    next_offset_s = to_epoch_seconds("after.time") - to_epoch_seconds("time")
    delay = F.col("signed_delay")
    status = (
        F.when(delay.isNull(), "unseen")
        .when(delay < -early_s, "early")
        .when(delay > late_s, "late")
        .otherwise("on_time")
    )
    return (
        as_of_join(departures, stop_pings, join_keys, "time", search_s, search_s)
        .withColumn(
            "signed_delay",
            F.coalesce(
                F.when(next_offset_s < -prev_offset_s, next_offset_s),
                prev_offset_s,
                next_offset_s,
            ),
        )
        .select(
            *join_keys,
            F.col("time").alias("scheduled_at"),
            F.timestamp_seconds(to_epoch_seconds("time") + delay).alias("seen_at"),
            delay,
            status.alias("verdict"),
        )
    )


def compute_distance_at_departure(
    pings: DataFrame, timetable: DataFrame, service_date: dt.date, max_age_s: int = 120
) -> DataFrame:
    """Compute the slot's distance from the stop at each scheduled departure time.

    Uses the slot's latest position that is at most ``max_age_s`` seconds old.
    """
    departures = (
        _get_scheduled_departures(timetable, service_date)
        .select(*DEPARTURE_KEYS, *STOP)
        .distinct()
    )
    service_pings = _filter_to_service_window(
        filter_valid_pings(pings), service_date, max_age_s
    )
    ping_positions = checkpoint(service_pings.select("vehicle_id", "ping_ts", *VEHICLE))
    ping_times = ping_positions.select(
        "vehicle_id", F.col("ping_ts").alias("scheduled_at")
    )
    latest_pings = checkpoint(
        as_of_join(
            departures, ping_times, ["vehicle_id"], "scheduled_at", back_s=max_age_s
        )
        .select(
            "vehicle_id", "scheduled_at", F.col("before.scheduled_at").alias("ping_ts")
        )
        .dropna()
    )
    # Several vehicles may report under one slot in the same second; use the one nearest the stop.
    cell_key = F.struct("vehicle_id", "ping_ts").alias("cell")
    probes = departures.join(
        latest_pings, ["vehicle_id", "scheduled_at"], "left"
    ).select("*", cell_key)
    matched_pings = ping_positions.join(
        latest_pings, ["vehicle_id", "ping_ts"], "left_semi"
    )
    candidates = matched_pings.select(cell_key, *VEHICLE).distinct()
    nearest = find_nearest_in_cell(
        probes, [*DEPARTURE_KEYS, "ping_ts", *STOP], STOP, candidates, VEHICLE
    )
    return nearest.groupBy(*DEPARTURE_KEYS, "ping_ts").agg(
        F.min("distance_m").alias("distance_m")
    )


def _filter_to_service_window(
    pings: DataFrame, service_date: dt.date, margin_s: int
) -> DataFrame:
    """Filter pings to the service date's valid clock range, padded by ``margin_s`` on each side."""
    bounds = (
        to_service_timestamp(service_date, F.lit(s))
        for s in (-margin_s, MAX_CLOCK_S + margin_s)
    )
    return pings.filter(F.col("ping_ts").between(*bounds))


def _get_scheduled_departures(timetable: DataFrame, service_date: dt.date) -> DataFrame:
    return anchor(timetable, service_date).filter(F.col("scheduled_at").isNotNull())
