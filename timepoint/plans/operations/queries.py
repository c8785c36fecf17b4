"""Operations queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.plans import DEFAULT_SERVICE_DATE
from timepoint.plans.operations import (
    delays,
    departures,
    fleet,
    reliability,
    shapes,
    stop_events,
    trip_matching,
)
from timepoint.sources.pings import read_pings
from timepoint.sources.timetable import read_input_timetable
from timepoint.storage.workspace import new_temp_path


def ping_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the schedule deviation of each bus and tram at each stop in batch."""
    return delays.compute_unsigned_delays(*_read_pings_and_timetable(spark, data_dir))


def delay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill signed delays, attributing runs after midnight to their service date."""
    return delays.backfill(
        *_read_pings_and_timetable(spark, data_dir), new_temp_path(spark, "backfill")
    )


def stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the pings at a stop into visits with arrival, departure and dwell time."""
    return stop_events.detect_stop_visits(*_read_pings_and_timetable(spark, data_dir))


def headway_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure observed headways and bunching frequency per line and stop."""
    return stop_events.compute_observed_headways(
        *_read_pings_and_timetable(spark, data_dir)
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the observed travel time between consecutive stops by hour of day."""
    return stop_events.compute_travel_times(*_read_pings_and_timetable(spark, data_dir))


def departure_adherence(
    spark: SparkSession, data_dir: str, service_date: dt.date = DEFAULT_SERVICE_DATE
) -> DataFrame:
    """Classify each departure on a service date as early, on time, late or unseen."""
    return departures.classify_adherence(
        *_read_pings_and_timetable(spark, data_dir), service_date
    )


def distance_at_departure(
    spark: SparkSession, data_dir: str, service_date: dt.date = DEFAULT_SERVICE_DATE
) -> DataFrame:
    """Compute each vehicle's last known distance from its stop at the scheduled departure time."""
    return departures.compute_distance_at_departure(
        *_read_pings_and_timetable(spark, data_dir), service_date
    )


def trip_completion(
    spark: SparkSession, data_dir: str, service_date: dt.date = DEFAULT_SERVICE_DATE
) -> DataFrame:
    """Report whether each trip on a service date ran fully, partially or not at all."""
    return reliability.compute_trip_outcomes(
        *_read_pings_and_timetable(spark, data_dir), service_date
    )


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much longer than planned a passenger waits for each line at each stop."""
    return reliability.compute_excess_waits(*_read_pings_and_timetable(spark, data_dir))


def running_time_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links between stops whose planned running time is too short or too long."""
    return reliability.review_running_times(*_read_pings_and_timetable(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each physical vehicle's distance and mean speed per day."""
    return fleet.compute_daily_distance(read_pings(spark, data_dir))


def vehicle_duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each physical vehicle's slot assignments, with start and end times."""
    return fleet.compute_duty_periods(read_pings(spark, data_dir))


def ping_nearest_stop(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Tag each position with the nearest stop on any line."""
    return fleet.find_nearest_stops(
        *_read_pings_and_timetable(spark, data_dir), radius_m
    )


def standstill_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations away from stops where vehicles are frequently stationary."""
    return fleet.find_standstill_hotspots(*_read_pings_and_timetable(spark, data_dir))


def trip_alignment(
    spark: SparkSession,
    data_dir: str,
    max_early_s: int = trip_matching.MAX_EARLY_S,
    max_late_s: int = trip_matching.MAX_LATE_S,
) -> DataFrame:
    """Match each stop visit to a scheduled trip, preserving each vehicle's visit order."""
    inputs = _read_pings_and_timetable(spark, data_dir)
    return trip_matching.align_visits(*inputs, max_early_s, max_late_s)


def route_shape_inference(
    spark: SparkSession, data_dir: str, corridor_m: float = 80.0
) -> DataFrame:
    """Infer route shapes and flag detours; ``row_kind`` separates path points from detours."""
    paths, detours = shapes.infer_shapes(
        *_read_pings_and_timetable(spark, data_dir), corridor_m
    )
    return paths.select(F.lit("path_point").alias("row_kind"), "*").unionByName(
        detours.withColumn("row_kind", F.lit("detour")), allowMissingColumns=True
    )


def _read_pings_and_timetable(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_pings(spark, data_dir), read_input_timetable(spark, data_dir)
