"""Network queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.times import HOUR_S
from timepoint.plans.network import journeys, service, stops, trips
from timepoint.sources.timetable import read_input_timetable


def scheduled_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the planned service span, frequency and headways per line and stop."""
    return service.compute_planned_headways(read_input_timetable(spark, data_dir))


def route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's links between consecutive stops and their planned travel times."""
    return service.compute_planned_links(read_input_timetable(spark, data_dir))


def scheduled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each slot's schedule into trips, with their first and last stop and time."""
    return trips.trips(trips.build_trip_calls(read_input_timetable(spark, data_dir)))


def stop_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stop groups by their PageRank in the scheduled service network."""
    return service.compute_centrality(read_input_timetable(spark, data_dir))


def walking_transfers(
    spark: SparkSession, data_dir: str, walk_m: float = stops.MAX_WALK_M
) -> DataFrame:
    """List the pairs of stops within walking distance."""
    return stops.find_walkable_pairs(read_input_timetable(spark, data_dir), walk_m)


def interchange_clusters(
    spark: SparkSession, data_dir: str, walk_m: float = stops.MAX_WALK_M
) -> DataFrame:
    """Cluster stops connected by short walks into interchange areas."""
    return stops.find_interchange_areas(read_input_timetable(spark, data_dir), walk_m)


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    start: dt.time = dt.time(7, 15),
    minutes: int = 45,
) -> DataFrame:
    """Find the minimum travel time between stop groups reachable within a time limit."""
    start_s = start.hour * HOUR_S + start.minute * 60 + start.second
    timetable = read_input_timetable(spark, data_dir)
    return journeys.earliest_arrivals(timetable, start_s, minutes * 60)


def rides_to_tram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides between each stop group and the tram network."""
    return journeys.rides_to_tram(read_input_timetable(spark, data_dir))
