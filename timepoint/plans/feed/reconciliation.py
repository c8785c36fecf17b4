"""Reconcile the feed with the timetable to show what the delay job can and cannot measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import STOP, VEHICLE, Position, chebyshev_distance_deg
from timepoint.operators.matching import (
    MATCH_TOLERANCE_DEG,
    match_stops,
    get_slot_stop_positions,
)
from timepoint.operators.medians import lower_median
from timepoint.schemas import LOG_POSITION_COLUMNS
from timepoint.sources.pings import filter_complete_pings, filter_valid_pings
from timepoint.storage.workspace import checkpoint

_MICRODEGREES_PER_DEGREE = 1_000_000


def sweep_tolerances(
    pings: DataFrame, timetable: DataFrame, tolerances_microdeg: Sequence[int]
) -> DataFrame:
    """Count matched pings, ambiguous pings and matched stops per topic and tolerance.

    Pings are matched once, at the largest tolerance; smaller ones only filter those matches.
    """
    max_tolerance_deg = max(tolerances_microdeg) / _MICRODEGREES_PER_DEGREE
    joined = match_stops(
        filter_complete_pings(pings),
        get_slot_stop_positions(timetable, "stop_id"),
        max_tolerance_deg,
        "left",
    )
    matches = checkpoint(
        joined.select(
            *LOG_POSITION_COLUMNS,
            "stop_id",
            chebyshev_distance_deg(VEHICLE, STOP).alias("gap"),
        )
    )
    match_conditions = {
        tol: F.col("gap") < tol / _MICRODEGREES_PER_DEGREE
        for tol in tolerances_microdeg
    }
    stop_ids = {
        tol: F.when(condition, F.col("stop_id"))
        for tol, condition in match_conditions.items()
    }
    tolerance = F.explode(F.lit(list(match_conditions))).alias("tolerance_microdeg")
    is_match = F.col("gap") < F.col("tolerance_microdeg") / _MICRODEGREES_PER_DEGREE

    # A ping becomes ambiguous at the smallest tolerance where its min and max stop IDs differ.
    is_ambiguous = {tol: F.min(ids) < F.max(ids) for tol, ids in stop_ids.items()}
    ambiguous_tolerances = F.array(
        *(F.when(is_ambiguous[tol], tol) for tol in is_ambiguous)
    )
    matched_pings = matches.filter(F.col("stop_id").isNotNull())
    per_ping = matched_pings.groupBy(*LOG_POSITION_COLUMNS).agg(
        F.min("gap").alias("gap"),
        F.array_min(ambiguous_tolerances).alias("ambiguous_from"),
    )
    ping_counts = (
        per_ping.unionByName(
            matches.filter(F.col("stop_id").isNull()), allowMissingColumns=True
        )
        .select("topic", "gap", "ambiguous_from", tolerance)
        .groupBy("topic", "tolerance_microdeg")
        .agg(
            F.count("*").alias("pings"),
            F.count_if(is_match).alias("matched_pings"),
            F.count_if(F.col("tolerance_microdeg") >= F.col("ambiguous_from")).alias(
                "ambiguous_pings"
            ),
        )
    )
    stop_counts = (
        matched_pings.groupBy("topic", "stop_id")
        .agg(F.min("gap").alias("gap"))
        .select("topic", "gap", tolerance)
        .groupBy("topic", "tolerance_microdeg")
        .agg(F.count_if(is_match).alias("stops_matched"))
    )
    return ping_counts.join(
        stop_counts, ["topic", "tolerance_microdeg"], "left"
    ).fillna(0)


def compute_slot_coverage(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return departure counts, ping counts and a coverage verdict for each slot in either input."""
    # A ping may match several stops, so deduplicate matches by log position. Just count the rest.
    is_matched = F.col(STOP.lat).isNotNull()
    dedup_keys = (F.when(is_matched, F.col(name)) for name in LOG_POSITION_COLUMNS)
    ping_counts = (
        match_stops(
            filter_complete_pings(pings), get_slot_stop_positions(timetable), how="left"
        )
        .groupBy("vehicle_id", "fleet_no", is_matched.alias("matched"), *dedup_keys)
        .count()
        .groupBy("vehicle_id")
        .agg(
            F.sum(F.when(F.col("matched"), 1).otherwise(F.col("count"))).alias("pings"),
            F.count_if("matched").alias("matched_pings"),
            F.count_distinct("fleet_no").alias("vehicles"),
        )
    )
    departure_counts = timetable.groupBy("vehicle_id").agg(
        F.count_distinct("stop_id", "stop_time").alias("departures")
    )
    verdict = (
        F.when(F.col("pings") == 0, "silent")
        .when(F.col("departures") == 0, "unscheduled")
        .when(F.col("matched_pings") == 0, "never_at_stop")
        .otherwise("measured")
    )
    return (
        departure_counts.join(ping_counts, "vehicle_id", "full")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def check_stop_positions(
    pings: DataFrame,
    timetable: DataFrame,
    search_radius_deg: float = 0.0002,
    min_pings: int = 5,
) -> DataFrame:
    """Compare each timetable stop position with the median position of its slots' nearby pings.

    A stop is ``suspect`` if it has at least ``min_pings`` nearby pings and their median is outside
    the delay job's match tolerance.
    """
    stop_keys = ["stop_id", *STOP]
    median_position = Position("halt_lat", "halt_lon")
    nearby_pings = (
        match_stops(
            filter_valid_pings(pings),
            get_slot_stop_positions(timetable, "stop_id"),
            search_radius_deg,
        )
        .select(*stop_keys, "fleet_no", "ping_ts", *VEHICLE)
        .distinct()
    )
    coordinates = checkpoint(nearby_pings.select(*stop_keys, *VEHICLE)).unpivot(
        stop_keys, None, "axis", "degrees"
    )
    median_cols = (
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(name)
        for axis, name in zip(VEHICLE, median_position)
    )
    observed_positions = (
        lower_median(coordinates, [*stop_keys, "axis"], "degrees")
        .groupBy(stop_keys)
        .agg(F.max("values").alias("nearby_pings"), *median_cols)
    )
    is_outside_tolerance = (
        chebyshev_distance_deg(median_position, STOP) >= MATCH_TOLERANCE_DEG
    )
    return (
        timetable.select(stop_keys)
        .distinct()
        .join(observed_positions, stop_keys, "left")
        .fillna(0, ["nearby_pings"])
        .withColumn(
            "suspect", (F.col("nearby_pings") >= min_pings) & is_outside_tolerance
        )
    )
