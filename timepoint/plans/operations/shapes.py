"""Infer route shapes from GPS pings and detect detours.

The timetable provides the stop sequence for each direction. Pings between two consecutive stops are
binned by their progress along the leg, and each bin's median position becomes a path point. The
median is robust to GPS noise, position jumps and occasional detours.

A drive is one vehicle's movement between two consecutively observed stops. It is compared only with
its own slot's route, and only if every leg between those stops has an inferred shape.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.geo import VEHICLE, Position, haversine_distance_m
from timepoint.operators.joins import Lookup
from timepoint.operators.matching import match_stops, get_slot_stop_positions
from timepoint.operators.partitioning import estimate_sort_partitions
from timepoint.operators.proximity import anti_join_within_radius
from timepoint.operators.sequences import with_nearest_events, with_previous
from timepoint.plans.network.stops import get_stop_positions
from timepoint.plans.network.trips import ROUTE_KEYS, build_slot_legs, build_trip_calls
from timepoint.plans.operations.fleet import (
    PREVIOUS_POSITION,
    MAX_SPEED_MPS,
    deduplicate_positions,
)
from timepoint.plans.operations.stop_events import DUTY_KEYS
from timepoint.storage.workspace import checkpoint, checkpoint_with_metrics

_LEG_KEYS = ["line", "from_stop_id", "to_stop_id"]
_DRIVE_KEYS = ["vehicle_id", *_LEG_KEYS]
_FROM = Position("from_lat", "from_lon")
_TO = Position("to_lat", "to_lon")
_NEXT_POSITION = Position("next_lat", "next_lon")

# Departures have one-minute resolution, so a leg's actual time budget may be up to a minute longer.
_CLOCK_STEP_S = 60

# Paths get a point roughly every 60 metres, wherever at least three drives contribute pings.
_POINT_SPACING_M = 60
_MIN_DRIVES = 3

# Maximum segment length in corridor widths. Longer segments could cut a corner and flag a false detour.
_MAX_SEGMENT_FACTOR = 4

# A detour requires at least two steps between consecutive off-path pings. Steps below the minimum
# distance are treated as GPS jitter from a stationary vehicle.
_MIN_DETOUR_STEPS = 2
_MIN_STEP_M = 60
_MAX_STEP_S = 90


class RouteShapes(NamedTuple):
    """``paths`` holds each route's ordered points; ``detours`` holds one row per flagged drive."""

    paths: DataFrame
    detours: DataFrame


def infer_shapes(
    pings: DataFrame, timetable: DataFrame, corridor_m: float = 80.0
) -> RouteShapes:
    """Infer each route's path and flag drives that deviate from it by more than ``corridor_m``.

    A path follows the route's most common stop pattern. Each point is either a stop, with a
    ``stop_id``, or an inferred point, with its supporting ``pings`` count. ``leg_learnt`` is false
    for legs with insufficient data, and drives over those legs are never flagged. Each detour has
    its surrounding stops, start and end times, length and median position.
    """
    slot_legs = checkpoint(build_slot_legs(build_trip_calls(timetable)))
    en_route_positions = checkpoint(_get_positions_between_stops(pings, timetable))
    points = _infer_leg_points(
        en_route_positions, checkpoint(_get_leg_endpoints(slot_legs, timetable))
    )
    points = checkpoint(_with_segments(points, _MAX_SEGMENT_FACTOR * corridor_m))

    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("leg_no", "progress")
    paths = (
        _get_most_common_pattern_legs(slot_legs)
        .join(points, _LEG_KEYS)
        .filter("progress > 0 OR leg_no = 1")
        .withColumn("point_no", F.row_number().over(route_window))
        .select(*ROUTE_KEYS, "point_no", "stop_id", *VEHICLE, "pings", "leg_learnt")
    )
    eligible_positions = Lookup(
        _match_drives_to_inferred_legs(en_route_positions, slot_legs, points),
        _DRIVE_KEYS,
    ).join(en_route_positions)
    path_samples = _interpolate_path(
        slot_legs.select("pattern", *_LEG_KEYS).distinct().join(points, _LEG_KEYS),
        corridor_m / 2,
    )
    off_path = anti_join_within_radius(
        eligible_positions, path_samples, VEHICLE, corridor_m, ["pattern"]
    )
    return RouteShapes(paths, _detect_detours(off_path))


def _get_most_common_pattern_legs(slot_legs: DataFrame) -> DataFrame:
    """Return the legs of each route's most common stop pattern, by trip count."""
    frequency_window = Window.partitionBy(*ROUTE_KEYS).orderBy(
        F.desc("trips"), "pattern"
    )
    return (
        slot_legs.groupBy(
            *ROUTE_KEYS, "pattern", "leg_no", "from_stop_id", "to_stop_id"
        )
        .agg(F.sum("trips").alias("trips"))
        .withColumn("rank", F.rank().over(frequency_window))
        .filter("rank = 1")
    )


def _match_drives_to_inferred_legs(
    en_route_positions: DataFrame, slot_legs: DataFrame, points: DataFrame
) -> DataFrame:
    """Match each drive to its slot's ``pattern`` with the fewest legs between the two stops.

    A match is kept only if all of those legs have an inferred shape. A drive spans multiple legs
    when the vehicle skipped stops or passed them without being observed.
    """
    slot_keys = ["line", "vehicle_id", "pattern"]
    start_legs = slot_legs.select(
        *slot_keys, "from_stop_id", F.col("leg_no").alias("first")
    )
    end_legs = slot_legs.select(*slot_keys, "to_stop_id", F.col("leg_no").alias("last"))
    return (
        en_route_positions.select(_DRIVE_KEYS)
        .distinct()
        .join(start_legs, ["line", "vehicle_id", "from_stop_id"])
        .join(end_legs, [*slot_keys, "to_stop_id"])
        .filter("first <= last")
        .groupBy(F.struct(_DRIVE_KEYS).alias("drive"), "vehicle_id")
        .agg(F.expr("min(struct(last - first, pattern, first, last)) AS way"))
        .selectExpr(
            "drive",
            "vehicle_id",
            "way.pattern",
            "explode(sequence(way.first, way.last)) AS leg_no",
        )
        .join(slot_legs, ["vehicle_id", "pattern", "leg_no"])
        .join(points.filter("progress = 0"), _LEG_KEYS)
        .groupBy("drive", "pattern")
        .agg(F.min("leg_learnt").alias("all_learnt"))
        .filter("all_learnt")
        .select("drive.*", "pattern")
    )


def _detect_detours(off_path: DataFrame) -> DataFrame:
    """Return drives with sustained off-path movement, excluding layovers and GPS jumps."""
    step_m = haversine_distance_m(PREVIOUS_POSITION, VEHICLE)
    return (
        with_previous(
            off_path, DUTY_KEYS, ["ping_ts"], _MAX_STEP_S, carry=[*VEHICLE, "ping_ts"]
        )
        .filter(step_m.between(_MIN_STEP_M, MAX_SPEED_MPS * F.col("gap_s")))
        .groupBy(*_LEG_KEYS, *DUTY_KEYS, "left_stop_at")
        .agg(
            F.min("previous_ping_ts").alias("started_at"),
            F.max("ping_ts").alias("ended_at"),
            *(F.percentile_approx(axis, 0.5).alias(axis) for axis in VEHICLE),
            F.sum(step_m).alias("off_path_m"),
            F.count("*").alias("steps"),
        )
        .filter(F.col("steps") >= _MIN_DETOUR_STEPS)
        .drop("left_stop_at", "steps")
    )


def _get_leg_endpoints(slot_legs: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return each line's legs with endpoint coordinates, null for stops without a valid position."""
    positions = get_stop_positions(timetable)
    return (
        slot_legs.groupBy(_LEG_KEYS)
        .agg(F.max("planned_s").alias("planned_s"))
        .join(positions.toDF("from_stop_id", *_FROM), "from_stop_id", "left")
        .join(positions.toDF("to_stop_id", *_TO), "to_stop_id", "left")
    )


def _get_positions_between_stops(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return vehicle positions between stops, with the previous and next observed stop."""
    positions = deduplicate_positions(pings, DUTY_KEYS)
    stop_event = F.when(
        F.col("stop_id").isNotNull(), F.struct("ping_ts", "line", "stop_id")
    )
    tagged_positions, metrics = checkpoint_with_metrics(
        match_stops(
            positions, get_slot_stop_positions(timetable, "line", "stop_id"), how="left"
        )
        .groupBy(positions.columns)
        .agg(F.min(stop_event).alias("at_stop")),
        count=F.count("*"),
    )
    num_partitions = estimate_sort_partitions(pings.sparkSession, metrics["count"])
    return (
        with_nearest_events(
            tagged_positions, DUTY_KEYS, "ping_ts", "at_stop", num_partitions
        )
        .filter(F.col("before.ping_ts") < F.col("after.ping_ts"))
        .select(
            *positions.columns,
            "before.line",
            F.col("before.stop_id").alias("from_stop_id"),
            F.col("after.stop_id").alias("to_stop_id"),
            F.col("before.ping_ts").alias("left_stop_at"),
        )
    )


def _infer_leg_points(en_route_positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each leg's two stops and the points inferred between them, at ``progress`` 0 to 1."""
    length_m = haversine_distance_m(_FROM, _TO)
    # A leg too long to cover in its scheduled time is a timetable error, so no path is inferred.
    is_feasible = length_m <= MAX_SPEED_MPS * (F.col("planned_s") + _CLOCK_STEP_S)
    binned_legs = legs.filter(is_feasible & (length_m > 0))
    binned_legs = binned_legs.withColumn("bins", F.ceil(length_m / _POINT_SPACING_M))
    from_start_m = haversine_distance_m(_FROM, VEHICLE)
    to_end_m = haversine_distance_m(VEHICLE, _TO)
    bin_no = F.least(
        F.floor(F.col("bins") * from_start_m / (from_start_m + to_end_m)),
        F.col("bins") - 1,
    )
    inferred_points = (
        Lookup(binned_legs, _LEG_KEYS)
        .join(en_route_positions)
        # Average per drive first so each drive has equal weight in a bin, regardless of dwell time.
        .groupBy(
            *_LEG_KEYS,
            ((bin_no + 0.5) / F.col("bins")).alias("progress"),
            *DUTY_KEYS,
            "left_stop_at",
        )
        .agg(
            *(F.avg(axis).alias(axis) for axis in VEHICLE), F.count("*").alias("pings")
        )
        .groupBy(*_LEG_KEYS, "progress")
        .agg(
            *(F.percentile_approx(axis, 0.5).alias(axis) for axis in VEHICLE),
            F.sum("pings").alias("pings"),
            F.count("*").alias("drives"),
        )
        .filter(F.col("drives") >= _MIN_DRIVES)
        .drop("drives")
    )
    stops = legs.selectExpr(
        *_LEG_KEYS,
        "stack(2, 0d, from_stop_id, from_lat, from_lon, 1d, to_stop_id, to_lat, to_lon) "
        "AS (progress, stop_id, lat, lon)",
    )
    return stops.unionByName(inferred_points, allowMissingColumns=True)


def _with_segments(points: DataFrame, max_segment_m: float) -> DataFrame:
    """Add the segment from each point to the next on its leg, and the ``leg_learnt`` flag."""
    leg_window = Window.partitionBy(_LEG_KEYS)
    progress_window = leg_window.orderBy("progress")
    has_coordinates = F.min(F.col("lat").isNotNull()).over(leg_window)
    has_pings = F.count("pings").over(leg_window) > 0
    segment_limit_m = F.when(has_pings, max_segment_m).otherwise(_POINT_SPACING_M)
    return (
        points.withColumns(
            {
                next_axis: F.lead(axis).over(progress_window)
                for axis, next_axis in zip(VEHICLE, _NEXT_POSITION)
            }
        )
        .withColumn(
            "piece_m",
            F.when(
                F.col("progress") < 1, haversine_distance_m(VEHICLE, _NEXT_POSITION)
            ),
        )
        .withColumn(
            "leg_learnt",
            has_coordinates & (F.max("piece_m").over(leg_window) <= segment_limit_m),
        )
    )


def _interpolate_path(points: DataFrame, spacing_m: float) -> DataFrame:
    """Interpolate positions at most ``spacing_m`` apart along the segments of each ``pattern``.

    Positions are snapped to a grid of about ten metres to deduplicate shared segment endpoints.
    """
    return (
        points.withColumn("pieces", F.floor(F.col("piece_m") / spacing_m) + 1)
        .selectExpr("*", "explode(sequence(0, pieces)) AS piece")
        .selectExpr(
            "pattern",
            "rint(1e4 * (lat + (next_lat - lat) * piece / pieces)) / 1e4 AS lat",
            "pmod(next_lon - lon + 180, 360) - 180 AS eastward",
            "rint(1e4 * (lon + eastward * piece / pieces)) / 1e4 AS lon",
        )
        .drop("eastward")
        .distinct()
    )
