"""Match pings to the stops of their own slot. Supports both batch and streaming pings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.arrays import offset_to_nearest
from timepoint.functions.codes import get_transport_mode
from timepoint.functions.geo import STOP, VEHICLE, chebyshev_distance_deg
from timepoint.functions.times import clock_seconds, second_of_day
from timepoint.operators.joins import Lookup

# A ping matches a stop if both coordinates differ by less than this (a few metres).
MATCH_TOLERANCE_DEG = 0.00005

# The grain at which delays are reported: one slot at one stop.
STOP_CALL_KEYS = ("vehicle_id", "stop_name", "stop_id", "line")

# Grid cell size as a multiple of the tolerance. At 16, about one stop in four spans several cells.
_GRID_CELL_SIZE = 16


def match_stops(
    pings: DataFrame,
    stops: DataFrame,
    tolerance_deg: float = MATCH_TOLERANCE_DEG,
    how: str = "inner",
    keys: Sequence[str] = ("vehicle_id",),
) -> DataFrame:
    """Join pings to the ``stops`` rows that have the same ``keys`` and lie within the tolerance.

    The join keys are the slot and grid cell, with each stop replicated to every cell within its
    tolerance. A ping is thus compared only with nearby stops, and a hot slot is spread across cells.
    """
    cell_size_deg = _GRID_CELL_SIZE * tolerance_deg
    buffer_deg = 1.01 * tolerance_deg

    def build_cell_id_sql(lat: str, lon: str) -> str:
        return f"xxhash64(floor(({lat}) / {cell_size_deg}d), floor(({lon}) / {cell_size_deg}d))"

    corner_cells = ", ".join(
        build_cell_id_sql(
            f"{STOP.lat} {lat_sign} {buffer_deg}d",
            f"{STOP.lon} {lon_sign} {buffer_deg}d",
        )
        for lat_sign, lon_sign in product("-+", repeat=2)
    )
    indexed_stops = stops.selectExpr(
        "*", f"explode(array_distinct(array({corner_cells}))) AS cell"
    )
    indexed_pings = pings.selectExpr("*", f"{build_cell_id_sql(*VEHICLE)} AS cell")
    within_tolerance = chebyshev_distance_deg(VEHICLE, STOP) < tolerance_deg
    return (
        Lookup(indexed_stops, [*keys, "cell"])
        .join_sparse(indexed_pings, how, within_tolerance)
        .drop("cell")
    )


def get_slot_stop_positions(timetable: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct stop positions of each slot, with any extra timetable columns."""
    return timetable.select("vehicle_id", *STOP, *extra_columns).distinct()


def collect_stop_schedules(timetable: DataFrame) -> DataFrame:
    """Collect the valid departure times per stop call and position into ``clocks`` (sorted seconds).

    A ping then matches a stop once instead of once per departure. The array is deduplicated, so its
    length is bounded by the number of possible clock times rather than the size of the timetable.
    """
    return (
        timetable.withColumn("clock", clock_seconds("stop_time"))
        .groupBy(*STOP_CALL_KEYS, *STOP)
        .agg(F.sort_array(F.collect_set("clock")).alias("clocks"))
        .filter(F.size("clocks") > 0)
    )


def compute_schedule_deviations(
    pings: DataFrame, timetable: DataFrame, tolerance_deg: float = MATCH_TOLERANCE_DEG
) -> DataFrame:
    """Return the seconds between each ping at a stop and the nearest scheduled departure.

    Pings are matched to stops by slot and transport mode. Clock times are measured from the start
    of the ping's own date. The deviation is absolute, so early and late count the same.
    """
    stop_schedules = collect_stop_schedules(timetable).withColumn(
        "topic", get_transport_mode("line")
    )
    return (
        match_stops(pings, stop_schedules, tolerance_deg, keys=["topic", "vehicle_id"])
        .withColumn("clock", second_of_day("ping_ts"))
        .select(
            *STOP_CALL_KEYS,
            "ping_ts",
            F.abs(offset_to_nearest("clocks", "clock")).alias("delay"),
        )
    )


def min_delay_by_key(delays: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the minimum ``delay`` per key."""
    return delays.groupBy(*keys).agg(F.min("delay").alias("delay"))
