"""Infer trips and routes, which the timetable doesn't identify explicitly.

A slot starts a new trip after a service break, when it reverses to the previous stop group, or
when it completes a loop. If it has only one call at the turnaround, that call ends one trip and
starts the next. A route is one direction of a line, identified by its first and last stop.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.codes import stop_group
from timepoint.functions.times import DAY_S, format_clock_seconds
from timepoint.operators.partitioning import estimate_sort_partitions
from timepoint.plans.network.stops import MAX_HOP_S
from timepoint.sources.timetable import with_valid_clock

SLOT_KEYS = ("line", "vehicle_id")
TRIP_KEYS = (*SLOT_KEYS, "trip_no")
ROUTE_KEYS = ("line", "origin_stop_id", "terminus_stop_id")

_TRIP_NUMBERING_SCHEMA = "line bigint, vehicle_id string, clock bigint, next_clock bigint, trip_no int, shared boolean"

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_trip_calls(timetable: DataFrame) -> DataFrame:
    """Return each trip's calls (``clock``, ``stop_id``) with 1-based ``trip_no`` and ``call_no``.

    A ``shared`` call appears in both of its trips, with ``hands_over`` set in the earlier one.
    ``next_clock`` is the time of the slot's next call, or ``clock`` plus one day for its last call.
    Calls with the same ``clock`` stay in the same trip, ordered by stop ID.
    """
    num_partitions = estimate_sort_partitions(timetable.sparkSession, timetable.count())
    valid_calls = with_valid_clock(timetable).select(*SLOT_KEYS, "clock", "stop_id")
    calls = valid_calls.repartition(num_partitions, *SLOT_KEYS, "clock").distinct()
    # Aggregate first to limit each slot to one row per possible clock value.
    trip_numbers = (
        calls.groupBy(*SLOT_KEYS, "clock")
        .agg(F.min("stop_id").alias("stop_id"))
        .withColumn("group", stop_group("stop_id"))
        .repartition(num_partitions, *SLOT_KEYS)
        .groupBy(*SLOT_KEYS)
        .applyInArrow(_number_trips, _TRIP_NUMBERING_SCHEMA)
        .repartition(num_partitions, *SLOT_KEYS, "clock")
    )
    trip_window = Window.partitionBy(*TRIP_KEYS).orderBy("clock", "stop_id")
    # Force a sort-merge join: Spark estimates both sides from the compressed timetable files
    # and would otherwise broadcast one of them.
    return (
        calls.join(trip_numbers.hint("merge"), [*SLOT_KEYS, "clock"])
        .withColumn(
            "hands_over",
            F.expr("explode(if(shared, array(true, false), array(false)))"),
        )
        .withColumn("trip_no", F.col("trip_no") - F.col("hands_over").cast("int"))
        .repartition(num_partitions, *TRIP_KEYS)
        .withColumn("call_no", F.row_number().over(trip_window))
    )


def trips(calls: DataFrame) -> DataFrame:
    """Summarise each trip from :func:`build_trip_calls` with its first and last stop and time."""
    return calls.groupBy(*TRIP_KEYS).agg(
        F.min_by("stop_id", "call_no").alias("origin_stop_id"),
        F.max_by("stop_id", "call_no").alias("terminus_stop_id"),
        format_clock_seconds("min(clock)").alias("first_time"),
        format_clock_seconds("max(clock)").alias("last_time"),
        F.count("*").alias("calls"),
    )


def build_slot_legs(calls: DataFrame) -> DataFrame:
    """Build the stop-to-stop legs for each slot and ``pattern`` (stop sequence).

    Each leg has its route, a 1-based ``leg_no``, its maximum planned travel time, and the number
    of the slot's ``trips`` with that pattern.
    """
    trip_window = Window.partitionBy(*TRIP_KEYS)
    ordered_window = trip_window.orderBy("call_no")
    legs = calls.select(
        *SLOT_KEYS,
        F.min_by("stop_id", "call_no").over(trip_window).alias("origin_stop_id"),
        F.max_by("stop_id", "call_no").over(trip_window).alias("terminus_stop_id"),
        F.bit_xor(F.xxhash64("line", "call_no", "stop_id"))
        .over(trip_window)
        .alias("pattern"),
        F.col("call_no").alias("leg_no"),
        F.col("stop_id").alias("from_stop_id"),
        F.lead("stop_id").over(ordered_window).alias("to_stop_id"),
        (F.lead("clock").over(ordered_window) - F.col("clock")).alias("gap_s"),
    )
    return (
        legs.filter(F.col("to_stop_id").isNotNull())
        .groupBy(legs.columns[:-1])
        .agg(F.max("gap_s").alias("planned_s"), F.count("*").alias("trips"))
    )


def _number_trips(moments: pa.Table) -> pa.Table:
    moments = moments.sort_by("clock")
    clocks, stops, groups = (
        moments[name].to_pylist() for name in ("clock", "stop_id", "group")
    )
    start_mask, shared_mask = np.zeros((2, len(moments)), bool)
    for i, is_shared in _find_trip_boundaries(clocks, stops, groups):
        start_mask[i], shared_mask[i] = True, is_shared
    return (
        moments.select([*SLOT_KEYS, "clock"])
        .append_column("next_clock", [[*clocks[1:], clocks[-1] + DAY_S]])
        .append_column("trip_no", [1 + np.cumsum(start_mask, dtype=np.int32)])
        .append_column("shared", [shared_mask])
    )


def _find_trip_boundaries(
    clocks: Sequence[int], stops: Sequence[str], groups: Sequence[str]
) -> Iterator[tuple[int, bool]]:
    """Yield each subsequent trip's start index, and whether that call ends the previous trip."""
    origin = groups[0]
    prev_group = None
    seen_hops = set()
    for i in range(len(stops) - 1):
        group = groups[i]
        next_group = groups[i + 1]
        hop = (stops[i], stops[i + 1])
        if clocks[i + 1] - clocks[i] > MAX_HOP_S:
            yield i + 1, False
            origin = next_group
            prev_group = None
            seen_hops = set()
            continue
        is_turnaround = (
            next_group != group
            and prev_group is not None
            and (next_group == prev_group or group == origin)
        )
        if is_turnaround or hop in seen_hops:
            yield i, groups[i - 1] != group
            origin, prev_group, seen_hops = group, None, set()
        seen_hops.add(hop)
        prev_group = group if next_group != group else prev_group
