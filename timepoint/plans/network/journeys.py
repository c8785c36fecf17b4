"""Reachability searches. Both expand by one ride per iteration, from all origins at once."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.codes import FIRST_BUS_LINE, stop_group
from timepoint.operators.joins import Lookup
from timepoint.operators.partitioning import repartition_across_cores
from timepoint.plans.network.service import get_stop_group_calls, group_hops
from timepoint.storage.workspace import (
    checkpoint,
    tidies_up,
    materialize_with_count,
    materialize_with_metrics,
    materialize,
)


@tidies_up
def earliest_arrivals(timetable: DataFrame, start_s: int, horizon_s: int) -> DataFrame:
    """Return the minimum ``travel_s`` between stop groups reachable within ``horizon_s``.

    Journeys start ``start_s`` seconds into the service date. Each iteration boards, as early as
    possible, every ride available from the groups whose arrival improved in the previous iteration,
    and follows it to its end. The search converges when no arrival time improves.
    """
    calls = get_stop_group_calls(timetable).filter(
        F.col("clock").between(start_s, start_s + horizon_s)
    )
    hops = checkpoint(_with_ride_number(group_hops(calls)))
    ride_keys = ["vehicle_id", "ride_no"]
    boardings = Lookup(
        hops.select(F.col("source").alias("group"), *ride_keys, "leaves"), ["group"]
    )
    alightings = Lookup(
        hops.select(*ride_keys, F.col("target").alias("group"), "arrives"), ride_keys
    )

    reached = hops.select(F.col("source").alias("origin")).distinct()
    reached = reached.withColumns({"group": F.col("origin"), "at": F.lit(start_s)})
    frontier = reached
    while True:
        # The join fans out heavily at hubs, so repartition by origin to use all cores.
        boarded = (
            boardings.join(
                repartition_across_cores(frontier, "origin"),
                where=F.col("leaves") >= F.col("at"),
            )
            .groupBy("origin", *ride_keys)
            .agg(F.min("leaves").alias("boarded"))
        )
        candidates = alightings.join(boarded, where=F.col("arrives") > F.col("boarded"))
        best_arrival = F.least(F.min("at"), F.min("arrives"))
        updated_arrivals = (
            candidates.select("origin", "group", "arrives")
            .unionByName(
                reached.select("origin", "group", "at"), allowMissingColumns=True
            )
            .groupBy("origin", "group")
            .agg(
                best_arrival.alias("at"),
                (~best_arrival.eqNullSafe(F.min("at"))).alias("improved"),
            )
        )
        reached, metrics = materialize_with_metrics(
            updated_arrivals, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            break
        frontier = reached.filter("improved")
    return reached.filter(F.col("origin") != F.col("group")).select(
        F.col("origin").alias("origin_group"),
        F.col("group").alias("reached_group"),
        (F.col("at") - start_s).alias("travel_s"),
    )


@tidies_up
def rides_to_tram(timetable: DataFrame) -> DataFrame:
    """Return each stop group's minimum ``rides`` to a tram-served group, and that ``tram_group``.

    Runs a breadth-first search over the bipartite graph of groups and slots, which avoids a
    self-join of each slot's groups.
    """
    is_tram = F.bool_or(F.col("line") < FIRST_BUS_LINE).alias("is_tram")
    group = stop_group("stop_id").alias("stop_group")
    calls = materialize(timetable.groupBy("vehicle_id", group).agg(is_tram))
    tram_groups = calls.filter("is_tram").select(
        "stop_group", F.col("stop_group").alias("tram_group")
    )
    levels = [tram_groups.distinct()]
    while True:
        min_tram_group = F.min("tram_group").alias("tram_group")
        slots = (
            calls.join(levels[-1], "stop_group")
            .groupBy("vehicle_id")
            .agg(min_tram_group)
        )
        candidates = (
            calls.join(slots, "vehicle_id").groupBy("stop_group").agg(min_tram_group)
        )
        # The graph is undirected, so visited neighbours can only be in the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        frontier, group_count = materialize_with_count(
            candidates.join(visited, "stop_group", "left_anti")
        )
        if not group_count:
            break
        levels.append(frontier)
    numbered_levels = (
        level.withColumn("rides", F.lit(rides)) for rides, level in enumerate(levels)
    )
    return (
        calls.select("stop_group")
        .distinct()
        .join(reduce(DataFrame.union, numbered_levels), "stop_group", "left")
        .select("stop_group", "rides", "tram_group")
    )


def _with_ride_number(hops: DataFrame) -> DataFrame:
    """Add a ``ride_no`` identifying each contiguous sequence of hops within a slot.

    A slot's hops don't overlap in time, so a window partition has at most one row per second of
    the horizon.
    """
    slot_window = Window.partitionBy("vehicle_id").orderBy("leaves")
    flagged_hops = hops.withColumn(
        "broken", F.col("source") != F.lag("target").over(slot_window)
    )
    return flagged_hops.withColumn(
        "ride_no", F.count_if("broken").over(slot_window)
    ).drop("broken")
