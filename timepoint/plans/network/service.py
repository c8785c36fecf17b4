"""Planned service metrics: headways, stop-to-stop links and centrality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.codes import stop_group
from timepoint.functions.times import format_clock_seconds
from timepoint.operators.graphs import pagerank
from timepoint.operators.medians import low_cardinality_median
from timepoint.operators.sequences import find_transitions
from timepoint.plans.network.stops import MAX_HOP_S, build_stop_hops
from timepoint.sources.timetable import with_valid_clock


def compute_planned_gaps(timetable: DataFrame) -> DataFrame:
    """Return each distinct ``clock`` per line and stop, with ``gap_s`` since the previous one."""
    # After deduplication, a window partition has at most one row per possible clock value.
    stop_window = Window.partitionBy("line", "stop_id").orderBy("clock")
    departures = (
        with_valid_clock(timetable).select("line", "stop_id", "clock").distinct()
    )
    return departures.withColumn(
        "gap_s", F.col("clock") - F.lag("clock").over(stop_window)
    )


def compute_planned_headways(timetable: DataFrame) -> DataFrame:
    """Compute the first and last departure and headway statistics per line and stop."""
    return (
        compute_planned_gaps(timetable)
        .groupBy("line", "stop_id")
        .agg(
            F.count("*").alias("departures"),
            format_clock_seconds("min(clock)").alias("first_time"),
            format_clock_seconds("max(clock)").alias("last_time"),
            F.min("gap_s").alias("min_gap_s"),
            low_cardinality_median("gap_s").alias("median_gap_s"),
            F.max("gap_s").alias("max_gap_s"),
        )
    )


def compute_planned_links(timetable: DataFrame) -> DataFrame:
    """Compute hop counts and planned travel times between consecutive stops on each line."""
    calls = (
        with_valid_clock(timetable)
        .select("line", "vehicle_id", "clock", "stop_id")
        .distinct()
    )
    return (
        build_stop_hops(calls, ["line", "vehicle_id"], "clock")
        .groupBy("line", "from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("hops"),
            F.min("gap_s").alias("min_planned_s"),
            F.avg("gap_s").alias("avg_planned_s"),
        )
    )


def get_stop_group_calls(timetable: DataFrame) -> DataFrame:
    """Return each slot's ``clock`` at each ``stop_group``, without deduplicating."""
    group = stop_group("stop_id").alias("stop_group")
    return with_valid_clock(timetable).select("vehicle_id", "clock", group)


def group_hops(calls: DataFrame) -> DataFrame:
    """Return each slot's ``source`` to ``target`` group hops, with ``leaves`` and ``arrives``."""
    return find_transitions(
        calls.distinct(), ["vehicle_id"], "clock", "stop_group", MAX_HOP_S
    ).select(
        "vehicle_id",
        F.col("previous_stop_group").alias("source"),
        F.col("stop_group").alias("target"),
        (F.col("clock") - F.col("gap_s")).alias("leaves"),
        F.col("clock").alias("arrives"),
    )


def compute_centrality(timetable: DataFrame) -> DataFrame:
    """Compute the PageRank of each stop group, weighting edges by scheduled hop count."""
    calls = get_stop_group_calls(timetable)
    nodes = calls.select(F.col("stop_group").alias("node")).distinct()
    edges = (
        group_hops(calls).groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    return pagerank(nodes, edges).withColumnRenamed("node", "stop_group")
