"""Stop positions, hops between consecutive stops, and walking transfers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import STOP, is_valid_position
from timepoint.operators.graphs import with_component
from timepoint.operators.proximity import build_proximity_graph, pairs_within
from timepoint.operators.sequences import find_transitions
from timepoint.storage.workspace import checkpoint

# A longer gap between two calls is treated as a service break rather than a hop.
MAX_HOP_S = 900

MAX_WALK_M = 300


def build_stop_hops(
    calls: DataFrame, keys: Sequence[str], time_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Build ``from_stop_id`` to ``to_stop_id`` hops from each key's consecutive, distinct calls.

    Each row represents the later call, with the travel time in seconds as ``gap_s``.
    """
    hops = find_transitions(calls, keys, time_col, "stop_id", MAX_HOP_S, carry)
    return hops.withColumnsRenamed(
        {"previous_stop_id": "from_stop_id", "stop_id": "to_stop_id"}
    )


def get_stop_positions(timetable: DataFrame) -> DataFrame:
    """Return one valid position per stop, choosing the smallest latitude, then longitude."""
    return (
        timetable.filter(is_valid_position(STOP))
        .groupBy("stop_id")
        .agg(F.min(F.struct(*STOP)).alias("position"))
        .select("stop_id", "position.*")
    )


def find_walkable_pairs(timetable: DataFrame, walk_m: float = MAX_WALK_M) -> DataFrame:
    """Find all stop pairs within ``walk_m``, with the number of lines that serve both stops.

    The spatial self-join is keyed by layer: one global layer with all stops, plus one per line.
    A pair's shared line count is the number of per-line layers in which it appears.
    """
    global_layer = F.lit("all")
    stop_layers = (
        timetable.filter(is_valid_position(STOP))
        .withColumn(
            "layer", F.explode(F.array(global_layer, F.col("line").cast("string")))
        )
        .select("stop_id", "layer")
        .distinct()
    )
    layer_positions = checkpoint(
        stop_layers.join(get_stop_positions(timetable), "stop_id")
    )
    return (
        pairs_within(layer_positions, "stop_id", STOP, walk_m, keys=["layer"])
        .groupBy(F.col("first").alias("stop_a"), F.col("second").alias("stop_b"))
        .agg(
            F.min("distance_m").alias("distance_m"),
            F.count_if(F.col("layer") != global_layer).alias("shared_lines"),
        )
    )


def find_interchange_areas(
    timetable: DataFrame, walk_m: float = MAX_WALK_M
) -> DataFrame:
    """Assign stops to connected components of the walking graph, labelled by minimum stop ID."""
    nodes, edges = build_proximity_graph(get_stop_positions(timetable), STOP, walk_m)
    stop_components = checkpoint(
        with_component(nodes, edges).select("stop_id", "component")
    )
    stop_lines = (
        timetable.filter(is_valid_position(STOP)).select("stop_id", "line").distinct()
    )
    areas = (
        stop_components.join(stop_lines, "stop_id")
        .groupBy("component")
        .agg(
            F.min("stop_id").alias("area_id"),
            F.count_distinct("stop_id").alias("area_stops"),
            F.count_distinct("line").alias("area_lines"),
        )
    )
    return stop_components.join(areas, "component").drop("component")
