"""Physical vehicle metrics: distance travelled, slot assignments and standstill hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import (
    STOP,
    VEHICLE,
    Position,
    chebyshev_distance_deg,
    haversine_distance_m,
    is_valid_position,
)
from timepoint.functions.times import utc_date
from timepoint.operators.graphs import with_component
from timepoint.operators.partitioning import estimate_sort_partitions
from timepoint.operators.proximity import find_nearest_within_radius
from timepoint.operators.sequences import find_label_runs, with_previous
from timepoint.schemas import LOG_POSITION_COLUMNS
from timepoint.sources.pings import filter_valid_pings
from timepoint.storage.workspace import checkpoint, checkpoint_with_metrics, materialize

# Maximum plausible bus or tram speed; faster steps are treated as GPS jumps.
MAX_SPEED_MPS = 35

PREVIOUS_POSITION = Position("previous_lat", "previous_lon")

# Use half of a cell's eight neighbours so each pair of adjacent cells is found only once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def deduplicate_positions(pings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one valid position per key and second: the smallest latitude, then longitude."""
    return (
        filter_valid_pings(pings)
        .groupBy(*keys, "ping_ts")
        .agg(F.min(F.struct(*VEHICLE)).alias("position"))
        .select(*keys, "ping_ts", "position.*")
    )


def steps(pings: DataFrame, max_gap_s: int) -> DataFrame:
    """Pair each vehicle position with the previous one, if at most ``max_gap_s`` seconds apart."""
    vehicle_keys = ["fleet_no"]
    paired = with_previous(
        deduplicate_positions(pings, vehicle_keys),
        vehicle_keys,
        ["ping_ts"],
        max_gap_s,
        carry=VEHICLE,
    )
    return paired.filter(F.col("gap_s").isNotNull())


def compute_daily_distance(pings: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Compute distance, tracked time and mean speed per vehicle and day.

    GPS jumps and reporting gaps longer than ``max_gap_s`` are excluded.
    """
    is_valid_step = F.col("step_m") / F.col("gap_s") <= MAX_SPEED_MPS
    return (
        steps(pings, max_gap_s)
        .withColumn("step_m", haversine_distance_m(PREVIOUS_POSITION, VEHICLE))
        .groupBy("fleet_no", utc_date("ping_ts").alias("ping_date"))
        .agg(
            F.count_if(~is_valid_step).alias("jumps"),
            F.sum(F.when(is_valid_step, F.col("step_m")).otherwise(0)).alias(
                "distance_m"
            ),
            F.sum(F.when(is_valid_step, F.col("gap_s")).otherwise(0)).alias(
                "tracked_s"
            ),
        )
        .withColumn(
            "avg_speed_kmh", F.try_divide(3.6 * F.col("distance_m"), "tracked_s")
        )
    )


def compute_duty_periods(pings: DataFrame) -> DataFrame:
    """Return each contiguous period a vehicle reported under one slot, along with its next slot."""
    slots, metrics = checkpoint_with_metrics(
        pings.dropna(subset=["vehicle_id", "fleet_no", "ping_ts"])
        .groupBy("fleet_no", "ping_ts")
        .agg(F.min("vehicle_id").alias("vehicle_id"), F.lit(1).alias("sightings")),
        count=F.count("*"),
    )
    num_partitions = estimate_sort_partitions(pings.sparkSession, metrics["count"])
    return find_label_runs(
        slots,
        ["fleet_no"],
        "ping_ts",
        "vehicle_id",
        {"sightings": F.sum},
        num_partitions,
    ).select(
        "fleet_no",
        "started_at",
        "ended_at",
        "vehicle_id",
        "sightings",
        F.col("following.vehicle_id").alias("next_vehicle_id"),
    )


def find_nearest_stops(
    pings: DataFrame, timetable: DataFrame, radius_m: float
) -> DataFrame:
    """Find the nearest stop on any line within ``radius_m`` of each valid ping."""
    stops = timetable.filter(is_valid_position(STOP))
    valid_pings = filter_valid_pings(pings)
    return find_nearest_within_radius(
        valid_pings, LOG_POSITION_COLUMNS, VEHICLE, stops, "stop_id", STOP, radius_m
    )


def find_standstill_hotspots(
    pings: DataFrame,
    timetable: DataFrame,
    cells_per_degree: int = 2000,
    min_standing: int = 5,
    still_deg: float = 0.0001,
    max_gap_s: int = 60,
) -> DataFrame:
    """Find grid cells with frequent standstills but no stop, and cluster adjacent cells."""

    def to_grid_cells(df: DataFrame, position: Position) -> DataFrame:
        y, x = (F.floor(F.col(coord_col) * cells_per_degree) for coord_col in position)
        return df.select(F.struct(y.alias("y"), x.alias("x")).alias("node"))

    stationary_steps = steps(pings, max_gap_s).filter(
        chebyshev_distance_deg(PREVIOUS_POSITION, VEHICLE) < still_deg
    )
    dense_cells = materialize(
        to_grid_cells(stationary_steps, VEHICLE)
        .groupBy("node")
        .agg(F.count("*").alias("standing"))
        .filter(F.col("standing") >= min_standing)
        .join(to_grid_cells(timetable, STOP).distinct(), "node", "left_anti")
    )
    y, x = F.col("node.y"), F.col("node.x")
    neighbours = (
        F.struct((y + dy).alias("y"), (x + dx).alias("x"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(F.array(*neighbours)).alias("b")
    ).join(dense_cells.select(F.col("node").alias("b")), "b")
    cell_components = checkpoint(with_component(dense_cells, edges))
    hotspots = cell_components.groupBy("component").agg(
        F.min("node").alias("first"), F.sum("standing").alias("hotspot_standing")
    )
    return cell_components.join(hotspots, "component").select(
        y.alias("cell_y"),
        x.alias("cell_x"),
        "standing",
        F.col("first.y").alias("hotspot_y"),
        F.col("first.x").alias("hotspot_x"),
        "hotspot_standing",
    )
