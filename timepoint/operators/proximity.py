"""Exact spatial searches implemented as equi-joins on grid cells.

Cells are cubes in earth-centred (ECEF) coordinates, so the poles and the antimeridian need no
special handling. Euclidean distance never exceeds great-circle distance and preserves its ordering,
so pruning cells by Euclidean distance never drops a match.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.geo import (
    Position,
    to_ecef,
    haversine_distance_m,
    find_nearest_place,
)
from timepoint.operators.joins import Lookup
from timepoint.operators.partitioning import repartition_across_cores
from timepoint.storage.workspace import checkpoint, materialize_with_count, materialize

_AXES = ("x", "y", "z")
_OTHER_POSITION = Position("other_lat", "other_lon")

# Margin on distance thresholds: well above floating-point error, well below any relevant distance.
_EPSILON_M = 1e-6

# Each grid coordinate is packed into 21 bits, enough to span the globe at this cell size.
_MIN_CELL_SIZE_M = 7

# Cells with more places than this are subdivided instead of being scanned linearly.
DENSE_CELL_THRESHOLD = 256
_SPLITS_PER_AXIS = 4


def find_nearest_within_radius(
    probes: DataFrame,
    id_columns: Sequence[str],
    probe_position: Position,
    places: DataFrame,
    name: str,
    place_position: Position,
    radius_m: float,
) -> DataFrame:
    """Return the ``name`` and ``distance_m`` of each probe's nearest place within the radius.

    Both are null if there is no such place. Ties are broken by the smallest name.
    """
    cell_size_m = _cell_size_for_radius(radius_m)
    indexed_places = (
        places.groupBy(*place_position)
        .agg(F.min(name).alias(name))
        .withColumns(to_ecef(place_position))
        .select(name, *place_position, _explode_nearby_cells(radius_m, cell_size_m))
    )
    indexed_probes = probes.withColumns(to_ecef(probe_position)).select(
        *id_columns, *probe_position, _cell_id(cell_size_m)
    )
    nearest = find_nearest_in_cell(
        indexed_probes,
        id_columns,
        probe_position,
        indexed_places,
        place_position,
        [name],
    )
    within_radius = F.col("distance_m") <= radius_m
    match_columns = (
        F.when(within_radius, F.col(column)).alias(column)
        for column in (name, "distance_m")
    )
    return nearest.select(*id_columns, *match_columns)


def find_nearest_in_cell(
    probes: DataFrame,
    id_columns: Sequence[str],
    probe_position: Position,
    places: DataFrame,
    place_position: Position,
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Find each probe's nearest place with the same ``cell``, which may be any join key.

    Probes must be unique by ``id_columns``, and places unique by position within a cell. Returns
    ``id_columns``, ``distance_m`` and the place's ``detail_columns``, which also break ties.

    Each probe is joined to a small array of its cell's places, which avoids re-aggregating probes.
    If any cell is dense, dense cells are first subdivided and the results of their subcells merged.
    """
    join_keys, places = ["cell"], checkpoint(places)
    if (
        has_dense_cells := not places.groupBy(join_keys)
        .count()
        .filter(f"count > {DENSE_CELL_THRESHOLD}")
        .isEmpty()
    ):
        probes, places = _subdivide_dense_cells(
            probes, id_columns, probe_position, places, place_position
        )
        join_keys.append("part")
    places_by_cell = places.groupBy(join_keys).agg(
        F.collect_list(F.struct(*place_position, *detail_columns)).alias("places")
    )
    nearest = find_nearest_place(
        "places", place_position, probe_position, detail_columns
    ).alias("found")
    matches = (
        Lookup(places_by_cell, join_keys)
        .join(probes, "left")
        .select(*id_columns, nearest)
    )
    if has_dense_cells:
        matches = matches.groupBy(*id_columns).agg(F.min("found").alias("found"))
    return matches.select(*id_columns, "found.*")


def anti_join_within_radius(
    probes: DataFrame,
    places: DataFrame,
    position: Position,
    radius_m: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the probes that have no place with the same ``keys`` within the radius."""
    cell_size_m = _cell_size_for_radius(radius_m)
    indexed_places = places.withColumns(to_ecef(position)).select(
        *keys,
        *_alias_as_other_position(position),
        _explode_nearby_cells(radius_m, cell_size_m),
    )
    indexed_probes = probes.withColumns(to_ecef(position)).select(
        *probes.columns, _cell_id(cell_size_m)
    )
    within_radius = haversine_distance_m(position, _OTHER_POSITION) <= radius_m
    return (
        Lookup(indexed_places, [*keys, "cell"])
        .join(indexed_probes, "left_anti", within_radius)
        .drop("cell")
    )


def pairs_within(
    places: DataFrame,
    name: str,
    position: Position,
    radius_m: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return all pairs of places with the same ``keys`` within the radius, as ``first`` < ``second``."""
    cell_size_m = _cell_size_for_radius(radius_m)
    ecef_places = places.withColumns(to_ecef(position))
    left = ecef_places.select(
        *keys, F.col(name).alias("first"), *position, _cell_id(cell_size_m)
    )
    right = ecef_places.select(
        *keys,
        F.col(name).alias("second"),
        *_alias_as_other_position(position),
        _explode_nearby_cells(radius_m, cell_size_m),
    )
    # A dense area yields far more pairs than it has places, so repartition across all cores first.
    repartitioned_left = repartition_across_cores(left, "first")
    distance = haversine_distance_m(position, _OTHER_POSITION)
    return (
        Lookup(right, [*keys, "cell"])
        .join(
            repartitioned_left,
            where=(F.col("first") < F.col("second")) & (distance <= radius_m),
        )
        .select(*keys, "first", "second", distance.alias("distance_m"))
    )


def build_proximity_graph(
    places: DataFrame, position: Position, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Build a compact graph with the same connectivity as linking all places within ``radius_m``.

    Returns the places with their ``node``, and the edges ``a``, ``b`` between nodes. A node is a
    grid cell small enough that all its places are within the radius of each other, so a dense area
    has few nodes and its pairs of places are never enumerated.
    """
    node_size_m = radius_m / math.sqrt(3) - _EPSILON_M
    if node_size_m < _MIN_CELL_SIZE_M:
        raise ValueError(f"a radius of {radius_m} metres is too small for the grid")
    cell_size_m = _cell_size_for_radius(radius_m) + node_size_m
    place_nodes = checkpoint(
        places.withColumns(to_ecef(position)).withColumn("node", _cell_id(node_size_m))
    )

    bounding_boxes = place_nodes.groupBy(F.col("node").alias("b")).agg(*_box())
    indexed_boxes = bounding_boxes.select(
        "*", _explode_nearby_cells(radius_m, cell_size_m, ("low_", "high_"))
    )
    probes = place_nodes.select(
        F.col("node").alias("a"), *position, *_AXES, _cell_id(cell_size_m)
    )
    is_candidate = (F.col("a") < F.col("b")) & (
        _distance_to_box_m() <= radius_m + _EPSILON_M
    )
    candidates = (
        Lookup(indexed_boxes, ["cell"])
        .join(probes, where=is_candidate)
        .select("a", "b", *position)
    )

    node_members = Lookup(
        place_nodes.select(
            F.col("node").alias("b"), *_alias_as_other_position(position)
        ),
        ["b"],
    )
    edges = node_members.join(
        candidates,
        "left_semi",
        haversine_distance_m(position, _OTHER_POSITION) <= radius_m,
    )
    return place_nodes.drop(*_AXES), edges.select("a", "b").distinct()


def _subdivide_dense_cells(
    probes: DataFrame,
    id_columns: Sequence[str],
    probe_position: Position,
    places: DataFrame,
    place_position: Position,
) -> tuple[DataFrame, DataFrame]:
    """Split cells into subcells (``part``) until none is dense; assign probes to candidate subcells.

    A subcell is pruned for a probe once a known place is closer than the subcell's bounding box.
    """
    join_keys = ["cell", "part"]
    probes = checkpoint(
        probes.withColumns(to_ecef(probe_position) | {"part": F.lit("")})
    )
    places = places.withColumns(to_ecef(place_position) | {"part": F.lit("")})
    extent = "greatest(high_x - low_x, high_y - low_y, high_z - low_z)"
    axis_buckets = (
        F.expr(
            f"least(floor(({axis} - low_{axis}) / {extent} * {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS - 1})"
        )
        for axis in _AXES
    )
    subcell_id = F.concat_ws("", "part", *axis_buckets)
    distance_to_sample = F.expr(
        "hypot(hypot(x - sample.x, y - sample.y), z - sample.z)"
    )
    final_probes, final_places = [], []
    while True:
        cell_stats = places.groupBy(*join_keys).agg(
            F.count("*").alias("places"), *_box()
        )
        dense_cells = cell_stats.filter(
            f"places > {DENSE_CELL_THRESHOLD} AND {extent} > 0"
        )
        cells_to_split, dense_cell_count = materialize_with_count(dense_cells)
        if not dense_cell_count:
            break
        dense_lookup = Lookup(cells_to_split, join_keys)
        final_probes.append(dense_lookup.join(probes, "left_anti"))
        final_places.append(dense_lookup.join(places, "left_anti"))
        split_places = materialize(
            dense_lookup.join(places).select(*places.columns, subcell_id.alias("finer"))
        )
        subcells = split_places.groupBy(*join_keys, "finer").agg(
            *_box(), F.min(F.struct(*_AXES)).alias("sample")
        )
        probes = materialize(
            Lookup(subcells, join_keys)
            .join(probes)
            .withColumn(
                "known_m",
                F.min(distance_to_sample).over(Window.partitionBy(*id_columns)),
            )
            .filter(_distance_to_box_m() <= F.col("known_m") + _EPSILON_M)
            .withColumn("part", F.col("finer"))
            .select(probes.columns)
        )
        places = split_places.withColumn("part", F.col("finer")).drop("finer")
    return (
        reduce(DataFrame.unionByName, final_probes, probes).drop(*_AXES),
        reduce(DataFrame.unionByName, final_places, places).drop(*_AXES),
    )


def _cell_size_for_radius(radius_m: float) -> float:
    """Return a cell size at which a sphere of this radius intersects at most two cells per axis."""
    return max(2.01 * radius_m, _MIN_CELL_SIZE_M)


def _alias_as_other_position(position: Position) -> list[Column]:
    return [F.col(name).alias(alias) for name, alias in zip(position, _OTHER_POSITION)]


def _cell_id_sql(point: Sequence[str], cell_size_m: float) -> str:
    x, y, z = (f"floor(({coordinate}) / {cell_size_m}d)" for coordinate in point)
    return f"shiftleft({x}, 42) + shiftleft({y}, 21) + {z}"


def _cell_id(cell_size_m: float) -> Column:
    return F.expr(_cell_id_sql(_AXES, cell_size_m)).alias("cell")


def _explode_nearby_cells(
    radius_m: float, cell_size_m: float, prefixes: Sequence[str] = ("", "")
) -> Column:
    """Explode to one row per cell that intersects a point or bounding box buffered by the radius.

    The buffered extent must be smaller than the cell size.
    """
    (low_prefix, high_prefix), buffer_m = prefixes, radius_m + _EPSILON_M
    bounds = [
        (f"{low_prefix}{axis} - {buffer_m}d", f"{high_prefix}{axis} + {buffer_m}d")
        for axis in _AXES
    ]
    corner_cells = ", ".join(
        _cell_id_sql(corner, cell_size_m) for corner in product(*bounds)
    )
    return F.expr(f"explode(array_distinct(array({corner_cells})))").alias("cell")


def _box() -> list[Column]:
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    return lower_bounds + [F.max(axis).alias(f"high_{axis}") for axis in _AXES]


def _distance_to_box_m() -> Column:
    dx, dy, dz = (
        f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)" for axis in _AXES
    )
    return F.expr(f"hypot(hypot({dx}, {dy}), {dz})")
