"""Geospatial column expressions. Coordinates are in degrees and distances in metres."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The equatorial radius; all distances are measured on a sphere of this size.
EARTH_RADIUS_M = 6378137


class Position(NamedTuple):
    """A pair of latitude and longitude column names."""

    lat: str
    lon: str


VEHICLE = Position("lat", "lon")
STOP = Position("stop_lat", "stop_lon")


def is_valid_position(position: Position) -> Column:
    """Check that the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return F.expr(
        f"{position.lat} BETWEEN -90 AND 90 AND {position.lon} BETWEEN -180 AND 180"
    )


def chebyshev_distance_deg(a: Position, b: Position) -> Column:
    """Return the larger of the absolute latitude and longitude differences."""
    return F.expr(f"greatest(abs({a.lat} - {b.lat}), abs({a.lon} - {b.lon}))")


def haversine_distance_m(a: Position, b: Position) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    return F.expr(_haversine_sql(a, b))


def find_nearest_place(
    places_col: str,
    place_position: Position,
    origin: Position,
    extra_fields: Sequence[str],
) -> Column:
    """Return the nearest array element's ``distance_m`` and ``extra_fields``, which break ties."""
    distance_sql = _haversine_sql(
        origin, Position(*(f"place.{name}" for name in place_position))
    )
    fields_sql = ", ".join(
        [
            f"{distance_sql} AS distance_m",
            *(f"place.{name} AS {name}" for name in extra_fields),
        ]
    )
    return F.expr(f"array_min(transform({places_col}, place -> struct({fields_sql})))")


def to_ecef(position: Position) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y``, ``z`` in metres, continuous at poles and antimeridian."""
    return {
        "x": F.expr(
            f"{EARTH_RADIUS_M} * cos(radians({position.lat})) * cos(radians({position.lon}))"
        ),
        "y": F.expr(
            f"{EARTH_RADIUS_M} * cos(radians({position.lat})) * sin(radians({position.lon}))"
        ),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({position.lat}))"),
    }


def _haversine_sql(a: Position, b: Position) -> str:
    haversine = f"""
        pow(sin(radians({b.lat} - {a.lat}) / 2), 2)
        + cos(radians({a.lat})) * cos(radians({b.lat}))
          * pow(sin(radians({b.lon} - {a.lon}) / 2), 2)
    """
    # Floating-point error can push the haversine just outside [0, 1].
    return f"""
        CASE WHEN {a.lat} + {a.lon} + {b.lat} + {b.lon} IS NOT NULL
             THEN 2 * {EARTH_RADIUS_M} * asin(sqrt(least(abs({haversine}), 1))) END
    """
