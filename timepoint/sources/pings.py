"""Decode vehicle position messages into typed pings. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.geo import VEHICLE, is_valid_position
from timepoint.functions.jsontext import NUMBER, TEXT, with_json_fields
from timepoint.functions.times import parse_feed_time
from timepoint.operators.projection import with_columns_once
from timepoint.sources.tables import read_table, spread

# JSON fields of a position message, in the feed's serialization order.
PING_FIELDS = {
    "Lines": TEXT,
    "Lon": NUMBER,
    "VehicleNumber": TEXT,
    "Time": TEXT,
    "Lat": NUMBER,
    "Brigade": TEXT,
}

# Seconds that a vehicle's clock may run ahead of the broker's before it is considered invalid.
CLOCK_SKEW_TOLERANCE_S = 60


def decode_pings(messages: DataFrame) -> DataFrame:
    """Add ``vehicle_id``, ``fleet_no``, ``ping_ts``, ``lat``, ``lon`` and ``readable``.

    No messages are dropped: unparseable fields become null. ``vehicle_id`` is the scheduled vehicle
    slot, taken from the message key; ``fleet_no`` identifies the physical vehicle.
    """
    selected_fields = ("VehicleNumber", "Time", "Lat", "Lon")
    return with_columns_once(
        with_json_fields(messages, "msg_value", PING_FIELDS, selected_fields),
        vehicle_id=F.col("msg_key").cast("string"),
        fleet_no=F.col("fields.VehicleNumber"),
        ping_ts=parse_feed_time("fields.Time"),
        lat=F.col("fields.Lat"),
        lon=F.col("fields.Lon"),
        readable=F.col("fields").isNotNull(),
    ).drop("fields")


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the ``ping_messages`` table from a data directory."""
    return decode_pings(
        spread(read_table(spark, data_dir, "ping_messages"), "msg_offset")
    )


def filter_complete_pings(pings: DataFrame) -> DataFrame:
    """Keep pings that have a vehicle slot, a timestamp and both coordinates."""
    return pings.dropna(subset=["vehicle_id", "ping_ts", "lat", "lon"])


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Keep complete pings that also have a fleet number and a valid position."""
    return filter_complete_pings(pings).filter(
        F.col("fleet_no").isNotNull() & has_valid_position()
    )


def has_valid_position() -> Column:
    """Check that coordinates are in range and not (0, 0), which GPS units send without a fix."""
    return is_valid_position(VEHICLE) & ((F.col("lat") != 0) | (F.col("lon") != 0))


def ingestion_lag_seconds() -> Column:
    """Return seconds from event time to broker time; negative if the vehicle's clock is ahead."""
    return (F.unix_micros("broker_ts") - F.unix_micros("ping_ts")) / 1_000_000
