"""Builders for synthetic test rows and tables, and helpers for inspecting results."""

import datetime as dt
import itertools
import json
import math
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from timepoint import schemas
from timepoint.sources.pings import decode_pings
from timepoint.sources.tables import table_path

SERVICE_DATE = dt.date(2024, 2, 29)
MIDNIGHT = dt.datetime(2024, 2, 29, tzinfo=dt.UTC)
DEFAULT_POSITION = (44.2, -36.4)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count()


def at(clock: str | float, days: int = 0) -> dt.datetime:
    """Convert ``HH:MM:SS`` or seconds since the start of the service date to a UTC timestamp."""
    if isinstance(clock, str):
        hours, minutes, seconds = map(int, clock.split(":"))
        clock = hours * 3600 + minutes * 60 + seconds
    return MIDNIGHT + dt.timedelta(days=days, seconds=clock)


def format_clock_time(seconds: int) -> str:
    """Format seconds since the start of a service day as ``HH:MM:SS``."""
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in metres between two positions from their chord length."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6378137
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )


def departure(
    clock, slot="33/1", stop_id="1001/01", position=DEFAULT_POSITION, name="Quay"
) -> tuple:
    """Build a timetable row, deriving the line number from ``slot``."""
    return int(slot.split("/")[0]), name, *position, clock, slot, stop_id


def message(topic, key, value, arrival_time=MIDNIGHT, partition=0) -> tuple:
    """Build a broker message with the next unused offset."""
    key, value = (
        text.encode() if isinstance(text, str) else text for text in (key, value)
    )
    return topic, partition, next(_id_counter), arrival_time, key, value


def to_compact_json(fields: dict) -> str:
    """Serialize fields as compact JSON, matching the producers' format."""
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def make_ping_fields(
    time: dt.datetime, position=DEFAULT_POSITION, fleet_no="7001"
) -> dict:
    """Build a position message payload in the feed's field order."""
    return {
        "Lines": "33",
        "Lon": position[1],
        "VehicleNumber": fleet_no,
        "Time": f"{time:%Y-%m-%d %H:%M:%S}",
        "Lat": position[0],
        "Brigade": "1",
    }


def ping(
    time: dt.datetime,
    slot="33/1",
    position=DEFAULT_POSITION,
    fleet_no="7001",
    topic="tram",
) -> tuple:
    """Build a valid position message whose arrival time equals its event time."""
    return message(
        topic, slot, to_compact_json(make_ping_fields(time, position, fleet_no)), time
    )


def make_delay_fields(slot, name, stop_id, line, ts_text, delay) -> dict:
    """Build a delay message payload in the published field order."""
    field_names = (
        "vVehicleID",
        "busStopName",
        "busStopID",
        "line",
        "timestamp",
        "delay",
    )
    return dict(zip(field_names, (slot, name, stop_id, line, ts_text, delay)))


def doc(
    time: dt.datetime, delay, slot="33/1", stop_id="1001/01", store="tram"
) -> tuple:
    """Build a stored delay record with a unique ID."""
    line = int(slot.split("/")[0])
    ts_text = f"{time:%Y-%m-%dT%H:%M:%S}.000Z"
    return f"{next(_id_counter):08}", store, slot, "Quay", stop_id, line, ts_text, delay


def make_delay_message(
    time: dt.datetime, delay, slot="33/1", stop_id="1001/01", store="tram"
) -> tuple:
    """Build a broker message for a delay event."""
    fields = make_delay_fields(*doc(time, delay, slot, stop_id)[2:])
    return message(f"{store}Delay", slot, to_compact_json(fields), time)


def body(*records: dict | list[tuple]) -> str:
    """Build a JSON response body from records given as dicts or lists of key-value pairs."""
    entries = (
        record.items() if isinstance(record, dict) else record for record in records
    )
    result = [
        {"values": [{"value": v, "key": k} for k, v in pairs]} for pairs in entries
    ]
    return json.dumps({"result": result})


def response(*request_and_body: str | None) -> tuple:
    """Build a raw API response row with a unique ID."""
    return next(_id_counter), MIDNIGHT, *request_and_body


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a flat ``name type, ...`` schema."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ping_and_timetable_dfs(
    spark: SparkSession, pings, departures
) -> tuple[DataFrame, DataFrame]:
    """Build the decoded ping and timetable DataFrames used by most operations jobs."""
    pings_df = decode_pings(make_df(spark, schemas.MESSAGES, pings))
    return pings_df, make_df(spark, schemas.TIMETABLE, departures)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the input tables to ``data_dir`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            table_path(data_dir, name),
        )
    return str(data_dir)


def write_stream_file(
    source_dir: Path, rows: Iterable[tuple], schema: str = schemas.MESSAGES
) -> None:
    """Write a new Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), source_dir / f"{next(_id_counter):08}.parquet"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
