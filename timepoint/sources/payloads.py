"""Parse raw timetable API responses and flatten them into records.

A response is ``{"result": [{"values": [{"key": ..., "value": ...}, ...]}, ...]}``, and each element
of ``result`` is a record. A response counts as failed, and yields no records, if its body is
missing, is malformed or has no array under ``result``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.functions.jsontext import parse_json_permissive, parse_json_strict
from timepoint.operators.projection import with_columns_once
from timepoint.sources.tables import read_parquet, spread, table_path

# API field names, in order: stop group and post; the post's name, latitude, longitude and
# direction; their effective date; the line; the departure's brigade and stop time.
POST_KEYS = ("zespol", "slupek")
POST_DETAIL_FIELDS = ("nazwa_zespolu", "szer_geo", "dlug_geo", "kierunek")
VALID_FROM_FIELD = "obowiazuje_od"
POST_LINE_KEYS = (*POST_KEYS, "linia")
DEPARTURE_FIELDS = ("brygada", "czas")

_RECORDS_SCHEMA = "array<struct<values: array<struct<key: string, value: string>>>>"


class Landing(NamedTuple):
    """The three raw response tables produced by a timetable download.

    With ``inherit``, missing keys are forward-filled from earlier records in the same response.
    """

    stops: DataFrame
    lines: DataFrame
    departures: DataFrame
    inherit: bool = False

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        stops_path: str,
        lines_path: str,
        departures_path: str,
        inherit: bool = False,
    ) -> "Landing":
        """Read the responses from three Parquet paths."""
        payload_dfs = (
            read_parquet(spark, stops_path, schemas.STOP_PAYLOADS),
            read_parquet(spark, lines_path, schemas.LINE_PAYLOADS),
            read_parquet(spark, departures_path, schemas.DEPARTURE_PAYLOADS),
        )
        return cls(*(spread(df, "response_id") for df in payload_dfs), inherit)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the responses from the ``*_payloads`` tables in a data directory."""
        kinds = ("stop", "line", "departure")
        return cls.at(
            spark, *(table_path(data_dir, f"{kind}_payloads") for kind in kinds)
        )

    def stop_records(self, *extra_keys: str) -> DataFrame:
        """Return one row per listed version of a stop post."""
        return records(
            self.stops, (*POST_KEYS, *POST_DETAIL_FIELDS, *extra_keys), self.inherit
        )

    def line_records(self) -> DataFrame:
        """Return one row per line listed at a requested stop post."""
        return records(self.lines, ("linia",), self.inherit)

    def departure_records(self) -> DataFrame:
        """Return one row per departure for each requested stop post and line."""
        return records(self.departures, DEPARTURE_FIELDS, self.inherit)


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Add ``result``: the parsed array of records, or null for a failed response."""
    strict_result = parse_json_strict("body", f"result {_RECORDS_SCHEMA}")["result"]
    # The strict parser rejects the whole array if one element doesn't match the schema. Fall back
    # to parsing the body as a variant, whose cast nulls only the invalid element.
    permissive_result = parse_json_permissive("body", "result variant")[
        "result"
    ].try_cast(_RECORDS_SCHEMA)
    return with_columns_once(
        payloads, result=F.coalesce(strict_result, permissive_result)
    )


def records(
    payloads: DataFrame, keys: Sequence[str], inherit: bool = False
) -> DataFrame:
    """Return one row per record: response ID, request columns, ``record_no`` and a column per key.

    Duplicate keys resolve to the last entry. Missing keys are null or, with ``inherit``,
    forward-filled within the same response.

    Spark estimates the output size from the compressed responses and could broadcast far more data
    than intended. A merge hint makes joins shuffle unless the caller requests another strategy.
    """
    reverse_position_sql = "int(array_position(reverse(entries.key), '{}'))"
    entries = {
        key: F.expr(f"get(entries, size(entries) - {reverse_position_sql.format(key)})")
        for key in keys
    }
    flat_df = with_columns_once(_explode_entries(payloads), **entries)
    if inherit:
        window = Window.partitionBy("response_id").orderBy("record_no")
        flat_df = flat_df.withColumns(
            {key: F.last(key, ignorenulls=True).over(window) for key in keys}
        )
    flat_df = flat_df.withColumns({key: F.col(f"{key}.value") for key in keys})
    return flat_df.drop("entries", "record_count").hint("merge")


def forward_fill(payloads: DataFrame) -> DataFrame:
    """Return one row per record and key seen so far in its response, without a fixed key list.

    Missing keys are forward-filled by exploding each entry across the records up to that key's
    next entry. A window partition never spans more than one response.
    """
    entries = (
        _explode_entries(payloads)
        .select("*", F.posexplode("entries").alias("entry_no", "entry"))
        .select(
            "response_id",
            "record_no",
            "record_count",
            "entry_no",
            "entry.key",
            "entry.value",
        )
        .filter(F.col("key").isNotNull())
    )
    key_window = Window.partitionBy("response_id", "key").orderBy(
        "record_no", "entry_no"
    )
    fill_end = F.coalesce(F.lead("record_no").over(key_window) - 1, "record_count")
    return (
        entries.withColumn("holds_until", fill_end)
        .filter(F.col("holds_until") >= F.col("record_no"))
        .withColumn("holder", F.explode(F.sequence("record_no", "holds_until")))
        .select(
            "response_id",
            F.col("holder").alias("record_no"),
            F.col("key").alias("field_key"),
            F.col("value").alias("field_value"),
            (F.col("holder") > F.col("record_no")).alias("inherited"),
        )
    )


def _explode_entries(payloads: DataFrame) -> DataFrame:
    request_cols = [
        name for name in payloads.columns if name not in ("fetched_at", "body")
    ]
    return (
        parse_responses(payloads)
        .selectExpr(*request_cols, "result", "size(result) AS record_count")
        .selectExpr(*request_cols, "record_count", "posexplode(result) AS (at, record)")
        .selectExpr(
            *request_cols,
            "record_count",
            "at + 1 AS record_no",
            "record.values AS entries",
        )
    )
