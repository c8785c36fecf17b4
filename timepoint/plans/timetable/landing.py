"""Query the raw landing tables before cleaning: downloaded records and pending requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.codes import composite_id, decimal_number
from timepoint.functions.times import parse_date
from timepoint.operators.joins import Lookup, full_outer_join
from timepoint.sources.payloads import (
    DEPARTURE_FIELDS,
    POST_LINE_KEYS,
    POST_KEYS,
    POST_DETAIL_FIELDS,
    VALID_FROM_FIELD,
    Landing,
    forward_fill,
    parse_responses,
)


def get_stop_records(landing: Landing) -> DataFrame:
    """Return every stop record with its response ID, record number and raw string values."""
    return landing.stop_records().select(
        "response_id", "record_no", *POST_KEYS, *POST_DETAIL_FIELDS
    )


def forward_fill_fields(landing: Landing) -> DataFrame:
    """Return one row per record and field for all responses, forward-filling missing keys."""
    payloads_by_kind = {
        "stop": landing.stops,
        "line": landing.lines,
        "departure": landing.departures,
    }
    stops, lines, departures = (
        forward_fill(payloads).select(F.lit(kind).alias("payload_kind"), "*")
        for kind, payloads in payloads_by_kind.items()
    )
    return stops.union(lines).union(departures)


def get_requested_departures(landing: Landing) -> DataFrame:
    """Return the departure records that have matching line and stop records."""
    posts = landing.stop_records().select(*POST_KEYS).distinct()
    post_lines = (
        landing.line_records()
        .select(*POST_LINE_KEYS)
        .distinct()
        .join(posts, list(POST_KEYS))
    )
    return (
        Lookup(post_lines, POST_LINE_KEYS)
        .join(landing.departure_records(), "left_semi")
        .select("response_id", "record_no", *POST_LINE_KEYS, *DEPARTURE_FIELDS)
    )


def join_stops_with_lines(
    landing: Landing, post_filter: Column | None = None
) -> DataFrame:
    """Return the full outer join of stop and line records.

    ``post_filter``, a predicate on stop group and post, is applied to both sides before the join.
    """
    stops = landing.stop_records().select(
        *POST_KEYS, *POST_DETAIL_FIELDS, F.lit(True).alias("has_stop")
    )
    lines = landing.line_records().select(
        *POST_LINE_KEYS, F.lit(True).alias("has_line")
    )
    if post_filter is not None:
        stops = stops.filter(post_filter)
        lines = lines.filter(post_filter)
    joined = full_outer_join(lines, stops, POST_KEYS)
    return joined.select(
        *POST_KEYS, *POST_DETAIL_FIELDS, "linia", "has_stop", "has_line"
    ).fillna(False)


def build_wide_timetable(landing: Landing) -> DataFrame:
    """Return the full outer join of stop, line and departure records."""
    departures = landing.departure_records().select(
        *POST_LINE_KEYS, *DEPARTURE_FIELDS, F.lit(True).alias("has_departure")
    )
    return (
        full_outer_join(departures, join_stops_with_lines(landing), POST_LINE_KEYS)
        .select(
            *POST_KEYS,
            *POST_DETAIL_FIELDS,
            "linia",
            *DEPARTURE_FIELDS,
            "has_stop",
            "has_line",
            "has_departure"
        )
        .fillna(False)
    )


def find_pending_requests(landing: Landing) -> DataFrame:
    """Return the follow-up requests for downloaded records that have no successful response."""
    lines = _find_unanswered_requests(
        "lines", landing.stop_records(), landing.lines, POST_KEYS
    )
    departures = _find_unanswered_requests(
        "departures", landing.line_records(), landing.departures, POST_LINE_KEYS
    )
    return departures.unionByName(lines, allowMissingColumns=True)


def build_stop_versions(landing: Landing) -> DataFrame:
    """Build an SCD Type 2 history of stop post names and positions from each date's last record."""
    version = F.struct(
        F.col("nazwa_zespolu").alias("stop_name"),
        decimal_number("szer_geo").alias("stop_lat"),
        decimal_number("dlug_geo").alias("stop_lon"),
    )
    # The window runs after deduplication to one row per post and date, so its partitions are small.
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("stop_id").orderBy("valid_from")
    )
    return (
        landing.stop_records(VALID_FROM_FIELD)
        .withColumns(
            {
                "stop_id": composite_id(*POST_KEYS),
                "valid_from": parse_date(VALID_FROM_FIELD),
            }
        )
        .dropna(subset=["stop_id", "valid_from"])
        .groupBy("stop_id", "valid_from")
        .agg(F.max_by(version, F.struct("response_id", "record_no")).alias("version"))
        .select("stop_id", "valid_from", valid_to.alias("valid_to"), "version.*")
    )


def _find_unanswered_requests(
    kind: str,
    expected_requests: DataFrame,
    payloads: DataFrame,
    request_keys: Sequence[str],
) -> DataFrame:
    responses = parse_responses(payloads).select(
        *request_keys, F.col("result").isNull().alias("failed")
    )
    return (
        expected_requests.select(*request_keys, F.lit(True).alias("due"))
        .dropna()
        .unionByName(responses, allowMissingColumns=True)
        .groupBy(*request_keys)
        .agg(
            F.max("due").alias("due"),
            F.count_if(~F.col("failed")).alias("answers"),
            F.count_if("failed").alias("failed_attempts"),
        )
        .filter(F.col("due") & (F.col("answers") == 0))
        .select(F.lit(kind).alias("request_kind"), *request_keys, "failed_attempts")
    )
