"""Tests comparing column expressions with plain Python reference results."""

import datetime as dt
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, metres, collect_sorted_rows
from timepoint.functions import codes, times
from timepoint.functions.arrays import offset_to_nearest
from timepoint.functions.geo import STOP, VEHICLE, haversine_distance_m


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.UTC)


PARSING_CASES = {
    times.clock_seconds: {
        "00:00:00": 0,
        "23:59:59": 86399,
        "25:10:00": 90600,
        "99:59:59": 359999,
        **dict.fromkeys(
            ("7:15:00", "07:60:00", "07:15:00\n", " 07:15:00", "100:00:00", "", None)
        ),
    },
    times.parse_date: {
        "2024-02-29 00:00:00.0": dt.date(2024, 2, 29),
        **dict.fromkeys(("2023-02-29", "2024-2-9", " 2024-02-29", "2024", None)),
    },
    times.parse_feed_time: {
        "2024-02-29 07:15:00": utc(2024, 2, 29, 7, 15),
        "1969-12-31 23:59:59.9999999": utc(1969, 12, 31, 23, 59, 59),
        # This time falls in a daylight saving gap in the session time zone.
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ("2024-02-30 07:15:00", "2024-02-29 24:00:00", "2024-02-29T07:15:00")
        ),
        **dict.fromkeys(
            ("2024-02-29 07:15:00Z", "2024-02-29 07:15:00.", "2024-02-29", "now")
        ),
    },
    times.parse_instant: {
        "2024-03-10T02:30:00.999Z": utc(2024, 3, 10, 2, 30),
        "2024-03-01T00:30:00+01:00": utc(2024, 2, 29, 23, 30),
        "2024-02-29T07:15:00.5-00:30": utc(2024, 2, 29, 7, 45),
        **dict.fromkeys(
            ("2024-02-29T07:15:00", "2024-02-29 07:15:00Z", "2023-02-29T07:15:00Z")
        ),
        **dict.fromkeys(
            ("2024-02-29T07:15:00+0100", "2024-02-29T07:15:00+01:60", None)
        ),
    },
    codes.line_number: {
        "033": 33,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(("N58", "46B", " 33", "-1", "3.0", "9" * 19, "٣", "", None)),
    },
    codes.decimal_number: {
        "-36.44": -36.44,
        "044": 44.0,
        **dict.fromkeys(
            ("null", "44,2", "4e1", ".5", "5.", "+5", "NaN", "1d", "", None)
        ),
    },
    codes.stop_group: {"1001/01": "1001", "a/b/c": "a", "1001": "1001", "/01": ""},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsers_are_strict_and_never_raise(spark, configure, read, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    input_df = make_df(spark, "text string", zip(PARSING_CASES[read]))
    assert (
        dict(collect_sorted_rows(input_df.select("text", read("text"))))
        == PARSING_CASES[read]
    )


@pytest.mark.parametrize(
    "day", [(2021, 2, 28), (2024, 2, 28), (2024, 4, 30), (2024, 12, 31)]
)
def test_service_timestamps_roll_over_month_and_year_boundaries(spark, day):
    offsets_s = [0, 86399, 86400, 90600, 359999]
    timestamps = make_df(spark, "clock int", zip(offsets_s)).select(
        times.to_service_timestamp(dt.date(*day), F.col("clock"))
    )
    assert collect_sorted_rows(timestamps) == [
        (utc(*day) + dt.timedelta(seconds=offset),) for offset in offsets_s
    ]


def test_date_parts_and_iso_formatting_use_utc(spark):
    rng = Random(1)
    epochs = [-1, 0, *(rng.randrange(-(10**9), 4 * 10**9) for _ in range(300))]
    timestamps = sorted(
        utc(1970, 1, 1) + dt.timedelta(seconds=epoch) for epoch in epochs
    )
    parts = make_df(spark, "at timestamp", zip(timestamps)).select(
        times.format_iso_timestamp("at").alias("text"),
        times.utc_date("at"),
        times.utc_hour("at"),
    )
    assert collect_sorted_rows(parts.select("*", times.parse_instant("text"))) == [
        (f"{ts:%Y-%m-%dT%H:%M:%S}.000Z", ts.date(), ts.hour, ts) for ts in timestamps
    ]


def test_haversine_matches_great_circle_distance(spark):
    rng = Random(2)
    random_pairs = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180, 90, 180))
        for _ in range(200)
    ]
    expected_distances = {pair: metres(pair[:2], pair[2:]) for pair in random_pairs} | {
        (44.20005, -36.4, 44.2, -36.4): 5.566,
        (10.0, 20.0, 10.0, 20.0): 0.0,
        (0.0, 179.9999, 0.0, -179.9999): 22.264,
        (30.0, 40.0, -30.0, -140.0): 20037508.343,
    }
    schema = "lat double, lon double, stop_lat double, stop_lon double"
    pairs = make_df(spark, schema, [*expected_distances, (None, 20.0, 10.0, 20.0)])
    actual_distances = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            pairs.select("*", haversine_distance_m(VEHICLE, STOP))
        )
    }
    assert actual_distances.pop((None, 20.0, 10.0, 20.0)) is None
    assert actual_distances == pytest.approx(expected_distances, rel=1e-7, abs=1e-3)


def test_binary_search_finds_nearest_element(spark):
    rng = Random(3)
    cases = [
        (sorted(rng.sample(range(0, 200, 2), size)), rng.randrange(-10, 210))
        for size in list(range(1, 70)) * 4
    ]
    input_df = spark.createDataFrame(cases, "sorted array<int>, target bigint")
    result_df = input_df.select("*", offset_to_nearest("sorted", "target"))
    for elements, target, offset in collect_sorted_rows(result_df):
        assert target + offset == min(
            elements, key=lambda element: abs(element - target)
        )
