"""Tests for the GTFS export, read back with both the library and a standard CSV reader."""

import csv
import datetime as dt
import itertools
import shutil

import pytest

from tests.builders import DEFAULT_POSITION, departure, make_df, collect_sorted_rows
from tests.sql_check import expected
from timepoint import schemas
from timepoint.plans.timetable import gtfs
from timepoint.plans.timetable.queries import timetable_gtfs_export

FEED_DETAILS = gtfs.FeedMetadata(
    "Transit", "https://example.org", dt.date(2024, 3, 1), dt.date(2024, 6, 30)
)
SPECIAL_CHARS_TEXT = ' "Quay", \\north\r\n#2\t'


@pytest.fixture
def feed(spark, tmp_path):
    """Export a feed with a shuttle that reverses at B after midnight and single-stop bus trips."""
    rows = [
        departure("23:58:00", stop_id="A", name=SPECIAL_CHARS_TEXT),
        departure("24:00:00", stop_id="B", name="Zoo"),
        departure("24:02:00", stop_id="A", name=SPECIAL_CHARS_TEXT),
        departure("07:00:00", "100/1", "A", name=""),
        departure("09:00:00", "100/2", "B", name=""),
        departure("7:00", stop_id="unserved"),
    ]
    assert gtfs.export_feed(
        make_df(spark, schemas.TIMETABLE, rows), str(tmp_path), FEED_DETAILS
    ) == (1,)
    return tmp_path


def test_departures_round_trip_with_special_characters(spark, feed):
    assert collect_sorted_rows(gtfs.read_departures(spark, str(feed))) == [
        (
            33,
            "33/1",
            "A",
            "23:58:00",
            0,
            SPECIAL_CHARS_TEXT,
            *DEFAULT_POSITION,
            "33:33/1:1",
            1,
        ),
        (
            33,
            "33/1",
            "A",
            "24:02:00",
            0,
            SPECIAL_CHARS_TEXT,
            *DEFAULT_POSITION,
            "33:33/1:2",
            2,
        ),
        (33, "33/1", "B", "24:00:00", 0, "", *DEFAULT_POSITION, "33:33/1:2", 1),
        (
            100,
            "100/1",
            "A",
            "07:00:00",
            3,
            SPECIAL_CHARS_TEXT,
            *DEFAULT_POSITION,
            "100:100/1:1",
            1,
        ),
        (100, "100/2", "B", "09:00:00", 3, "", *DEFAULT_POSITION, "100:100/2:1", 1),
    ]


def test_feed_is_readable_by_standard_csv_reader(feed):
    def read_rows(table):
        for path in feed.glob(f"{table}.txt/*.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                yield from csv.DictReader(csv_file)

    assert {stop["stop_id"]: stop["stop_name"] for stop in read_rows("stops")} == {
        "A": SPECIAL_CHARS_TEXT,
        "B": "",
    }
    (service,) = read_rows("calendar")
    assert (service["sunday"], service["start_date"]) == ("1", "20240301")
    assert len(list(read_rows("stop_times"))) == 6


def test_detects_duplicate_ids(spark, feed):
    for index, path in enumerate(list(feed.glob("stops.txt/*.csv"))):
        shutil.copy(path, path.with_name(f"again-{index}.csv"))
    broken_references = gtfs.find_broken_references(spark, str(feed))
    assert collect_sorted_rows(broken_references) == [
        ("stop_id", "A", 2),
        ("stop_id", "B", 2),
    ]


def test_sample_feed_has_all_departures_and_no_trip_repeats_a_segment(
    spark, sample_dir
):
    key_columns = "line", "vehicle_id", "stop_id", "stop_time"
    exported_rows = collect_sorted_rows(
        timetable_gtfs_export(spark, sample_dir),
        "trip_id",
        "stop_sequence",
        *key_columns,
    )
    expected_rows = (
        expected(sample_dir, "clocked_timetable")
        .drop_null()
        .select(key_columns)
        .to_pylist()
    )
    assert sorted(row[2:] for row in exported_rows) == sorted(
        {tuple(row.values()) for row in expected_rows}
    )
    for _, trip in itertools.groupby(exported_rows, lambda row: row[0]):
        *_, stops, times = zip(*trip)
        assert list(times) == sorted(times)
        assert len(set(itertools.pairwise(stops))) == len(stops) - 1
