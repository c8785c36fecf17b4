"""Tests for importing, anchoring and refreshing the stored timetable."""

import datetime as dt
import logging

import pytest

from tests.builders import (
    SERVICE_DATE,
    at,
    body,
    departure,
    make_df,
    response,
    collect_sorted_rows,
    write_tables,
)
from tests.sql_check import assert_same_rows, expected
from timepoint import jobs, schemas
from timepoint.plans.timetable import cleaning, editions
from timepoint.plans.timetable.cleaning import TIMETABLE_COLUMNS
from timepoint.sources.payloads import Landing
from timepoint.sources.tables import read_table, table_path
from timepoint.sources.timetable import read_timetable


@pytest.fixture
def landing(spark, awkward_dir):
    return Landing.in_folder(spark, awkward_dir)


def test_download_retries_only_failed_requests(spark, tmp_path):
    # Stub the API with local files containing synthetic responses.
    stop = {
        "zespol": "1001",
        "nazwa_zespolu": "Quay",
        "szer_geo": "44.2",
        "dlug_geo": "-36.4",
    }
    (tmp_path / "stops").write_text(
        body(stop | {"slupek": "01"}, stop | {"slupek": "02"})
    )
    (tmp_path / "1001-01").write_text(body({"linia": "33"}, {"linia": "N#1"}))
    (tmp_path / "1001-01-33").write_text(body({"brygada": "1", "czas": "07:00:00"}))
    (tmp_path / "1001-01-N#1").write_text(body())
    (tmp_path / "1001-02-33").write_text(body({"brygada": "1", "czas": "08:00:00"}))
    endpoints = ("stops", "{zespol}-{slupek}", "{zespol}-{slupek}-{linia}")
    locations = (
        *(f"{tmp_path.as_uri()}/{endpoint}" for endpoint in endpoints),
        f"{tmp_path}/data",
    )

    assert collect_sorted_rows(jobs.download_timetable(spark, *locations, 2)) == [
        ("lines", "1001", "02", None, 1)
    ]
    (tmp_path / "1001-02").write_text(body({"linia": "33"}))
    assert collect_sorted_rows(jobs.download_timetable(spark, *locations, 2)) == []

    payloads = Landing.in_folder(spark, locations[-1])
    assert [
        len(set(collect_sorted_rows(responses_df, "response_id")))
        for responses_df in payloads[:3]
    ] == [1, 3, 3]
    expected_rows = [departure("07:00:00"), departure("08:00:00", stop_id="1001/02")]
    assert collect_sorted_rows(cleaning.build_timetable(payloads)) == expected_rows


def test_import_writes_parquet_partitioned_by_transport_mode(
    spark, landing, awkward_dir, tmp_path
):
    editions.import_timetable(landing, str(tmp_path))
    (edition_dir,) = tmp_path.glob("edition=*")
    combined_df = spark.read.parquet(str(edition_dir))
    assert_same_rows(combined_df, expected(awkward_dir, "timetable_import"))
    for transport, line_filter in (("bus", "line >= 100"), ("tram", "line < 100")):
        partition_df = spark.read.parquet(f"{edition_dir}/transport={transport}")
        assert collect_sorted_rows(partition_df) == collect_sorted_rows(
            combined_df.filter(line_filter), *TIMETABLE_COLUMNS
        )


@pytest.mark.parametrize(("inherit", "hours"), [(False, [7]), (True, [7, 8])])
def test_missing_brigade_is_forward_filled_only_when_enabled(
    spark, tmp_path, inherit, hours
):
    stop = {"zespol": "1001", "slupek": "01", "nazwa_zespolu": "Quay"}
    first_body = body(
        {"brygada": "1", "czas": "07:00:00"},
        {"czas": "08:00:00"},
        {"brygada": None, "czas": "09:00:00"},
        {"czas": "10:00:00"},
        {"brygada": "1", "czas": None},
    )
    bodies = first_body, body({"czas": "11:00:00"})
    write_tables(
        tmp_path,
        stop_payloads=[
            response(body(stop | {"szer_geo": "44.2", "dlug_geo": "-36.4"}))
        ],
        line_payloads=[response("1001", "01", body({"linia": "33"}))],
        departure_payloads=[response("1001", "01", "33", text) for text in bodies],
    )
    input_paths = (
        table_path(tmp_path, f"{kind}_payloads")
        for kind in ("stop", "line", "departure")
    )
    jobs.import_timetable(spark, *input_paths, f"{tmp_path}/timetable", inherit=inherit)
    imported_rows = collect_sorted_rows(
        read_timetable(spark, f"{tmp_path}/timetable"), *TIMETABLE_COLUMNS
    )
    assert imported_rows == [departure(f"{hour:02}:00:00") for hour in hours]


def test_replacing_existing_timetable_requires_overwrite(spark, tmp_path):
    old_rows, new_rows = (
        [departure(clock_time)] for clock_time in ("07:00:00", "08:00:00")
    )
    path = str(tmp_path)
    editions.write_timetable(make_df(spark, schemas.TIMETABLE, old_rows), path)
    with pytest.raises(FileExistsError, match="not empty"):
        editions.write_timetable(make_df(spark, schemas.TIMETABLE, new_rows), path)
    assert (
        collect_sorted_rows(read_timetable(spark, path), *TIMETABLE_COLUMNS) == old_rows
    )
    editions.write_timetable(
        make_df(spark, schemas.TIMETABLE, new_rows), path, overwrite=True
    )
    assert (
        collect_sorted_rows(read_timetable(spark, path), *TIMETABLE_COLUMNS) == new_rows
    )


def test_import_refuses_to_overwrite_unrelated_files(landing, tmp_path):
    (tmp_path / "notes.txt").write_text("not a timetable")
    with pytest.raises(FileExistsError, match="something other"):
        editions.import_timetable(landing, str(tmp_path), overwrite=True)


def test_audit_counts_match_imported_row_count(spark, sample_dir):
    landing = Landing.in_folder(spark, sample_dir)
    outcome_counts = dict(collect_sorted_rows(cleaning.audit_import(landing)))
    imported_count = cleaning.build_timetable(landing).count()
    assert outcome_counts["kept"] + outcome_counts["kept_bad_clock"] == imported_count


def test_anchoring_keeps_and_counts_rows_with_malformed_times(spark, tmp_path, caplog):
    write_tables(tmp_path, timetable=map(departure, ("25:10:00", "7:15", "")))
    output_path = str(tmp_path / "anchored")
    with caplog.at_level(logging.INFO, "timepoint"):
        jobs.anchor_timetable(
            spark, table_path(tmp_path, "timetable"), output_path, SERVICE_DATE
        )
    scheduled_times = collect_sorted_rows(
        spark.read.parquet(output_path), "scheduled_at"
    )
    assert scheduled_times == [(None,), (None,), (at("01:10:00", days=1),)]
    assert "2 of 3 departures" in caplog.text


def test_service_date_defaults_to_today(spark):
    start_date = dt.datetime.now(dt.UTC).date()
    anchored_df = cleaning.anchor(
        make_df(spark, schemas.TIMETABLE, [departure("12:00:00")])
    )
    ((scheduled_at,),) = collect_sorted_rows(anchored_df, "scheduled_at")
    assert start_date <= scheduled_at.date() <= dt.datetime.now(dt.UTC).date()


def test_refresh_recovers_from_write_failure_and_is_idempotent(
    spark, landing, awkward_dir, tmp_path, break_writes
):
    path = str(tmp_path / "timetable")
    old_df = read_table(spark, awkward_dir, "timetable")

    def read_current_rows():
        return collect_sorted_rows(read_timetable(spark, path), *TIMETABLE_COLUMNS)

    editions.write_timetable(old_df, path)
    break_writes("before")
    with pytest.raises(OSError, match="planned"):
        editions.refresh_timetable(landing, path, str(tmp_path / "interrupted"))
    assert read_current_rows() == collect_sorted_rows(old_df)

    editions.refresh_timetable(landing, path, str(tmp_path / "changes"))
    assert read_current_rows() == collect_sorted_rows(
        cleaning.build_timetable(landing).distinct()
    )

    rerun_changes_df = editions.refresh_timetable(
        landing, path, str(tmp_path / "repeated")
    )
    assert set(collect_sorted_rows(rerun_changes_df, "change_kind")) == {("kept",)}
    assert len(list(tmp_path.glob("timetable/edition=*"))) == 2
