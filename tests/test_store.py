"""Tests for delay store maintenance, backfills and message quarantine."""

import datetime as dt

import pytest

from tests.builders import (
    SERVICE_DATE,
    at,
    make_delay_message,
    departure,
    doc,
    make_df,
    message,
    ping,
    make_ping_and_timetable_dfs,
    collect_sorted_rows,
)
from tests.sql_check import assert_same_rows, expected
from timepoint import schemas
from timepoint.functions.times import utc_date
from timepoint.plans.feed import quality
from timepoint.plans.operations.delays import backfill
from timepoint.plans.reports.punctuality import filter_reportable
from timepoint.plans.store.documents import DelayStore
from timepoint.plans.store.observations import ObservationStore
from timepoint.sources.pings import decode_pings, read_pings
from timepoint.sources.timetable import read_input_timetable
from timepoint.streaming.queries import delay_store_compaction


def test_inserting_partial_document_leaves_existing_files_unchanged(spark, tmp_path):
    store = DelayStore(spark, str(tmp_path))
    store.load(
        make_df(spark, schemas.DELAY_DOCS, [doc(at(0), 5), doc(at(0), 6, store="bus")]),
        "old",
    )
    old_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    new_ids = [store.insert("tram", stop_name="Quay", delay=7) for _ in range(2)]

    trams_df = store.read("tram")
    assert collect_sorted_rows(trams_df, "delay", "line") == [
        (5, 33),
        (7, None),
        (7, None),
    ]
    assert collect_sorted_rows(trams_df.filter("delay = 7"), "doc_id") == sorted(
        zip(set(new_ids))
    )
    assert all(path.read_bytes() == content for path, content in old_files.items())
    assert collect_sorted_rows(filter_reportable(store.read()), "delay") == [(5,)]


def test_read_prunes_partitions_by_collection_and_date(spark, tmp_path):
    store = DelayStore(spark, str(tmp_path))
    docs = [
        doc(at(0, days), days, store=store_name)
        for days in (0, 1)
        for store_name in ("bus", "tram")
    ]
    store.load(make_df(spark, schemas.DELAY_DOCS, docs), "documents")
    partition_df = store.read("bus", SERVICE_DATE)
    assert (
        collect_sorted_rows(partition_df, "store_name", "delay"),
        len(partition_df.inputFiles()),
    ) == ([("bus", 0)], 1)


def test_compaction_preserves_rows_and_limits_files_per_date(spark, sample_dir):
    summary = delay_store_compaction(spark, sample_dir).toArrow()
    assert_same_rows(summary.drop("data_files"), expected(sample_dir, "stored_by_date"))
    assert set(summary["data_files"].to_pylist()) <= {1, 2, 3, 4}


def test_insert_rejects_unknown_field(spark, tmp_path):
    with pytest.raises(ValueError, match="dealy"):
        DelayStore(spark, str(tmp_path)).insert("tram", dealy=7)


def test_interrupted_or_repeated_merge_creates_no_duplicates(
    spark, tmp_path, break_writes
):
    store = ObservationStore(spark, str(tmp_path))
    docs = [doc(at(1), 50), doc(at(1), 40), doc(at(2), 50), doc(at(3), None)]
    store.merge(make_df(spark, schemas.DELAY_DOCS, docs), "documents")
    # The last message is intentionally truncated.
    messages = [
        *(make_delay_message(at(n), 45) for n in (1, 2, 3)),
        message("tramDelay", None, '{"delay"'),
    ]
    messages_df = make_df(spark, schemas.MESSAGES, messages)

    break_writes("ok", "before")
    with pytest.raises(OSError, match="planned"):
        store.merge_messages(messages_df, "messages")
    merged_df = store.merge_messages(messages_df, "messages")
    expected_rows = [
        (at(1), 40, "unchanged"),
        (at(2), 45, "updated"),
        (at(3), 45, "inserted"),
    ]
    assert (
        collect_sorted_rows(merged_df, "observed_at", "delay", "outcome")
        == expected_rows
    )

    replayed_df = store.merge_messages(messages_df, "messages")
    assert set(collect_sorted_rows(replayed_df, "outcome")) == {("unchanged",)}
    assert collect_sorted_rows(store.observations.read(), "observed_at", "delay") == [
        row[:2] for row in expected_rows
    ]
    assert store.rejects.read().count() == 2


def test_backfill_overwrites_only_recomputed_service_dates(spark, tmp_path):
    def run_backfill(*ping_times):
        inputs = make_ping_and_timetable_dfs(
            spark, map(ping, ping_times), [departure("24:10:00")]
        )
        return collect_sorted_rows(
            backfill(*inputs, str(tmp_path)), "service_date", "signed_delay"
        )

    previous_date = SERVICE_DATE - dt.timedelta(days=1)
    assert run_backfill(at("00:09:00"), at("24:10:30")) == [
        (previous_date, -60),
        (SERVICE_DATE, 30),
    ]
    assert run_backfill(at("24:12:00")) == [(previous_date, -60), (SERVICE_DATE, 120)]


def test_daily_backfills_match_full_backfill(spark, sample_dir, tmp_path):
    pings_df = read_pings(spark, sample_dir)
    timetable_df = read_input_timetable(spark, sample_dir)
    dates = SERVICE_DATE, SERVICE_DATE + dt.timedelta(days=1)
    for date in dates:
        recent_df = pings_df.filter(utc_date("broker_ts") >= date)
        daily_df = backfill(recent_df, timetable_df, f"{tmp_path}/daily", date, date)
    full_df = backfill(pings_df, timetable_df, f"{tmp_path}/whole")
    assert collect_sorted_rows(daily_df) == collect_sorted_rows(
        full_df.filter(full_df["service_date"].between(*dates))
    )
    assert set(collect_sorted_rows(daily_df, "service_date")) == set(zip(dates))


def test_invalid_messages_are_quarantined_byte_for_byte(spark, tmp_path):
    # The invalid UTF-8 bytes are synthetic test data.
    messages = [
        ping(at(1)),
        message("tram", b"\xff", b"\x00\xfe"),
        ping(at(2), position=(0, 0)),
    ]
    messages_df = make_df(spark, schemas.MESSAGES, messages)
    quality.validate(decode_pings(messages_df), f"{tmp_path}/pings")
    accepted_df = quality.read_accepted(spark, f"{tmp_path}/pings")
    assert collect_sorted_rows(accepted_df, "vehicle_id", "ping_ts") == [
        ("33/1", at(1))
    ]
    quarantined = collect_sorted_rows(
        quality.read_quarantined(spark, f"{tmp_path}/pings")
    )
    assert quarantined == [(*messages[1], "unreadable"), (*messages[2], "bad_position")]


def test_lateness_profile_is_independent_of_offset_block_size(spark, awkward_dir):
    pings_df = read_pings(spark, awkward_dir)
    small_blocks_df = quality.compute_lateness_profile(
        pings_df, [30, 900], block_size=7
    )
    assert collect_sorted_rows(small_blocks_df) == collect_sorted_rows(
        quality.compute_lateness_profile(pings_df, [30, 900])
    )
