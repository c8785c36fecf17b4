"""Tests that per-task memory usage does not grow with input size."""

import re
import time
from glob import glob

import pytest

from tests.builders import (
    DEFAULT_POSITION,
    SERVICE_DATE,
    at,
    write_stream_file,
    departure,
    make_df,
    ping,
    make_ping_and_timetable_dfs,
    collect_sorted_rows,
)
from timepoint import schemas
from timepoint.operators import partitioning
from timepoint.plans.feed import quality
from timepoint.plans.network import trips
from timepoint.plans.operations import fleet, shapes
from timepoint.plans.timetable import gtfs
from timepoint.sources.broker import stream_messages
from timepoint.sources.pings import decode_pings
from timepoint.storage.workspace import get_checkpoint_dir
from timepoint.streaming import backlog, feed
from timepoint.streaming.runner import StreamRun, await_streams

MESSAGE_COUNT = 25_000


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a single-file message log of synthetic pings and return its directory."""
    source_dir = tmp_path_factory.mktemp("source")
    write_stream_file(source_dir, [ping(at(4 * i)) for i in range(MESSAGE_COUNT)])
    return str(source_dir)


@pytest.fixture
def ten_rows_per_task(monkeypatch):
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 10)


def fail_if_buffered(df, output_dir: str):
    """Coalesce to one task that fails unless it starts an output file before its input ends."""

    def yield_then_wait_for_output(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not glob(f"{output_dir}/**/part-*", recursive=True):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds back all its rows")
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(yield_then_wait_for_output, df.schema)


def test_backlog_is_written_without_buffering_all_rows(spark, source, tmp_path):
    staging_glob = f"{get_checkpoint_dir(spark)}/timepoint/_writing-*"
    messages_df = fail_if_buffered(spark.read.parquet(source), staging_glob)
    assert backlog.batch_by_arrival_time(messages_df, 12 * 3600, f"{tmp_path}/log") == 1
    assert spark.read.parquet(f"{tmp_path}/log").count() == MESSAGE_COUNT


def test_messages_are_archived_without_buffering_all_rows(spark, source, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    original_conf = spark.conf.getAll
    messages_df = fail_if_buffered(stream_messages(spark, source), archive_dir)
    await_streams(
        feed.start_archive(
            messages_df, archive_dir, StreamRun(f"{tmp_path}/checkpoint")
        )
    )
    assert spark.read.parquet(archive_dir).count() == MESSAGE_COUNT
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("count", [60, 120])
def test_duty_period_partitions_scale_with_ping_count(
    spark, ten_rows_per_task, capsys, count
):
    pings = [ping(at(i), fleet_no=str(i % 30)) for i in range(count)]
    duty_periods_df = fleet.compute_duty_periods(
        make_ping_and_timetable_dfs(spark, pings, [])[0]
    )
    duty_periods_df.explain()
    assert re.search(
        rf"\(fleet_no#\d+, period#\d+L?, {count // 10}\)", capsys.readouterr().out
    )
    assert collect_sorted_rows(duty_periods_df, "sightings") == [(count // 30,)] * 30


def test_positions_between_stops_partitions_scale_with_ping_count(
    spark, ten_rows_per_task, capsys
):
    pings = [
        ping(at(n), position=(DEFAULT_POSITION[0] + n % 2 / 100, DEFAULT_POSITION[1]))
        for n in range(69)
    ]
    positions_df = shapes._get_positions_between_stops(
        *make_ping_and_timetable_dfs(spark, pings, [departure("00:00:00")])
    )
    positions_df.explain()
    assert set(re.findall(r"period#\d+L?, (\d+)\)", capsys.readouterr().out)) == {"7"}
    assert collect_sorted_rows(positions_df, "left_stop_at") == [
        (at(n),) for n in range(0, 68, 2)
    ]


def make_timetable_with_slots(spark, num_slots: int):
    return make_df(
        spark,
        schemas.TIMETABLE,
        [departure("08:00:00", f"33/{n}") for n in range(num_slots)],
    )


def test_gtfs_export_partitions_scale_with_timetable_size(
    spark, ten_rows_per_task, tmp_path
):
    metadata = gtfs.FeedMetadata(
        "Made Up", "https://example.org", SERVICE_DATE, SERVICE_DATE
    )
    gtfs.export_feed(make_timetable_with_slots(spark, 80), str(tmp_path), metadata)
    assert len(glob(f"{tmp_path}/stop_times.txt/part-*")) == 8
    assert gtfs.read_departures(spark, str(tmp_path)).count() == 80


@pytest.mark.parametrize("slots", [60, 180])
def test_trips_per_partition_stay_bounded_as_timetable_grows(
    spark, ten_rows_per_task, slots
):
    trips_df = trips.trips(
        trips.build_trip_calls(make_timetable_with_slots(spark, slots))
    )
    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            partitioning.count_rows_per_partition(trips_df), "row_count"
        )
    ]
    assert sum(partition_sizes) == slots
    assert max(partition_sizes) <= 25


def test_validated_pings_are_written_without_buffering_all_rows(
    spark, source, tmp_path
):
    output_dir = f"{tmp_path}/validated"
    pings_df = decode_pings(fail_if_buffered(spark.read.parquet(source), output_dir))
    counts_df = quality.validate(pings_df, output_dir)
    assert collect_sorted_rows(counts_df, "verdict", "messages") == [
        ("ok", 3400),
        ("ok", 21_600),
    ]
