"""Tests that streaming output is independent of arrival order, batching, restarts and crashes."""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    make_delay_message,
    write_stream_file,
    departure,
    ping,
    collect_sorted_rows,
)
from tests.sql_check import assert_same_rows, expected
from timepoint import jobs, schemas
from timepoint.sources.broker import stream_messages
from timepoint.sources.tables import stream_parquet, table_path
from timepoint.sources.timetable import read_timetable
from timepoint.storage import files
from timepoint.streaming import (
    alerts,
    board,
    connections,
    feed,
    reports,
    sessions,
    tracking,
    words,
)
from timepoint.streaming.runner import StreamRun, await_streams


class StreamCase(NamedTuple):
    """A streaming test case: source table name, job and function that opens the output table."""

    source: str
    job: Callable
    open_table: Callable


def make_all_topics_job(start_stream):
    def job(spark, source, timetable, output, run):
        await_streams(start_stream(stream_messages(spark, source), output, run))

    return job


def connect(spark, source, timetable, output, run):
    jobs.follow_delays(spark, "connections", source, output, run)


def keep_board(spark, source, timetable, output, run):
    inputs = stream_messages(spark, source), read_timetable(spark, timetable)
    await_streams(board.start_board(*inputs, output, run))


def count_words(spark, source, timetable, output, run):
    texts_df = stream_parquet(spark, source, schemas.TEXTS, "doc_id")
    await_streams(words.start_word_counts(texts_df, output, run))


of_pings = partial(StreamCase, "ping_messages")
of_delays = partial(StreamCase, "delay_messages")

CASES = {
    "ping_decode_stream": of_pings(
        make_all_topics_job(feed.start_decoded_pings), feed.decoded_pings_table
    ),
    "ping_dedup_stream": of_pings(
        make_all_topics_job(feed.start_distinct_pings), feed.distinct_pings_table
    ),
    "vehicle_last_position_stream": of_pings(
        make_all_topics_job(feed.start_last_positions), feed.last_positions_table
    ),
    "vehicle_sessions_stream": of_pings(
        make_all_topics_job(sessions.start_sessions), sessions.sessions_table
    ),
    "running_best_delay_stream": of_pings(
        partial(jobs.track_schedule, table="best-delays", transports=["tram"]),
        tracking.best_delays_table,
    ),
    "delay_snapshot_stream": of_pings(
        partial(jobs.track_schedule, table="snapshot"), tracking.delay_snapshot_table
    ),
    "scheduled_time_distance_stream": of_pings(
        partial(jobs.track_schedule, table="due-distances"),
        tracking.due_distances_table,
    ),
    "departure_board_stream": of_pings(keep_board, board.board_table),
    "line_delay_window_stream": of_delays(
        make_all_topics_job(reports.start_line_windows), reports.line_windows_table
    ),
    "stop_punctuality_stream": of_delays(
        make_all_topics_job(reports.start_stop_report), reports.stop_report_table
    ),
    "delay_alert_stream": of_delays(
        make_all_topics_job(alerts.start_alerts), alerts.alerts_table
    ),
    "tram_bus_connection_stream": of_delays(connect, connections.connections_table),
    "word_count_stream": StreamCase("documents", count_words, words.word_counts_table),
}


def write_incremental_batches(data_dir, table, target_dir, num_batches=3):
    """Split a table into random batches, yielding each batch's index after writing it."""
    source_table = pq.read_table(table_path(data_dir, table))
    target_dir.mkdir()
    shuffled_indices = np.random.default_rng(1).permutation(source_table.num_rows)
    for batch_index, row_indices in enumerate(
        np.array_split(shuffled_indices, num_batches)
    ):
        pq.write_table(
            source_table.take(row_indices), target_dir / f"{batch_index}.parquet"
        )
        yield batch_index


@pytest.mark.parametrize("name", CASES)
def test_output_matches_reference_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, break_writes, name
):
    case = CASES[name]
    output = str(tmp_path / "output")
    run_job = partial(
        case.job,
        spark,
        source=str(tmp_path / "source"),
        timetable=table_path(awkward_dir, "timetable"),
        output=output,
        run=StreamRun(str(tmp_path / "checkpoint")),
    )
    for batch_index in write_incremental_batches(
        awkward_dir, case.source, tmp_path / "source"
    ):
        if batch_index == 1:
            break_writes("after")
            with pytest.raises(StreamingQueryException, match="planned failure"):
                run_job()
        else:
            run_job()
    assert_same_rows(case.open_table(spark, output).read(), expected(awkward_dir, name))


def a_delay(time, number, delay=400):
    return make_delay_message(
        time, delay, slot=f"133/{number}", stop_id=f"{number}/01", store="bus"
    )


def a_named_delay(time, number, delay=400):
    *metadata, value = a_delay(time, number, delay)
    return *metadata, value.replace(b"Quay", b"Quay %d" % number)


def a_ping(time, number, delay=None):
    return ping(time, fleet_no=str(number))


@pytest.mark.parametrize(
    ("name", "record", "days_read"),
    [
        ("stop_punctuality_stream", a_named_delay, 1),
        ("delay_alert_stream", partial(a_delay, delay=0), 2),
        ("tram_bus_connection_stream", a_delay, 1),
        ("vehicle_sessions_stream", a_ping, 2),
    ],
)
def test_late_record_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, name, record, days_read
):
    def process_batch(records):
        tram_records = [
            ("tramDelay", *rest) for _, *rest in records if "connection" in name
        ]
        write_stream_file(tmp_path / "source", records + tram_records)
        run_config = StreamRun(str(tmp_path / "checkpoint"))
        CASES[name].job(
            spark, str(tmp_path / "source"), None, str(tmp_path / "output"), run_config
        )

    def spy_read_folders(spark, schema, folders, root):
        partitions_read.update(re.findall(r"(bucket=\d+)/(\S*)", " ".join(folders)))
        return original_read(spark, schema, folders, root)

    process_batch(
        [record(at("12:00:00", days), n) for days in (0, 14, 28) for n in range(6)]
    )
    original_read = files.read_folders
    partitions_read = set()
    monkeypatch.setattr(files, "read_folders", spy_read_folders)
    process_batch([record(at("12:01:00", 14), 3, delay=300)])
    assert len({folder.name for folder in tmp_path.rglob("bucket=*")}) > 3
    assert (len(dict(partitions_read)), len(partitions_read)) == (1, days_read)


def test_board_applies_slot_delay_to_departures_until_stale(spark, tmp_path):
    times_by_slot = {
        "33/1": ["23:50:00", "24:05:00", "24:40:00"],
        "33/2": ["00:06:00", "00:07:00"],
    }
    rows = [
        departure(clock_time, slot)
        for slot, times in times_by_slot.items()
        for clock_time in times
    ]
    write_stream_file(tmp_path / "timetable", rows, schemas.TIMETABLE)
    paths = {name: str(tmp_path / name) for name in ("source", "timetable", "output")}

    def update_board(message):
        write_stream_file(tmp_path / "source", [message])
        run_config = StreamRun(str(tmp_path / "checkpoint"), run_limit_s=0)
        jobs.track_schedule(
            spark, "departure-board", **paths, run=run_config, name="board"
        )
        return collect_sorted_rows(
            spark.table("board"), "board_no", "vehicle_id", "live_delay", "expected_at"
        )

    assert update_board(ping(at("23:51:30"))) == [
        (1, "33/2", None, at("24:06:00")),
        (2, "33/1", 90, at("24:06:30")),
        (3, "33/2", None, at("24:07:00")),
    ]
    assert update_board(ping(at("24:21:31"), slot="9/9")) == [
        (1, "33/1", None, at("24:40:00"))
    ]


def test_archive_stores_raw_messages_exactly_once_and_can_be_replayed(
    spark, awkward_dir, tmp_path
):
    source, archive_dir, decoded_dir = (
        str(tmp_path / name) for name in ("source", "archive", "decoded")
    )
    for _ in write_incremental_batches(
        awkward_dir, "ping_messages", tmp_path / "source"
    ):
        run_config = StreamRun(str(tmp_path / "archiving"))
        await_streams(
            feed.start_archive(stream_messages(spark, source), archive_dir, run_config)
        )
    source_df = spark.read.parquet(source)
    assert collect_sorted_rows(
        spark.read.parquet(archive_dir), *source_df.columns
    ) == collect_sorted_rows(source_df)

    run_config = StreamRun(str(tmp_path / "replaying"))
    await_streams(
        feed.start_decoded_pings(
            stream_messages(spark, archive_dir), decoded_dir, run_config
        )
    )
    replayed_df = feed.decoded_pings_table(spark, decoded_dir).read()
    assert_same_rows(replayed_df, expected(awkward_dir, "ping_decode_stream"))


def test_deduplication_with_watermark_drops_late_pings(spark, tmp_path):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    for hours in ((1, 1, 9), (1, 2, 9, 10)):
        write_stream_file(
            tmp_path / "source", [ping(at(3600 * hour)) for hour in hours]
        )
        run_config = StreamRun(str(tmp_path / "checkpoint"))
        jobs.follow_pings(
            spark, "distinct", source, output, run_config, lateness="2 hours"
        )
    deduplicated = collect_sorted_rows(
        jobs.read_live(spark, "distinct", output), "ping_ts"
    )
    assert [time.hour for (time,) in deduplicated] == [1, 9, 10]


def test_complete_mode_writes_all_counts_in_each_micro_batch(spark, tmp_path):
    for text in ("a b", "b c"):
        write_stream_file(tmp_path / "source", [(0, text)], schemas.TEXTS)
    texts_df = stream_parquet(
        spark, str(tmp_path / "source"), schemas.TEXTS, "doc_id", 1
    )
    run_config = StreamRun(str(tmp_path / "checkpoint"))
    await_streams(
        words.start_word_counts(
            texts_df, str(tmp_path / "counts"), run_config, "complete"
        )
    )
    _, second_batch_dir = sorted(tmp_path.glob("counts/_data/write=*"))
    counts = collect_sorted_rows(
        spark.read.parquet(str(second_batch_dir)), "word", "word_count"
    )
    assert counts == [("a", 1), ("b", 2), ("c", 1)]


def test_named_table_is_queryable_while_stream_runs(spark, tmp_path):
    write_stream_file(tmp_path / "source", [])
    run_config = StreamRun(
        str(tmp_path / "checkpoint"), follow=True, interval="100 milliseconds"
    )
    messages_df = stream_messages(spark, str(tmp_path / "source"))
    query = feed.start_decoded_pings(
        messages_df, str(tmp_path / "table"), run_config, name="live_pings"
    )
    try:
        for ping_count in (1, 2):
            write_stream_file(tmp_path / "source", [ping(at(ping_count))])
            query.processAllAvailable()
            assert collect_sorted_rows(
                spark.sql("SELECT count(*) FROM live_pings")
            ) == [(ping_count,)]
    finally:
        query.stop()
