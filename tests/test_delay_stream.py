"""Tests for the delay streams and the store sink across micro-batches."""

import json
import time
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    make_delay_message,
    write_stream_file,
    departure,
    make_df,
    message,
    ping,
    collect_sorted_rows,
)
from tests.sql_check import assert_same_rows, expected
from timepoint import jobs, schemas
from timepoint.operators.joins import BROADCAST_LIMIT_SETTING
from timepoint.plans.store.documents import DelayStore
from timepoint.sources.broker import stream_messages
from timepoint.sources.delays import read_delay_docs
from timepoint.sources.payloads import Landing
from timepoint.sources.timetable import read_timetable
from timepoint.storage.live import AppendTable
from timepoint.streaming import backlog, delays, sinks
from timepoint.streaming.end_to_end import run_end_to_end
from timepoint.streaming.progress import ProgressLog
from timepoint.streaming.runner import (
    StreamRun,
    start_foreach_batch,
    start,
    get_state_store_defaults,
    await_streams,
)

DISTANT_POSITION = (45.0, -36.4)


@pytest.fixture
def places(tmp_path):
    """Return the paths and run config for a tram delay stream with departures at 07:00 and 24:10."""
    departures = [
        departure(stop_time) for stop_time in ("07:00:00", "24:10:00", "7:01")
    ]
    write_stream_file(tmp_path / "timetable", departures, schemas.TIMETABLE)
    paths = {
        name: str(tmp_path / name)
        for name in ("source", "timetable", "output", "progress")
    }
    return paths | {"run": StreamRun(str(tmp_path / "checkpoint"))}


@pytest.fixture
def run_on(spark, tmp_path, places):
    """Return a function that restarts the stream on new messages and returns all published delays."""

    def run_stream(*messages):
        write_stream_file(tmp_path / "source", messages)
        jobs.stream_delays(spark, "tram", **places)
        published = delays.read_published_delays(spark, places["output"])
        return [delay for (delay,) in collect_sorted_rows(published, "delay")]

    return run_stream


def test_one_minute_watermark_finalizes_rows_and_drops_late_pings(
    spark, run_on, places
):
    assert run_on(ping(at("07:00:10")), ping(at("07:01:10"))) == [10]
    before_watermark, at_watermark, after_watermark = (
        ping(at(f"07:00:{second:02}")) for second in (9, 10, 11)
    )
    assert run_on(
        before_watermark,
        at_watermark,
        after_watermark,
        ping(at("07:01:10")),
        ping(at("07:02:10")),
    ) == [10, 11, 70]
    assert run_on(ping(at("07:10:00"))) == [10, 11, 70, 130]

    progress = ProgressLog(spark, places["progress"]).read().filter("rows_read > 0")
    assert collect_sorted_rows(
        progress, "event_time_mark", "rows_read", "late_drops", "pending_rows"
    ) == [
        (None, 2, 0, 2),
        (at("07:00:10"), 5, 2, 3),
        (at("07:01:10"), 1, 0, 2),
    ]


def test_only_matched_pings_advance_watermark(run_on):
    later_ts = at("09:00:00")
    unmatched_pings = (
        ping(later_ts, position=DISTANT_POSITION),
        ping(later_ts, slot="33/2"),
        ping(later_ts, topic="bus"),
    )
    # The truncated message is synthetic test data.
    assert (
        run_on(
            ping(at("07:00:10")), message("tram", "33/1", '{"Lat":'), *unmatched_pings
        )
        == []
    )


def test_all_pings_advance_watermark_when_enabled(spark, tmp_path, places):
    write_stream_file(
        tmp_path / "source",
        [ping(at("07:00:10")), ping(at("09:00:00"), position=DISTANT_POSITION)],
    )
    inputs = stream_messages(spark, places["source"]), read_timetable(
        spark, places["timetable"]
    )
    finalized = delays.compute_finalized_delays(
        *inputs, delays.DelayRules(all_pings_advance_time=True)
    )
    table = AppendTable(spark, places["output"], "delay bigint")
    await_streams(sinks.start_append_sink(finalized, table, places["run"]))
    assert collect_sorted_rows(table.read()) == [(10,)]


def test_timetable_above_broadcast_limit_is_not_shuffled_per_batch(
    spark, tmp_path, places, configure, capsys
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    write_stream_file(tmp_path / "source", [ping(at("07:00:10")), ping(at("07:10:00"))])
    inputs = stream_messages(spark, places["source"]), read_timetable(
        spark, places["timetable"]
    )
    writer = delays.compute_finalized_delays(*inputs).writeStream.option(
        "path", places["output"]
    )
    query = start(spark, writer, places["run"])
    await_streams(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert plan.partition("SortMergeJoin")[2].count("Exchange") == 1
    assert collect_sorted_rows(spark.read.parquet(places["output"]), "delay") == [(10,)]


def test_published_delay_is_keyed_by_vehicle_id_with_second_precision(
    spark, run_on, places
):
    run_on(ping(at("23:40:02")), ping(at("23:59:00")))
    ((topic, key, value),) = collect_sorted_rows(
        spark.read.parquet(places["output"]), "topic", "msg_key", "msg_value"
    )
    assert (topic, key) == ("tramDelay", b"33/1")
    assert json.loads(value) == {
        "vVehicleID": "33/1",
        "busStopName": "Quay",
        "busStopID": "1001/01",
        "line": 33,
        "timestamp": "2024-02-29T23:40:02.000Z",
        "delay": 1798,
    }


def test_restart_after_post_publish_crash_produces_no_duplicates(run_on, break_writes):
    break_writes("ok", "after")
    with pytest.raises(StreamingQueryException, match="planned failure"):
        run_on(ping(at("07:00:10")), ping(at("07:01:10")))
    assert run_on(ping(at("07:10:00"))) == [10, 70]


def test_follow_mode_stops_at_run_limit_and_resumes(spark, tmp_path, places, run_on):
    write_stream_file(tmp_path / "source", [ping(at("07:00:10"))])
    start_time = time.monotonic()
    follow_overrides = {"run": replace(places["run"], follow=True, run_limit_s=1)}
    jobs.stream_delays(spark, "tram", **places | follow_overrides)
    assert time.monotonic() - start_time >= 1
    assert not spark.streams.active
    assert run_on(ping(at("07:10:00"))) == [10]


@pytest.mark.parametrize("follow", [False, True])
def test_batch_exceeding_run_limit_commits_and_no_new_batch_starts(
    spark, tmp_path, places, follow
):
    for second in range(2):
        write_stream_file(tmp_path / "source", [ping(at(second))])
    batch_sizes = []

    def process_slow_batch(batch_df, batch_id):
        time.sleep(1)
        batch_sizes.append(batch_df.count())

    run_config = replace(
        places["run"], follow=follow, interval="0 seconds", run_limit_s=0.5
    )
    query = start_foreach_batch(
        stream_messages(spark, places["source"], (), 1), process_slow_batch, run_config
    )
    assert await_streams(query).input_left
    assert (batch_sizes, query.isActive, query.exception()) == ([1], False, None)
    assert [commit.name for commit in tmp_path.glob("checkpoint/commits/[0-9]*")] == [
        "0"
    ]


def test_stopping_at_run_limit_terminates_stream_thread_cleanly(
    spark, tmp_path, places
):
    for second in range(2):
        write_stream_file(tmp_path / "source", [ping(at(second))])
    messages = stream_messages(spark, places["source"], (), 1)
    run_config = replace(places["run"], run_limit_s=0)
    java = spark._jvm.java
    original_stderr = java.lang.System.err
    captured_stderr = java.io.ByteArrayOutputStream()
    java.lang.System.setErr(java.io.PrintStream(captured_stderr))
    try:
        assert await_streams(
            start_foreach_batch(
                messages, lambda batch_df, _: batch_df.count(), run_config
            )
        ).input_left
    finally:
        java.lang.System.setErr(original_stderr)
    assert "Exception in thread" not in captured_stderr.toString()


def test_time_limited_runs_drain_backlog_and_report_completion(spark, tmp_path, places):
    for ping_time in ("07:00:10", "07:02:00", "07:04:00"):
        write_stream_file(tmp_path / "source", [ping(at(ping_time))])
    job_kwargs = places | {"run": replace(places["run"], run_limit_s=0, per_delivery=1)}
    # The last run has no input, but publishes the rows finalized by the previous run.
    input_left_flags = [
        jobs.stream_delays(spark, "tram", **job_kwargs).input_left for _ in range(4)
    ]
    assert input_left_flags == [True, True, True, False]
    assert collect_sorted_rows(
        delays.read_published_delays(spark, places["output"]), "delay"
    ) == [(10,), (120,)]


def test_each_time_limited_run_makes_progress_with_builtin_sink(
    spark, tmp_path, places
):
    for second in range(3):
        write_stream_file(tmp_path / "source", [ping(at(second))])
    run_config = replace(places["run"], run_limit_s=0, per_delivery=1)
    row_counts = [0]
    while jobs.follow_pings(
        spark, "archive", places["source"], places["output"], run_config
    ).input_left:
        row_counts.append(spark.read.parquet(places["output"]).count())
        assert row_counts[-1] >= len(row_counts) - 1
    assert spark.read.parquet(places["output"]).count() == 3


def test_each_arrival_window_becomes_one_batch_regardless_of_size(
    spark, tmp_path, places, monkeypatch
):
    monkeypatch.setattr(backlog, "_MESSAGES_PER_FILE", 4)
    pings = [ping(at(3600 * hour)) for hour in (5, 5, 1, *[3] * 10)]
    files_per_batch = backlog.batch_by_arrival_time(
        make_df(spark, schemas.MESSAGES, pings), 3600, places["source"]
    )
    messages = stream_messages(spark, places["source"], (), files_per_batch)
    batch_sizes = []
    await_streams(
        start_foreach_batch(
            messages,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            places["run"],
        )
    )
    assert (files_per_batch, batch_sizes) == (3, [1, 10, 2])


def test_cluster_with_two_initial_cores_defaults_to_200_state_partitions(spark, places):
    mock_spark = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    mock_spark.sparkContext.configure_mock(master="yarn", defaultParallelism=2)
    mock_spark.conf.get.return_value = None
    assert (
        get_state_store_defaults(mock_spark, places["run"])[
            "spark.sql.shuffle.partitions"
        ]
        == "200"
    )


def test_store_sink_retries_write_three_times(spark, tmp_path, places, break_writes):
    store = DelayStore(spark, places["output"])

    def store_delays(*new_delays):
        store_names = ("bus", "tram")
        messages = [
            make_delay_message(at(0), delay, store=name)
            for delay in new_delays
            for name in store_names
        ]
        write_stream_file(tmp_path / "source", messages)
        await_streams(
            delays.start_store_sink(places["source"], store, places["run"], pause_s=0)
        )
        return collect_sorted_rows(store.read(), "delay", "store_name")

    break_writes("before", "before", "after")
    assert store_delays(1) == [(1, "bus"), (1, "tram")]
    break_writes("before", "before", "before", "before")
    with pytest.raises(StreamingQueryException, match="planned failure"):
        store_delays(2)
    assert store_delays() == [(1, "bus"), (1, "tram"), (2, "bus"), (2, "tram")]


def test_end_to_end_pipeline_can_be_rerun_in_same_directory(
    spark, awkward_dir, tmp_path
):
    inputs = (
        Landing.in_folder(spark, awkward_dir),
        f"{awkward_dir}/ping_messages.parquet",
    )
    run_end_to_end(*inputs, str(tmp_path))
    initial_count = read_delay_docs(spark, str(tmp_path)).count()
    report = run_end_to_end(*inputs, str(tmp_path), overwrite=True)
    assert_same_rows(report, expected(awkward_dir, "punctuality_end_to_end"))
    assert read_delay_docs(spark, str(tmp_path)).count() == initial_count
