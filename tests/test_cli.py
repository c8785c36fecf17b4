"""Test the CLI workflows described in the README."""

import shlex
from pathlib import Path

import pytest

from tests.builders import write_stream_file, message, collect_sorted_rows
from tests.sql_check import assert_same_rows, expected
from timepoint import jobs
from timepoint.catalog import get_named_queries, get_public_functions
from timepoint.cli import main


@pytest.fixture
def timepoint(spark, capsys, sample_dir, tmp_path):
    """Return a CLI runner that expands the ``{data}`` and ``{work}`` paths and returns stdout."""
    download_args = " ".join(
        f"--{kind}s {sample_dir}/{kind}_payloads.parquet"
        for kind in ("stop", "line", "departure")
    )

    def run_command(command: str) -> str:
        main(
            shlex.split(
                command.format(data=sample_dir, work=tmp_path, download=download_args)
            ),
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_every_command_prints_help(capsys):
    commands = [[name.replace("_", "-")] for name in get_public_functions(jobs)]
    for command in [
        [],
        ["query"],
        *commands,
        *(["query", name] for name in get_named_queries()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])
        assert "usage: timepoint" in capsys.readouterr().out


def test_every_command_is_documented():
    repo_root = Path(__file__).parents[1]
    readme = (repo_root / "README.md").read_text("utf-8")
    query_docs = (repo_root / "docs" / "queries.md").read_text("utf-8")
    assert [
        name
        for name in get_public_functions(jobs)
        if name.replace("_", "-") not in readme
    ] == []
    assert [name for name in get_named_queries() if f"`{name}`" not in query_docs] == []


def test_end_to_end_from_timetable_import_to_report(
    spark, timepoint, sample_dir, tmp_path
):
    timepoint("import-timetable {download} --output {work}/timetable.parquet")
    timepoint(
        "stream-delays --transport tram --source {data}/ping_messages.parquet "
        "--timetable {work}/timetable.parquet --output {work}/delays --checkpoint {work}/tram"
    )
    timepoint(
        "store-delays --source {work}/delays --store {work}/delay_docs.parquet "
        "--checkpoint {work}/store"
    )
    timepoint(
        "insert-delay --store {work}/delay_docs.parquet --collection tram --delay 1"
    )
    timepoint("query tram_hourly_profile --data-dir {work} --save {work}/report")
    expected_df = spark.createDataFrame(expected(sample_dir, "punctuality_end_to_end"))
    expected_tram_df = expected_df.filter("store_name = 'tram'").select(
        "hour_of_day", "avg_delay"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), expected_tram_df.toArrow()
    )


def test_queries_read_only_the_current_timetable_version(
    spark, timepoint, sample_dir, tmp_path
):
    timepoint("import-timetable {download} --output {work}/timetable.parquet")
    timepoint(
        "import-timetable {download} --output {work}/timetable.parquet --overwrite"
    )
    timepoint("query timetable_anchor --data-dir {work} --save {work}/anchored")
    anchored_df = spark.read.parquet(f"{tmp_path}/anchored")
    assert anchored_df.count() == expected(sample_dir, "timetable_import").num_rows


def test_query_parameters_are_exposed_as_cli_options(timepoint):
    output = timepoint(
        "query timetable_anchor --data-dir {data} --service-date 2031-07-15 --show 1"
    )
    assert "2031-07-1" in output


def test_watch_topic_prints_messages_and_word_counts(timepoint, tmp_path):
    write_stream_file(
        tmp_path / "log",
        [message("notes", "k", "to and fro and to"), message("bus", "", "")],
    )
    assert "to and fro and to" in timepoint(
        "watch-topic --source {work}/log --topic notes"
    )
    assert "3 rows" in timepoint(
        "watch-topic --source {work}/log --topic notes --count-words"
    )


def test_read_live_returns_table_written_by_follow_delays(
    spark, timepoint, sample_dir, tmp_path
):
    timepoint(
        "follow-delays --table stop-report --source {data}/delay_messages.parquet "
        "--output {work}/stops --checkpoint {work}/checkpoint"
    )
    timepoint("read-live --table stop-report --path {work}/stops --save {work}/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_same_rows(report_df, expected(sample_dir, "stop_punctuality_stream"))


def test_validation_and_backfill_read_from_ping_archive(
    spark, timepoint, sample_dir, tmp_path
):
    timepoint(
        "follow-pings --table archive --source {data}/ping_messages.parquet "
        "--output {work}/archive --checkpoint {work}/checkpoint"
    )
    timepoint(
        "validate-pings --archive {work}/archive --output {work}/ok --save {work}/verdicts"
    )
    validation_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert_same_rows(validation_df, expected(sample_dir, "ping_validation"))
    timepoint(
        "backfill-delays --archive {work}/archive --timetable {data}/timetable.parquet "
        "--output {work}/signed"
    )
    signed_delays_df = spark.read.parquet(f"{tmp_path}/signed")
    assert signed_delays_df.count() == expected(sample_dir, "delay_backfill").num_rows


def test_stored_delays_can_be_merged_and_replayed(spark, timepoint, tmp_path):
    merge_command = "merge-delays --kind documents --source {data}/delay_docs.parquet --store {work}/store"
    assert "inserted" in timepoint(f"{merge_command} --delivery first")
    assert "inserted" not in timepoint(f"{merge_command} --delivery second")
    timepoint("replay-delays --store {data}/delay_docs.parquet --output {work}/replay")
    topics_df = spark.read.parquet(f"{tmp_path}/replay").select("topic").distinct()
    assert collect_sorted_rows(topics_df) == [("busDelay",), ("tramDelay",)]
