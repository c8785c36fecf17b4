"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.builders import SERVICE_DATE, at, departure, ping, write_tables
from timepoint.operators.joins import BROADCAST_LIMIT_SETTING
from timepoint.plans.operations.queries import (
    excess_wait_time,
    ping_stop_delays,
    trip_completion,
)
from timepoint.plans.reports import queries as reports
from timepoint.plans.timetable import editions
from timepoint.sources.pings import read_pings, filter_valid_pings
from timepoint.sources.tables import read_table
from timepoint.sources.timetable import read_timetable


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_call_dir(tmp_path):
    rows_by_table = {
        "ping_messages": [ping(at("08:00:00"))],
        "timetable": [departure("08:00:00")],
    }
    return write_tables(tmp_path, **rows_by_table)


def test_report_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(reports.tram_line_mean_delay(spark, sample_dir))
    for pushed_filter in (
        "EqualTo(store_name,tram)",
        "LessThan(delay,10000)",
        "LessThan(line,100)",
    ):
        assert pushed_filter in plan
    assert "ReadSchema: struct<store_name:string,line:bigint,delay:bigint>" in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        reports.line_worst_delays(spark, sample_dir)
    )
    assert "row_number(), 3, Partial" in plan_of(
        reports.worst_stops_per_line(spark, sample_dir)
    )


def test_downstream_filters_do_not_repeat_message_decoding(spark, sample_dir, plan_of):
    pings = read_pings(spark, sample_dir)
    filtered_plan = plan_of(filter_valid_pings(pings).filter("topic = 'bus'"))
    assert filtered_plan.count("RLIKE") == plan_of(pings).count("RLIKE")
    assert "EqualTo(topic,bus)" in filtered_plan


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_stop_matching_uses_single_equi_join_without_python_udfs(
    spark, sample_dir, plan_of, configure, threshold, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = plan_of(ping_stop_delays(spark, sample_dir))
    assert re.findall(
        r"^\(\d+\) (\w*(?:Join|Cartesian|Python)\w*)", plan, re.MULTILINE
    ) == [join]


def test_timetable_read_prunes_partitions_by_transport(
    spark, sample_dir, tmp_path, plan_of
):
    editions.write_timetable(read_table(spark, sample_dir, "timetable"), str(tmp_path))
    plan = plan_of(read_timetable(spark, str(tmp_path), "tram"))
    assert re.search(r"PartitionFilters: .*transport#\d+ = tram", plan)


def test_stop_times_are_not_auto_broadcast_based_on_file_size(
    spark, one_call_dir, plan_of, configure
):
    configure(BROADCAST_LIMIT_SETTING, "0")
    assert "Broadcast" not in plan_of(excess_wait_time(spark, one_call_dir))
    assert "Broadcast" not in plan_of(
        trip_completion(spark, one_call_dir, SERVICE_DATE)
    )
