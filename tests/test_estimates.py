"""Tests comparing approximate queries with exact results."""

import numpy as np
import pytest

from tests.builders import at, write_stream_file, ping, collect_sorted_rows
from tests.sql_check import expected
from timepoint.plans.feed.queries import ping_partition_sizes
from timepoint.plans.network.queries import stop_centrality
from timepoint.plans.reports.queries import (
    line_delay_percentiles,
    weekly_coverage_estimate,
)
from timepoint.streaming.queries import active_vehicles_estimate


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05)


def test_percentiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    docs = expected(data_dir, "timed_docs").to_pandas().query("delay < 10000")
    delays_by_line = dict(list(docs.groupby("line")["delay"]))
    actual_rows = collect_sorted_rows(line_delay_percentiles(spark, data_dir))
    assert [row[:2] for row in actual_rows] == [
        (line, len(delays)) for line, delays in delays_by_line.items()
    ]
    for line, _, *estimates in actual_rows:
        delays = delays_by_line[line]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays.values
            assert (delays < estimate).mean() <= quantile + 0.005
            assert (delays <= estimate).mean() >= quantile - 0.005


def test_weekly_coverage_counts_distinct_vehicle_stop_pairs(spark, data_dir):
    pair_columns = ["vehicle_id", "stop_id"]
    docs = expected(data_dir, "timed_docs").to_pandas(date_as_object=False)
    expected_rows = []
    for store, store_docs in docs.dropna(subset=[*pair_columns, "obs_date"]).groupby(
        "store_name"
    ):
        for date, day_docs in store_docs.groupby("obs_date"):
            week_docs = store_docs[
                (date - store_docs["obs_date"]).dt.days.between(0, 6)
            ]
            pair_counts = (
                approx_count(len(period_docs.drop_duplicates(pair_columns)))
                for period_docs in (day_docs, week_docs)
            )
            expected_rows.append((store, date.date(), len(day_docs), *pair_counts))
    assert (
        collect_sorted_rows(weekly_coverage_estimate(spark, data_dir)) == expected_rows
    )


def test_hourly_activity_counts_distinct_fleet_numbers_and_vehicle_ids(spark, data_dir):
    pings = expected(data_dir, "pings").to_pandas()
    expected_rows = [
        (
            *key,
            len(group),
            approx_count(group["fleet_no"].nunique()),
            approx_count(group["vehicle_id"].nunique()),
        )
        for key, group in pings.groupby(["topic", pings["broker_ts"].dt.floor("h")])
    ]
    assert (
        collect_sorted_rows(active_vehicles_estimate(spark, data_dir)) == expected_rows
    )


def test_centrality_matches_exact_pagerank(spark, data_dir):
    stop_times = (
        expected(data_dir, "clocked_timetable").to_pandas().dropna(subset="clock")
    )
    group_index = {
        group: index
        for index, group in enumerate(sorted(set(stop_times["stop_group"])))
    }
    adjacency = np.zeros((len(group_index), len(group_index)))
    for edge in expected(data_dir, "group_hops").to_pylist():
        adjacency[group_index[edge["source"]], group_index[edge["target"]]] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(len(group_index)) - 0.85 * transition_matrix.T,
        np.full(len(group_index), 0.15),
    )
    scores = dict(collect_sorted_rows(stop_centrality(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(group_index, exact_scores)), rel=0.01)


def test_partition_sizes_sum_to_table_row_count(spark, data_dir):
    sizes = dict(collect_sorted_rows(ping_partition_sizes(spark, data_dir)))
    assert sum(sizes.values()) == expected(data_dir, "pings").num_rows


def test_partition_sizes_reflect_archive_skew(spark, tmp_path):
    for count in (1, 7, 40):
        write_stream_file(tmp_path / "ping_messages.parquet", [ping(at(0))] * count)
    assert collect_sorted_rows(
        ping_partition_sizes(spark, str(tmp_path)), "row_count"
    ) == [(1,), (7,), (40,)]
