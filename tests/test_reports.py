"""Tests for report business rules, using datasets small enough to verify by hand."""

from tests.builders import at, doc, make_df, collect_sorted_rows
from timepoint import schemas
from timepoint.plans.reports import dashboards, distributions, punctuality


def test_reports_exclude_line_100_outliers_and_misclassified_lines(spark):
    docs = [
        doc(at(0), delay, f"{line}/1", store=store)
        for line in (99, 100, 101)
        for store in ("bus", "tram")
        for delay in (9999, 10000, None)
    ]
    reportable_df = punctuality.filter_reportable(
        make_df(spark, schemas.DELAY_DOCS, docs)
    )
    expected = [("bus", 101, 9999), ("tram", 99, 9999)]
    assert collect_sorted_rows(reportable_df, "store_name", "line", "delay") == expected


def test_waiting_vehicle_is_counted_once_with_minimum_delay(spark):
    waiting_docs = [doc(at(f"07:0{minute}:00"), 60 * minute) for minute in range(1, 6)]
    docs_df = make_df(
        spark, schemas.DELAY_DOCS, [*waiting_docs, doc(at("07:30:00"), 20, "33/2")]
    )
    assert collect_sorted_rows(punctuality.rank_most_punctual_stops(docs_df, 10)) == [
        ("Quay", 40.0, 1)
    ]
    assert collect_sorted_rows(punctuality.compute_hourly_profile(docs_df)) == [
        ("tram", 7, 2, 40.0)
    ]


def test_rolling_week_spans_seven_calendar_days(spark):
    docs = [doc(at(0), 181), doc(at(0, days=6), 180), doc(at(0, days=7), 0)]
    trend_df = dashboards.compute_on_time_trend(
        make_df(spark, schemas.DELAY_DOCS, docs)
    )
    assert [
        share
        for _, share in collect_sorted_rows(trend_df, "obs_date", "week_on_time_share")
    ] == [0, 0.5, 1]


def test_reports_handle_extreme_delays_without_overflow(spark):
    delays = [-(2**63), *range(10, 20), 2**63 - 1]
    docs = [doc(at(n), delay, stop_id=f"{n % 2}/01") for n, delay in enumerate(delays)]
    docs_df = make_df(spark, schemas.DELAY_DOCS, docs)
    anomalies = collect_sorted_rows(
        distributions.detect_anomalies(docs_df), "delay", "median_delay", "spread"
    )
    assert anomalies == [(2**63 - 1, 14, 3)]
    assert collect_sorted_rows(
        dashboards.compute_delay_growth_by_segment(docs_df), "runs"
    ) == [(5,), (5,)]
