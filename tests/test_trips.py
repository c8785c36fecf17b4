"""Tests for trip segmentation, alignment and shape inference on synthetic data."""

import itertools
from random import Random

import numpy as np
import pytest

from tests.builders import (
    DEFAULT_POSITION,
    SERVICE_DATE,
    at,
    format_clock_time,
    departure,
    make_df,
    metres,
    ping,
    make_ping_and_timetable_dfs,
    collect_sorted_rows,
)
from timepoint import schemas
from timepoint.plans.network import journeys, trips
from timepoint.plans.operations import reliability, trip_matching
from timepoint.plans.operations.queries import trip_alignment
from timepoint.plans.operations.shapes import infer_shapes
from timepoint.plans.operations.trip_matching import align_visits


def place(north: float, east: float) -> tuple[float, float]:
    """Return ``DEFAULT_POSITION`` offset north and east, in hundredths of a degree."""
    return DEFAULT_POSITION[0] + north / 100, DEFAULT_POSITION[1] + east / 100


# The line serves A, B, C, with a turn between A and B. Trips start every 30 minutes from 20:00.
STOPS = {"A/01": place(0, 0), "B/01": place(1, 1), "C/01": place(1, 2)}
REGULAR_ROUTE = [place(0, 0), place(1, 0), place(1, 1), place(1, 1.5), place(1, 2)]
DIVERTED_ROUTE = [place(0, 0), place(0, 1), *REGULAR_ROUTE[2:]]
TRIP_STARTS_S = range(72000, 93600, 1800)
LEG_DURATION_S = 300
TIMETABLE = [
    departure(
        format_clock_time(start + LEG_DURATION_S * i),
        stop_id=stop_id,
        position=position,
    )
    for start in TRIP_STARTS_S
    for i, (stop_id, position) in enumerate(STOPS.items())
]


def interpolate_position(path, elapsed_s: float) -> tuple[float, float]:
    return tuple(
        float(np.interp(elapsed_s, range(0, 601, 150), axis)) for axis in zip(*path)
    )


def make_stop_pings(start_s: int) -> list[tuple]:
    stops = enumerate(STOPS.values())
    return [
        ping(at(start_s + LEG_DURATION_S * i), position=position)
        for i, position in stops
    ]


def drive(path, start_s: int, rng: Random) -> list[tuple]:
    pings = make_stop_pings(start_s)
    for elapsed_s in range(rng.randrange(1, 15), 2 * LEG_DURATION_S, 15):
        noise_deg = 0.05 if rng.random() < 0.02 else 4e-5
        position = [
            rng.gauss(degrees, noise_deg)
            for degrees in interpolate_position(path, elapsed_s)
        ]
        pings.append(ping(at(start_s + elapsed_s), position=position))
    return pings


def test_new_trip_starts_after_turnaround_or_layover(spark):
    stops_by_minute = {
        0: "A/1",
        2: "B/1",
        4: "C/1",
        6: "C/2",
        8: "B/2",
        10: "A/2",
        40: "D/1",
        42: "E/1",
    }
    rows = [
        departure(format_clock_time(60 * minute), stop_id=stop)
        for minute, stop in stops_by_minute.items()
    ]
    trips_df = trips.trips(
        trips.build_trip_calls(make_df(spark, schemas.TIMETABLE, rows * 2))
    )
    assert collect_sorted_rows(
        trips_df, "trip_no", "origin_stop_id", "terminus_stop_id", "calls"
    ) == [
        (1, "A/1", "C/1", 3),
        (2, "C/2", "A/2", 3),
        (3, "D/1", "E/1", 2),
    ]


def test_trip_segmentation_handles_reversals_and_loops(spark):
    expected_trips = {
        "A B A B A": ["A B", "B A", "A B", "B A"],
        "A B C B A": ["A B C", "C B A"],
        "A B/1 B/2 C": ["A B/1 B/2 C"],
        "A/1 B/1 B/2 A/2 A/1 B/1": ["A/1 B/1", "B/2 A/2", "A/1 B/1"],
        "A B C A B C A": ["A B C A", "A B C A"],
        "D A B C A B C A": ["D A B C A", "A B C A"],
    }
    rows = [
        departure(format_clock_time(120 * i), f"1/{stops}", stop_id)
        for stops in expected_trips
        for i, stop_id in enumerate(stops.split())
    ]
    calls_df = trips.build_trip_calls(make_df(spark, schemas.TIMETABLE, rows))
    call_rows = collect_sorted_rows(
        calls_df, "vehicle_id", "trip_no", "call_no", "stop_id"
    )
    actual_trips = {}
    for (vehicle_id, _), trip_rows in itertools.groupby(call_rows, lambda row: row[:2]):
        actual_trips.setdefault(vehicle_id.removeprefix("1/"), []).append(
            " ".join(row[3] for row in trip_rows)
        )
    assert actual_trips == expected_trips


def test_overnight_duty_is_fully_aligned_when_delay_exceeds_headway(spark):
    loop_stops = [(f"{i}/01", place(i, 0)) for i in range(10)]
    calls = [
        (50_400 + 60 * n, *loop_stops[n % 10], 700 * n // 1099) for n in range(1100)
    ]
    departures = [
        departure(format_clock_time(scheduled_s), "33/1", stop, position)
        for scheduled_s, stop, position, _ in calls
    ]
    pings = [
        ping(at(scheduled_s + delay), position=position)
        for scheduled_s, _, position, delay in calls
    ]
    aligned_df = align_visits(*make_ping_and_timetable_dfs(spark, pings, departures))
    expected_rows = [(at(scheduled_s), delay) for scheduled_s, _, _, delay in calls]
    assert (
        collect_sorted_rows(aligned_df, "scheduled_at", "signed_delay") == expected_rows
    )


@pytest.mark.parametrize("growth_s", [150, 380])
def test_increasingly_delayed_visits_are_not_matched_to_next_trip(spark, growth_s):
    delays = [growth_s * i for i in range(len(TRIP_STARTS_S))]
    pings = [
        stop_ping
        for start in map(sum, zip(TRIP_STARTS_S, delays))
        for stop_ping in make_stop_pings(start)
    ]
    off_duty_ping = ping(at("12:00:00"), position=STOPS["A/01"])
    aligned_df = align_visits(
        *make_ping_and_timetable_dfs(spark, [*pings, *pings, off_duty_ping], TIMETABLE)
    )
    actual_rows = collect_sorted_rows(
        aligned_df,
        "service_date",
        "trip_no",
        "stop_id",
        "signed_delay",
        "nearest_delay",
    )
    assert [row[:4] for row in actual_rows] == [(None, None, "A/01", None)] + [
        (SERVICE_DATE, trip_no, stop_id, delay)
        for trip_no, delay in enumerate(delays, 1)
        for stop_id in STOPS
    ]
    assert any(
        delay > 900 and nearest_delay < 0
        for *_, delay, nearest_delay in actual_rows[1:]
    )


def test_most_sample_visits_are_aligned_in_schedule_order(spark, sample_dir):
    visits_pdf = trip_alignment(spark, sample_dir).toArrow().to_pandas()
    aligned_pdf = visits_pdf.dropna(subset="scheduled_at").sort_values("left_at")
    assert len(aligned_pdf) > 0.9 * len(visits_pdf)
    for _, scheduled_times in aligned_pdf.groupby(["vehicle_id", "fleet_no"])[
        "scheduled_at"
    ]:
        assert scheduled_times.is_monotonic_increasing and scheduled_times.is_unique


@pytest.fixture(scope="module")
def shapes(spark):
    """Infer shapes from noisy GPS traces and a layover. Only the fifth trip is diverted."""
    rng = Random(1)
    paths = dict.fromkeys(TRIP_STARTS_S, REGULAR_ROUTE) | {
        TRIP_STARTS_S[4]: DIVERTED_ROUTE
    }
    traces = (drive(path, start, rng) for start, path in paths.items())
    layover_pings = [
        ping(at(TRIP_STARTS_S[0] + 900 + 30 * i), position=place(1.5 + i % 2 * 0.03, 2))
        for i in range(10)
    ]
    return infer_shapes(
        *make_ping_and_timetable_dfs(
            spark, itertools.chain(*traces, layover_pings), TIMETABLE
        )
    )


def test_inferred_path_follows_route_around_corner(shapes):
    points = collect_sorted_rows(shapes.paths, "point_no", "stop_id", "lat", "lon")
    assert [stop_id for _, stop_id, *_ in points if stop_id] == list(STOPS)
    true_path = [
        interpolate_position(REGULAR_ROUTE, elapsed_s) for elapsed_s in range(601)
    ]
    distances_m = np.array(
        [[metres(point[2:], position) for position in true_path] for point in points]
    )
    assert distances_m.min(axis=1).max() < 25
    assert distances_m.min(axis=0).max() < 100
    assert all(np.diff(distances_m.argmin(axis=1)) >= 0)


def test_only_diverted_trip_is_flagged_as_detour(shapes):
    ((*leg, started_at, ended_at),) = collect_sorted_rows(
        shapes.detours, "from_stop_id", "to_stop_id", "started_at", "ended_at"
    )
    assert leg == ["A/01", "B/01"]
    assert (
        at(TRIP_STARTS_S[4])
        < started_at
        < ended_at
        < at(TRIP_STARTS_S[4] + LEG_DURATION_S)
    )


def test_two_traces_yield_no_inferred_legs_or_detours(spark):
    pings = [
        *drive(REGULAR_ROUTE, TRIP_STARTS_S[0], Random(2)),
        *drive(REGULAR_ROUTE, TRIP_STARTS_S[1], Random(3)),
    ]
    paths_df, detours_df = infer_shapes(
        *make_ping_and_timetable_dfs(spark, pings, TIMETABLE)
    )
    assert collect_sorted_rows(paths_df, "stop_id", "leg_learnt") == [
        (stop_id, False) for stop_id in STOPS
    ]
    assert collect_sorted_rows(detours_df) == []


@pytest.fixture(scope="module")
def long_shapes(spark):
    """Infer shapes for two 19 km L-shaped routes from A to B; 33/2 takes the opposite corner, X.

    On one trip, vehicle 33/1 takes a two-hour detour along the route of 33/2. Its last scheduled
    leg is too long to be feasible.
    """
    stop_a = place(0, 0)
    stop_b = place(10, 10)
    stop_x = place(0, 10)
    stop_f = place(500, 0)
    schedules = {"33/1": {0: ("A", stop_a), 900: ("B", stop_b), 960: ("F", stop_f)}}
    schedules["33/2"] = {0: ("A", stop_a), 450: ("X", stop_x), 900: ("B", stop_b)}
    departures = [
        departure(format_clock_time(scheduled_s), vehicle_id, *stop)
        for vehicle_id, schedule in schedules.items()
        for scheduled_s, stop in schedule.items()
    ]

    def make_trip_pings(corner, vehicle_id, day, time_scale=1):
        path = [
            stop_a,
            *(np.add(corner, end) / 2 for end in (stop_a, corner, stop_b)),
            stop_b,
        ]
        return [
            ping(
                at(time_scale * elapsed_s, day),
                vehicle_id,
                interpolate_position(path, elapsed_s / 1.5),
                vehicle_id,
            )
            for elapsed_s in range(0, 901, 2)
        ]

    regular_routes = [(place(10, 0), "33/1"), (stop_x, "33/2")]
    pings = [
        row
        for route in regular_routes
        for day in range(5)
        for row in make_trip_pings(*route, day)
    ]
    return infer_shapes(
        *make_ping_and_timetable_dfs(
            spark, pings + make_trip_pings(stop_x, "33/1", 5, 8)[::5], departures
        )
    )


def test_long_leg_preserves_point_spacing_and_infeasible_leg_is_flagged(long_shapes):
    path_df = long_shapes.paths.where("terminus_stop_id = 'F'")
    *inferred_points, last_point = collect_sorted_rows(
        path_df, "point_no", "stop_id", "leg_learnt", "lat", "lon"
    )
    assert (inferred_points[-1][1:3], last_point[1:3]) == (("B", True), ("F", False))
    assert len(inferred_points) > metres(place(0, 0), place(10, 10)) / 61
    assert (
        max(metres(a[3:], b[3:]) for a, b in itertools.pairwise(inferred_points)) < 250
    )


def test_two_hours_on_another_route_variant_is_flagged_as_detour(long_shapes):
    ((vehicle_id, started_at, ended_at),) = collect_sorted_rows(
        long_shapes.detours, "vehicle_id", "started_at", "ended_at"
    )
    assert vehicle_id == "33/1"
    assert at(0, 5) < started_at < at("00:05:00", 5) < at("01:55:00", 5) < ended_at


def test_trip_outcome_depends_on_route_coverage(spark):
    cases = {
        "1/whole": (0, range(6), "run"),
        "1/late": (960, range(6), "run"),
        "1/passing unseen": (0, [0, 5], "run"),
        "1/not halting": (0, range(3), "run"),
        "1/abandoned": (0, range(3), "partial"),
        "1/parked": (0, [], "missed"),
        "1/silent": (0, [], "no_feed"),
    }
    departures = [
        departure(
            format_clock_time(36_000 + 180 * n), vehicle_id, f"{n}/01", place(n, 0)
        )
        for vehicle_id in cases
        for n in range(6)
    ]
    pings = [
        ping(at(time_s), "1/parked", place(9, 9))
        for time_s in range(35_000, 38_000, 300)
    ]
    pings += [
        ping(at(36_010 + 180 * n), "1/not halting", place(n + 0.1, 0)) for n in range(6)
    ]
    for vehicle_id, (delay, stops, _) in cases.items():
        pings += [
            ping(at(36_000 + 180 * n + delay), vehicle_id, place(n, 0)) for n in stops
        ]
    outcomes_df = reliability.compute_trip_outcomes(
        *make_ping_and_timetable_dfs(spark, pings, departures), SERVICE_DATE
    )
    expected_outcomes = {
        vehicle_id: outcome for vehicle_id, (*_, outcome) in cases.items()
    }
    assert (
        dict(collect_sorted_rows(outcomes_df, "vehicle_id", "outcome"))
        == expected_outcomes
    )


def test_punctual_line_has_no_excess_wait_with_partial_feed_coverage(spark):
    peak_starts = range(25_200, 32_400, 900)
    off_peak_starts = range(32_400, 72_000, 3600)
    departures = [
        departure(
            format_clock_time(start + LEG_DURATION_S * i),
            stop_id=stop_id,
            position=position,
        )
        for start in (*peak_starts, *off_peak_starts)
        for i, (stop_id, position) in enumerate(STOPS.items())
    ]
    pings = [
        stop_ping
        for offset_s in (0, 86_400)
        for start in peak_starts
        for stop_ping in make_stop_pings(offset_s + start)
    ]
    del pings[10]
    waits_df = reliability.compute_excess_waits(
        *make_ping_and_timetable_dfs(spark, pings, departures)
    )
    assert collect_sorted_rows(waits_df, "planned_wait_s", "excess_wait_s") == [
        (450, 0)
    ] * len(STOPS)


def test_missed_trip_is_reported_and_increases_excess_wait(spark):
    pings = [
        stop_ping
        for start in TRIP_STARTS_S
        if start != TRIP_STARTS_S[3]
        for stop_ping in make_stop_pings(start)
    ]
    input_dfs = make_ping_and_timetable_dfs(spark, pings, TIMETABLE)
    outcomes_df = reliability.compute_trip_outcomes(*input_dfs, SERVICE_DATE)
    assert collect_sorted_rows(
        outcomes_df.where("outcome <> 'run'"), "trip_no", "outcome"
    ) == [(4, "missed")]
    # Two in eleven passengers arrive during the doubled headway and wait 900 s longer on average.
    waits = collect_sorted_rows(
        reliability.compute_excess_waits(*input_dfs), "planned_wait_s", "excess_wait_s"
    )
    assert waits == [(900, pytest.approx(900 * 2 / 11))] * len(STOPS)


def test_running_time_review_flags_tight_and_slack_links(spark):
    pings = [
        ping(at(start + elapsed_s), position=position)
        for start in TRIP_STARTS_S
        for elapsed_s, position in zip(
            (0, LEG_DURATION_S + 31, 2 * LEG_DURATION_S), STOPS.values()
        )
    ]
    review_df = reliability.review_running_times(
        *make_ping_and_timetable_dfs(spark, pings, TIMETABLE)
    )
    assert collect_sorted_rows(review_df, "from_stop_id", "verdict") == [
        ("A/01", "tight"),
        ("B/01", "slack"),
    ]


def test_rides_to_tram_finds_shortest_path_along_long_chain(spark):
    bus_departures = [
        departure("07:00:00", f"{100 + link}/1", f"{group:03}/01")
        for link in range(24)
        for group in (link, link + 1)
    ]
    tram_departures = [
        departure("07:00:00", f"{line}/1", f"{24 * (line - 1):03}/02")
        for line in (1, 2)
    ]
    isolated_departure = departure("07:00:00", "900/1", "island")
    rides_df = journeys.rides_to_tram(
        make_df(
            spark,
            schemas.TIMETABLE,
            [*bus_departures, *tram_departures, isolated_departure],
        )
    )
    expected_rows = [
        (f"{group:03}", *min((group, "000"), (24 - group, "024")))
        for group in range(25)
    ]
    assert collect_sorted_rows(rides_df) == [*expected_rows, ("island", None, None)]


def test_candidate_departure_join_avoids_broadcast_for_large_network(spark, capsys):
    calls_df = spark.range(400_000).selectExpr(
        "id div 1000 AS line",
        "string(id div 200) AS vehicle_id",
        "string(id % 200) AS stop_id",
        "id % 200 * 300 AS clock",
        "id % 200 * 300 + 300 AS next_clock",
        "1 AS trip_no",
    )
    visit = ("7", "2", at(600))
    visits_df = make_df(
        spark, "vehicle_id string, stop_id string, left_at timestamp", [visit]
    )
    trip_matching._find_candidate_departures(visits_df, calls_df, 600, 5400).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_visit_alignment_avoids_broadcast_joins(spark, capsys):
    aligned_df = align_visits(
        *make_ping_and_timetable_dfs(
            spark, make_stop_pings(TRIP_STARTS_S[1] + 60), TIMETABLE
        )
    )
    assert [(row.trip_no, row.signed_delay) for row in aligned_df.collect()] == [
        (2, 60)
    ] * 3
    aligned_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
