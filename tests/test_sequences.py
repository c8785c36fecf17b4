"""Tests for time-bucketed operators against a single pass over each key's full history."""

import itertools
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from timepoint.operators import alignment, sequences

STEPS_S = (1, 59, 60, 61, 120, 900, 1800, 7000, 30000, 86400, 300000)


def generate_event_times(seed: int) -> dict[str, list[int]]:
    """Generate ascending times for skewed keys, crossing period boundaries, midnights and zero."""
    rng = Random(seed)
    times_by_key = {
        key: list(itertools.accumulate(rng.choices(STEPS_S, k=size), initial=-400000))
        for key, size in (("hot", 900), ("rare", 40), ("single", 0))
    }
    return times_by_key | {"steady": list(range(-100_020, 200_000, 60))}


@pytest.mark.parametrize("max_gap_s", [60, 900, 86400])
def test_with_previous_adds_preceding_row_within_max_gap(spark, max_gap_s):
    expected = [
        (
            key,
            time,
            *(
                (time - prev_time, prev_time)
                if time - prev_time <= max_gap_s
                else (None, None)
            ),
        )
        for key, times in generate_event_times(1).items()
        for prev_time, time in itertools.pairwise([-(10**9), *times])
    ]
    df = make_df(spark, "key string, time bigint", [row[:2] for row in expected])
    assert (
        collect_sorted_rows(
            sequences.with_previous(df, ["key"], ["time"], max_gap_s, ["time"])
        )
        == expected
    )


@pytest.mark.parametrize(
    ("back_s", "ahead_s"), [(0, 0), (120, 0), (0, 600), (30000, 7000)]
)
def test_as_of_join_finds_nearest_event_in_each_direction(spark, back_s, ahead_s):
    probes = generate_event_times(2)
    events = generate_event_times(3)
    expected = [
        (
            key,
            time,
            max(
                (event for event in events[key] if 0 <= time - event <= back_s),
                default=None,
            ),
            min(
                (event for event in events[key] if 0 <= event - time <= ahead_s),
                default=None,
            ),
        )
        for key, times in probes.items()
        for time in times[:1000]
    ]
    event_rows = [(key, time) for key, times in events.items() for time in times]
    probes_df = make_df(
        spark, "key string, time bigint", [row[:2] for row in expected] * 2
    )
    result_df = sequences.as_of_join(
        probes_df,
        make_df(spark, "key string, time bigint", event_rows),
        ["key"],
        "time",
        back_s,
        ahead_s,
    )
    assert (
        collect_sorted_rows(
            result_df.selectExpr("key", "time", "before.time b", "after.time a")
        )
        == expected
    )


@pytest.mark.parametrize("max_gap_s", [60, 1800, 86400])
def test_sessions_are_merged_across_days(spark, max_gap_s):
    rows = [
        (key, time) for key, times in generate_event_times(4).items() for time in times
    ]
    expected = []
    for key, time in rows:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= max_gap_s:
            expected[-1] = key, expected[-1][1], time, expected[-1][3] + 2
        else:
            expected.append((key, time, time, 2))
    duplicated_df = make_df(spark, "key string, time bigint", rows * 2)
    spans_df = sequences.preaggregate_spans(duplicated_df, ["key"], "time", max_gap_s)
    assert (
        collect_sorted_rows(sequences.merge_spans(spans_df, ["key"], max_gap_s))
        == expected
    )


@pytest.mark.parametrize(
    "labels", ["ab", "a" * 200 + "b", [None] * 30 + ["a", "b"]], ids=len
)
def test_label_runs_are_merged_across_days(spark, labels):
    rng, rows, expected = Random(5), [], []
    for key, times in generate_event_times(6).items():
        sampled_labels = rng.choices(labels, k=len(times))
        rows += [(key, time, label, 1) for time, label in zip(times, sampled_labels)]
        forward_filled = dict(
            zip(
                times,
                itertools.accumulate(sampled_labels, lambda prev, label: label or prev),
            )
        )
        runs = [
            (label, list(run))
            for label, run in itertools.groupby(times, forward_filled.get)
        ]
        for (label, run), (next_label, _) in itertools.pairwise([*runs, (None, None)]):
            expected.append((key, run[0], run[-1], label, len(run), next_label))
    labelled_df = make_df(spark, "key string, time bigint, label string, n int", rows)
    result_df = sequences.find_label_runs(
        labelled_df, ["key"], "time", "label", {"n": F.sum}
    )
    columns = ("key", "started_at", "ended_at", "label", "n", "following.label AS next")
    assert collect_sorted_rows(result_df.selectExpr(*columns)) == expected


def test_nearest_events_are_found_across_multi_day_gaps(spark):
    rng, rows, expected = Random(7), [], []
    for key, times in generate_event_times(8).items():
        events = [time for time in times if rng.random() < 0.02]
        rows += [(key, time, time if time in events else None) for time in times]
        for time in times:
            before = [e for e in events if e <= time]
            after = [e for e in events if e >= time]
            expected.append(
                (key, time, max(before, default=None), min(after, default=None))
            )
    df = make_df(spark, "key string, time bigint, event bigint", rows)
    result_df = sequences.with_nearest_events(df, ["key"], "time", "event")
    assert collect_sorted_rows(result_df, "key", "time", "before", "after") == expected


REACH_S = 1200


def score_chain(chain) -> float:
    score = 0.0
    for (prev_observed, prev_planned), (observed, planned) in itertools.pairwise(
        [(-1e9, -1e9), *chain]
    ):
        if observed <= prev_observed or planned <= prev_planned:
            return -np.inf
        delay = observed - planned
        gap_s = observed - prev_observed
        prev_delay = prev_observed - prev_planned if gap_s <= REACH_S else 0
        skipped_s = max(planned - prev_planned - 300, 0) if gap_s <= REACH_S else 0
        change_cost = (
            1 if gap_s <= alignment.PAUSE_THRESHOLD_S else alignment.PAUSED_CHANGE_COST
        )
        score += alignment.MATCH_REWARD_S - change_cost * abs(delay - prev_delay)
        score -= alignment.SKIP_COST * skipped_s
        score -= alignment.EARLY_COST * max(min(prev_delay, 0) - delay, 0)
    return score


CANDIDATES = st.builds(
    lambda observed, delay: (150 * observed, 150 * (observed - delay)),
    st.integers(0, 24),
    st.integers(-2, 6),
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.sets(CANDIDATES, min_size=1, max_size=9).map(sorted))
def test_find_best_chain_returns_highest_scoring_chain(candidates):
    observed, planned = np.array(candidates).T
    with mock.patch.object(alignment, "_ROWS_AT_ONCE", 4):
        selected_indices = alignment.find_best_chain(
            observed, planned, planned + 300, REACH_S
        )
    subset_masks = itertools.product((False, True), repeat=len(candidates))
    best_score = max(
        score_chain(itertools.compress(candidates, mask)) for mask in subset_masks
    )
    assert score_chain([candidates[i] for i in selected_indices]) == best_score


def test_segmented_alignment_matches_full_history_score(spark):
    rng = Random(9)
    times = itertools.accumulate(
        rng.choices([100, 700, 1200, 2500], [20, 3, 1, 1], k=2000)
    )
    rows = sorted(
        {
            (observed, observed - rng.randint(-300, 900))
            for observed in times
            for _ in range(5)
        }
    )
    observed, planned = np.array(rows).T
    expected_chain = [
        rows[i]
        for i in alignment.find_best_chain(observed, planned, planned + 300, REACH_S)
    ]
    candidates_df = make_df(spark, "seen bigint, planned bigint", [*rows, (5, None)])
    candidates_df = candidates_df.selectExpr(
        "*", "planned + 300 AS next_planned", "'hot' AS key"
    )
    aligned = collect_sorted_rows(
        alignment.align_to_schedule(candidates_df, ["key"], REACH_S),
        "seen",
        "planned",
        "picked",
    )
    assert len(aligned) == len(rows) + 1
    assert score_chain([row[:2] for row in aligned if row[2]]) == score_chain(
        expected_chain
    )
