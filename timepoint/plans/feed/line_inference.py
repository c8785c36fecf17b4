"""Infer a vehicle's actual line from the stops it serves rather than from its message key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.codes import stop_group
from timepoint.functions.geo import STOP
from timepoint.functions.times import get_time_bucket
from timepoint.operators.joins import Lookup
from timepoint.operators.matching import match_stops
from timepoint.operators.sequences import merge_spans
from timepoint.plans.network.trips import SLOT_KEYS
from timepoint.plans.operations.stop_events import DUTY_KEYS
from timepoint.sources.pings import filter_valid_pings
from timepoint.storage.workspace import checkpoint

# A longer gap between a vehicle's pings starts a new session.
SESSION_GAP_S = 1800

# Minimum similarity required to infer a line.
MIN_SCORE = 0.5

_SESSION_KEYS = [*DUTY_KEYS, "started_at"]


def infer_lines(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return each session of a vehicle and key with the line of the most similar slot.

    The score is the Jaccard similarity between the stop groups visited in the session and those a
    slot serves. ``own_score`` is the score of the key's own slot. Ties go to that slot, then to the
    lowest line number. Slots with identical groups, which is typical within a line, are scored once.
    """
    timetable = timetable.withColumn("group", stop_group("stop_id"))
    sessions, visited_groups = _sessionize_pings(pings, timetable)
    slot_groups = checkpoint(timetable.select(*SLOT_KEYS, "group").distinct())
    slots = slot_groups.groupBy(*SLOT_KEYS).agg(
        F.count("*").alias("groups"), F.bit_xor(F.xxhash64("group")).alias("pattern")
    )
    slot_groups = slot_groups.join(slots, list(SLOT_KEYS))
    patterns = slot_groups.groupBy("pattern", "groups", "group").agg(
        F.min("line").alias("line")
    )

    def find_best_match(candidates: Lookup, match_col: str) -> DataFrame:
        intersection_size = F.col("count")
        score = intersection_size / (
            F.col("groups_seen") + F.col("groups") - intersection_size
        )
        return (
            candidates.join(visited_groups)
            .groupBy(*_SESSION_KEYS, "groups_seen", "pattern", "groups", "line")
            .count()
            .groupBy(_SESSION_KEYS)
            .agg(
                F.max(
                    F.struct(score.alias("score"), F.bitwise_not("line"), "line")
                ).alias(match_col)
            )
        )

    def get_score(match_col: str) -> Column:
        return F.coalesce(f"{match_col}.score", F.lit(0.0))

    is_own_slot_best = get_score("own") == get_score("best")
    line = F.when(is_own_slot_best, F.col("own.line")).otherwise(F.col("best.line"))
    return (
        sessions.join(
            find_best_match(Lookup(patterns, ["group"]), "best"), _SESSION_KEYS, "left"
        )
        .join(
            find_best_match(Lookup(slot_groups, ["vehicle_id", "group"]), "own"),
            _SESSION_KEYS,
            "left",
        )
        .select(
            *_SESSION_KEYS,
            "groups_seen",
            get_score("best").alias("best_score"),
            get_score("own").alias("own_score"),
            F.when(get_score("best") >= MIN_SCORE, line).alias("likely_line"),
        )
    )


def _sessionize_pings(
    pings: DataFrame, timetable: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sessions with ``groups_seen``, and the same rows expanded per visited ``group``.

    Pings are pre-aggregated into periods of ``SESSION_GAP_S``, so each belongs to one session.
    """
    stop_positions = timetable.select("group", *STOP).distinct()
    periods = checkpoint(
        match_stops(filter_valid_pings(pings), stop_positions, how="left", keys=[])
        .groupBy(
            *DUTY_KEYS,
            get_time_bucket("ping_ts", SESSION_GAP_S).alias("period"),
            "group",
        )
        .agg(F.min("ping_ts").alias("started_at"), F.max("ping_ts").alias("ended_at"))
    )
    spans = periods.selectExpr(*DUTY_KEYS, "started_at", "ended_at", "1 AS rows")
    period_bounds = (
        get_time_bucket(time_col, SESSION_GAP_S)
        for time_col in ("started_at", "ended_at")
    )
    session_groups = checkpoint(
        merge_spans(spans, DUTY_KEYS, SESSION_GAP_S)
        .select(*_SESSION_KEYS, F.explode(F.sequence(*period_bounds)).alias("period"))
        .join(periods.select(*DUTY_KEYS, "period", "group"), [*DUTY_KEYS, "period"])
        .select(*_SESSION_KEYS, "group")
        .distinct()
    )
    sessions = session_groups.groupBy(_SESSION_KEYS).agg(
        F.count("group").alias("groups_seen")
    )
    return sessions, session_groups.filter(F.col("group").isNotNull()).join(
        sessions, _SESSION_KEYS
    )
