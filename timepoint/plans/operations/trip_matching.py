"""Match stop visits to scheduled trips using sequence alignment.

Nearest-departure matching, as used by the delay streams, makes a vehicle that is more than half a
cycle late appear early for its next trip. This module instead aligns all of a vehicle's visits
between two long layovers as one sequence, including overnight service.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.times import (
    DAY_S,
    HOUR_S,
    get_time_bucket,
    to_epoch_seconds,
    utc_date,
    utc_hour,
)
from timepoint.operators.alignment import align_to_schedule
from timepoint.operators.joins import Lookup
from timepoint.plans.network.trips import build_trip_calls
from timepoint.plans.operations.stop_events import DUTY_KEYS, detect_stop_visits
from timepoint.storage.workspace import checkpoint

MAX_EARLY_S = 600
MAX_LATE_S = 5400

# A vehicle's delay can propagate across a layover of up to this length.
_MAX_LAYOVER_S = 2 * HOUR_S

_VISIT_KEYS = (*DUTY_KEYS, "stop_id", "arrived_at", "left_at")


def align_visits(
    pings: DataFrame,
    timetable: DataFrame,
    max_early_s: int = MAX_EARLY_S,
    max_late_s: int = MAX_LATE_S,
) -> DataFrame:
    """Return every visit with its matched trip and scheduled departure, or nulls if unmatched.

    A visit can match a departure if it is at most ``max_early_s`` early or ``max_late_s`` late. The
    limits must sum to less than a day. A stop call shared by two trips is assigned to the later one.

    ``signed_delay`` is ``left_at`` minus ``scheduled_at``. ``nearest_delay`` is measured against the
    nearest departure within the same limits, so the two differ when visit order changes the match.
    """
    if min(max_early_s, max_late_s) < 0 or max_early_s + max_late_s >= DAY_S:
        raise ValueError(
            "the limits must not be negative, and together be less than a day"
        )
    visits = detect_stop_visits(pings, timetable).select(*_VISIT_KEYS)
    calls = build_trip_calls(timetable).filter(~F.col("hands_over"))
    candidates = checkpoint(
        _find_candidate_departures(visits, calls, max_early_s, max_late_s)
    )
    max_gap_s = max(_MAX_LAYOVER_S, max_early_s + max_late_s)
    delay = F.col("seen") - F.col("planned")
    match_columns = {
        "service_date": utc_date(F.col("planned") - F.col("clock")),
        "line": F.col("line"),
        "trip_no": F.col("trip_no"),
        "scheduled_at": F.timestamp_seconds("planned"),
        "signed_delay": delay,
    }
    return (
        align_to_schedule(
            candidates, DUTY_KEYS, max_gap_s, ["stop_id", "line", "clock"]
        )
        .groupBy(*_VISIT_KEYS)
        .agg(
            *(
                F.max(F.when(F.col("picked"), value)).alias(name)
                for name, value in match_columns.items()
            ),
            # The quarter-second offset breaks ties in favour of the earlier departure.
            F.min_by(delay, F.abs(delay - 0.25)).alias("nearest_delay"),
        )
    )


def _find_candidate_departures(
    visits: DataFrame, calls: DataFrame, max_early_s: int, max_late_s: int
) -> DataFrame:
    """Left-join each visit to candidate departures for its slot and stop, on any service date."""
    clock = F.col("clock")
    observed_epoch = to_epoch_seconds("left_at")
    first_bucket = get_time_bucket(clock - max_early_s, HOUR_S)
    last_bucket = get_time_bucket(clock + max_late_s, HOUR_S)
    hours = F.transform(
        F.sequence(first_bucket, last_bucket), lambda hour: F.pmod(hour, F.lit(24))
    )
    calls_by_hour = calls.drop("shared", "hands_over", "call_no")
    calls_by_hour = calls_by_hour.withColumn("hour", F.explode(F.array_distinct(hours)))
    delay = F.pmod(observed_epoch - clock + max_early_s, F.lit(DAY_S)) - max_early_s
    return (
        Lookup(calls_by_hour, ["vehicle_id", "stop_id", "hour"])
        .join(
            visits.withColumn("hour", utc_hour("left_at")), "left", delay <= max_late_s
        )
        .withColumns({"seen": observed_epoch, "planned": observed_epoch - delay})
        .withColumn("next_planned", F.col("planned") + F.col("next_clock") - clock)
        .drop("hour", "next_clock")
    )
