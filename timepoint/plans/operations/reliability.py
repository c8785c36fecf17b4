"""Reliability metrics comparing observed and planned service.

Delays only cover observed vehicles. These metrics also capture missed trips, excess wait time
caused by irregular headways, and unrealistic running times in the timetable.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.times import (
    DAY_S,
    HOUR_S,
    get_time_bucket,
    to_epoch_seconds,
    utc_date,
)
from timepoint.operators.joins import Lookup
from timepoint.operators.matching import match_stops, get_slot_stop_positions
from timepoint.operators.medians import low_cardinality_median
from timepoint.operators.sequences import merge_spans, preaggregate_spans
from timepoint.plans.network.service import compute_planned_gaps
from timepoint.plans.network.stops import build_stop_hops
from timepoint.plans.network.trips import SLOT_KEYS, TRIP_KEYS, build_trip_calls
from timepoint.plans.operations.departures import EARLY_THRESHOLD_S
from timepoint.plans.operations.stop_events import (
    DUTY_KEYS,
    MAX_HEADWAY_S,
    detect_stop_visits,
)
from timepoint.plans.operations.trip_matching import align_visits
from timepoint.sources.delays import ON_TIME_THRESHOLD_S
from timepoint.sources.pings import filter_complete_pings
from timepoint.sources.timetable import with_valid_clock
from timepoint.storage.workspace import materialize

# Pings can be lost, so a trip doesn't need full coverage to count as complete.
COMPLETE_TRIP_MIN_COVERAGE = 0.8

# A vehicle counts as passing a stop between pings if one ping is within this distance (about
# 200 m) and falls in the expected time bucket of this size, or in an adjacent bucket.
_PASSING_TOLERANCE_DEG = 0.002
_PASSING_TOLERANCE_S = 300

# A slot's activity is treated as unknown during reporting gaps longer than this.
MAX_REPORTING_GAP_S = HOUR_S


def compute_trip_outcomes(
    pings: DataFrame, timetable: DataFrame, service_date: dt.date
) -> DataFrame:
    """Return each planned trip's observed and on-time calls, first and last delay, and outcome.

    ``covered`` is the fraction of calls from the first to the last that the vehicle visited or
    passed, regardless of delay. An observed trip is ``run`` if this reaches
    ``COMPLETE_TRIP_MIN_COVERAGE``, and ``partial`` otherwise. An unobserved trip is ``missed`` if
    its slot was reporting at the time, and ``no_feed`` otherwise.
    """
    delay = F.col("signed_delay")
    observed_call_no = F.when(delay.isNotNull(), F.col("call_no"))
    return (
        _get_call_outcomes(pings, timetable, service_date)
        .groupBy(*TRIP_KEYS)
        .agg(
            F.timestamp_seconds(F.min("planned")).alias("starts_at"),
            F.count("*").alias("calls"),
            F.count(delay).alias("seen_calls"),
            F.count_if(delay.between(-EARLY_THRESHOLD_S, ON_TIME_THRESHOLD_S)).alias(
                "on_time_calls"
            ),
            F.min_by(delay, observed_call_no).alias("first_delay"),
            F.max_by(delay, observed_call_no).alias("last_delay"),
            F.max("covered").alias("covered"),
            F.max("outcome").alias("outcome"),
        )
    )


def compute_excess_waits(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute planned and actual mean waits per line and stop, assuming random passenger arrivals.

    More passengers arrive during long headways than short ones, so irregular headways increase the
    wait even if every vehicle runs. Both means use the same departures: contiguous series for which
    the feed shows whether they were served. A stop passed without an observed visit counts as
    served. Stops missing either a planned or an observed headway are omitted.
    """
    stop_keys = ["line", "stop_id"]
    # There is one row per clock value for each stop and date, so window partitions are bounded.
    planned_window = Window.partitionBy(*stop_keys, "service_date").orderBy("clock")
    served_window = Window.partitionBy(*stop_keys, "service_date", "series").orderBy(
        "served"
    )
    gap = F.col("clock") - F.lag("clock").over(planned_window)
    is_contiguous = (gap == F.col("gap_s")) & (gap <= MAX_HEADWAY_S)

    def mean_wait(gap_col: str) -> Column:
        return F.try_divide(F.sum(F.col(gap_col) ** 2), 2 * F.sum(gap_col))

    return (
        _get_call_outcomes(pings, timetable)
        .filter("NOT hands_over AND (watched OR served IS NOT NULL)")
        .groupBy(*stop_keys, "service_date", "clock")
        .agg(F.min("served").alias("served"))
        # Force a sort-merge join: Spark estimates the planned gaps from the compressed timetable
        # files and would otherwise broadcast them.
        .join(compute_planned_gaps(timetable).hint("merge"), [*stop_keys, "clock"])
        .withColumn("planned_gap", F.when(is_contiguous, gap))
        .withColumn(
            "series", F.count_if(F.col("planned_gap").isNull()).over(planned_window)
        )
        .withColumn("real_gap", F.col("served") - F.lag("served").over(served_window))
        .groupBy(stop_keys)
        .agg(
            mean_wait("planned_gap").alias("planned_wait_s"),
            mean_wait("real_gap").alias("real_wait_s"),
        )
        .dropna()
        .withColumn("excess_wait_s", F.col("real_wait_s") - F.col("planned_wait_s"))
    )


def review_running_times(
    pings: DataFrame, timetable: DataFrame, margin_s: int = 30, min_runs: int = 10
) -> DataFrame:
    """Compare median planned and observed departure-to-departure times for each planned link.

    A link is ``tight`` if most runs are more than ``margin_s`` slower than planned, and ``slack``
    if most are more than ``margin_s`` faster. It is ``unknown`` with fewer than ``min_runs`` runs,
    and otherwise ``fair``.
    """
    link_keys = ["from_stop_id", "to_stop_id"]
    slot_keys = ["line", "vehicle_id"]
    calls = (
        with_valid_clock(timetable).select(*slot_keys, "clock", "stop_id").distinct()
    )
    hops_by_link = build_stop_hops(calls, slot_keys, "clock").groupBy(link_keys)
    planned_times = Lookup(
        hops_by_link.agg(low_cardinality_median("gap_s").alias("planned_s")), link_keys
    )

    departures = detect_stop_visits(pings, timetable).select(
        *DUTY_KEYS, "left_at", "stop_id"
    )
    overrun = F.col("gap_s") - F.col("planned_s")
    observed_times = (
        planned_times.join(build_stop_hops(departures, DUTY_KEYS, "left_at"))
        .groupBy(link_keys)
        .agg(
            low_cardinality_median("gap_s").alias("real_s"),
            F.count("*").alias("runs"),
            F.count_if(overrun > margin_s).alias("slow_runs"),
            F.count_if(overrun < -margin_s).alias("fast_runs"),
        )
    )
    status = (
        F.when(F.col("runs") < min_runs, "unknown")
        .when(2 * F.col("slow_runs") > F.col("runs"), "tight")
        .when(2 * F.col("fast_runs") > F.col("runs"), "slack")
        .otherwise("fair")
    )
    link_stats = planned_times.rows.join(observed_times, link_keys, "left").fillna(
        0, ["runs", "slow_runs", "fast_runs"]
    )
    return link_stats.withColumn("verdict", status)


def _get_call_outcomes(
    pings: DataFrame, timetable: DataFrame, service_date: dt.date | None = None
) -> DataFrame:
    """Return call outcomes for ``service_date``, or for every date on which the slot reported.

    ``served`` is the departure time in epoch seconds. For a stop passed without an observed visit,
    it is imputed from the trip's previous observed delay, falling back to the next one.
    ``covered`` and ``outcome`` are trip-level values.
    """
    pings = materialize(
        filter_complete_pings(pings).select(*DUTY_KEYS, "ping_ts", "lat", "lon")
    )
    call_keys = [*SLOT_KEYS, "stop_id", "service_date", "planned"]
    matched_calls = (
        align_visits(pings, timetable)
        .withColumn("planned", to_epoch_seconds("scheduled_at"))
        .groupBy(call_keys)
        .agg(F.min("signed_delay").alias("signed_delay"))
    )
    time_bucket = get_time_bucket("ping_ts", _PASSING_TOLERANCE_S)
    slot_stop_keys = ["vehicle_id", "stop_id"]
    stop_passes = (
        match_stops(
            pings, get_slot_stop_positions(timetable, "stop_id"), _PASSING_TOLERANCE_DEG
        )
        .select(
            *slot_stop_keys,
            F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("period")
        )
        .distinct()
        .withColumn("came_by", F.lit(True))
    )
    trip_window = Window.partitionBy(*TRIP_KEYS, "service_date")
    is_observed = F.col("signed_delay").isNotNull()

    def get_min_max(column: str, condition: Column) -> tuple[Column, ...]:
        return tuple(
            agg_fn(F.when(condition, F.col(column))).over(trip_window)
            for agg_fn in (F.min, F.max)
        )

    def fill_delay(order: Column) -> Column:
        return F.last("signed_delay", ignorenulls=True).over(trip_window.orderBy(order))

    delay = F.coalesce(fill_delay(F.asc("call_no")), fill_delay(F.desc("call_no")))
    first_call_no, last_call_no = get_min_max("call_no", is_observed | F.col("came_by"))
    min_stop_id, max_stop_id = get_min_max("stop_id", is_observed)
    # A visit to a terminus shared with another trip doesn't prove that this trip started.
    has_started = ~get_min_max("shared", is_observed)[0] | (min_stop_id != max_stop_id)
    coverage = F.when(
        has_started, (last_call_no - first_call_no + 1) / F.count("*").over(trip_window)
    ).otherwise(0.0)
    outcome = (
        F.when(coverage >= COMPLETE_TRIP_MIN_COVERAGE, "run")
        .when(coverage > 0, "partial")
        .when(F.min("watched").over(trip_window), "missed")
        .otherwise("no_feed")
    )
    is_served = (outcome == "run") | (coverage > 0) & F.col("call_no").between(
        first_call_no, last_call_no
    )
    served_time = F.when(is_served, F.col("expected"))
    return (
        _get_dated_calls(pings, timetable, service_date)
        .join(matched_calls.hint("merge"), call_keys, "left")
        .withColumn("expected", F.col("planned") + delay)
        .withColumn(
            "period",
            get_time_bucket(F.coalesce("expected", "planned"), _PASSING_TOLERANCE_S),
        )
        .join(stop_passes.hint("merge"), [*slot_stop_keys, "period"], "left")
        .withColumns({"covered": coverage, "outcome": outcome, "served": served_time})
    )


def _get_dated_calls(
    pings: DataFrame, timetable: DataFrame, service_date: dt.date | None
) -> DataFrame:
    """Return calls with ``planned`` epoch seconds, flagged ``watched`` if the slot was reporting."""
    slot_keys = ["vehicle_id"]
    calls = build_trip_calls(timetable)
    spans = preaggregate_spans(
        filter_complete_pings(pings), slot_keys, "ping_ts", MAX_REPORTING_GAP_S
    )
    last_clocks = (
        with_valid_clock(timetable)
        .groupBy(slot_keys)
        .agg(F.max("clock").alias("last_clock"))
    )
    start = to_epoch_seconds("started_at")
    end = to_epoch_seconds("ended_at")
    days = F.sequence(
        *(
            F.unix_date(utc_date(epoch_s))
            for epoch_s in (start - F.col("last_clock"), end)
        )
    )
    # Merged spans are over an hour apart, so the list collected per service date stays small.
    reporting_spans = (
        merge_spans(spans, slot_keys, MAX_REPORTING_GAP_S)
        .join(last_clocks.hint("merge"), slot_keys)
        .withColumn("day", F.explode(days))
        .groupBy(*slot_keys, F.date_from_unix_date("day").alias("service_date"))
        .agg(
            F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias(
                "spans"
            )
        )
    )
    if service_date:
        calls = calls.withColumn("service_date", F.lit(service_date))
        calls = calls.join(
            reporting_spans.hint("merge"), [*slot_keys, "service_date"], "left"
        )
    else:
        calls = calls.join(reporting_spans.hint("merge"), slot_keys)
    planned_time = F.unix_date("service_date").cast("bigint") * DAY_S + F.col("clock")
    is_reporting = F.exists(
        "spans", lambda span: planned_time.between(span["start"], span["end"])
    )
    new_columns = {
        "planned": planned_time,
        "watched": F.coalesce(is_reporting, F.lit(False)),
    }
    return calls.withColumns(new_columns).drop("spans")
