"""Stop visits, headways and travel times derived from vehicle pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.times import HOUR_S, to_epoch_seconds, utc_hour
from timepoint.operators.matching import match_stops, get_slot_stop_positions
from timepoint.operators.medians import low_cardinality_median
from timepoint.operators.sequences import merge_spans, with_previous
from timepoint.plans.network.stops import build_stop_hops
from timepoint.sources.pings import filter_complete_pings, filter_valid_pings

# Session gap: a visit ends when the vehicle has no ping at the stop for longer than this.
VISIT_GAP_S = 120

# Longer gaps between arrivals are treated as service breaks rather than headways.
MAX_HEADWAY_S = HOUR_S

# Identifies a physical vehicle assigned to a timetable slot.
DUTY_KEYS = ("vehicle_id", "fleet_no")


def sightings(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return the distinct timestamps at which each vehicle was at one of its slot's stops."""
    matched = match_stops(
        filter_valid_pings(pings), get_slot_stop_positions(timetable, "stop_id")
    )
    return matched.select(*DUTY_KEYS, "stop_id", "ping_ts").distinct()


def detect_stop_visits(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Sessionize pings into stop visits with arrival, departure and dwell times."""
    keys = [*DUTY_KEYS, "stop_id"]
    spans = sightings(pings, timetable).selectExpr(
        *keys, "ping_ts AS started_at", "ping_ts AS ended_at", "1 AS rows"
    )
    return merge_spans(spans, keys, VISIT_GAP_S).select(
        *keys,
        F.col("started_at").alias("arrived_at"),
        F.col("ended_at").alias("left_at"),
        (to_epoch_seconds("ended_at") - to_epoch_seconds("started_at")).alias(
            "dwell_s"
        ),
        F.col("rows").alias("sightings"),
    )


def compute_arrival_gaps(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute ``gap_s`` between consecutive vehicle arrivals for each line and stop."""
    stop_keys = ["line", "stop_id"]
    stop_pings = (
        match_stops(
            filter_complete_pings(pings), get_slot_stop_positions(timetable, *stop_keys)
        )
        .select(*stop_keys, "vehicle_id", "ping_ts")
        .distinct()
    )
    gap = F.col("gap_s")
    arrivals = (
        with_previous(stop_pings, [*stop_keys, "vehicle_id"], ["ping_ts"], VISIT_GAP_S)
        .filter(gap.isNull())
        .select(*stop_keys, "ping_ts")
    )
    return with_previous(arrivals, stop_keys, ["ping_ts"], MAX_HEADWAY_S).filter(
        gap.isNotNull()
    )


def compute_observed_headways(
    pings: DataFrame, timetable: DataFrame, bunching_threshold_s: int = 120
) -> DataFrame:
    """Compute headway statistics and the number of bunched arrivals per line and stop."""
    gap = F.col("gap_s")
    return (
        compute_arrival_gaps(pings, timetable)
        .groupBy("line", "stop_id")
        .agg(
            F.count("*").alias("headways"),
            F.avg(gap).alias("avg_headway_s"),
            F.max(gap).alias("max_headway_s"),
            F.count_if(gap < bunching_threshold_s).alias("bunched"),
        )
    )


def compute_travel_times(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Compute travel times between consecutive stops by UTC departure hour."""
    departure_hour = utc_hour(to_epoch_seconds("ping_ts") - F.col("gap_s")).alias(
        "hour_of_day"
    )
    return (
        build_stop_hops(sightings(pings, timetable), DUTY_KEYS, "ping_ts")
        .groupBy("from_stop_id", "to_stop_id", departure_hour)
        .agg(
            F.count("*").alias("runs"),
            F.avg("gap_s").alias("avg_travel_s"),
            low_cardinality_median("gap_s").alias("median_travel_s"),
        )
    )
