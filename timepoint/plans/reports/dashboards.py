"""Delay aggregations by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.geo import STOP
from timepoint.functions.times import utc_date, utc_hour
from timepoint.operators.matching import min_delay_by_key
from timepoint.plans.network.stops import get_stop_positions, build_stop_hops
from timepoint.sources.delays import (
    ON_TIME_THRESHOLD_S,
    filter_plausible_delays,
    filter_timestamped_delays,
)

DAYS_PER_WEEK = 7


def compute_on_time_trend(
    docs: DataFrame, on_time_threshold_s: int = ON_TIME_THRESHOLD_S
) -> DataFrame:
    """Compute each line's daily and trailing seven-day on-time share."""
    daily_counts = (
        filter_timestamped_delays(filter_plausible_delays(docs), "line")
        .groupBy("line", utc_date("observed_at").alias("obs_date"))
        .agg(
            F.count("*").alias("docs"),
            F.count_if(F.col("delay") <= on_time_threshold_s).alias("on_time"),
        )
    )
    date_window = Window.partitionBy("line").orderBy(F.unix_date("obs_date"))
    week_window = date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return daily_counts.select(
        "line",
        "obs_date",
        "docs",
        (F.col("on_time") / F.col("docs")).alias("on_time_share"),
        (F.sum("on_time").over(week_window) / F.sum("docs").over(week_window)).alias(
            "week_on_time_share"
        ),
    )


def rollup(docs: DataFrame) -> DataFrame:
    """Roll up delays by collection, line and hour; ``detail`` counts the active grouping keys.

    Documents are pre-aggregated per stop, so the rollup expands aggregates rather than raw rows.
    """
    levels = ("store_name", "line", "hour_of_day")
    detail = (len(levels) - F.bit_count(F.grouping_id())).alias("detail")
    return (
        _aggregate_by_stop_and_hour(
            filter_timestamped_delays(filter_plausible_delays(docs), "line"),
            "store_name",
            "line",
        )
        .rollup(*levels)
        .agg(
            detail,
            F.sum("docs").alias("docs"),
            F.count_distinct("stop_id").alias("stops"),
            (F.sum("total_delay") / F.sum("docs")).alias("avg_delay"),
            F.max("max_delay").alias("max_delay"),
        )
        .select("detail", *levels, "docs", "stops", "avg_delay", "max_delay")
    )


def build_heatmap(
    docs: DataFrame, timetable: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute mean delay per grid cell and hour, pre-aggregating per stop before the join."""
    cells = get_stop_positions(timetable).select(
        "stop_id",
        F.floor(F.col(STOP.lat) * cells_per_degree).alias("cell_y"),
        F.floor(F.col(STOP.lon) * cells_per_degree).alias("cell_x"),
    )
    return (
        _aggregate_by_stop_and_hour(
            filter_timestamped_delays(filter_plausible_delays(docs), "stop_id")
        )
        .join(cells, "stop_id")
        .groupBy("cell_y", "cell_x", "hour_of_day")
        .agg(
            F.sum("docs").alias("docs"),
            F.count("*").alias("stops"),
            (F.sum("total_delay") / F.sum("docs")).alias("avg_delay"),
        )
    )


def compute_delay_growth_by_segment(
    docs: DataFrame, increase_threshold_s: int = 60
) -> DataFrame:
    """Aggregate the change in each slot's delay by pair of consecutive stops."""
    valid_docs = filter_timestamped_delays(
        filter_plausible_delays(docs), "vehicle_id", "stop_id"
    )
    observations = min_delay_by_key(valid_docs, "vehicle_id", "observed_at", "stop_id")
    delay_change = F.try_subtract("delay", "previous_delay")
    return (
        build_stop_hops(observations, ["vehicle_id"], "observed_at", carry=["delay"])
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("runs"),
            F.try_sum(delay_change).alias("total_gain"),
            F.count_if(delay_change > increase_threshold_s).alias("worsened"),
        )
    )


def _aggregate_by_stop_and_hour(docs: DataFrame, *keys: str) -> DataFrame:
    return docs.groupBy(
        *keys, "stop_id", utc_hour("observed_at").alias("hour_of_day")
    ).agg(
        F.count("*").alias("docs"),
        F.sum(F.col("delay").cast("double")).alias("total_delay"),
        F.max("delay").alias("max_delay"),
    )
