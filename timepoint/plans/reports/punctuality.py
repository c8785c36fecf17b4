"""Punctuality by stop, line and hour.

A vehicle waiting at a stop produces one document per ping. Most reports therefore take each
slot's minimum delay first and average those minima.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.codes import FIRST_BUS_LINE
from timepoint.functions.times import HOUR_S, get_time_bucket, utc_hour
from timepoint.operators.matching import STOP_CALL_KEYS, min_delay_by_key
from timepoint.operators.ranking import top_n, top_n_per_group
from timepoint.sources.delays import (
    OUTLIER_DELAY_S,
    filter_plausible_delays,
    filter_timestamped_delays,
    with_observed_at,
)


def filter_reportable(
    delays: DataFrame,
    store_name: str | None = None,
    outlier_threshold_s: int = OUTLIER_DELAY_S,
) -> DataFrame:
    """Keep plausible delays whose line number matches their collection, for one or both collections.

    Tram lines are below 100 and bus lines above it; line 100 itself is excluded from both reports.
    """
    store, line = F.col("store_name"), F.col("line")
    store_filters = {
        "tram": (store == "tram") & (line < FIRST_BUS_LINE),
        "bus": (store == "bus") & (line > FIRST_BUS_LINE),
    }
    predicate = (
        store_filters[store_name]
        if store_name
        else store_filters["tram"] | store_filters["bus"]
    )
    return filter_plausible_delays(delays, outlier_threshold_s).filter(predicate)


def mean_delay(delays: DataFrame, *keys: str) -> DataFrame:
    """Compute ``avg_delay`` per key, weighting all rows equally."""
    return delays.groupBy(*keys).agg(F.avg("delay").alias("avg_delay"))


def mean_of_minima(minima: DataFrame, *keys: str) -> DataFrame:
    """Compute the count (``minima``) and mean (``avg_delay``) of the minimum delays per key."""
    aggregations = F.count("*").alias("minima"), F.avg("delay").alias("avg_delay")
    return minima.groupBy(*keys).agg(*aggregations)


def rank_most_punctual_stops(docs: DataFrame, count: int) -> DataFrame:
    """Return the stop names with the lowest mean of per-slot minimum delays."""
    means = mean_delay(min_delay_by_key(docs, *STOP_CALL_KEYS), "stop_name")
    return top_n(means, count, ["avg_delay", F.asc_nulls_first("stop_name")])


def compute_hourly_profile(docs: DataFrame) -> DataFrame:
    """Average each slot's minimum delay at each stop, by collection and UTC hour of day."""
    docs_with_hour = with_observed_at(docs).withColumn(
        "hour_of_day", utc_hour("observed_at")
    )
    minima = min_delay_by_key(
        docs_with_hour, "store_name", "hour_of_day", *STOP_CALL_KEYS
    )
    return mean_of_minima(minima, "store_name", "hour_of_day")


def rank_lines_by_mean_delay(docs: DataFrame) -> DataFrame:
    """Rank lines by descending mean delay. The unpartitioned window gets only one row per line."""
    rank_window = Window.orderBy(F.desc("avg_delay"), "line")
    return mean_delay(docs, "line").withColumn(
        "rank_no", F.row_number().over(rank_window)
    )


def mean_of_timestamp_minima(docs: DataFrame) -> DataFrame:
    """Average the minimum delay at each stored timestamp; return no rows for empty input."""
    return mean_delay(min_delay_by_key(docs, "ts_text")).dropna()


def get_largest_delays(docs: DataFrame, line: int, count: int) -> DataFrame:
    """Return a line's documents with the largest delays, including outliers and omitting timestamps."""
    line_docs = docs.filter(F.col("line") == line).select(
        "doc_id", *STOP_CALL_KEYS, "delay"
    )
    return top_n(line_docs, count, [F.desc_nulls_last("delay"), "doc_id"])


def get_most_frequent_values(docs: DataFrame, column: str, count: int) -> DataFrame:
    """Return a column's most frequent values with their document counts."""
    value_counts = docs.groupBy(column).agg(F.count("*").alias("docs"))
    return top_n(value_counts, count, [F.desc("docs"), F.asc_nulls_first(column)])


def rank_least_punctual_stops(docs: DataFrame, count: int) -> DataFrame:
    """Rank each line's least punctual stops, using the minimum delay per slot, stop and hour."""
    valid_docs = filter_timestamped_delays(
        filter_plausible_delays(docs), "line", "stop_id", "vehicle_id"
    )
    minima = min_delay_by_key(
        valid_docs,
        "line",
        "stop_id",
        "vehicle_id",
        get_time_bucket("observed_at", HOUR_S),
    )
    means = mean_of_minima(minima, "line", "stop_id")
    ranked = top_n_per_group(means, ["line"], count, [F.desc("avg_delay"), "stop_id"])
    return ranked.select("line", "rank_no", "stop_id", "minima", "avg_delay")
