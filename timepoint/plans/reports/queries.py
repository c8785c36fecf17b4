"""Report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import utc_hour
from timepoint.plans.reports import dashboards, distributions, punctuality
from timepoint.sources.delays import read_delay_docs, with_observed_at
from timepoint.sources.tables import read_parquet
from timepoint.sources.timetable import read_input_timetable
from timepoint.storage.workspace import new_temp_path


def line_worst_delays(
    spark: SparkSession, data_dir: str, line: int = 33, count: int = 10
) -> DataFrame:
    """List the largest stored delays for one tram line."""
    tram_docs = read_delay_docs(spark, data_dir).filter(F.col("store_name") == "tram")
    return punctuality.get_largest_delays(tram_docs, line, count)


def tram_most_punctual_stops(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most punctual tram stops."""
    return punctuality.rank_most_punctual_stops(
        _read_reportable_delays(spark, data_dir, "tram"), count
    )


def bus_most_punctual_stops(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the most punctual bus stops."""
    return punctuality.rank_most_punctual_stops(
        _read_reportable_delays(spark, data_dir, "bus"), count
    )


def tram_line_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tram lines by mean delay, highest first."""
    return punctuality.rank_lines_by_mean_delay(
        _read_reportable_delays(spark, data_dir, "tram")
    )


def tram_mean_delay_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tram delay per stored timestamp, sorted by the timestamp string."""
    docs = _read_reportable_delays(spark, data_dir, "tram")
    return punctuality.mean_delay(docs, "ts_text").orderBy("ts_text")


def tram_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plausible tram delay with its parsed timestamp and UTC hour."""
    hour = utc_hour("observed_at").alias("hour_of_day")
    docs = with_observed_at(_read_reportable_delays(spark, data_dir, "tram"))
    return docs.select("doc_id", "delay", "observed_at", hour)


def tram_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tram punctuality by hour of day."""
    return _build_hourly_profile(spark, data_dir, "tram")


def bus_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bus punctuality by hour of day."""
    return _build_hourly_profile(spark, data_dir, "bus")


def tram_mean_of_timestamp_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of per-timestamp minimum delays across the tram network."""
    return punctuality.mean_of_timestamp_minima(
        _read_reportable_delays(spark, data_dir, "tram")
    )


def most_recorded_stops(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the stop names with the most stored delays."""
    return punctuality.get_most_frequent_values(
        read_delay_docs(spark, data_dir), "stop_name", count
    )


def worst_stops_per_line(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Rank the least punctual stops on each line."""
    return punctuality.rank_least_punctual_stops(
        read_delay_docs(spark, data_dir), count
    )


def line_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each line's daily and trailing weekly on-time share."""
    return dashboards.compute_on_time_trend(read_delay_docs(spark, data_dir))


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delays by collection, line and hour, with subtotals and a grand total."""
    return dashboards.rollup(read_delay_docs(spark, data_dir))


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of mean delay by grid cell and hour."""
    timetable = read_input_timetable(spark, data_dir)
    return dashboards.build_heatmap(read_delay_docs(spark, data_dir), timetable)


def delay_growth_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much delay increases or decreases on each segment between stops."""
    return dashboards.compute_delay_growth_by_segment(read_delay_docs(spark, data_dir))


def delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delays that are unusually high for their line and hour."""
    return distributions.detect_anomalies(read_delay_docs(spark, data_dir))


def line_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay for each line."""
    return distributions.estimate_line_percentiles(read_delay_docs(spark, data_dir))


def weekly_coverage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct (slot, stop) pairs observed per trailing week from stored daily sketches."""
    sketch_path = new_temp_path(spark, "daily-coverage")
    distributions.daily_coverage(read_delay_docs(spark, data_dir)).write.parquet(
        sketch_path
    )
    return distributions.estimate_weekly_coverage(
        read_parquet(spark, sketch_path, distributions.DAILY_COVERAGE_SCHEMA)
    )


def _read_reportable_delays(
    spark: SparkSession, data_dir: str, store_name: str
) -> DataFrame:
    return punctuality.filter_reportable(read_delay_docs(spark, data_dir), store_name)


def _build_hourly_profile(
    spark: SparkSession, data_dir: str, store_name: str
) -> DataFrame:
    profile = punctuality.compute_hourly_profile(
        _read_reportable_delays(spark, data_dir, store_name)
    )
    return profile.select("hour_of_day", "avg_delay").orderBy("hour_of_day")
