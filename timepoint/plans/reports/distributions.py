"""Delay percentiles, anomaly detection and coverage estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.sketches import distinct_sketch
from timepoint.functions.times import utc_date, utc_hour
from timepoint.operators.joins import Lookup
from timepoint.operators.medians import lower_median
from timepoint.plans.reports.dashboards import DAYS_PER_WEEK
from timepoint.sources.delays import filter_plausible_delays, filter_timestamped_delays
from timepoint.storage.workspace import checkpoint

DAILY_COVERAGE_SCHEMA = "store_name string, obs_date date, docs bigint, pairs binary"

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MAX_BIGINT = 2**63 - 1


def estimate_line_percentiles(docs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each line's median and tail delays using a mergeable, bounded-size sketch."""
    estimates = F.percentile_approx(
        "delay", list(_PERCENTILES.values()), int(1 / rank_error)
    )
    percentile_columns = (
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    valid_docs = filter_plausible_delays(docs).filter(F.col("line").isNotNull())
    return valid_docs.groupBy("line").agg(
        F.count("*").alias("docs"), *percentile_columns
    )


def detect_anomalies(
    docs: DataFrame,
    mad_multiplier: int = 5,
    min_excess_s: int = 120,
    min_group_size: int = 10,
) -> DataFrame:
    """Return documents whose delay is far above the median for their line and hour.

    The threshold is a multiple of the median absolute deviation (MAD), which is robust to outliers.
    """
    group_keys = ["line", "hour_of_day"]
    hour = utc_hour("observed_at").alias("hour_of_day")
    valid_docs = checkpoint(
        filter_timestamped_delays(docs, "line", "delay").select(
            "doc_id", "line", hour, "delay"
        )
    )
    medians = (
        lower_median(valid_docs, group_keys, "delay")
        .filter(F.col("values") >= min_group_size)
        .select(*group_keys, F.col("median").alias("median_delay"))
    )
    abs_diff = F.try_subtract(
        F.greatest("delay", "median_delay"), F.least("delay", "median_delay")
    )
    deviation = F.coalesce(abs_diff, F.lit(_MAX_BIGINT))
    docs_with_deviation = (
        Lookup(medians, group_keys).join(valid_docs).withColumn("deviation", deviation)
    )
    mad_by_group = lower_median(
        docs_with_deviation, group_keys, "deviation"
    ).withColumnRenamed("median", "spread")
    return (
        docs_with_deviation.filter(F.col("delay") > F.col("median_delay"))
        .filter(F.col("deviation") > min_excess_s)
        .join(mad_by_group, group_keys)
        .filter(F.col("deviation") > F.try_multiply("spread", F.lit(mad_multiplier)))
        .select("doc_id", *group_keys, "delay", "median_delay", "spread")
    )


def daily_coverage(docs: DataFrame) -> DataFrame:
    """Compute the document count and an HLL sketch of (slot, stop) pairs per collection and date."""
    return (
        filter_timestamped_delays(docs, "vehicle_id", "stop_id")
        .groupBy("store_name", utc_date("observed_at").alias("obs_date"))
        .agg(
            F.count("*").alias("docs"),
            distinct_sketch("vehicle_id", "stop_id").alias("pairs"),
        )
    )


def estimate_weekly_coverage(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct (slot, stop) pairs per date and trailing week using only daily sketches."""
    is_last_day = F.col("days_later") == 0
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    return (
        daily_sketches.withColumn("days_later", day_offset)
        .groupBy("store_name", F.date_add("obs_date", "days_later").alias("obs_date"))
        .agg(
            F.max(F.when(is_last_day, F.col("docs"))).alias("docs"),
            F.max(F.when(is_last_day, F.hll_sketch_estimate("pairs"))).alias(
                "day_pairs"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("week_pairs"),
        )
        .filter(F.col("docs").isNotNull())
    )
