"""Model queries over a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans.models import forecasts, profiles
from timepoint.sources.delays import read_delay_docs
from timepoint.storage.workspace import new_temp_path

# Default cutoff time for the train/test split.
DEFAULT_SPLIT_AT = dt.datetime(2024, 2, 21, tzinfo=dt.UTC)


def delay_forecast(
    spark: SparkSession, data_dir: str, split_at: dt.datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Train a model to predict a line's delay at a given stop and time."""
    docs = read_delay_docs(spark, data_dir)
    return forecasts.forecast_delays(
        docs, split_at, new_temp_path(spark, "delay-forecast")
    )


def late_risk(
    spark: SparkSession, data_dir: str, split_at: dt.datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Train a model to predict the probability of being more than three minutes off schedule."""
    docs = read_delay_docs(spark, data_dir)
    return forecasts.forecast_late_risk(
        docs, split_at, new_temp_path(spark, "late-risk")
    )


def travel_time_forecast(
    spark: SparkSession, data_dir: str, split_at: dt.datetime = DEFAULT_SPLIT_AT
) -> DataFrame:
    """Train a model to predict a vehicle's travel time to its next stop."""
    docs = read_delay_docs(spark, data_dir)
    return forecasts.forecast_travel_times(
        docs, split_at, new_temp_path(spark, "travel-forecast")
    )


def stop_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster stops by their time-of-day delay profile."""
    stop_profiles = profiles.build_stop_profiles(read_delay_docs(spark, data_dir))
    return profiles.cluster_profiles(
        stop_profiles, new_temp_path(spark, "stop-centres"), clusters
    )
