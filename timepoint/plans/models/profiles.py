"""Cluster stops by their time-of-day delay profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.times import utc_hour
from timepoint.sources.delays import filter_plausible_delays, filter_timestamped_delays
from timepoint.storage.workspace import checkpoint_with_metrics

# The UTC hours of each period of the day.
DAY_PERIODS = {
    "morning": range(6, 10),
    "midday": range(10, 15),
    "afternoon": range(15, 19),
    "night": (*range(19, 24), *range(6)),
}


def build_stop_profiles(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Compute each stop's mean delay per period, imputing empty periods with its overall mean."""

    def compute_period_mean(period: str) -> Column:
        period_delay = F.when(F.col("hour").isin(*DAY_PERIODS[period]), F.col("delay"))
        return F.coalesce(F.avg(period_delay), F.avg("delay")).alias(period)

    return (
        filter_timestamped_delays(filter_plausible_delays(docs), "stop_id")
        .withColumn("hour", utc_hour("observed_at"))
        .groupBy("stop_id")
        .agg(F.count("*").alias("docs"), *map(compute_period_mean, DAY_PERIODS))
        .filter(F.col("docs") >= min_docs)
        .drop("docs")
    )


def cluster_profiles(
    profiles: DataFrame, centroids_path: str, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Assign ``cluster_no`` with k-means, and save each cluster's centroid and size.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    profile = F.array(*DAY_PERIODS)
    features_df, stats = checkpoint_with_metrics(
        profiles.withColumn("features", array_to_vector(profile)).sortWithinPartitions(
            "stop_id"
        ),
        profiles_differ=F.min(profile) < F.max(profile),
    )
    if stats["profiles_differ"]:
        kmeans = KMeans(
            k=num_clusters, maxIter=50, tol=0.05, predictionCol="cluster_no"
        )
        models = (
            kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(num_runs)
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features_df
        )
    else:
        clustered = features_df.withColumn("cluster_no", F.lit(0))
    centroid_cols = (F.avg(period).alias(period) for period in DAY_PERIODS)
    centroids = clustered.groupBy("cluster_no").agg(
        *centroid_cols, F.count("*").alias("stops")
    )
    centroids.write.parquet(centroids_path)
    return clustered.drop("features")
