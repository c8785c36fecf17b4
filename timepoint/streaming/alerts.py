"""Alerts for vehicles that are far off schedule.

A late-arriving reading can move, split or retract an alert, so readings are also stored in a table.
Each micro-batch reprocesses a vehicle's readings only from the earliest time it could affect. Both
tables are partitioned by vehicle bucket and day, so other buckets and earlier days are pruned.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import DAY_S, get_time_bucket
from timepoint.operators.joins import Lookup
from timepoint.operators.matching import min_delay_by_key
from timepoint.operators.sequences import find_label_runs
from timepoint.sources.delays import (
    decode_delays,
    filter_plausible_delays,
    filter_timestamped_delays,
)
from timepoint.storage.live import UpsertTable, bucket_column
from timepoint.storage.workspace import checkpoint
from timepoint.streaming.runner import Delivery, Stream, StreamRun, start_foreach_batch

RAISE_THRESHOLD_S = 300
CLEAR_THRESHOLD_S = 120

# Sentinel day partition for open alerts, later than any real day.
_OPEN_DAY = 10**8


def find_alerts(
    readings: DataFrame,
    raise_threshold_s: int = RAISE_THRESHOLD_S,
    clear_threshold_s: int = CLEAR_THRESHOLD_S,
) -> DataFrame:
    """Find alerts in a batch of readings; between the thresholds, a vehicle keeps its state."""
    delay = F.col("delay")
    signals = min_delay_by_key(readings, "vehicle_id", "observed_at").withColumns(
        {
            "alerted": F.when(delay >= raise_threshold_s, True).when(
                delay <= clear_threshold_s, False
            ),
            "readings": F.lit(1),
            "peak_delay": delay,
        }
    )
    aggregations = {"readings": F.sum, "peak_delay": F.max}
    return (
        find_label_runs(signals, ["vehicle_id"], "observed_at", "alerted", aggregations)
        .filter("alerted")
        .select(
            "vehicle_id",
            F.col("started_at").alias("raised_at"),
            F.col("following.started_at").alias("cleared_at"),
            *aggregations,
        )
    )


def alerts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of open and cleared alerts; ``cleared_at`` is null for open alerts."""
    schema = (
        "vehicle_id string, raised_at timestamp, cleared_at timestamp, readings bigint, "
        "peak_delay bigint"
    )
    keys = ["vehicle_id", "raised_at", "cleared_at"]
    return UpsertTable(
        spark, f"{path}/alerts", schema, keys, parts=_partition_columns("cleared_at")
    )


def start_alerts(messages: DataFrame, path: str, run: StreamRun) -> Stream:
    """Start a streaming query that updates the alerts table from delay messages."""
    spark = messages.sparkSession
    alerts = alerts_table(spark, path)
    schema = "vehicle_id string, observed_at timestamp, delay bigint"
    keys = ["vehicle_id", "observed_at", "delay"]
    partition_cols = _partition_columns("observed_at")
    readings = UpsertTable(
        spark, f"{path}/readings", schema, keys, parts=partition_cols
    )

    def process_batch(batch_df: DataFrame, batch: Delivery) -> None:
        new_readings = checkpoint(
            min_delay_by_key(batch_df, "vehicle_id", "observed_at")
        )
        earliest_new_times = new_readings.groupBy("vehicle_id").agg(
            F.min("observed_at").alias("since")
        )
        affected_alerts = (
            alerts.read_parts_of(
                new_readings.withColumnRenamed("observed_at", "cleared_at"), onward=True
            )
            .join(earliest_new_times, "vehicle_id")
            .filter(
                F.col("cleared_at").isNull() | (F.col("cleared_at") >= F.col("since"))
            )
        )
        # No alert is open just before the replay start, so earlier readings aren't needed.
        replay_starts = Lookup(
            earliest_new_times.union(affected_alerts.select("vehicle_id", "raised_at"))
            .groupBy("vehicle_id")
            .agg(F.min("since").alias("since")),
            ["vehicle_id"],
        )
        lower_bounds = replay_starts.rows.withColumnRenamed("since", "observed_at")
        recent_readings = readings.read_parts_of(lower_bounds, onward=True).unionByName(
            new_readings
        )
        replay_readings = replay_starts.join(
            recent_readings, "left_semi", F.col("observed_at") >= F.col("since")
        )
        alerts.upsert(find_alerts(replay_readings), batch.id, replacing=affected_alerts)
        readings.upsert(new_readings, batch.id)

    records = filter_timestamped_delays(
        filter_plausible_delays(decode_delays(messages)), "vehicle_id"
    )
    return start_foreach_batch(records.select(readings.columns), process_batch, run)


def _partition_columns(time_col: str) -> dict[str, Column]:
    day = F.coalesce(get_time_bucket(time_col, DAY_S), F.lit(_OPEN_DAY))
    return {"bucket": bucket_column("vehicle_id"), "day": day}
