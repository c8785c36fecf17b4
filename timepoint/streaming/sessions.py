"""Gap-based sessionization of each vehicle's pings.

Spark's session windows need a watermark to emit updates, which would drop late pings that could
bridge two sessions. Instead, the target table holds the state and each micro-batch is merged into
it. The table is partitioned by vehicle bucket and session end week, so a batch reads only the
partitions that may contain sessions it could merge with.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import DAY_S, get_time_bucket, to_epoch_seconds
from timepoint.operators.sequences import merge_spans, preaggregate_spans
from timepoint.sources.pings import decode_pings
from timepoint.storage.live import UpsertTable, bucket_column
from timepoint.storage.workspace import checkpoint
from timepoint.streaming.runner import Delivery, Stream, StreamRun, start_foreach_batch

SESSION_GAP_S = 300


def sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the sessions table, which includes each vehicle's latest, possibly open, session."""
    schema = "fleet_no string, started_at timestamp, ended_at timestamp, pings bigint"
    partition_exprs = {
        "bucket": bucket_column("fleet_no"),
        "week": get_time_bucket("ended_at", 7 * DAY_S),
    }
    return UpsertTable(
        spark, path, schema, ["fleet_no", "ended_at"], parts=partition_exprs
    )


def start_sessions(
    messages: DataFrame, path: str, run: StreamRun, silence_s: int = SESSION_GAP_S
) -> Stream:
    """Incrementally update the sessions. A gap longer than ``silence_s`` starts a new session."""
    table = sessions_table(messages.sparkSession, path)

    def merge_batch(batch_df: DataFrame, batch: Delivery) -> None:
        new_spans = checkpoint(
            preaggregate_spans(batch_df, ["fleet_no"], "ping_ts", silence_s)
        )
        merge_bounds = new_spans.groupBy("fleet_no").agg(
            (to_epoch_seconds(F.min("started_at")) - silence_s).alias("reach_from"),
            (to_epoch_seconds(F.max("ended_at")) + silence_s).alias("reach_to"),
        )
        affected_sessions = (
            table.read_parts_of(
                merge_bounds.withColumnRenamed("reach_from", "ended_at"), onward=True
            )
            .join(merge_bounds, "fleet_no")
            .filter(to_epoch_seconds("ended_at") >= F.col("reach_from"))
            .filter(to_epoch_seconds("started_at") <= F.col("reach_to"))
            .select("fleet_no", "started_at", "ended_at", F.col("pings").alias("rows"))
        )
        merged = merge_spans(
            new_spans.unionByName(affected_sessions), ["fleet_no"], silence_s
        )
        table.upsert(
            merged.withColumnRenamed("rows", "pings"),
            batch.id,
            replacing=affected_sessions,
        )

    pings = decode_pings(messages).select("fleet_no", "ping_ts").dropna()
    return start_foreach_batch(pings, merge_batch, run)
