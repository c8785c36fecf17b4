"""Match each tram to the next bus at the same stop group.

A stream-stream join would return every bus within a tram's wait window, and would need a watermark
that drops late records. Instead, both streams are stored in tables, and each micro-batch recomputes
the next bus only for the trams it could affect. The tables are partitioned by stop group bucket and
day, and only the partitions relevant to those trams are read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.codes import stop_group
from timepoint.functions.times import DAY_S, get_time_bucket, to_epoch_seconds
from timepoint.operators.sequences import as_of_join
from timepoint.sources.delays import decode_delays, filter_timestamped_delays
from timepoint.storage.live import UpsertTable, bucket_column
from timepoint.storage.workspace import checkpoint
from timepoint.streaming.runner import Delivery, Stream, StreamRun, start_foreach_batch

MAX_WAIT_S = 600

_CALL_COLUMNS = ("vehicle_id", "stop_id", "observed_at")


def find_bus_connections(
    trams: DataFrame, buses: DataFrame, max_wait_s: int = MAX_WAIT_S
) -> DataFrame:
    """Match each distinct tram call to the next bus call in its stop group within ``max_wait_s``.

    A stop call consists of ``vehicle_id``, ``stop_id`` and ``observed_at``. Ties are broken by the
    lowest vehicle ID, then the lowest stop ID.
    """
    stop_group_col = stop_group("stop_id").alias("stop_group")
    trams = trams.select(stop_group_col, *_CALL_COLUMNS).distinct()
    buses = buses.select(stop_group_col, *_CALL_COLUMNS)
    next_buses = as_of_join(
        trams, buses, ["stop_group"], "observed_at", ahead_s=max_wait_s
    )
    return trams.join(next_buses, ["stop_group", "observed_at"]).select(
        F.col("vehicle_id").alias("tram_vehicle_id"),
        F.col("stop_id").alias("tram_stop_id"),
        F.col("observed_at").alias("tram_at"),
        F.col("after.vehicle_id").alias("bus_vehicle_id"),
        F.col("after.stop_id").alias("bus_stop_id"),
        (to_epoch_seconds("after.observed_at") - to_epoch_seconds("observed_at")).alias(
            "wait_s"
        ),
    )


def connections_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of all tram calls so far, each with its bus connection, if any."""
    schema = (
        "tram_vehicle_id string, tram_stop_id string, tram_at timestamp, bus_vehicle_id string, "
        "bus_stop_id string, wait_s bigint"
    )
    keys = ["tram_vehicle_id", "tram_stop_id", "tram_at"]
    partition_cols = _partition_columns("tram_stop_id", "tram_at")
    return UpsertTable(spark, f"{path}/connections", schema, keys, parts=partition_cols)


def start_connections(
    tram_messages: DataFrame, bus_messages: DataFrame, path: str, run: StreamRun
) -> Stream:
    """Start a query that updates connections from both delay streams, in any arrival order."""
    spark = tram_messages.sparkSession
    connections = connections_table(spark, path)
    schema = "vehicle_id string, stop_id string, observed_at timestamp"
    partition_cols = _partition_columns("stop_id", "observed_at")
    bus_calls = UpsertTable(
        spark, f"{path}/bus_calls", schema, _CALL_COLUMNS, parts=partition_cols
    )

    def process_batch(batch_df: DataFrame, batch: Delivery) -> None:
        new_calls = checkpoint(batch_df.distinct())
        new_trams = new_calls.filter(F.col("is_tram")).select(*_CALL_COLUMNS)
        new_buses = new_calls.filter(~F.col("is_tram")).select(*_CALL_COLUMNS)

        trams = checkpoint(
            new_trams.union(
                _filter_candidate_calls(connections, new_buses, periods_later=-1)
            )
        )
        buses = new_buses.union(
            _filter_candidate_calls(bus_calls, trams, periods_later=1)
        )
        connections.upsert(find_bus_connections(trams, buses), batch.id)
        bus_calls.upsert(new_buses, batch.id)

    def decode_calls(messages: DataFrame, is_tram: bool) -> DataFrame:
        records = filter_timestamped_delays(
            decode_delays(messages), "vehicle_id", "stop_id"
        )
        return records.select(*_CALL_COLUMNS, F.lit(is_tram).alias("is_tram"))

    all_calls = decode_calls(tram_messages, is_tram=True).union(
        decode_calls(bus_messages, is_tram=False)
    )
    return start_foreach_batch(all_calls, process_batch, run)


def _partition_columns(stop_id_col: str, time_col: str) -> dict[str, Column]:
    return {
        "bucket": bucket_column(stop_group(stop_id_col)),
        "day": get_time_bucket(time_col, DAY_S),
    }


def _filter_candidate_calls(
    table: UpsertTable, probe_calls: DataFrame, periods_later: int
) -> DataFrame:
    """Return stored calls in a probe call's stop group, in the same or the adjacent time bucket."""
    observed_s = to_epoch_seconds("observed_at")
    probe_times = F.explode(
        F.array(observed_s, observed_s + periods_later * MAX_WAIT_S)
    )
    expanded_probes = probe_calls.select(*_CALL_COLUMNS).withColumn(
        "observed_at", probe_times
    )
    join_key = F.struct(stop_group("stop_id"), get_time_bucket(observed_s, MAX_WAIT_S))
    stored_calls = (
        table.read_parts_of(expanded_probes.toDF(*table.keys))
        .select(*table.keys)
        .toDF(*_CALL_COLUMNS)
    )
    probe_keys = expanded_probes.select(join_key.alias("wanted")).distinct()
    return stored_calls.join(probe_keys, join_key == F.col("wanted"), "left_semi")
