"""A live departure board for every stop, adjusted by each vehicle's latest delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint.functions.times import DAY_S, HOUR_S, to_epoch_seconds
from timepoint.plans.operations.delays import find_nearest_departures
from timepoint.sources.delays import OUTLIER_DELAY_S
from timepoint.sources.pings import decode_pings
from timepoint.sources.timetable import with_valid_clock
from timepoint.storage.live import UpsertTable
from timepoint.storage.workspace import materialize
from timepoint.streaming import sinks
from timepoint.streaming.runner import Delivery, Stream, StreamRun, start_foreach_batch

BOARD_ROWS = 3
LOOK_AHEAD_S = HOUR_S

# Delay measurements older than this are too stale to predict upcoming departures.
STALE_AFTER_S = 1800


def board_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each stop's next departures, as of the latest message."""
    schema = (
        "stop_id string, board_no int, line bigint, vehicle_id string, scheduled_at timestamp, "
        "live_delay bigint, expected_at timestamp"
    )
    return UpsertTable(spark, f"{path}/board", schema, ["stop_id", "board_no"])


def start_board(
    messages: DataFrame,
    timetable: DataFrame,
    path: str,
    run: StreamRun,
    name: str | None = None,
) -> Stream:
    """Start a streaming query that updates the board, exposed as the SQL view ``name``.

    The state has one row per vehicle with its latest delay, plus a null-vehicle row with the latest
    message time. That time affects every stop, so each micro-batch overwrites the whole board.
    """
    spark = messages.sparkSession
    board = board_table(messages.sparkSession, path)
    schema = "vehicle_id string, second bigint, live_delay bigint"
    state_table = UpsertTable(spark, f"{path}/latest", schema, ["vehicle_id"])
    daily_timetable = with_valid_clock(timetable).withColumn(
        "clock", F.col("clock") % DAY_S
    )
    departures = materialize(
        daily_timetable.select("line", "vehicle_id", "stop_id", "clock").distinct()
    )

    def process_batch(batch_df: DataFrame, batch: Delivery) -> bool:
        is_new = state_table.upsert(batch_df, batch.id)
        delays = state_table.read()
        now_s = delays.agg(F.max("second")).first()[0]
        if now_s is not None:
            board.replace(get_next_departures(departures, delays, now_s), batch.id)
        sinks.register_view(board, name)
        return is_new

    sinks.register_view(board, name)
    return start_foreach_batch(
        _get_latest_delays(messages, timetable), process_batch, run, "update"
    )


def get_next_departures(
    departures: DataFrame, delays: DataFrame, now_s: int
) -> DataFrame:
    """Build the board as of ``now_s`` from daily departures and vehicle delays.

    ``delays`` holds each vehicle's ``live_delay`` and the epoch ``second`` it was measured at.
    """
    recent_delays = delays.filter(F.col("second") >= now_s - STALE_AFTER_S)
    delay = F.coalesce("live_delay", F.lit(0))
    now = F.lit(now_s).cast("bigint")
    expected_s = now + 1 + F.pmod(F.col("clock") + delay - now - 1, F.lit(DAY_S))
    order_cols = "expected_at", "scheduled_at", "vehicle_id", "line"
    # Prefilter by time of day: no valid delay can put a departure outside this window on the board.
    window_offset_s = F.pmod(F.col("clock") - now + OUTLIER_DELAY_S, F.lit(DAY_S))
    return (
        departures.filter(window_offset_s <= 2 * OUTLIER_DELAY_S + LOOK_AHEAD_S)
        .join(recent_delays, "vehicle_id", "left")
        .filter(expected_s <= now + LOOK_AHEAD_S)
        .withColumn("expected_at", F.timestamp_seconds(expected_s))
        .withColumn("scheduled_at", F.timestamp_seconds(expected_s - delay))
        .withColumn(
            "board_no",
            F.row_number().over(Window.partitionBy("stop_id").orderBy(*order_cols)),
        )
        .filter(F.col("board_no") <= BOARD_ROWS)
    )


def _get_latest_delays(messages: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return the latest delay for each vehicle.

    Ties within a second go to the smallest absolute delay, then to late over early.
    """
    pings = decode_pings(messages).filter(F.col("ping_ts") <= F.col("broker_ts"))
    measurements = (
        find_nearest_departures(pings, timetable)
        .filter(F.col("nearest.apart_s") < OUTLIER_DELAY_S)
        .select(
            "vehicle_id", to_epoch_seconds("ping_ts").alias("second"), "nearest.ahead_s"
        )
    )
    message_times = messages.select(to_epoch_seconds("broker_ts").alias("second"))
    delay = -F.col("ahead_s")
    return (
        measurements.unionByName(message_times, allowMissingColumns=True)
        .groupBy("vehicle_id")
        .agg(
            F.max(F.struct("second", -F.abs(delay), delay.alias("live_delay"))).alias(
                "latest"
            )
        )
        .select("vehicle_id", "latest.second", "latest.live_delay")
    )
