"""Streaming query lifecycle: startup, micro-batch handling and shutdown."""

import logging
import math
import threading
import time
import traceback
from collections.abc import Callable
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from typing import NamedTuple, NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from timepoint.session import overriding
from timepoint.storage import files
from timepoint.storage.workspace import is_local_mode

_log = logging.getLogger(__name__)

_POLL_INTERVAL_S = 5.0
_OVERDUE_POLL_INTERVAL_S = 0.02
_STOP_TIMEOUT_MS = 60_000

# Streaming state can't be repartitioned later, so even a small cluster starts with this many.
_MIN_STATE_PARTITIONS = 200

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and time limit settings for a stream.

    A stream resumes from its ``checkpoint``, which must not be shared with another stream. It stops
    once it has caught up, unless ``follow`` is set, in which case it triggers every ``interval``.

    A run always processes its first micro-batch and commits every batch it starts, however long
    that takes, but starts no further batches after ``run_limit_s``.

    ``per_delivery`` caps the batch size, in messages for Kafka or files for a log. ``count_state``
    enables the state row count metric, at the cost of a read for every write.
    """

    checkpoint: str
    follow: bool = False
    interval: str = "5 seconds"
    run_limit_s: float | None = 7200
    per_delivery: int | None = None
    count_state: bool = False


@dataclass(frozen=True)
class Delivery:
    """Identifies a micro-batch. Its ``id`` is stable across retries."""

    stream_id: str
    number: int

    @property
    def id(self) -> str:
        """A batch identifier that is unique across streams."""
        return f"{self.stream_id}@{self.number}"


class RunResult(NamedTuple):
    """Outcome of a run. ``input_left`` means it hit its time limit and another run is needed."""

    input_left: bool


class _RunDeadline:
    """Tracks a run's deadline. A ``gated`` stream calls :meth:`admit` before each micro-batch."""

    def __init__(self, run: StreamRun, gated: bool):
        limit_s = math.inf if run.run_limit_s is None else run.run_limit_s
        self.deadline = time.monotonic() + limit_s
        self.gated = gated
        self.has_delivered = self.input_left = False
        self._in_hand: int | None = None

    def admit(self, spark: SparkSession, query_id: str) -> None:
        """Return if a batch may start. Otherwise stop the stream, which interrupts this call."""
        if self.has_delivered and time.monotonic() >= self.deadline:
            self.input_left = True
            _stop_from_batch_handler(spark, query_id)
        self.has_delivered = True

    def enforce(self, query: StreamingQuery) -> None:
        """Stop an overdue stream if it is idle, or is ungated and past its in-flight batch."""
        if time.monotonic() < self.deadline:
            return
        next_batch_id = (query.lastProgress or {}).get("batchId", -1) + 1
        self._in_hand = next_batch_id if self._in_hand is None else self._in_hand
        status = query.status
        new_batch_started = next_batch_id > self._in_hand and status[
            "message"
        ].startswith("Process")
        if (
            status["message"].startswith("Waiting")
            or new_batch_started
            and not self.gated
        ):
            self.input_left |= status["isDataAvailable"]
            query.stop()


def _stop_from_batch_handler(spark: SparkSession, query_id: str) -> NoReturn:
    """Stop a stream from inside its batch handler and propagate the resulting interruption.

    Spark distinguishes a stop from a failure by pattern-matching the error message, and a full Java
    stack trace overflows the matcher. Only the lines identifying the interruption are propagated.
    """
    try:
        threading.Thread(target=spark.streams.get(query_id).stop).start()
        spark._jvm.java.lang.Thread.sleep(_STOP_TIMEOUT_MS)
    except Py4JJavaError as exc:
        error_message = "".join(traceback.format_exception_only(exc))
        raise InterruptedError(error_message.partition("\n\tat ")[0]) from None
    raise TimeoutError("the stream did not stop at its run limit")


class Stream(StreamingQuery):
    """A streaming query with a run deadline. Stopping it releases the resources in ``held``."""

    def __init__(self, query: StreamingQuery, limit: _RunDeadline):
        super().__init__(query._jsq)
        self.limit, self.held = limit, ExitStack()

    def stop(self) -> None:
        """Stop the stream and release its resources."""
        with self.held:
            super().stop()


def start(spark: SparkSession, writer: DataStreamWriter, run: StreamRun) -> Stream:
    """Start a stream that writes to a built-in Spark sink.

    The stream may have just started another batch when it is stopped; the next run reprocesses it.
    """
    return _start_stream(spark, writer, run, _RunDeadline(run, gated=False))


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Delivery], object],
    run: StreamRun,
    output_mode: str = "append",
) -> Stream:
    """Start a stream that passes each micro-batch to ``batch_handler``.

    The handler returns ``False`` if it skipped an already written batch without reading its rows.
    The batch is then evaluated with a no-op write, because evaluation commits the stream's state.
    """
    spark = stream_df.sparkSession
    limit = _RunDeadline(run, gated=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        limit.admit(spark, query_id)
        if batch_handler(batch_df, Delivery(query_id, batch_id)) is False:
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_stream(spark, writer, run, limit)


def await_streams(
    *streams: Stream, on_poll: Callable[[Stream], None] | None = None
) -> RunResult:
    """Wait until the streams catch up or reach their time limits. Any failure stops them all.

    ``on_poll`` is called for each stream every few seconds, and once more after it has stopped.
    """

    def poll() -> None:
        for stream in streams if on_poll else ():
            on_poll(stream)

    def get_failures() -> list[StreamingQueryException]:
        return [failure for stream in streams if (failure := stream.exception())]

    next_poll = time.monotonic() + _POLL_INTERVAL_S
    try:
        while (
            active := [stream for stream in streams if stream.isActive]
        ) and not get_failures():
            timeout_s = (
                min(next_poll, *(s.limit.deadline for s in active)) - time.monotonic()
            )
            with suppress(StreamingQueryException):
                active[0].awaitTermination(max(timeout_s, _OVERDUE_POLL_INTERVAL_S))
            for stream in active:
                stream.limit.enforce(stream)
            if time.monotonic() >= next_poll:
                poll()
                next_poll = time.monotonic() + _POLL_INTERVAL_S
    finally:
        for stream in streams:
            stream.stop()
    poll()
    if failures := get_failures():
        raise failures[0]
    result = RunResult(any(stream.limit.input_left for stream in streams))
    if result.input_left:
        _log.warning("stopped at the run limit; input is left for the next run")
    return result


def with_retries(
    action: Callable[[], None], max_retries: int, backoff_s: float
) -> None:
    """Call ``action``, retrying failures up to ``max_retries`` times with exponential backoff."""
    for attempt in range(max_retries):
        try:
            return action()
        except Exception:
            _log.warning("attempt %d failed; trying again", attempt + 1, exc_info=True)
            time.sleep(backoff_s * 2**attempt)
    return action()


def _start_stream(
    spark: SparkSession, writer: DataStreamWriter, run: StreamRun, limit: _RunDeadline
) -> Stream:
    trigger = {"processingTime": run.interval} if run.follow else {"availableNow": True}
    writer = writer.option("checkpointLocation", run.checkpoint).trigger(**trigger)
    # A stream copies the session config at startup, so the overrides can be reverted afterwards.
    with overriding(spark, get_state_store_defaults(spark, run)):
        return Stream(writer.start(), limit)


def get_state_store_defaults(spark: SparkSession, run: StreamRun) -> dict[str, str]:
    """Return RocksDB state store and partitioning defaults for keys the session has not set."""
    min_partitions = 1 if is_local_mode(spark) else _MIN_STATE_PARTITIONS
    num_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(
            run.count_state
        ),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    if files.is_mounted(spark, run.checkpoint):
        # On a mounted file system, Spark's default manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
