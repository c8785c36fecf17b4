"""Log a streaming query's per-batch progress metrics to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timepoint.storage.live import AppendTable

PROGRESS_SCHEMA = (
    "run_id string, batch_no bigint, started_at timestamp, duration_ms bigint, rows_read bigint, "
    "input_rows_per_s double, processed_rows_per_s double, newest_event_at timestamp, "
    "event_time_mark timestamp, pending_rows bigint, closed_rows bigint, late_drops bigint, "
    "state_bytes bigint"
)

# The subset of Spark's StreamingQueryProgress used to populate the table.
_QUERY_PROGRESS_SCHEMA = (
    "runId string, batchId bigint, timestamp timestamp, batchDuration bigint, numInputRows bigint, "
    "inputRowsPerSecond double, processedRowsPerSecond double, "
    "eventTime struct<max: timestamp, watermark: timestamp>, "
    "stateOperators array<struct<numRowsTotal: bigint, numRowsRemoved: bigint, "
    "numRowsDroppedByWatermark: bigint, memoryUsedBytes: bigint>>"
)


class ProgressLog:
    """One row per completed micro-batch. Pass :meth:`record` to ``await_streams`` as ``on_poll``.

    ``event_time_mark`` is the watermark in effect during the batch, or null if there is none yet.
    ``late_drops`` counts aggregated rows, so duplicates of a late ping may be counted only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, PROGRESS_SCHEMA)
        self._last_recorded: dict[str, int] = {}

    def record(self, query: StreamingQuery) -> None:
        """Append metrics for the micro-batches completed since the last call."""
        run_id = str(query.runId)
        reports = [
            report
            for report in query.recentProgress
            if report.batchId > self._last_recorded.get(run_id, -1)
            and "addBatch" in report.durationMs
        ]
        if reports:
            last_batch_id = reports[-1].batchId
            self._table.append(
                self._rows([report.json for report in reports]),
                f"{run_id}-{last_batch_id}",
            )
            self._last_recorded[run_id] = last_batch_id

    def read(self) -> DataFrame:
        """Return all recorded progress metrics."""
        return self._table.read()

    def _rows(self, json_reports: list[str]) -> DataFrame:
        def sum_state_metric(field: str) -> Column:
            return F.expr(
                f"aggregate(stateOperators.{field}, 0L, (total, part) -> total + part)"
            )

        watermark = F.col("eventTime.watermark")
        return (
            self._table.spark.range(0, 1, 1, 1)
            .select(
                F.inline(
                    F.array(
                        *(
                            F.from_json(F.lit(report), _QUERY_PROGRESS_SCHEMA)
                            for report in json_reports
                        )
                    )
                )
            )
            .select(
                F.col("runId").alias("run_id"),
                F.col("batchId").alias("batch_no"),
                F.col("timestamp").alias("started_at"),
                F.col("batchDuration").alias("duration_ms"),
                F.col("numInputRows").alias("rows_read"),
                F.col("inputRowsPerSecond").alias("input_rows_per_s"),
                F.col("processedRowsPerSecond").alias("processed_rows_per_s"),
                F.col("eventTime.max").alias("newest_event_at"),
                F.when(F.unix_millis(watermark) > 0, watermark).alias(
                    "event_time_mark"
                ),
                sum_state_metric("numRowsTotal").alias("pending_rows"),
                sum_state_metric("numRowsRemoved").alias("closed_rows"),
                sum_state_metric("numRowsDroppedByWatermark").alias("late_drops"),
                sum_state_metric("memoryUsedBytes").alias("state_bytes"),
            )
        )
