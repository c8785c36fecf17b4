"""Message backlog processing in bounded micro-batches and time-limited runs."""

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.codes import TRANSPORT_MODES
from timepoint.functions.times import get_time_bucket
from timepoint.schemas import LOG_POSITION_COLUMNS
from timepoint.session import use_concurrent_writers
from timepoint.sources.broker import kafka_options, open_message_log, stream_messages
from timepoint.storage import files
from timepoint.storage.workspace import scratch_directory, materialize
from timepoint.streaming.feed import start_decoded_pings
from timepoint.streaming.runner import RunResult, StreamRun, await_streams

RUN_LIMIT_S = 30.0

_MESSAGES_PER_FILE = 100_000


def process_backlog(
    spark: SparkSession,
    source: str,
    name: str,
    checkpoint: str,
    run_limit_s: float = RUN_LIMIT_S,
    per_delivery: int | None = None,
    output: str | None = None,
) -> RunResult:
    """Decode pending pings into the table ``name`` for one run, resuming from the checkpoint."""
    topics = TRANSPORT_MODES if kafka_options(source) else ()
    messages = stream_messages(spark, source, topics, per_delivery)
    run_config = StreamRun(checkpoint, run_limit_s=run_limit_s)
    return await_streams(
        start_decoded_pings(messages, output or f"{checkpoint}/table", run_config, name)
    )


def batch_by_arrival_time(messages: DataFrame, window_s: int, path: str) -> int:
    """Copy archived messages to a new log that streams as one micro-batch per arrival window.

    A stream reads a log's oldest files first, so the windows are written in order, each with the
    same number of files. Returns that file count, to be used as ``per_delivery``.
    """
    spark = messages.sparkSession
    time_bucket = get_time_bucket("broker_ts", window_s).alias("span")
    log = open_message_log(spark, path)
    files.make_dirs(spark, path)
    with scratch_directory(spark) as scratch_dir:
        staging_dir = f"{scratch_dir}/messages"
        with use_concurrent_writers(spark):
            messages.select("*", time_bucket).write.partitionBy("span").parquet(
                staging_dir
            )
        staged = spark.read.schema(f"{log.schema}, span bigint").parquet(staging_dir)
        counts_by_window = dict(staged.groupBy("span").count().collect())
        file_count = math.ceil(
            max(counts_by_window.values(), default=1) / _MESSAGES_PER_FILE
        )
        # Partition by hash, since round-robin repartitioning would first sort each input split.
        partition_id = F.pmod(F.hash(*LOG_POSITION_COLUMNS), F.lit(file_count))
        for window_id in sorted(counts_by_window):
            batch_df = spark.read.schema(log.schema).parquet(
                f"{staging_dir}/span={window_id}"
            )
            log.append(
                batch_df.repartitionById(file_count, partition_id), str(window_id)
            )
            # Pad with empty files: an empty task writes no file unless it is the only task.
            for padding_index in range(
                len(files.list_dir(spark, log.folder_of(str(window_id)))), file_count
            ):
                log.append(batch_df.limit(0), f"{window_id}-{padding_index}")
    return file_count


def simulate_backlog_processing(
    messages: DataFrame, window_s: int, name: str, work_dir: str, run_limit_s: float
) -> DataFrame:
    """Process archived pings until none remain; report per-partition progress after each run."""
    spark = messages.sparkSession
    source = f"{work_dir}/log"
    partition_cols = ["topic", "msg_partition"]
    files_per_batch = batch_by_arrival_time(messages, window_s, source)
    sent_counts = materialize(
        messages.groupBy(partition_cols).agg(F.count("*").alias("sent"))
    )
    reports = []
    for run_no in itertools.count(1):
        result = process_backlog(
            spark, source, name, f"{work_dir}/checkpoint", run_limit_s, files_per_batch
        )
        progress = spark.table(name).groupBy(partition_cols)
        progress = progress.agg(
            F.count("*").alias("rows"), F.max("msg_offset").alias("last_offset")
        )
        report = sent_counts.join(progress, partition_cols, "left").select(
            F.lit(run_no).alias("run_no"),
            *partition_cols,
            F.expr("coalesce(rows, 0) AS stored_rows"),
            "last_offset",
            F.expr("sent - coalesce(rows, 0) AS backlog"),
            F.lit(result.input_left).alias("input_left"),
        )
        reports.append(materialize(report))
        if not result.input_left:
            return reduce(DataFrame.union, reports)
