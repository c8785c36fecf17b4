"""Streaming sinks for topics, append tables, upsert tables and the console."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.sources.broker import kafka_options, open_message_log, to_kafka_records
from timepoint.storage.live import AppendTable, UpsertTable
from timepoint.storage.workspace import checkpoint_with_metrics
from timepoint.streaming.runner import (
    Delivery,
    Stream,
    StreamRun,
    start_foreach_batch,
    start,
)

# monotonically_increasing_id uses 33 bits per partition; each batch gets an offset range that size.
_OFFSETS_PER_BATCH = 2**33


def publish(messages: DataFrame, address: str, run: StreamRun) -> Stream:
    """Publish ``topic``, ``msg_key`` and ``msg_value`` to Kafka or to a Parquet log.

    Kafka writes are at-least-once. Log writes are exactly-once and add broker-style metadata: a
    partition, a monotonically increasing offset and an arrival timestamp.
    """
    spark = messages.sparkSession
    options = kafka_options(address)
    if options is not None:
        writer = (
            to_kafka_records(messages).writeStream.format("kafka").options(**options)
        )
        return start(spark, writer, run)
    message_log = open_message_log(spark, address)

    def append_batch(batch_df: DataFrame, batch: Delivery) -> bool:
        row_index = F.monotonically_increasing_id() % _OFFSETS_PER_BATCH
        broker_metadata = {
            "msg_partition": F.spark_partition_id(),
            "msg_offset": row_index + batch.number * _OFFSETS_PER_BATCH,
            "broker_ts": F.current_timestamp(),
        }
        return message_log.append(batch_df.withColumns(broker_metadata), batch.id)

    return start_foreach_batch(
        messages.select("topic", "msg_key", "msg_value"), append_batch, run
    )


def start_append_sink(
    stream_df: DataFrame,
    table: AppendTable,
    run: StreamRun,
    name: str | None = None,
    output_mode: str = "append",
) -> Stream:
    """Append every row exactly once, refreshing the temp view ``name`` after each batch if set."""

    def append_batch(batch_df: DataFrame, batch: Delivery) -> bool:
        is_new_batch = table.append(batch_df, batch.id)
        register_view(table, name)
        return is_new_batch

    register_view(table, name)
    return start_foreach_batch(
        stream_df.select(table.columns), append_batch, run, output_mode
    )


def start_upsert_sink(
    aggregates: DataFrame,
    table: UpsertTable,
    run: StreamRun,
    name: str | None = None,
    output_mode: str = "update",
) -> Stream:
    """Materialize a streaming aggregation to a table, refreshing the temp view ``name`` if set.

    Each micro-batch upserts changed rows in ``update`` mode or replaces all rows in ``complete``.
    """
    write_fn = {"update": table.upsert, "complete": table.replace}[output_mode]

    def write_batch(batch_df: DataFrame, batch: Delivery) -> bool:
        is_new_batch = write_fn(batch_df, batch.id)
        register_view(table, name)
        return is_new_batch

    register_view(table, name)
    return start_foreach_batch(
        aggregates.select(table.columns), write_batch, run, output_mode
    )


def start_console_sink(
    stream_df: DataFrame,
    run: StreamRun,
    output_mode: str = "append",
    num_rows: int = 20,
) -> Stream:
    """Print the row count and first rows of each micro-batch.

    Spark's built-in console sink collects the whole batch first; this fetches only ``num_rows``.
    """

    def show_batch(batch_df: DataFrame, batch: Delivery) -> None:
        checkpointed_df, metrics = checkpoint_with_metrics(batch_df, size=F.count("*"))
        print(f"Delivery {batch.number}: {metrics['size']} rows")
        checkpointed_df.show(num_rows, truncate=False)

    return start_foreach_batch(stream_df, show_batch, run, output_mode)


def register_view(table: AppendTable | UpsertTable, name: str | None) -> None:
    """Register the table's current rows as a temp view if ``name`` is set."""
    if name:
        table.read().createOrReplaceTempView(name)
