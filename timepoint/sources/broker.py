"""Streaming sources for Kafka topics and Parquet message logs.

An address is either ``kafka://host:port[,host:port]`` or the path of a Parquet log with the same
six columns, so every streaming job runs unchanged on a live broker or an archive. Kafka connector
options go in the query string, as in ``kafka://host:9093?kafka.security.protocol=SSL``.
"""

from collections.abc import Sequence
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint import schemas
from timepoint.sources.tables import stream_parquet
from timepoint.storage.tables import BatchLog

_KAFKA_SCHEME = "kafka://"


def kafka_options(address: str) -> dict[str, str] | None:
    """Parse a Kafka address into connector options, or return ``None`` if it is a path."""
    if not address.startswith(_KAFKA_SCHEME):
        return None
    servers, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
    return {"kafka.bootstrap.servers": servers, **dict(parse_qsl(query_string))}


def kafka_subscription_options(
    address: str, topics: Sequence[str], per_delivery: int | None = None
) -> dict[str, str]:
    """Build the connector options for subscribing to ``topics`` at a Kafka address."""
    if not topics:
        raise ValueError("name the topics to read from Kafka")
    options = {"startingOffsets": "earliest", **kafka_options(address)}
    if per_delivery:
        options["maxOffsetsPerTrigger"] = str(per_delivery)
    return options | {"subscribe": ",".join(topics)}


def open_message_log(spark: SparkSession, path: str) -> BatchLog:
    """Open a Parquet log for appending messages."""
    return BatchLog(spark, path, schemas.MESSAGES)


def stream_messages(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] = (),
    per_delivery: int | None = None,
) -> DataFrame:
    """Stream ``topics`` from the earliest retained message. Omit them to read a whole Parquet log.

    ``per_delivery`` limits the micro-batch size: in messages for Kafka, in files for a Parquet log.
    """
    if kafka_options(address) is None:
        messages = stream_parquet(
            spark, address, schemas.MESSAGES, "msg_offset", per_delivery
        )
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages
    options = kafka_subscription_options(address, topics, per_delivery)
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message log schema."""
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Select the ``topic``, ``key`` and ``value`` columns for the Kafka sink."""
    return messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")
