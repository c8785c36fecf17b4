"""Replay stored delay documents as messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.schemas import column_names
from timepoint.sources.broker import kafka_options, to_kafka_records
from timepoint.sources.delays import encode_delays

REPLAY_SCHEMA = "doc_id string, topic string, msg_key binary, msg_value binary"


def replay_documents(docs: DataFrame, destination: str) -> None:
    """Publish each document to its collection's Kafka topic, or write Parquet partitioned by topic."""
    messages = encode_delays(docs, F.col("store_name")).select(
        column_names(REPLAY_SCHEMA)
    )
    options = kafka_options(destination)
    if options is None:
        messages.write.partitionBy("topic").parquet(destination)
    else:
        to_kafka_records(messages).write.format("kafka").options(**options).save()
