"""Delay store queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.plans.store.observations import ObservationStore
from timepoint.plans.store.replay import REPLAY_SCHEMA, replay_documents
from timepoint.sources.delays import read_delay_docs
from timepoint.sources.tables import read_parquet, read_table, spread
from timepoint.storage.workspace import new_temp_path


def delay_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delay messages into the stored documents, keeping each observation's minimum delay."""
    store = ObservationStore(spark, new_temp_path(spark, "observations"))
    store.merge(read_delay_docs(spark, data_dir), "documents")
    messages = spread(read_table(spark, data_dir, "delay_messages"), "msg_offset")
    return store.merge_messages(messages, "messages")


def delay_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored delays as key/value messages partitioned by topic, and return them as strings."""
    replay_path = new_temp_path(spark, "delay-replay")
    replay_documents(read_delay_docs(spark, data_dir), replay_path)
    string_columns = {
        name: F.col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return read_parquet(spark, replay_path, REPLAY_SCHEMA).withColumns(string_columns)
