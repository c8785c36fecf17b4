"""Encode, decode and read delay messages and documents. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.codes import TRANSPORT_MODES
from timepoint.functions.jsontext import INTEGER, TEXT, with_json_fields
from timepoint.functions.times import parse_instant
from timepoint.operators.projection import with_columns_once
from timepoint.schemas import DELAY_DOCS, LOG_POSITION_COLUMNS
from timepoint.sources.tables import read_parquet, table_path
from timepoint.storage.live import AppendTable

# Maps each JSON field of a delay message to its column name and type, in serialization order.
DELAY_FIELDS = {
    "vVehicleID": ("vehicle_id", TEXT),
    "busStopName": ("stop_name", TEXT),
    "busStopID": ("stop_id", TEXT),
    "line": ("line", INTEGER),
    "timestamp": ("ts_text", TEXT),
    "delay": ("delay", INTEGER),
}

_TOPIC_SUFFIX = "Delay"
DELAY_TOPICS = {transport: transport + _TOPIC_SUFFIX for transport in TRANSPORT_MODES}

# Maximum schedule deviation, in seconds, at which a vehicle still counts as on time.
ON_TIME_THRESHOLD_S = 180

# Delays of at least this many seconds are assumed to be matched to the wrong departure.
OUTLIER_DELAY_S = 10000


def decode_delays(messages: DataFrame) -> DataFrame:
    """Decode messages, adding the delay document columns and a ``readable`` flag.

    ``store_name`` is the topic's target collection. ``doc_id`` is built from the topic, partition
    and offset, so a redelivered message gets the same ID.
    """
    field_types = {field: field_type for field, (_, field_type) in DELAY_FIELDS.items()}
    topic = F.col("topic")
    store_name = F.when(
        topic.isin(*DELAY_TOPICS.values()), F.replace(topic, F.lit(_TOPIC_SUFFIX))
    )
    doc_id = F.concat_ws("-", *LOG_POSITION_COLUMNS)
    keyed_df = messages.withColumns({"doc_id": doc_id, "store_name": store_name})
    return with_columns_once(
        with_json_fields(keyed_df, "msg_value", field_types, list(field_types)),
        **{name: F.col("fields")[field] for field, (name, _) in DELAY_FIELDS.items()},
        readable=F.col("fields").isNotNull(),
    ).drop("fields")


def encode_delays(delays: DataFrame, store_name: Column) -> DataFrame:
    """Serialize delays for publishing, adding ``topic``, ``msg_key`` and ``msg_value``.

    Key and value are UTF-8 bytes. Null fields are omitted from the JSON value.
    """
    json_fields = (
        F.col(name).alias(field) for field, (name, _) in DELAY_FIELDS.items()
    )
    value = F.to_json(F.struct(*json_fields), {"ignoreNullFields": "true"})
    return delays.withColumns(
        {
            "topic": F.concat(store_name, F.lit(_TOPIC_SUFFIX)),
            "msg_key": F.col("vehicle_id").cast("binary"),
            "msg_value": value.cast("binary"),
        }
    )


def read_stored_delays(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a delay store or a plain Parquet table with the same schema."""
    store = AppendTable(spark, path, DELAY_DOCS)
    return store.read() if store.exists() else read_parquet(spark, path, DELAY_DOCS)


def read_delay_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``delay_docs`` table from a data directory."""
    return read_stored_delays(spark, table_path(data_dir, "delay_docs"))


def filter_plausible_delays(
    delays: DataFrame, threshold_s: int = OUTLIER_DELAY_S
) -> DataFrame:
    """Keep non-null delays below the outlier threshold."""
    return delays.filter(F.col("delay") < threshold_s)


def with_observed_at(delays: DataFrame) -> DataFrame:
    """Add ``observed_at``, the timestamp parsed from ``ts_text``, or null if parsing fails."""
    return with_columns_once(delays, observed_at=parse_instant("ts_text"))


def filter_timestamped_delays(delays: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``observed_at`` and keep rows where it and all ``required_cols`` are non-null."""
    for column in required_cols:
        delays = delays.filter(F.col(column).isNotNull())
    return with_observed_at(delays).filter(F.col("observed_at").isNotNull())
