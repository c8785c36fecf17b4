"""Explicit schemas for the input tables. Schema inference is never used."""

STOP_PAYLOADS = "response_id bigint, fetched_at timestamp, body string"
LINE_PAYLOADS = "response_id bigint, fetched_at timestamp, zespol string, slupek string, body string"
DEPARTURE_PAYLOADS = (
    "response_id bigint, fetched_at timestamp, zespol string, slupek string, linia string, "
    "body string"
)
TIMETABLE = (
    "line bigint, stop_name string, stop_lat double, stop_lon double, stop_time string, "
    "vehicle_id string, stop_id string"
)
MESSAGES = (
    "topic string, msg_partition int, msg_offset bigint, broker_ts timestamp, "
    "msg_key binary, msg_value binary"
)
DELAY_DOCS = (
    "doc_id string, store_name string, vehicle_id string, stop_name string, stop_id string, "
    "line bigint, ts_text string, delay bigint"
)
TEXTS = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    "stop_payloads": STOP_PAYLOADS,
    "line_payloads": LINE_PAYLOADS,
    "departure_payloads": DEPARTURE_PAYLOADS,
    "timetable": TIMETABLE,
    "ping_messages": MESSAGES,
    "delay_messages": MESSAGES,
    "delay_docs": DELAY_DOCS,
    "documents": TEXTS,
}

# Composite key that uniquely identifies a broker message.
LOG_POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat ``name type, name type`` DDL schema."""
    return [column.split()[0] for column in schema.split(",")]
