"""Tests for decoding valid and malformed messages and responses. All test data is synthetic."""

import itertools
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    DEFAULT_POSITION,
    MIDNIGHT,
    at,
    body,
    to_compact_json,
    make_df,
    message,
    make_ping_fields,
    response,
    collect_sorted_rows,
)
from timepoint import schemas
from timepoint.sources import broker, payloads
from timepoint.sources.delays import decode_delays, encode_delays
from timepoint.sources.pings import decode_pings

VALID_PING = to_compact_json(make_ping_fields(at("07:15:00")))


def decode(spark, values, *columns):
    messages = make_df(
        spark, schemas.MESSAGES, [message("tram", "33/1", text) for text in values]
    )
    return [
        row[1:]
        for row in collect_sorted_rows(decode_pings(messages), "msg_offset", *columns)
    ]


def decode_with_python(text):
    try:
        fields = json.loads(text)
    except ValueError:
        return False, None, None, None
    fleet_no = fields.get("VehicleNumber")
    coords = (fields.get("Lat"), fields.get("Lon"))
    position = (coord if isinstance(coord, (int, float)) else None for coord in coords)
    return True, fleet_no if isinstance(fleet_no, str) else None, *position


def test_vehicle_id_is_untrimmed_message_key(spark):
    messages = make_df(spark, schemas.MESSAGES, [message("bus", " 147/ż", VALID_PING)])
    decoded = collect_sorted_rows(
        decode_pings(messages), "vehicle_id", "fleet_no", "ping_ts", "lat", "lon"
    )
    assert decoded == [(" 147/ż", "7001", at("07:15:00"), *DEFAULT_POSITION)]


def test_single_character_mutations_match_strict_json_parser(spark):
    texts = [
        VALID_PING[:index] + char + VALID_PING[index + num_replaced :]
        for index in range(len(VALID_PING) + 1)
        for char in ("", *"\"'\\,:{}0-.e \nż")
        for num_replaced in (0, 1)
    ]
    decoded = decode(spark, texts, "readable", "fleet_no", "lat", "lon")
    assert dict(zip(texts, decoded)) == {
        text: decode_with_python(text) for text in texts
    }


def test_type_mismatch_nulls_only_affected_field(spark):
    valid_fields = {
        "VehicleNumber": "7001",
        "Time": at("07:15:00"),
        "Lat": DEFAULT_POSITION[0],
        "Lon": DEFAULT_POSITION[1],
    }
    invalid_cases = [
        *itertools.product(valid_fields, (None, True, [1], {"Lat": 1})),
        *itertools.product(("Lat", "Lon"), ("1.5", "", "NaN", "Infinity")),
        *itertools.product(("VehicleNumber", "Time"), (7001, 0.5)),
    ]
    texts = [
        to_compact_json(json.loads(VALID_PING) | {name: value})
        for name, value in invalid_cases
    ]
    assert decode(spark, texts, "fleet_no", "ping_ts", "lat", "lon") == [
        tuple((valid_fields | {name: None}).values()) for name, _ in invalid_cases
    ]


def test_only_single_complete_json_object_is_readable(spark):
    values = [
        None,
        "",
        "null",
        f"[{VALID_PING}]",
        VALID_PING * 2,
        '{"Lat":NaN}',
        b"\xff\x00",
    ]
    values += [f'{VALID_PING},"more":1', f'{VALID_PING},"closed":true}}']
    assert set(decode(spark, values, "readable", "ping_ts", "lat")) == {
        (False, None, None)
    }


def test_large_message_is_not_truncated(spark):
    padded = to_compact_json({"Note": "x" * 2_000_000} | json.loads(VALID_PING))
    long_field = VALID_PING.replace('"33"', f'"{"3" * 2_000_000}"')
    assert decode(spark, [padded, long_field], "lat", "lon") == [
        DEFAULT_POSITION,
        DEFAULT_POSITION,
    ]


TEXTS = st.none() | st.text(
    st.characters(codec="utf-8") | st.sampled_from('"\\,:{}'), max_size=6
)
INTEGERS = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS, INTEGERS, TEXTS, INTEGERS), min_size=40))
def test_delay_encoding_round_trip(spark, records):
    docs = make_df(
        spark, schemas.DELAY_DOCS, [("id", "bus", *record) for record in records]
    )
    messages = encode_delays(docs, F.col("store_name")).selectExpr(
        "topic", "0 AS msg_partition", "0 AS msg_offset", "msg_key", "msg_value"
    )
    columns = docs.columns[1:]
    assert collect_sorted_rows(
        decode_delays(messages), *columns
    ) == collect_sorted_rows(docs, *columns)


def test_records_keep_last_value_per_key_without_forward_fill(spark):
    text = body(
        [("a", "1"), ("b", "null"), ("a", "2")],
        {},
        [("b", "3"), ("b", None), (None, "4")],
    )
    records = payloads.records(
        make_df(spark, schemas.STOP_PAYLOADS, [response(text)]), ["a", "b"]
    )
    expected_rows = [(1, "2", "null"), (2, None, None), (3, None, None)]
    assert collect_sorted_rows(records, "record_no", "a", "b") == expected_rows


def test_malformed_element_does_not_affect_other_records(spark):
    text = (
        '{"result":[7,null,{"values":"none"},{"values":[5,{"key":"a","value":"1"}]}]}'
    )
    records = payloads.records(
        make_df(spark, schemas.STOP_PAYLOADS, [response(text)]), ["a"]
    )
    assert collect_sorted_rows(records, "record_no", "a") == [
        (1, None),
        (2, None),
        (3, None),
        (4, "1"),
    ]


def test_empty_result_list_is_valid_and_malformed_responses_parse_to_null(spark):
    bodies = [
        body(),
        None,
        "",
        body({"a": "1"})[:-1],
        body() + "x",
        '{"result":"[]"}',
        "{}",
        "[]",
    ]
    parsed = payloads.parse_responses(
        make_df(spark, schemas.STOP_PAYLOADS, map(response, bodies))
    )
    assert collect_sorted_rows(parsed.filter("result IS NOT NULL"), "body") == [
        (body(),)
    ]


def test_forward_fill_does_not_cross_responses(spark):
    bodies = [
        body({"a": "1"}, {}, {"a": None, "b": "2"}, {"b": "3"}),
        body({}, {"c": "4"}),
    ]
    fields = payloads.forward_fill(
        make_df(spark, schemas.STOP_PAYLOADS, map(response, bodies))
    )
    assert collect_sorted_rows(
        fields, "field_key", "record_no", "field_value", "inherited"
    ) == [
        ("a", 1, "1", False),
        ("a", 2, "1", True),
        ("a", 3, None, False),
        ("a", 4, None, True),
        ("b", 3, "2", False),
        ("b", 4, "3", False),
        ("c", 2, "4", False),
    ]


def test_kafka_record_conversion_round_trip(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    record = (b"33/1", b"{}", "tram", 2, 7, MIDNIGHT)
    messages = broker.from_kafka_records(
        make_df(spark, f"{schema}, timestamp timestamp", [record])
    )
    assert messages.dtypes == make_df(spark, schemas.MESSAGES, []).dtypes
    assert collect_sorted_rows(
        broker.to_kafka_records(messages), "key", "value", "topic"
    ) == [record[:3]]


def test_address_is_parsed_as_kafka_brokers_or_path(spark):
    assert broker.kafka_options("kafka://a:1,b:2") == {
        "kafka.bootstrap.servers": "a:1,b:2"
    }
    assert (
        broker.kafka_options("kafka://a:1?startingOffsets=latest")["startingOffsets"]
        == "latest"
    )
    assert broker.kafka_options("hdfs:///kafka/log") is None
    with pytest.raises(ValueError, match="topics"):
        broker.stream_messages(spark, "kafka://a:1")


def test_subscription_uses_given_topics_and_defaults_to_earliest_offsets():
    assert broker.kafka_subscription_options(
        "kafka://a:1", ["bus", "tram"], per_delivery=500
    ) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "bus,tram",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert broker.kafka_subscription_options(
        "kafka://a:1?startingOffsets=latest&subscribe=other", ["bus"]
    ) == {
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "bus",
        "startingOffsets": "latest",
    }
