"""Tests for publishing snapshots to topics, reading them back and decoding them."""

import json
import re

import pytest
from pyspark.sql import functions as F

from metricloom.operators.fields import Field, collect_fields, decode_wide
from metricloom.plans.publish import publish_responses
from metricloom.queries.streams import stream_decode
from metricloom.sources.tables import Table
from metricloom.sources.topics import FolderTopic, KafkaTopic
from tests.support import (
    assert_rows_equal,
    at,
    catalog_body,
    epoch,
    make_df,
    message_row,
    result_body,
)

MESSAGES_SCHEMA = "server_id bigint, tick timestamp, payload string"


def make_instant_response(response_id, tick, metric, value, lag=0.0, job="app"):
    body = result_body({"metric": {"job": job}, "value": [epoch(tick + lag), value]})
    return (response_id, 1, at(tick), metric, 200, body)


def test_snapshot_is_keyless_flat_json_with_timestamp_of_first_metric(spark, tmp_path):
    responses = [
        make_instant_response(1, 0, "up", "1", lag=0.3),
        make_instant_response(2, 0, 'a "b"', "é\n", lag=0.125),
        make_instant_response(3, 0, "A", "0", job="other"),
        make_instant_response(4, 0, "timestamp", "0"),
        make_instant_response(5, 0, "unlisted", "0"),
        make_instant_response(6, 10, "up", "1", job="App"),
        (7, 1, at(0), "up", 503, "<html>"),
    ]
    catalog = make_df(
        spark,
        "catalog_responses",
        [(1, 1, at(0), 200, catalog_body("A", 'a "b"', "timestamp", "up"))],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    publish_responses(
        make_df(spark, "instant_responses", responses),
        "app",
        topic,
        catalog_responses=catalog,
        reports=str(tmp_path),
    )
    [record] = topic.read(spark).collect()
    assert record.msg_key is None
    assert json.loads(record.payload.decode()) == {
        "timestamp": epoch(0.125),
        'a "b"': "é\n",
        "up": "1",
    }
    assert_rows_equal(
        Table(spark, f"{tmp_path}/unreadable").read(),
        [("instant", 7, 1, 503, "not_json")],
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/reserved").read(), [(1, "timestamp", 1)]
    )


def test_uncastable_values_decode_to_null_and_raw_values_are_preserved(spark):
    payloads = [
        {"timestamp": epoch(0.354), "a": "12", "A": "NaN", "misfits": "x"},
        {"a": "8000000000", "timestamp": int(epoch(10))},
        {"timestamp": epoch(20), "a": "1.5", "A": "fast", "unknown": "1"},
        {"timestamp": "1740873600", "a": "1"},
        "{}",
        '{"a": "1", oops',
    ]
    messages = make_df(
        spark,
        "snapshot_messages",
        [message_row(*message) for message in enumerate(payloads)],
    )
    wide_df = decode_wide(
        messages,
        [Field("a", "bigint"), Field("A", "double"), Field("misfits", "string")],
    )
    assert wide_df.columns[3:] == ["snapshot_ts", "a", "A_", "misfits_", "misfits"]
    assert_rows_equal(
        wide_df.select(*wide_df.columns[3:-1], F.to_json("misfits")),
        [
            (at(0.354), 12, float("nan"), "x", "{}"),
            (at(10), 8_000_000_000, None, None, "{}"),
            (at(20), None, None, None, '{"a":"1.5","A":"fast"}'),
            (None, 1, None, None, "{}"),
            (None, None, None, None, "{}"),
            (None, None, None, None, "{}"),
        ],
    )


def test_stream_is_decoded_with_declared_fields(spark, fleet, fleet_dir):
    def parse_int32(text):
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31
            else None
        )

    expected = []
    for server, topic, partition, offset, *_, payload in fleet["snapshot_messages"]:
        try:
            data = dict(json.loads(payload.decode()).items())
        except (ValueError, AttributeError):
            data = {}
        ts = at(data["timestamp"] - epoch(0)) if "timestamp" in data else None
        values = (
            parse_int32(data.get("up")),
            parse_int32(data.get("jvm_heap_limit_bytes")),
            data.get("java_os_cpu_load"),
            None,
        )
        expected += (
            [(server, partition, offset, ts, *values)] if topic == "snapshots" else []
        )
    assert_rows_equal(stream_decode(spark, fleet_dir), expected)


def test_field_rejects_unsupported_type():
    with pytest.raises(ValueError, match="type of a"):
        Field("a", "decimal")


def test_decodes_thousands_of_fields(spark):
    names = [f"m{i}" for i in range(5_001)]
    fields = collect_fields(
        make_df(
            spark, "snapshot_fields", [(name, i, "int") for i, name in enumerate(names)]
        )
    )
    payload = {"timestamp": 1, **{name: str(i) for i, name in enumerate(names)}}
    (row,) = decode_wide(
        make_df(spark, "snapshot_messages", [message_row(0, payload)]), fields
    ).collect()
    assert row[4:-1] == tuple(range(5_001))


def test_folder_topic_reads_from_starting_offset(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.send(make_df(spark, MESSAGES_SCHEMA, [(1, at(0), "old")]))
    topic_from_latest = FolderTopic(
        str(tmp_path), starting_offset=topic.end_offset(spark)
    )
    topic.send(make_df(spark, MESSAGES_SCHEMA, [(1, at(10), "new")]))
    assert_rows_equal(topic.read(spark).select("payload"), [(b"old",), (b"new",)])
    assert_rows_equal(topic_from_latest.read(spark).select("payload"), [(b"new",)])


@pytest.mark.parametrize(
    ("shared_partitions", "places", "subscription"),
    [
        (None, [("live.7", 0), ("live.8", 0)], {"subscribePattern": r"live\.[0-9]+"}),
        (2, [("live", 1), ("live", 0)], {"subscribe": "live"}),
    ],
)
def test_messages_round_trip_through_kafka_connector_schema(
    spark, shared_partitions, places, subscription
):
    topic = KafkaTopic("broker.test:9092", "live", "latest", shared_partitions)
    records = topic.to_records(
        make_df(spark, MESSAGES_SCHEMA, [(7, at(0.5), "é"), (8, None, None)])
    )
    assert "key" not in records.columns
    assert_rows_equal(records.select("topic", "partition"), places)

    kafka_cols = {
        "key": F.lit(None).cast("binary"),
        "offset": F.lit(3),
        "timestamp": F.now(),
        "timestampType": F.lit(0),
    }
    received = topic.from_records(records.withColumns(kafka_cols)).select(
        "server_id", "topic", "tick", "payload"
    )
    assert_rows_equal(
        received, [(7, "live", at(0.5), "é".encode()), (8, "live", None, None)]
    )
    assert (
        topic.reader_options().items()
        >= {**subscription, "startingOffsets": "latest"}.items()
    )
    assert topic.writer_options()["kafka.acks"] == "all"
