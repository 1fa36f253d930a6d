"""Tests for decoding messages as variants. Payloads are synthetic, and some are intentionally malformed."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from metricloom.operators.documents import (
    decode_documents,
    encode_typed,
    build_inferred_table,
    infer_key_types,
    explode_typed_members,
)
from metricloom.session import materialize
from tests.support import (
    assert_rows_equal,
    at,
    epoch,
    get_executed_plan,
    make_df,
    message_row,
)


def decode_payloads(spark, payloads):
    rows = [message_row(offset, payload) for offset, payload in enumerate(payloads)]
    return decode_documents(
        materialize(make_df(spark, "snapshot_messages", rows), "messages")
    )


def test_only_valid_json_objects_are_decoded(spark):
    problems = {
        ' \n{"a": "1"} ': None,
        '{"a": "1"': "not_json",
        '{"a": "1"} trailing': "not_json",
        '{"a": "1"}]': "not_json",
        '{"a": "1"}, {"b": "2"}': "not_json",
        '{"a": "1", "a": "2"}': "not_json",
        "{'a': 1}": "not_json",
        '{"a": NaN}': "not_json",
        " ": "not_json",
        "[1]": "not_object",
        "null": "not_object",
        '"{"': "not_object",
        b'{"a": "\xff"}': "not_utf8",
        b"": "no_payload",
        None: "no_payload",
    }
    actual_df = decode_payloads(spark, problems).select(
        "msg_offset", "problem", F.isnull("document")
    )
    assert_rows_equal(
        actual_df,
        [
            (offset, problem, problem is not None)
            for offset, problem in enumerate(problems.values())
        ],
    )


def test_payload_is_parsed_once_for_timestamp_keys_and_types(spark):
    documents_df = decode_payloads(
        spark,
        [{"timestamp": epoch(0.125), "a": "1"}, {"timestamp": str(epoch(0)), "a": [1]}],
    )
    members_df = explode_typed_members(
        documents_df.filter("problem is null"), "snapshot_ts"
    )
    first_members = [
        (at(0.125), "timestamp", "number", epoch(0.125), None),
        (at(0.125), "a", "string", None, "1"),
    ]
    assert_rows_equal(
        members_df,
        [
            *first_members,
            (None, "timestamp", "string", None, str(epoch(0))),
            (None, "a", "array", None, "[1]"),
        ],
    )
    plan = get_executed_plan(members_df)
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_schema_is_inferred_from_messages(spark):
    payloads = [
        {"n": 1, "x": 1, "X": "a", "a.b": True, "m": 1, "z": None},
        {"n": 2**40, "x": 0.25, "m": "one"},
        "cut",
    ]
    documents_df = decode_payloads(spark, payloads)
    expected_types = {
        "n": "number",
        "x": "number",
        "X": "string",
        "a.b": "boolean",
        "m": "mixed",
        "z": "null",
    }
    assert_rows_equal(
        infer_key_types(documents_df).select("key", "json_type"), expected_types.items()
    )

    inferred_df = build_inferred_table(documents_df)
    expected_dtypes = [
        ("X", "string"),
        ("a.b", "boolean"),
        ("m", "variant"),
        ("n", "bigint"),
        ("x_", "decimal(22,2)"),
    ]
    assert inferred_df.dtypes[4:] == [*expected_dtypes, ("z", "variant")]
    expected = [
        ("a", True, "1", 1, 1),
        (None, None, '"one"', 2**40, Decimal("0.25")),
        (None,) * 5,
    ]
    assert_rows_equal(
        inferred_df.select("X", "`a.b`", F.to_json("m"), "n", "x_"), expected
    )


def test_values_are_encoded_as_json_numbers_when_representable(spark):
    numbers = {"a": "12", "b": "-0.0005207030464883947", "c": "1.5e3", "d": str(2**70)}
    strings = {
        "e": "NaN",
        "f": "007",
        "g": "1e400",
        "h": "9" * 50,
        'i"': 'say "hi"',
        "j": "true",
    }
    rows = [(1, at(0), at(0.5), {**numbers, **strings}), (2, at(0), None, {})]
    schema = "server_id bigint, tick timestamp, snapshot_ts timestamp, values map<string, string>"
    message, tombstone = (
        encode_typed(make_df(spark, schema, rows)).orderBy("server_id").collect()
    )
    decimals = {
        name: Decimal(text)
        for name, text in {**numbers, "timestamp": str(epoch(0.5))}.items()
    }
    assert json.loads(message.payload, parse_float=Decimal) == {**decimals, **strings}
    assert tombstone.payload is None
