"""Tests for the value, timestamp, label and JSON column functions."""

import math

from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from metricloom.functions import json_text, labels, times, values
from metricloom.operators.series import label_equals, label_matches
from tests.support import assert_rows_equal, at, make_df, series_row


def assert_maps(spark, column_fn, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert_rows_equal(
        input_df.select("text", column_fn(F.col("text"))), expected.items()
    )


def test_finite_accepts_only_decimal_numbers_in_double_range(spark):
    valid = {
        "12": 12.0,
        "-0.5": -0.5,
        "+1.5E3": 1500.0,
        "92233720368547758070": 9.223372036854776e19,
        "1e-400": 0.0,
    }
    invalid = [
        "NaN",
        "+Inf",
        "Infinity",
        "1e400",
        "9" * 400,
        "1d",
        "0x1p3",
        " 1",
        "1\n",
        "",
        "-",
        "١",
        None,
    ]
    assert_maps(spark, values.finite, {**valid, **dict.fromkeys(invalid)})


def test_any_double_accepts_nan_and_signed_inf_literals(spark):
    expected = {
        "1.5": 1.5,
        "NaN": math.nan,
        "+Inf": math.inf,
        "-Inf": -math.inf,
        "nan": None,
        "Inf": None,
    }
    assert_maps(spark, values.any_double, expected)


def test_integer_parsing_rejects_malformed_and_out_of_range_values(spark):
    invalid = dict.fromkeys(["+1", "1.0", "1e3", " 1", "9223372036854775808"])
    assert_maps(
        spark, values.whole, {"007": 7, "-9223372036854775808": -(2**63), **invalid}
    )
    assert_maps(
        spark,
        values.whole_int32,
        {"2147483647": 2**31 - 1, "2147483648": None, "-0000000001": -1, **invalid},
    )


def test_epoch_seconds_have_millisecond_precision(spark):
    expected = {
        "1740873600": at(0),
        "1740873600.001": at(0.001),
        "1.740873600017E9": at(0.017),
        "1740873600.0165": at(0.017),
        "1e300": None,
        "noon": None,
    }
    assert_maps(spark, times.from_epoch_seconds, expected)
    round_trip_cases = {
        text: text for text in ("1740873600.000", "1740873600.010", "0.001", "-1.500")
    }
    assert_maps(
        spark,
        lambda text: times.to_epoch_seconds(times.from_epoch_seconds(text)),
        round_trip_cases,
    )


def test_periods_are_aligned_to_the_epoch_in_utc(spark):
    timestamps_df = make_df(
        spark, "ts timestamp", [(at(-0.001),), (at(0),), (at(86_399.999),)]
    )
    assert_rows_equal(
        timestamps_df.select(
            times.floor_to_period("ts", times.HOUR), times.to_utc_date("ts")
        ),
        [(at(-3600), at(-1).date()), (at(0), at(0).date()), (at(82_800), at(0).date())],
    )


def test_json_validation_checks_entire_string(spark):
    # Synthetic malformed documents; those on the second line try to break out of the parser's wrapper object.
    malformed = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"},{}',
        "{'a':'1'}",
        '{"a":NaN}',
        "",
        " ",
    ]
    malformed += [
        '{}],"x":[',
        '{}],"closed":true}',
        '{}],"items":[',
        '{}],"x":[]}}',
        '{}]},"x":{"items":[{}',
    ]
    valid = ['{"a":"1"}', " {} ", "[1]", '"text"', "12", "null"]
    assert_maps(
        spark,
        json_text.is_json,
        {**dict.fromkeys(malformed, False), **dict.fromkeys(valid, True)},
    )

    input_df = make_df(spark, "text string", [(text,) for text in (*malformed, *valid)])
    parsed_df = input_df.withColumn(
        "parsed",
        json_text.parse_json(F.col("text"), MapType(StringType(), StringType())),
    )
    assert parsed_df.count() == len(malformed) + len(valid)
    assert_rows_equal(
        parsed_df.filter("parsed is not null").select("text"),
        [('{"a":"1"}',), (" {} ",)],
    )


def test_json_strings_round_trip(spark):
    round_trip_cases = {
        text: text for text in ("", "[a]", 'say "é"', "back\\slash", "two\nlines\n")
    }
    assert_maps(
        spark,
        lambda text: json_text.from_json_string(json_text.to_json_string(text)),
        round_trip_cases,
    )


def test_label_matchers_treat_missing_label_as_empty_string(spark):
    rows = [
        series_row(1, "m", labels=[("team", "search"), ("team", "ads")]),
        series_row(2, "m", labels=[("team", "Search")]),
        series_row(3, "m", job=None, labels=[("team", None)]),
        (4, 1, "m", "app", None, None),
    ]
    matchers = [
        label_equals("team", "search"),
        label_equals("team", ""),
        label_matches("team", "[Ss]ea.*|ad"),
    ]
    assert_rows_equal(
        make_df(spark, "metric_series", rows).select(
            "series_id", *matchers, label_equals("job", "app")
        ),
        [
            (1, True, False, True, True),
            (2, False, False, True, True),
            (3, False, True, False, False),
            (4, False, True, False, True),
        ],
    )


def test_stored_and_fetched_labels_produce_same_series_key(spark):
    stored_df = make_df(
        spark,
        "metric_series",
        [series_row(1, "m", labels=[("zone", "é"), ("area", "heap"), ("x", None)])],
    )
    fetched_labels = {
        "__name__": "m",
        "zone": "é",
        "job": "app",
        "instance": "a:1",
        "area": "heap",
    }
    label_map = F.create_map(
        *(F.lit(part) for pair in fetched_labels.items() for part in pair)
    )
    keys_df = stored_df.select(
        *map(
            labels.label_text,
            (labels.get_series_labels(), labels.label_map_to_entries(label_map)),
        )
    )
    assert_rows_equal(keys_df, [("area=heap,instance=a:1,job=app,zone=é",) * 2])
