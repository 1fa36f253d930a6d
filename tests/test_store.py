"""Test loading, merging and compacting the sample store, and response validation."""

import pytest

from metricloom.operators.fields import Field
from metricloom.operators.responses import RANGE
from metricloom.plans.schema import InferredSchema
from metricloom.plans.validation import validate_responses
from metricloom.session import tune_session
from metricloom.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    result_body,
    sample_row,
    series_row,
)


def make_range_response(spark, *series):
    """Build one range response for the metric ``m`` from (instance, samples) pairs."""
    results = (
        {"metric": {"job": "app", "instance": instance}, "values": values}
        for instance, values in series
    )
    return make_df(
        spark,
        "range_responses",
        [(1, 1, "m", at(0), at(60), 200, result_body(*results))],
    )


def test_inferred_schema_can_be_reloaded_and_reports_excluded_metrics(spark, tmp_path):
    values = {
        "Heap": "1",
        "heap": "8000000000",
        "load": "NaN",
        "state": "ok",
        "time": "1",
        "wide": "9" * 20,
    }
    series = make_df(
        spark,
        "metric_series",
        [series_row(series_id, metric) for series_id, metric in enumerate(values)],
    )
    samples = make_df(
        spark,
        "metric_samples",
        [sample_row(n, 0, value) for n, value in enumerate(values.values())],
    )
    InferredSchema(spark, str(tmp_path)).learn(samples, series, "app")

    schema = InferredSchema(spark, str(tmp_path))
    expected_types = {
        "heap": "bigint",
        "load": "double",
        "state": "string",
        "wide": "double",
    }
    assert schema.load() == [Field(*item) for item in expected_types.items()]
    assert_rows_equal(
        schema.left_out.read(), [("Heap", "clashes"), ("time", "reserved")]
    )


def test_validation_keeps_latest_valid_response_and_quarantines_invalid_ones(
    spark, tmp_path
):
    bodies = [
        result_body({"metric": {}, "values": []}),
        result_body(),
        "<html>",
        '{"status":"error"}',
        None,
    ]
    responses = make_df(
        spark,
        "range_responses",
        [(n, 1, "m", at(0), at(1), 200, body) for n, body in enumerate(bodies)],
    )
    validate_responses({RANGE: responses}, str(tmp_path))
    assert_rows_equal(
        Table(spark, f"{tmp_path}/in_use").read().select("response_id", "body"),
        [(1, bodies[1])],
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/quarantine").read().select("body", "reason"),
        zip(bodies[2:], ["not_json", "no_data", "no_body"]),
    )
