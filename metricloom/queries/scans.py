"""Queries that parse and validate monitoring server responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.labels import NAME_LABEL
from metricloom.functions.times import millis_between
from metricloom.functions.values import finite
from metricloom.operators import responses
from metricloom.operators.responses import CATALOG, INSTANT, RANGE
from metricloom.plans.validation import validate_responses
from metricloom.queries.settings import open_inputs
from metricloom.session import new_work_folder


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the samples of every series in the range responses."""
    samples = responses.extract_range_samples(
        open_inputs(spark, data_dir).range_responses
    )
    return samples.select(
        *RANGE.request,
        "series_pos",
        "ts",
        "job",
        "instance",
        "n_labels",
        "value_text",
        finite(F.col("value_text")).alias("value_num"),
    )


def instant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each series' current sample at every tick, with its lag relative to the tick."""
    samples = responses.extract_instant_samples(
        open_inputs(spark, data_dir).instant_responses
    )
    return samples.select(
        *INSTANT.request,
        "series_pos",
        "job",
        "instance",
        "ts",
        millis_between("tick", "ts").alias("lag_ms"),
        "value_text",
        finite(F.col("value_text")).alias("value_num"),
    )


def response_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the metric names and their zero-based positions from each parseable catalog response."""
    catalogs = responses.parse_responses(
        open_inputs(spark, data_dir).catalog_responses, CATALOG
    )
    return catalogs.select(
        "response_id", "server_id", F.posexplode("entries").alias("place", "metric")
    )


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, job, instance and team labels of every series in each parseable range response."""
    parsed = responses.parse_responses(
        open_inputs(spark, data_dir).range_responses, RANGE
    )
    series = responses.explode_series(parsed, "response_id")
    label_to_column = {
        NAME_LABEL: "metric",
        "job": "job",
        "instance": "instance",
        "team": "team",
    }
    return series.select(
        "response_id",
        "series_pos",
        *(
            F.col("labels")[label].alias(column)
            for label, column in label_to_column.items()
        ),
    )


def sample_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp and raw value of every sample in each parseable instant response, including retries."""
    parsed = responses.parse_responses(
        open_inputs(spark, data_dir).instant_responses, INSTANT
    )
    series = responses.explode_series(parsed, "response_id")
    return responses.explode_samples(
        series, F.array("entry.value"), "response_id", "series_pos"
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response, forward those selected for use and quarantine the invalid ones."""
    inputs = open_inputs(spark, data_dir)
    responses_by_kind = {
        CATALOG: inputs.catalog_responses,
        RANGE: inputs.range_responses,
        INSTANT: inputs.instant_responses,
    }
    results = validate_responses(
        responses_by_kind, new_work_folder(spark, "responses")
    ).read()
    return results.select(
        "kind",
        "response_id",
        "server_id",
        "http_status",
        "verdict",
        "n_entries",
        "is_used",
    )
