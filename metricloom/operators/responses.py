"""Parse HTTP responses from monitoring servers.

A response is readable if its body is valid JSON and contains the expected list, regardless of the
HTTP status. Requests are retried, so the latest readable response to each request is used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from metricloom.functions.json_text import is_json, parse_json
from metricloom.functions.times import from_epoch_seconds
from metricloom.operators.ordered import keep_first


@dataclass(frozen=True)
class ResponseKind:
    """A response type: its request key columns, body schema and the path to the list in the body."""

    name: str
    request: tuple[str, ...]
    body_schema: str
    list_path: str


# A sample is the pair [epoch seconds, "value"]; it mixes types, so both are parsed as strings.
CATALOG = ResponseKind("catalog", ("server_id",), "data array<string>", "data")
RANGE = ResponseKind(
    "range",
    ("server_id", "metric"),
    "data struct<result: array<struct<metric: map<string, string>, values: array<array<string>>>>>",
    "data.result",
)
INSTANT = ResponseKind(
    "instant",
    ("server_id", "tick", "metric"),
    "data struct<result: array<struct<metric: map<string, string>, value: array<string>>>>",
    "data.result",
)

USABLE_VERDICTS = ("ok", "empty")
# How to select a metric's series from a response: the first listed, or the first with a matching job label.
SERIES_CHOICES = ("first", "first_in_job")


def parse_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    """Add ``entries``, the list parsed from the body, or null if the response is unreadable. Supports streaming."""
    parsed = responses.withColumn(
        "parsed", parse_json(F.col("body"), DataType.fromDDL(kind.body_schema))
    )
    return parsed.withColumn("entries", F.col(f"parsed.{kind.list_path}")).drop(
        "parsed"
    )


def classify_response() -> Column:
    """Classify a parsed response as ``ok``, ``empty``, ``no_body``, ``not_json`` or ``no_data``."""
    body, entries = F.col("body"), F.col("entries")
    return (
        F.when(
            entries.isNotNull(), F.when(F.size(entries) > 0, "ok").otherwise("empty")
        )
        .when(body.isNull() | (body == ""), "no_body")
        .when(is_json(body), "no_data")
        .otherwise("not_json")
    )


def get_latest_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    """Deduplicate responses by request key, keeping the highest ``response_id``."""
    return keep_first(responses, kind.request, F.desc("response_id"))


def get_latest_readable_responses(
    responses: DataFrame, kind: ResponseKind
) -> DataFrame:
    """Return the latest readable response for each request, with ``entries`` replacing ``body``."""
    return get_latest_responses(
        parse_responses(responses, kind)
        .filter(F.col("entries").isNotNull())
        .drop("body"),
        kind,
    )


def sample_time(pair: Column) -> Column:
    return from_epoch_seconds(F.get(pair, 0))


def sample_text(pair: Column) -> Column:
    return F.get(pair, 1)


def get_catalog_names(catalog_responses: DataFrame) -> DataFrame:
    """Return each server's current catalog as server_id, metric and a 1-based ``catalog_pos``."""
    catalogs = get_latest_readable_responses(catalog_responses, CATALOG)
    names = catalogs.select("server_id", F.posexplode("entries").alias("pos", "metric"))
    return names.select("server_id", "metric", (F.col("pos") + 1).alias("catalog_pos"))


def explode_series(responses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per series with ``columns``, a 0-based ``series_pos``, ``labels`` and the raw ``entry``."""
    series = responses.select(
        *columns, F.posexplode("entries").alias("series_pos", "entry")
    )
    return series.withColumn("labels", F.col("entry.metric"))


def explode_samples(series: DataFrame, pairs: Column | str, *columns: str) -> DataFrame:
    """Explode the ``pairs`` array into one row per sample with ``columns``, ``ts`` and ``value_text``."""
    samples = series.select(*columns, F.explode(pairs).alias("pair"))
    return samples.select(
        *columns,
        sample_time(F.col("pair")).alias("ts"),
        sample_text(F.col("pair")).alias("value_text"),
    )


def filter_eligible_entries(job: str, series: str) -> Column:
    """Return the ``entries`` eligible for selection under the ``series`` strategy (see :data:`SERIES_CHOICES`)."""
    if series not in SERIES_CHOICES:
        raise ValueError(f"series must be one of {SERIES_CHOICES}, not {series!r}")
    return (
        F.col("entries")
        if series == "first"
        else F.filter("entries", lambda entry: _matches_job(entry, job))
    )


def _matches_job(entry: Column, job: str) -> Column:
    return entry["metric"]["job"].eqNullSafe(job)


def select_first_series(
    responses: DataFrame, kind: ResponseKind, job: str, series: str = "first"
) -> DataFrame:
    """Reduce each response to its ``verdict`` and one series (see :data:`SERIES_CHOICES`). Supports streaming.

    The ``job`` column is the selected series' label, and ``is_rescued`` is true if another job's series
    precedes it. ``pairs`` holds its samples only if it belongs to the requested job, which avoids
    shuffling data that would be discarded.
    """
    first_entry = F.get("entries", 0)
    selected_entry = F.get(filter_eligible_entries(job, series), 0)
    pairs = (
        selected_entry["values"] if kind is RANGE else F.array(selected_entry["value"])
    )
    return parse_responses(responses, kind).select(
        *kind.request,
        "response_id",
        "http_status",
        classify_response().alias("verdict"),
        selected_entry["metric"]["job"].alias("job"),
        (_matches_job(selected_entry, job) & ~_matches_job(first_entry, job)).alias(
            "is_rescued"
        ),
        F.when(_matches_job(selected_entry, job), pairs).alias("pairs"),
    )


def is_usable() -> Column:
    return F.col("verdict").isin(*USABLE_VERDICTS)


def report_unusable_responses(responses: DataFrame, kind: ResponseKind) -> DataFrame:
    """Return a report of the responses whose ``verdict`` is not in :data:`USABLE_VERDICTS`."""
    return responses.filter(~is_usable()).select(
        F.lit(kind.name).alias("kind"),
        "response_id",
        "server_id",
        "http_status",
        "verdict",
    )


def report_unusable_catalogs(catalog_responses: DataFrame) -> DataFrame:
    return report_unusable_responses(
        parse_responses(catalog_responses, CATALOG).withColumn(
            "verdict", classify_response()
        ),
        CATALOG,
    )


def extract_range_samples(range_responses: DataFrame) -> DataFrame:
    """Extract all samples of all series from the latest readable range responses."""
    series = explode_series(
        get_latest_readable_responses(range_responses, RANGE), *RANGE.request
    )
    n_labels = F.size(F.array_remove(F.map_keys("labels"), "__name__"))
    series = series.withColumns({**_target_labels(), "n_labels": n_labels})
    return explode_samples(
        series,
        "entry.values",
        *RANGE.request,
        "series_pos",
        "job",
        "instance",
        "n_labels",
    )


def extract_instant_samples(instant_responses: DataFrame) -> DataFrame:
    """Extract the single sample of each series from the latest readable instant responses."""
    series = explode_series(
        get_latest_readable_responses(instant_responses, INSTANT), *INSTANT.request
    )
    pair = F.col("entry.value")
    samples = series.withColumns(
        {**_target_labels(), "ts": sample_time(pair), "value_text": sample_text(pair)}
    )
    return samples.drop("entry")


def _target_labels() -> dict[str, Column]:
    return {"job": F.col("labels")["job"], "instance": F.col("labels")["instance"]}
