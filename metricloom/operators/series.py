"""Select series and their samples from the store.

``samples`` is the ``metric_samples`` table, which may contain duplicate rows. ``series`` is the
``metric_series`` index or any subset of it; samples of other series are dropped. The index grows
with the fleet, so joins with it have no broadcast hint: Spark broadcasts it only while it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.labels import get_series_label
from metricloom.functions.times import timestamp_literal
from metricloom.functions.values import finite

# The export time column and the snapshot time key; metric names must not collide with them.
RESERVED_NAMES = ("time", "timestamp")
TARGET_KEY = ("server_id", "instance")


def lookback(samples: DataFrame, end: datetime, length: timedelta) -> DataFrame:
    """Filter samples to the window from ``end - length`` to ``end``, inclusive."""
    return samples.filter(
        F.col("ts").between(timestamp_literal(end - length), timestamp_literal(end))
    )


def is_reserved() -> Column:
    return F.col("metric").isin(*RESERVED_NAMES)


def filter_by_job(df: DataFrame, job: str) -> DataFrame:
    """Return the rows whose job equals ``job``; a null job never matches."""
    return df.filter(F.col("job") == job)


def filter_exportable(df: DataFrame, job: str) -> DataFrame:
    """Return the job's rows whose metric name is allowed as an export column or snapshot key."""
    return filter_by_job(df, job).filter(~is_reserved())


def filter_by_metrics(series: DataFrame, *metrics: str) -> DataFrame:
    return series.filter(F.col("metric").isin(*metrics))


def filter_scraped_series(series: DataFrame) -> DataFrame:
    """Return the series that were scraped from a target, as opposed to computed by a rule."""
    return series.filter(F.col("instance").isNotNull())


def label_equals(name: str, value: str) -> Column:
    """Build a label matcher for the index. A missing label is treated as an empty string, even when negated."""
    return F.coalesce(get_series_label(name), F.lit("")) == value


def label_matches(name: str, pattern: str) -> Column:
    """Like :func:`label_equals`, for a regular expression that must match the whole value."""
    return F.coalesce(get_series_label(name), F.lit("")).rlike(rf"\A(?s:{pattern})\z")


def filter_series_with_samples(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the series that have at least one row in ``samples``."""
    return series.join(samples.select("series_id").distinct(), "series_id", "left_semi")


def first_series(
    series: DataFrame, by: Sequence[str] = ("server_id", "metric"), *extra_aggs: Column
) -> DataFrame:
    """Return the first-listed series (lowest id) in each ``by`` group, with its job and any ``extra_aggs``."""
    first_series_aggs = F.min("series_id").alias("series_id"), F.min_by(
        "job", "series_id"
    ).alias("job")
    return series.groupBy(*by).agg(*first_series_aggs, *extra_aggs)


def select_exported_series(
    series: DataFrame, samples: DataFrame, job: str
) -> DataFrame:
    """Select one series per server and metric to export for the job. Reserved names are not filtered out.

    Each metric's first series is selected, and the metric is dropped if that series belongs to another job.
    To get the job's own first series instead, pre-filter ``series`` with :func:`filter_by_job`.
    """
    return filter_by_job(first_series(filter_series_with_samples(series, samples)), job)


def enrich_samples(samples: DataFrame, series: DataFrame, *columns: str) -> DataFrame:
    """Join samples to the index, returning series_id, ts, value_text and ``columns``. Does not deduplicate."""
    return samples.select("series_id", "ts", "value_text").join(
        series.select("series_id", *columns), "series_id"
    )


def get_distinct_samples(
    samples: DataFrame, series: DataFrame, *columns: str
) -> DataFrame:
    """Like :func:`enrich_samples`, but deduplicated. Duplicates are also dropped map-side, before the shuffle."""
    return enrich_samples(samples, series, *columns).distinct()


def get_numeric_samples(
    samples: DataFrame, series: DataFrame, *columns: str
) -> DataFrame:
    """Return series_id, ts, the index ``columns`` and ``value`` (null unless finite). Does not deduplicate.

    Intended for operators on adjacent samples, which drop nulls and duplicates in a shuffle they already need.
    """
    return (
        enrich_samples(samples, series, *columns)
        .withColumn("value", finite(F.col("value_text")))
        .drop("value_text")
    )


def get_finite_samples(
    samples: DataFrame, series: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated samples with finite values, as series_id, ts, the index ``columns`` and ``value``."""
    # Parsing inside the aggregate runs after the join, so only values of the selected series are parsed.
    value = F.max(finite(F.col("value_text"))).alias("value")
    samples = (
        enrich_samples(samples, series, *columns)
        .groupBy("series_id", "ts", *columns)
        .agg(value)
    )
    return samples.filter(F.col("value").isNotNull())
