"""Publish snapshots: one JSON message per server and tick with a job's current values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators import responses
from metricloom.operators.asof import PUBLISH_PERIOD, STALENESS, first_series_on_ticks
from metricloom.operators.responses import INSTANT
from metricloom.operators.series import filter_exportable, is_reserved
from metricloom.operators.snapshots import assemble_snapshots, encode
from metricloom.session import staged, run_writes_concurrently
from metricloom.sources.tables import overwrite_tables
from metricloom.sources.topics import Topic


def parse_polled_responses(
    instant_responses: DataFrame, job: str, series: str = "first"
) -> DataFrame:
    """Add each response's ``verdict``, plus ``ts`` and ``value_text`` if its selected series belongs to ``job``."""
    parsed = responses.select_first_series(instant_responses, INSTANT, job, series)
    sample = F.when(~is_reserved(), F.get("pairs", 0))
    return parsed.withColumns(
        {
            "ts": responses.sample_time(sample),
            "value_text": responses.sample_text(sample),
        }
    ).drop("pairs")


def build_polled_snapshots(
    parsed: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Build snapshots from :func:`parse_polled_responses` output, each with the timestamp of its first metric.

    With a ``catalog``, include only its metrics, in catalog order; otherwise include all, in byte order of name.
    """
    return assemble_snapshots(
        _extract_readings(parsed, catalog),
        "metric" if catalog is None else "catalog_pos",
    )


def _extract_readings(parsed: DataFrame, catalog: DataFrame | None) -> DataFrame:
    latest = responses.get_latest_responses(
        parsed.filter(responses.is_usable()), INSTANT
    )
    readings = latest.filter(F.col("value_text").isNotNull())
    return (
        readings if catalog is None else readings.join(catalog, ["server_id", "metric"])
    )


def build_stored_snapshots(
    samples: DataFrame,
    series: DataFrame,
    job: str,
    period: timedelta = PUBLISH_PERIOD,
    staleness: timedelta = STALENESS,
) -> DataFrame:
    """Build the snapshots that polling the store at every multiple of ``period`` would have produced."""
    readings = filter_exportable(
        first_series_on_ticks(
            samples, series.filter(~is_reserved()), period, staleness
        ),
        job,
    )
    return assemble_snapshots(
        readings.withColumn("ts", F.col("tick")), "metric", "block"
    )


def publish_responses(
    instant_responses: DataFrame,
    job: str,
    topic: Topic,
    *,
    catalog_responses: DataFrame | None = None,
    reports: str | None = None,
    series: str = "first",
) -> None:
    """Publish a message for every tick at which a metric of the job was polled.

    The tables ``unreadable`` and ``reserved`` under ``reports`` list what was skipped. With ``series`` set
    to ``first_in_job``, ``rescued`` lists the values that another job's series would have shadowed.
    """
    catalog = (
        None
        if catalog_responses is None
        else responses.get_catalog_names(catalog_responses)
    )
    parsed = parse_polled_responses(instant_responses, job, series)
    if reports is None:
        topic.send(encode(build_polled_snapshots(parsed, catalog)))
        return
    with staged(parsed, "answers") as parsed:
        unusable = responses.report_unusable_responses(parsed, INSTANT)
        if catalog_responses is not None:
            unusable = unusable.union(
                responses.report_unusable_catalogs(catalog_responses)
            )
        reserved = (
            parsed.filter(is_reserved())
            .groupBy("server_id", "metric")
            .agg(F.count("*").alias("n_responses"))
        )
        tables = {"unreadable": unusable, "reserved": reserved}
        if series != "first":
            tables["rescued"] = (
                _extract_readings(parsed, catalog)
                .filter("is_rescued")
                .select(*INSTANT.request)
            )
        run_writes_concurrently(
            parsed.sparkSession,
            lambda: topic.send(encode(build_polled_snapshots(parsed, catalog))),
            lambda: overwrite_tables(parsed.sparkSession, reports, **tables),
        )


def replay_store(
    samples: DataFrame,
    series: DataFrame,
    job: str,
    topic: Topic,
    *,
    period: timedelta = PUBLISH_PERIOD,
    staleness: timedelta = STALENESS,
) -> None:
    """Publish stored history as periodic snapshots, to backfill a consumer."""
    topic.send(encode(build_stored_snapshots(samples, series, job, period, staleness)))


def republish_messages(messages: DataFrame, topic: Topic) -> None:
    """Republish the topic's archived messages with unchanged payloads and new offsets."""
    archived = messages.filter(F.col("topic") == topic.name)
    topic.send(
        archived.select(
            "server_id", F.lit(None).cast("timestamp").alias("tick"), "payload"
        )
    )
