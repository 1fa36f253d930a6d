"""Export history and publish snapshots directly from live servers."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.times import DAY
from metricloom.operators import responses
from metricloom.operators.align import align, number_columns
from metricloom.operators.responses import RANGE
from metricloom.operators.series import filter_exportable, is_reserved
from metricloom.plans.publish import publish_responses
from metricloom.plans.slices import (
    select_first_sliced_series,
    extract_sliced_cells,
    explode_sliced_series,
)
from metricloom.session import staged
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.servers import DEFAULT_SLICE_LENGTH, Servers
from metricloom.sources.topics import Topic


class IncompleteHistory(RuntimeError):
    """Raised when requests still fail after all retries, which would leave gaps in the export."""


def export_live(
    servers: Servers,
    job: str,
    output: str,
    *,
    end: datetime,
    length: timedelta = DAY,
    slice_length: timedelta = DEFAULT_SLICE_LENGTH,
    mode: str = "chain",
    series: str = "first",
    refetches: int = 2,
    allow_holes: bool = False,
    overwrite: bool = False,
) -> CsvExport:
    """Fetch and export every catalog metric for the window of ``length`` that ends at ``end``.

    Failed slices are retried up to ``refetches`` times. If any still fails, or a catalog request
    fails, :class:`IncompleteHistory` is raised and nothing is written: a missing column can change
    the rows of the whole table.

    With ``allow_holes``, incomplete metrics are omitted, since their gaps would look like outages. The
    ``unreadable`` report then lists the failed requests. ``reserved`` lists the names that cannot be columns.
    """
    export = CsvExport(servers.addresses.sparkSession, output)
    export.check_writable(overwrite)
    with ExitStack() as stack:
        catalog_responses = stack.enter_context(
            staged(servers.catalogs(end), "catalogs")
        )
        catalog = responses.get_catalog_names(catalog_responses)
        history = servers.history(
            catalog.filter(~is_reserved()), end - length, end, slice_length
        )
        slices = stack.enter_context(
            staged(explode_sliced_series(history, job, series), "slices")
        )
        for _ in range(refetches):
            if (failed := slices.filter(~responses.is_usable())).isEmpty():
                break
            retried = stack.enter_context(
                staged(
                    explode_sliced_series(servers.slices(failed), job, series), "slices"
                )
            )
            slices = slices.filter(responses.is_usable()).unionByName(retried)

        failed = slices.filter(~responses.is_usable())
        unusable = responses.report_unusable_catalogs(catalog_responses).unionByName(
            failed.drop("series_pos", "identity", "job", "pairs").withColumn(
                "kind", F.lit(RANGE.name)
            ),
            allowMissingColumns=True,
        )
        if not allow_holes and (
            examples := unusable.select(
                "kind", "server_id", "metric", "http_status"
            ).take(3)
        ):
            raise IncompleteHistory(
                f"{unusable.count()} requests failed, such as {list(map(tuple, examples))}"
            )
        selected_series = filter_exportable(
            select_first_sliced_series(slices), job
        ).join(failed, ["server_id", "metric"], "left_anti")
        numbered = number_columns(
            selected_series.join(catalog, ["server_id", "metric"]), "catalog_pos"
        )
        columns = stack.enter_context(staged(numbered, "columns"))
        reports = {"unreadable": unusable, "reserved": catalog.filter(is_reserved())}
        export.write(
            align(extract_sliced_cells(slices, columns), mode),
            columns,
            reports,
            overwrite,
        )
    return export


def poll_and_publish(
    servers: Servers,
    job: str,
    topic: Topic,
    ticks: DataFrame | datetime,
    now: datetime,
    series: str = "first",
) -> None:
    """Read each server's catalog, poll its non-reserved metrics at ``ticks`` and publish the snapshots."""
    with staged(servers.catalogs(now), "catalogs") as catalog_responses:
        metric_names = responses.get_catalog_names(catalog_responses).filter(
            ~is_reserved()
        )
        with staged(
            servers.current(metric_names, ticks), "polled"
        ) as instant_responses:
            publish_responses(
                instant_responses,
                job,
                topic,
                catalog_responses=catalog_responses,
                series=series,
            )
