"""Export history that was fetched in time slices, with one request per metric and slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.labels import label_text, label_map_to_entries
from metricloom.operators import responses
from metricloom.operators.align import align, number_columns
from metricloom.operators.ordered import keep_first_with_ties, keep_first
from metricloom.operators.responses import RANGE
from metricloom.operators.series import filter_exportable, is_reserved
from metricloom.session import staged
from metricloom.sources.csv_export import CsvExport

METRIC_KEY = ["server_id", "metric"]
RANGE_COLUMNS = ["range_start", "range_end"]


def export_slices(
    catalog_responses: DataFrame,
    range_slices: DataFrame,
    job: str,
    output: str,
    *,
    mode: str = "chain",
    series: str = "first",
    overwrite: bool = False,
) -> CsvExport:
    """Export recorded slices, using each request's latest usable response and the later response where slices overlap.

    A server's expected slices are those with at least one request. If a metric that is or might be a column
    has no usable response, the gap would look like an outage and blank or drop other cells. The rows
    of that slice are therefore excluded, and the ``missing`` report lists the requests to retry.

    With ``series`` set to ``first_in_job``, other jobs' series are skipped, so any metric might be a column.
    """
    export = CsvExport(range_slices.sparkSession, output)
    export.check_writable(overwrite)
    catalog = responses.get_catalog_names(catalog_responses).filter(~is_reserved())
    history = range_slices.withColumnsRenamed(
        {"slice_start": "range_start", "slice_end": "range_end"}
    )
    with staged(explode_sliced_series(history, job, series), "slices") as attempts:
        latest = keep_first_with_ties(
            attempts.filter(responses.is_usable()),
            [*METRIC_KEY, *RANGE_COLUMNS],
            F.desc("response_id"),
        )
        selected_series = select_first_sliced_series(latest)
        required_metrics = catalog.join(
            selected_series.filter(~F.col("job").eqNullSafe(job)),
            METRIC_KEY,
            "left_anti",
        )
        expected = required_metrics.select(METRIC_KEY).join(
            attempts.select("server_id", *RANGE_COLUMNS).distinct(), "server_id"
        )
        missing = expected.join(
            attempts.filter(responses.is_usable()),
            [*METRIC_KEY, *RANGE_COLUMNS],
            "left_anti",
        )
        numbered = number_columns(
            filter_exportable(selected_series, job).join(catalog, METRIC_KEY),
            "catalog_pos",
        )
        with staged(numbered, "columns") as columns, staged(
            missing, "missing"
        ) as missing:
            gaps = missing.select(
                F.col("server_id").alias("owner"), *RANGE_COLUMNS
            ).distinct()
            in_gap = (F.col("server_id") == F.col("owner")) & F.col("ts").between(
                *map(F.col, RANGE_COLUMNS)
            )
            rows = align(extract_sliced_cells(latest, columns), mode).join(
                gaps, in_gap, "left_anti"
            )
            export.write(rows, columns, {"missing": missing}, overwrite)
    return export


def explode_sliced_series(
    history: DataFrame, job: str, series: str = "first"
) -> DataFrame:
    """Return one row per slice and eligible series, or one for a slice with none. Only ``job``'s series keep samples."""
    parsed = responses.parse_responses(history, RANGE).withColumn(
        "verdict", responses.classify_response()
    )
    request_columns = (
        "response_id",
        *METRIC_KEY,
        *RANGE_COLUMNS,
        "http_status",
        "verdict",
    )
    entries = F.posexplode_outer(responses.filter_eligible_entries(job, series)).alias(
        "series_pos", "entry"
    )
    labels = F.col("entry.metric")
    return parsed.select(*request_columns, entries).select(
        *request_columns,
        "series_pos",
        label_text(label_map_to_entries(labels)).alias("identity"),
        labels["job"].alias("job"),
        F.when(labels["job"] == job, F.col("entry.values")).alias("pairs"),
    )


def select_first_sliced_series(slices: DataFrame) -> DataFrame:
    """Select, per server and metric, the series that is listed first in every slice that contains it.

    Positions are not comparable across slices, so ties are broken by labels.
    """
    grouped = slices.filter(F.col("series_pos").isNotNull()).groupBy(
        *METRIC_KEY, "identity", "job"
    )
    ranked = grouped.agg(F.max("series_pos").alias("worst_pos"))
    return keep_first(ranked, METRIC_KEY, "worst_pos", "identity")


def extract_sliced_cells(slices: DataFrame, columns: DataFrame) -> DataFrame:
    """Extract the columns' samples within their slice bounds, keeping the latest response's value for duplicates."""
    series = slices.join(columns.drop("job"), [*METRIC_KEY, "identity"])
    cells = responses.explode_samples(
        series,
        "pairs",
        "server_id",
        "column_no",
        "n_columns",
        "response_id",
        *RANGE_COLUMNS,
    )
    cells = cells.filter(F.col("ts").between(*map(F.col, RANGE_COLUMNS)))
    # Alignment also groups by server and timestamp, so it reuses this shuffle.
    grouped = cells.repartition("server_id", "ts").groupBy(
        "server_id", "ts", "n_columns", "column_no"
    )
    return grouped.agg(F.max_by("value_text", "response_id").alias("value_text"))
