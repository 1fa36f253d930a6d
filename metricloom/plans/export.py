"""Export the history of one job's metrics as a wide CSV table per server.

A metric becomes a column if its first series belongs to the job. Rows are aligned as described in
:func:`metricloom.operators.align.align`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    period_index,
    start_of_day,
    to_utc_date,
)
from metricloom.operators import responses
from metricloom.operators.align import align, number_columns
from metricloom.operators.named import NamedTables
from metricloom.operators.responses import RANGE
from metricloom.operators.series import (
    filter_exportable,
    enrich_samples,
    select_exported_series,
    first_series,
    is_reserved,
    lookback,
)
from metricloom.session import materialize, staged, run_writes_concurrently
from metricloom.sources.csv_export import (
    CsvExport,
    read_columns_from_exports,
    read_rows_from_exports,
)
from metricloom.sources.files import SharedPath

# A server with more cells than this is aligned and written by several tasks, split round-robin by minute.
CELLS_PER_TASK = 2_000_000
# Maximum number of days that a backfill exports in one pass over the samples.
DAYS_PER_PASS = 31
DAILY_SIZES_SCHEMA = (
    "server_id bigint, export_day date, column_names array<string>, n_columns int, n_rows bigint, n_filled bigint, "
    "first_ts timestamp, last_ts timestamp"
)


def export_responses(
    catalog_responses: DataFrame,
    range_responses: DataFrame,
    job: str,
    output: str,
    *,
    mode: str = "chain",
    series: str = "first",
    overwrite: bool = False,
) -> CsvExport:
    """Export from recorded responses, with the columns in the order of each server's catalog.

    The ``unreadable`` and ``reserved`` reports list the responses and metric names that were skipped. With
    ``series`` set to ``first_in_job``, ``rescued`` lists the columns that another job would have shadowed.
    """
    export = CsvExport(range_responses.sparkSession, output)
    export.check_writable(overwrite)
    catalog = responses.get_catalog_names(catalog_responses)
    with staged(
        responses.select_first_series(range_responses, RANGE, job, series),
        "first-series",
    ) as parsed_responses:
        reports = {
            "unreadable": responses.report_unusable_catalogs(catalog_responses).union(
                responses.report_unusable_responses(parsed_responses, RANGE)
            ),
            "reserved": catalog.filter(is_reserved()),
        }
        with staged(
            _select_response_columns(parsed_responses, catalog, job), "columns"
        ) as columns:
            if series != "first":
                reports["rescued"] = columns.filter("is_rescued").select(
                    "server_id", "metric", "column_no"
                )
            export.write(
                _align_response_rows(parsed_responses, columns, mode),
                columns,
                reports,
                overwrite,
                gathered=True,
            )
    return export


def build_response_tables(
    catalog_responses: DataFrame,
    range_responses: DataFrame,
    job: str,
    *,
    mode: str = "chain",
    series: str = "first",
) -> NamedTables:
    """Return the output of :func:`export_responses` as tables with named columns, without writing CSV files."""

    def align_servers(server_filter: Column) -> tuple[DataFrame, DataFrame]:
        catalog = responses.get_catalog_names(catalog_responses.filter(server_filter))
        parsed_responses = materialize(
            responses.select_first_series(
                range_responses.filter(server_filter), RANGE, job, series
            ),
            "answers",
        )
        columns = materialize(
            _select_response_columns(parsed_responses, catalog, job), "columns"
        )
        return _align_response_rows(parsed_responses, columns, mode), columns

    return NamedTables(align_servers)


def build_store_tables(
    samples: DataFrame, series: DataFrame, job: str, mode: str = "chain"
) -> NamedTables:
    """Return the output of :func:`export_store` for ``samples`` as tables with named columns."""

    def align_servers(server_filter: Column) -> tuple[DataFrame, DataFrame]:
        columns = materialize(
            select_store_columns(samples, series.filter(server_filter), job), "columns"
        )
        return align(get_store_cells(samples, columns), mode), columns

    return NamedTables(align_servers)


def _select_response_columns(
    parsed_responses: DataFrame, catalog: DataFrame, job: str
) -> DataFrame:
    cell_counts = (
        parsed_responses.filter(responses.is_usable())
        .withColumn("n_cells", F.array_size("pairs"))
        .drop("pairs")
    )
    exportable = filter_exportable(
        responses.get_latest_responses(cell_counts, RANGE), job
    ).join(catalog, ["server_id", "metric"])
    n_parts = (
        F.floor(F.sum("n_cells").over(Window.partitionBy("server_id")) / CELLS_PER_TASK)
        + 1
    )
    columns = number_columns(exportable, "catalog_pos").withColumn("n_parts", n_parts)
    return columns.select(
        "server_id",
        "metric",
        "response_id",
        "is_rescued",
        "column_no",
        "n_columns",
        "n_parts",
    )


def _align_response_rows(
    parsed_responses: DataFrame, columns: DataFrame, mode: str
) -> DataFrame:
    """Return aligned rows partitioned by server, reusing the single shuffle that alignment requires."""
    series = parsed_responses.select("response_id", "pairs").join(
        columns, "response_id"
    )
    cells = responses.explode_samples(
        series, "pairs", "server_id", "column_no", "n_columns", "n_parts"
    )
    cells = cells.withColumn(
        "part", F.pmod(period_index("ts", MINUTE), "n_parts")
    ).drop("n_parts")
    return align(cells.repartition("server_id", "part"), mode, ["part"])


def export_store(
    samples: DataFrame,
    series: DataFrame,
    job: str,
    output: str,
    *,
    end: datetime,
    length: timedelta = DAY,
    mode: str = "chain",
    overwrite: bool = False,
) -> CsvExport:
    """Export the stored samples from ``end - length`` to ``end``, with the columns in byte order."""
    export = CsvExport(samples.sparkSession, output)
    export.check_writable(overwrite)
    recent_samples = lookback(samples, end, length)
    with staged(
        select_store_columns(recent_samples, series, job), "columns"
    ) as columns:
        export.write(
            align(get_store_cells(recent_samples, columns), mode),
            columns,
            overwrite=overwrite,
        )
    return export


def select_store_columns(samples: DataFrame, series: DataFrame, job: str) -> DataFrame:
    """Select the series to export as columns, adding ``column_no`` and ``n_columns``."""
    return number_columns(
        select_exported_series(series, samples, job).filter(~is_reserved())
    )


def select_daily_columns(samples: DataFrame, series: DataFrame, job: str) -> DataFrame:
    """Like :func:`select_store_columns`, computed separately for each UTC ``day``."""
    active_series = (
        samples.select("series_id", to_utc_date("ts").alias("day"))
        .distinct()
        .join(series, "series_id")
    )
    return number_columns(
        filter_exportable(
            first_series(active_series, ["server_id", "day", "metric"]), job
        ),
        per=["server_id", "day"],
    )


def get_store_cells(samples: DataFrame, columns: DataFrame) -> DataFrame:
    return enrich_samples(samples, columns, "server_id", "column_no", "n_columns")


def read_export_rows(export: CsvExport) -> DataFrame:
    """Read the exported rows, with each row's cells as a comma-separated string."""
    return export.rows().select(
        "server_id",
        "ts",
        F.size("cells").alias("n_columns"),
        F.array_join("cells", ",", "").alias("cells"),
    )


class DailyExports:
    """One export per UTC day under ``path``, in ``export_day=<date>`` partitions.

    A day is finished once its export is committed, so an interrupted backfill can resume. The commit
    records the day's sample count and latest timestamp; the day is re-exported if either changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def of_day(self, day: date) -> CsvExport:
        return CsvExport(self.spark, f"{self.path}/export_day={day.isoformat()}")

    def finished(self) -> Mapping[date, CsvExport]:
        days = map(
            date.fromisoformat,
            SharedPath(self.spark, self.path).partition_values("export_day"),
        )
        exports = {day: self.of_day(day) for day in days}
        return {day: export for day, export in exports.items() if export.is_finished()}

    def backfill(
        self,
        samples: DataFrame,
        series: DataFrame,
        job: str,
        *,
        days: Iterable[date] | None = None,
        rerun: Collection[date] = (),
        mode: str = "chain",
    ) -> list[date]:
        """Export the ``days`` (default: all with samples) that are unfinished or stale, and return them.

        Days in ``rerun`` are always exported, for example after a change to the series index.
        """
        days = None if days is None else {*days, *rerun}
        dated_samples = (
            _filter_by_days(samples, sorted(days))
            if days
            else samples.withColumn("day", to_utc_date("ts"))
        )
        daily_stats = {
            day: (n_samples, last_ms)
            for day, n_samples, last_ms in _compute_daily_stats(dated_samples).collect()
        }
        fingerprints = {
            day: dict(
                zip(("n_samples", "last_ms"), daily_stats.get(day, (0, None))),
                job=job,
                mode=mode,
            )
            for day in ({*daily_stats, *rerun} if days is None else days)
        }
        pending_days = sorted(
            day
            for day, fingerprint in fingerprints.items()
            if day in rerun or self.of_day(day).source() != fingerprint
        )
        for start in range(0, len(pending_days), DAYS_PER_PASS):
            self._export(
                {
                    day: fingerprints[day]
                    for day in pending_days[start : start + DAYS_PER_PASS]
                },
                samples,
                series,
                job,
                mode,
            )
        return pending_days

    def folders(self, days: Iterable[date] | None = None) -> list[str]:
        """Return the current output folders for ``days`` (default: all), skipping unfinished exports."""
        exports = self.finished().values() if days is None else map(self.of_day, days)
        return [export.folder() for export in exports if export.is_finished()]

    def sizes(self, days: Collection[date] | None = None) -> DataFrame:
        """Compute statistics per server and day for the finished exports of ``days`` (default: all) in one scan."""
        empty_df = self.spark.createDataFrame([], DAILY_SIZES_SCHEMA).limit(0)
        if not (folders := self.folders(days)):
            return empty_df
        totals = read_rows_from_exports(self.spark, folders).groupBy(
            "server_id", to_utc_date("ts").alias("export_day")
        )
        totals = totals.agg(
            F.count("*").alias("n_rows"),
            F.sum(F.size(F.array_compact("cells"))).alias("n_filled"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        export_day = F.regexp_extract("folder", r".*/export_day=([0-9-]+)/", 1).cast(
            "date"
        )
        column_metadata = read_columns_from_exports(self.spark, folders).withColumns(
            {"export_day": export_day, "n_columns": F.size("column_names")}
        )
        return column_metadata.join(totals, ["server_id", "export_day"]).select(
            empty_df.columns
        )

    def summary(self) -> DataFrame:
        """Return a human-readable view of :meth:`sizes` for all days, with comma-separated column names."""
        return (
            self.sizes()
            .withColumn("column_names", F.array_join("column_names", ","))
            .drop("n_columns")
        )

    def _export(
        self,
        fingerprints: Mapping[date, dict],
        samples: DataFrame,
        series: DataFrame,
        job: str,
        mode: str,
    ) -> None:
        """Align the given days in one pass over the samples, then write and commit each day independently."""
        day_col = F.col("day")
        dated_samples = _filter_by_days(samples, list(fingerprints))
        with staged(
            select_daily_columns(dated_samples, series, job), "columns"
        ) as columns:
            aligned = align(
                dated_samples.join(columns, ["series_id", "day"]), mode
            ).withColumn("day", to_utc_date("ts"))
            with staged(aligned, "rows", split_by="day") as rows:

                def write_day(day: date) -> None:
                    rows_and_columns = rows.filter(day_col == day), columns.filter(
                        day_col == day
                    )
                    self.of_day(day).write(
                        *rows_and_columns, overwrite=True, source=fingerprints[day]
                    )

                run_writes_concurrently(
                    self.spark, *(partial(write_day, day) for day in fingerprints)
                )


def _filter_by_days(samples: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter samples to ``days``, which must be sorted ascending. The range predicate is pushed down to the scan."""
    in_range = (F.col("ts") >= timestamp_literal(start_of_day(days[0]))) & (
        F.col("ts") < timestamp_literal(start_of_day(days[-1]) + DAY)
    )
    dated_samples = samples.filter(in_range).select(
        "series_id", "ts", "value_text", to_utc_date("ts").alias("day")
    )
    return dated_samples.filter(F.col("day").isin(*days))


def _compute_daily_stats(dated_samples: DataFrame) -> DataFrame:
    return dated_samples.groupBy("day").agg(F.count("*"), F.unix_millis(F.max("ts")))
