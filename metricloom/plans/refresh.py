"""Incrementally refresh a sample store and its daily exports from batch loads, including late-arriving samples."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import (
    HOUR,
    MINUTE,
    hours_to_dates,
    timestamp_literal,
    period_index,
    to_utc_date,
)
from metricloom.operators.align import align, number_columns
from metricloom.operators.series import (
    TARGET_KEY,
    filter_exportable,
    enrich_samples,
    first_series,
)
from metricloom.session import (
    cached,
    materialize,
    repartition_without_coalescing,
    workspace,
)
from metricloom.sources.csv_export import (
    ROWS_PER_FILE,
    VERBATIM_CSV_OPTIONS,
    format_csv_line,
)
from metricloom.sources.files import SharedPath
from metricloom.sources.landing import LOAD_PERIOD, iter_arrival_batches
from metricloom.sources.numbered import NumberedFolderStore

# The export partition key. A late sample invalidates its whole partition.
REFRESH_KEY = ["server_id", "export_day"]
# A target's samples in one block go to one task and one file. Block size does not grow with the server or the load.
STORE_BLOCK_DURATION = 2 * MINUTE

_SAMPLES_SCHEMA = "server_id bigint, export_day date, series_id bigint, ts timestamp, value_text string"
_COUNT_COLUMNS = ["n_stored", "n_columns", "n_rows", "n_filled"]
_LOG_SCHEMA = (
    "load_start timestamp, server_id bigint, export_day date, n_new bigint, n_stored bigint, "
    "n_columns int, n_rows bigint, n_filled bigint, column_names array<string>, folder string"
)


class Refresher:
    """A sample store with a wide CSV export per server and UTC day. Each load adds a folder under ``path``:

    ``samples``  the new samples, partitioned by day so that later loads read only the affected days
    ``exports``  ``export_day=<day>/server_id=<id>/*.csv``, only for the servers and days with new samples
    ``log``      one row per refreshed export, with its counts, column names and output folder

    A load is committed once its log is written, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, path: str, job: str):
        self.spark = spark
        self.job = job
        self.loads = NumberedFolderStore(spark, path, "load", last="log")

    def load(
        self, samples: DataFrame, series: DataFrame, load_start: datetime
    ) -> list[date]:
        """Append new samples, refresh the affected exports and log the load. Return the days that changed.

        Samples that are already stored or belong to unknown series are dropped.
        """
        hour = period_index("ts", HOUR)
        hours = [
            row[0]
            for row in samples.select(hour).distinct().collect()
            if row[0] is not None
        ]
        stored = self.store(hours_to_dates(hours))
        folder = self.loads.new_attempt()
        new_samples = _find_new_samples(
            samples, stored.filter(hour.isin(hours)), series
        )
        new_samples.write.parquet(f"{folder}/samples", partitionBy="day")
        changed_days = SharedPath(self.spark, f"{folder}/samples").partition_values(
            "day"
        )
        if changed_days:
            new_samples = (
                self.spark.read.schema(_SAMPLES_SCHEMA)
                .parquet(f"{folder}/samples")
                .drop("day")
            )
            with workspace(self.spark):
                self._export(new_samples, stored, series, load_start, folder)
        return [date.fromisoformat(day) for day in changed_days]

    def replay(
        self, samples: DataFrame, series: DataFrame, period: timedelta = LOAD_PERIOD
    ) -> None:
        """Replay samples in arrival order, one load per ``period`` of ``received_at`` (falling back to ``ts``)."""
        for load_start, batch in iter_arrival_batches(
            samples, F.coalesce("received_at", "ts"), period
        ):
            self.load(batch, series, load_start)

    def store(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the deduplicated samples for ``days`` (default: all)."""
        return self.loads.read(
            "samples",
            _SAMPLES_SCHEMA,
            partitions=None if days is None else {f"day={day}" for day in days},
        )

    def exports(self) -> DataFrame:
        """Return the latest export's ``column_names`` and ``folder`` for each server and day that has columns."""
        current = F.max_by(F.struct("column_names", "folder"), "n_stored").alias(
            "current"
        )
        latest = (
            self.loads.read("log", _LOG_SCHEMA)
            .groupBy(REFRESH_KEY)
            .agg(current)
            .select(*REFRESH_KEY, "current.*")
        )
        return latest.filter(F.col("column_names").isNotNull())

    def history(self) -> DataFrame:
        """Return one row per load, server and day with new samples, with the store and export counts after the load."""
        entries = self.loads.read("log", _LOG_SCHEMA).groupBy(
            "load_start", *REFRESH_KEY
        )
        entries = entries.agg(
            F.sum("n_new").alias("n_new"),
            F.max(F.struct(*_COUNT_COLUMNS)).alias("sizes"),
        )
        return entries.select("load_start", *REFRESH_KEY, "n_new", "sizes.*")

    def _export(
        self,
        new_samples: DataFrame,
        stored: DataFrame,
        series: DataFrame,
        load_start: datetime,
        folder: str,
    ) -> None:
        """Export and log the servers and days in ``new_samples``. ``stored`` may also contain other partitions."""
        counts = _count_series_samples(new_samples, stored)
        series_counts = materialize(
            counts.join(
                series.select("series_id", "server_id", "metric", "job"), "series_id"
            ),
            "series",
        )
        selected_series = filter_exportable(
            first_series(series_counts, [*REFRESH_KEY, "metric"]), self.job
        )
        columns = materialize(
            number_columns(selected_series, per=REFRESH_KEY), "columns"
        )
        # Only changed servers and days have columns, so this join also filters out the unchanged partitions.
        cells = new_samples.unionByName(stored).join(
            columns, [*REFRESH_KEY, "series_id"]
        )
        rows = align(cells).withColumn("export_day", to_utc_date("ts"))
        line_exprs = format_csv_line("ts", F.col("cells")).alias("line"), F.size(
            F.array_compact("cells")
        ).alias("n_filled")
        with cached(
            rows.select(*REFRESH_KEY, "ts", *line_exprs).hint("rebalance", *REFRESH_KEY)
        ) as lines:
            writer = (
                lines.sortWithinPartitions("export_day", "server_id", "ts")
                .select(*REFRESH_KEY, "line")
                .write
            )
            writer = writer.options(
                **VERBATIM_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
            ).partitionBy("export_day", "server_id")
            writer.csv(f"{folder}/exports")

            sizes = lines.groupBy(REFRESH_KEY).agg(
                F.count("*").alias("n_rows"), F.sum("n_filled").alias("n_filled")
            )
            column_names = F.sort_array(
                F.collect_list(F.struct("column_no", "metric"))
            )["metric"].alias("column_names")
            entries = series_counts.groupBy(REFRESH_KEY).agg(
                F.sum("n_new").alias("n_new"), F.sum("n_stored").alias("n_stored")
            )
            entries = entries.join(
                columns.groupBy(*REFRESH_KEY, "n_columns").agg(column_names),
                REFRESH_KEY,
                "left",
            )
            day = F.col("export_day").cast("string")
            partition_path = F.format_string(
                "%s/exports/export_day=%s/server_id=%d", F.lit(folder), day, "server_id"
            )
            entries = entries.join(sizes, REFRESH_KEY, "left").fillna(0, _COUNT_COLUMNS)
            entries.withColumns(
                {"load_start": timestamp_literal(load_start), "folder": partition_path}
            ).write.parquet(f"{folder}/log")


def _find_new_samples(
    samples: DataFrame, stored: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the deduplicated samples of known series that are not in ``stored``, with their ``day``.

    A single shuffle removes duplicates, excludes stored samples and partitions the rest for writing.
    """
    series_index = series.withColumn("target", F.hash(*TARGET_KEY))
    columns = ("server_id", "target")
    incoming = enrich_samples(samples, series_index, *columns).withColumn(
        "is_new", F.lit(True)
    )
    # Look up both sides' target in the series index, so they match even if a series has changed target since storage.
    existing = enrich_samples(stored, series_index, *columns).withColumns(
        {"value_text": F.lit(None), "is_new": F.lit(False)}
    )
    block = F.hash("target", period_index("ts", STORE_BLOCK_DURATION)).alias("block")
    combined = incoming.unionByName(existing).select(
        "server_id", block, "is_new", "ts", "series_id", "value_text"
    )
    # The grouping keys match the file sort order, so the write reuses the aggregate's sort.
    grouped = repartition_without_coalescing(combined, "block").groupBy(
        to_utc_date("ts").alias("day"), "server_id", "series_id", "ts", "block"
    )
    new_samples = grouped.agg(
        F.first("value_text").alias("value_text"), F.bool_and("is_new").alias("is_new")
    ).filter("is_new")
    return new_samples.select(
        "day",
        "series_id",
        "ts",
        "value_text",
        "server_id",
        to_utc_date("ts").alias("export_day"),
    )


def _count_series_samples(new_samples: DataFrame, stored: DataFrame) -> DataFrame:
    """Return partial ``n_new`` and ``n_stored`` counts per series and day, for servers and days in ``new_samples``."""
    new_counts, stored_counts = (
        df.groupBy(*REFRESH_KEY, "series_id").agg(F.count("*").alias("n_stored"))
        for df in (new_samples, stored)
    )
    stored_counts = stored_counts.join(
        new_samples.select(REFRESH_KEY).distinct(), REFRESH_KEY
    )
    return (
        new_counts.withColumn("n_new", F.col("n_stored"))
        .unionByName(stored_counts.withColumn("n_new", F.lit(0)))
        .drop("server_id")
    )
