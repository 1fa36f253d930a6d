"""The sample store as a bucketed Spark table, so samples can be selected and aligned without shuffling them.

Samples are shuffled once, at load time. The bucket key is server and ten-minute slot rather than server alone:
all cells of an aligned row still share a bucket, but a very large server is spread across all buckets.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import (
    DAY,
    MINUTE,
    timestamp_literal,
    period_index,
    to_utc_date,
)
from metricloom.operators.align import (
    align,
    filter_to_anchor,
    number_columns,
    pivot_metrics,
)
from metricloom.operators.named import NamedTables
from metricloom.operators.series import (
    filter_exportable,
    enrich_samples,
    first_series,
    filter_by_job,
    lookback,
    filter_by_metrics,
    filter_scraped_series,
)
from metricloom.session import materialize, staged
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.files import SharedPath

SLOT_DURATION = 10 * MINUTE
BUCKET_KEY = ("server_id", "slot")

_CREATE_TABLE_SQL = """
    CREATE TABLE IF NOT EXISTS {name} (
        server_id bigint, slot bigint, metric string, job string, instance string,
        series_id bigint, ts timestamp, value_text string, day date)
    USING parquet PARTITIONED BY (day)
    CLUSTERED BY (server_id, slot) SORTED BY (metric, server_id, series_id, ts) INTO {n_buckets} BUCKETS
    LOCATION '{location}'"""


class BucketedStore:
    """Deduplicated samples with their series labels under ``path``, partitioned by UTC day and sorted by metric.

    ``n_buckets`` sets the parallelism for aligning a day; aim for files of a few hundred megabytes. It defaults
    to the session's shuffle partitions and is fixed when the store is created. The file layout is self-describing,
    so any session can open the store, with or without a metastore. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        root = SharedPath(spark, path.rstrip("/"))
        existing_bucket_counts = [
            int(value) for value in root.partition_values("buckets")
        ]
        if existing_bucket_counts and n_buckets not in (None, *existing_bucket_counts):
            raise ValueError(
                f"{path} has {existing_bucket_counts[0]} buckets, not {n_buckets}"
            )
        self.spark = spark
        self.n_buckets = (
            existing_bucket_counts[0]
            if existing_bucket_counts
            else n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._files = root / f"buckets={self.n_buckets}"
        self._files.make_folder()
        location = self._files.filesystem.makeQualified(self._files.location).toString()
        self.name = (
            "metricloom_samples_" + hashlib.sha256(location.encode()).hexdigest()[:24]
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            _CREATE_TABLE_SQL.format(
                name=self.name, n_buckets=self.n_buckets, location=escaped_location
            )
        )
        spark.catalog.recoverPartitions(self.name)

    def load(self, samples: DataFrame, series: DataFrame) -> BucketedStore:
        """Add the samples that are not there yet, so a load can be repeated. Those of unknown series drop out."""
        enriched = enrich_samples(
            samples, series, "server_id", "metric", "job", "instance"
        )
        new_samples = enriched.withColumns(
            {"slot": period_index("ts", SLOT_DURATION), "day": to_utc_date("ts")}
        )
        if self._files.partition_values("day"):
            new_samples = new_samples.join(
                self._beside(new_samples), ["series_id", "ts"], "left_anti"
            )
        # Use one task per bucket so that each load adds one file per bucket and day.
        bucketed = new_samples.repartition(self.n_buckets, *BUCKET_KEY).distinct()
        bucketed.select(self.samples().columns).write.insertInto(self.name)
        return self

    def samples(self) -> DataFrame:
        return self.spark.table(self.name)

    def lookback(self, end: datetime, length: timedelta = DAY) -> DataFrame:
        """Return samples from ``end - length`` to ``end``, inclusive. Partition pruning skips all other days."""
        partition_filter = F.col("day").between(
            to_utc_date(timestamp_literal(end - length)),
            to_utc_date(timestamp_literal(end)),
        )
        return lookback(self.samples().filter(partition_filter), end, length)

    def first_series(self, end: datetime, length: timedelta = DAY) -> DataFrame:
        """Return the lowest series id in the window and its job, per server and metric, without an index join."""
        return first_series(self.lookback(end, length))

    def align_pair(
        self, job: str, left: str, right: str, end: datetime, length: timedelta = DAY
    ) -> DataFrame:
        """Pivot two metrics into columns for each of the job's targets, with a row per timestamp of ``right``."""
        samples = filter_scraped_series(
            filter_by_job(
                filter_by_metrics(self.lookback(end, length), left, right), job
            )
        )
        wide = pivot_metrics(
            samples, (*BUCKET_KEY, "instance"), [left, right], F.col("value_text")
        )
        return filter_to_anchor(wide, right).drop("slot")

    def tables(
        self, job: str, end: datetime, length: timedelta = DAY, mode: str = "chain"
    ) -> NamedTables:
        """Return the history export for the lookback window as tables with named columns."""

        def align_servers(server_filter: Column) -> tuple[DataFrame, DataFrame]:
            samples = self.lookback(end, length).filter(server_filter)
            columns = materialize(_select_export_columns(samples, job), "columns")
            return _aligned(filter_by_job(samples, job), columns, mode), columns

        return NamedTables(align_servers)

    def export(
        self,
        job: str,
        output: str,
        end: datetime,
        length: timedelta = DAY,
        mode: str = "chain",
        overwrite: bool = False,
    ) -> CsvExport:
        """Export the lookback window as CSV files. Only the output lines are shuffled, to group them by server."""
        export = CsvExport(self.spark, output)
        samples = self.lookback(end, length)
        export.check_writable(overwrite)
        with staged(_select_export_columns(samples, job), "columns") as columns:
            export.write(
                _aligned(filter_by_job(samples, job), columns, mode),
                columns,
                overwrite=overwrite,
            )
        return export

    def _beside(self, new_samples: DataFrame) -> DataFrame:
        """Return stored samples that share a server and slot with ``new_samples``. Other rows are never shuffled."""
        days = [row.day for row in new_samples.select("day").distinct().collect()]
        affected_keys = (
            new_samples.select(*BUCKET_KEY)
            .distinct()
            .repartition(self.n_buckets, *BUCKET_KEY)
        )
        return (
            self.samples()
            .filter(F.col("day").isin(days))
            .join(affected_keys, list(BUCKET_KEY), "left_semi")
        )


def _select_export_columns(samples: DataFrame, job: str) -> DataFrame:
    slot_bounds = F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    return number_columns(
        filter_exportable(
            first_series(samples, ("server_id", "metric"), *slot_bounds), job
        )
    )


def _aligned(samples: DataFrame, columns: DataFrame, mode: str) -> DataFrame:
    """Align samples without shuffling them: replicate each server's layout per slot and join on the bucket key."""
    slots = F.sequence(F.min("first_slot"), F.max("last_slot")).alias("slot")
    column_no_by_series = F.map_from_entries(
        F.collect_list(F.struct("series_id", "column_no"))
    ).alias("column_of")
    layouts = (
        columns.groupBy("server_id", "n_columns")
        .agg(column_no_by_series, slots)
        .withColumn("slot", F.explode("slot"))
    )
    # Force a sort-merge join: Spark would use the layouts' pre-explode size estimate and broadcast them.
    cells = samples.join(layouts.hint("merge"), list(BUCKET_KEY))
    cells = cells.withColumn("column_no", F.col("column_of")[F.col("series_id")])
    return align(cells.filter(F.col("column_no").isNotNull()), mode, ["slot"])
