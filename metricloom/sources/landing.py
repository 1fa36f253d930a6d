"""Streaming ingestion of Parquet files from a landing folder, with bounded file-tracking state."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import DAY, EPOCH, HOUR, ms, period_index
from metricloom.session import staged
from metricloom.sources.files import SharedPath, normalize_uri

# Maximum input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30
MAX_FILE_AGE = 7 * DAY
LOAD_PERIOD = 12 * HOUR


@dataclass(frozen=True)
class LandingFolder:
    """A file stream source that tracks the files modified within ``horizon`` of the newest ingested file.

    Older files are skipped, since they are indistinguishable from files that were ingested and have expired. This
    affects files moved in late with their original modification time; :meth:`audit` detects them. A first run, or
    one after a long pause, ingests the whole backlog, oldest first, in batches of ``batch_bytes`` (one batch if unset).
    """

    path: str
    schema: str
    horizon: timedelta = MAX_FILE_AGE
    batch_bytes: int | None = BATCH_BYTES

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", f"{ms(self.horizon)}ms"
        )
        if self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        return reader.parquet(self.path)

    def audit(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """List every ``file`` with ``modified_at``, ``n_bytes`` and its ingestion ``status`` for this checkpoint.

        ``remembered``  ingested and still tracked
        ``forgotten``   ingested and now older than the horizon
        ``waiting``     pending ingestion in a later batch
        ``missed``      not ingested and older than the horizon, so it never will be

        Joins the folder listing with the checkpoint's source log, without opening any data files.
        """
        listing_df = spark.read.format("binaryFile").load(self.path)
        listing_df = listing_df.select(
            normalize_uri("_metadata.file_path"), "modificationTime", "length"
        )
        ingested_df = _read_ingested_files(spark, checkpoint)
        files_df = listing_df.toDF("file", "modified_at", "n_bytes").join(
            ingested_df, "file", "left"
        )
        latest_modified_ms = ingested_df.agg(F.max("taken_ms")).first()[0]
        is_expired = F.unix_millis("modified_at") < F.lit(latest_modified_ms).cast(
            "bigint"
        ) - ms(self.horizon)
        ingested_status = F.when(is_expired, "forgotten").otherwise("remembered")
        status = (
            F.when(F.col("taken_ms").isNotNull(), ingested_status)
            .when(is_expired, "missed")
            .otherwise("waiting")
        )
        return files_df.select("file", "modified_at", "n_bytes", status.alias("status"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding each row's source path as ``file``."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path)
            .withColumn("file", normalize_uri("_metadata.file_path"))
        )

    def missed_rows(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the rows of the missed files. Pass them to :meth:`deliver` to backfill the stream through new files."""
        missed_files_df = self.audit(spark, checkpoint).filter(
            F.col("status") == "missed"
        )
        return self.read(spark).join(missed_files_df, "file", "left_semi").drop("file")


def iter_arrival_batches(
    df: DataFrame, arrival_time: Column, period: timedelta = LOAD_PERIOD
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the start time and rows of each non-empty, epoch-aligned period of ``arrival_time``, in order.

    The input is scanned once. The yielded DataFrames are valid only until iteration ends.
    """
    # Each write task sorts its output by load_no, so rebalance to give it a bounded shuffle partition, not whole input files.
    df = df.withColumns(
        {
            "load_no": period_index(arrival_time, period),
            "_hour": period_index(arrival_time, HOUR),
        }
    )
    with staged(
        df.hint("rebalance", "load_no", "_hour").drop("_hour"),
        "loads",
        split_by="load_no",
    ) as staged_df:
        for load_no in sorted(
            row.load_no for row in staged_df.select("load_no").distinct().collect()
        ):
            yield EPOCH + load_no * period, staged_df.filter(
                F.col("load_no") == load_no
            ).drop("load_no")


def _read_ingested_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the files that the query's first source has assigned to a batch, with their modification times."""
    log_path = f"{checkpoint.rstrip('/')}/sources/0"
    schema = "path string, timestamp bigint"
    entries_df = (
        spark.read.json(log_path, schema)
        if SharedPath(spark, log_path).exists()
        else spark.createDataFrame([], schema)
    )
    entries_by_file = entries_df.filter(F.col("path").isNotNull()).groupBy(
        normalize_uri("path").alias("file")
    )
    return entries_by_file.agg(F.max("timestamp").alias("taken_ms"))
