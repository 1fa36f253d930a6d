"""Base classes for streaming jobs: output folder, checkpointing, triggers and idempotent writes.

Snapshots can be re-sent hours late and must still be processed, so snapshot jobs cannot bound their state
with a watermark. They store state in tables partitioned by day instead, and each batch reads only the
time range around its own rows. Results never depend on how the input was batched.
Raw samples are processed only if they arrive on time; see ``event_time`` for the jobs that rely on this.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from metricloom.functions.times import (
    HOUR,
    hours_to_dates,
    ms,
    period_index,
    to_utc_date,
)
from metricloom.operators.ordered import keep_first_with_ties
from metricloom.sources.numbered import NumberedFolderStore
from metricloom.sources.tables import Table, Transform


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``; if None, process the available data and stop."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": f"{ms(trigger_interval)} milliseconds"}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def print_stream(
    df: DataFrame,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    n_rows: int = 20,
) -> StreamingQuery:
    """Print the first ``n_rows`` rows of each batch and the number of omitted rows, in a single pass.

    Spark's console sink would collect the whole batch to do this. The rows are not persisted, so the
    checkpoint must not be shared with a job that writes them.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        # A plain limit would stop the scan early and undercount. Sorting first forces a full scan.
        batch.observe(observation, F.count("*").alias("n")).orderBy(
            F.monotonically_increasing_id()
        ).show(n_rows, truncate=40)
        total = observation.get.get("n", 0)
        print(f"Batch {batch_id}: {total} rows, {max(total - n_rows, 0)} not shown")

    return start_query(
        df.writeStream.foreachBatch(show_batch), checkpoint, trigger_interval
    )


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, including its sink, without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has produced so far."""

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        return start_query(self.writer(stream), self.checkpoint, trigger_interval)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
        return self


class AppendJob(StreamJob):
    """A stateless job that appends rows exactly once to ``<folder>/table`` using Spark's file sink."""

    split_by: Sequence[str] = ()
    _schema: StructType | None = None

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        output_df = self.transform(stream)
        self._schema = output_df.schema
        writer = output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return writer.partitionBy(*self.split_by) if self.split_by else writer

    def result(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(f"{self.folder}/table").drop(*self.split_by)


class ProjectionJob(AppendJob):
    """Applies a stateless transformation to the stream and appends the result."""

    def __init__(self, spark: SparkSession, folder: str, transform_fn: Transform):
        super().__init__(spark, folder)
        self.function = transform_fn

    def transform(self, stream: DataFrame) -> DataFrame:
        return self.function(stream)


class BatchFolderJob(StreamJob):
    """A job that writes several Parquet tables per batch, using a separate folder for each batch.

    A batch is committed once its ``last_table`` is written. Replays of a committed batch are skipped.
    """

    last_table = "rows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.batches = NumberedFolderStore(
            spark, f"{self.folder}/batches", "batch", self.last_table
        )

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int, folder: str) -> None:
        """Write one batch of :meth:`transform` output to the new ``folder``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.queryName(self.checkpoint)
            .foreachBatch(self.process)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.batches.finished(batch_id + 1) or (
            batch_id > 0 and not self.batches.finished(batch_id - 1)
        ):
            raise ValueError(
                f"batch {batch_id} is out of turn for {self.folder}; is the checkpoint another's?"
            )
        if not self.batches.finished(batch_id):
            self.write(batch, batch_id, self.batches.new_attempt(batch_id))


class UpsertJob(StreamJob):
    """A job that upserts each batch into tables. Replaying a batch after a crash is a no-op."""

    output_mode = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one batch of :meth:`transform` output."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )

    def table(
        self,
        name: str,
        merge: Transform | None = None,
        day: str | None = "day",
        time: str | None = None,
    ) -> Table:
        return Table(
            self.spark, f"{self.folder}/{name}", day=day, merge=merge, time=time
        )

    def timeline(self, name: str, merge: Transform) -> Table:
        """Return a table for :func:`add_time_partitions` output, to be read with :func:`read_pruned_timeline`."""
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            day="day",
            merge=merge,
            sort_by=["hour"],
        )


def add_time_partitions(df: DataFrame, ts: Column | str) -> DataFrame:
    """Add the ``day`` and ``hour`` (hour index) columns used to prune timeline reads."""
    return df.withColumns({"day": to_utc_date(ts), "hour": period_index(ts, HOUR)})


def read_pruned_timeline(
    timeline: Table,
    updates_df: DataFrame,
    keys_df: DataFrame,
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Read the timeline rows matching ``keys_df``. All matches must be within ``margin`` of a row in ``updates_df``.

    Other days are skipped by partition pruning, and other hours by file statistics.
    """
    margin_hours = -(-margin // HOUR)
    updated_hours = [row.hour for row in updates_df.select("hour").distinct().collect()]
    hours = sorted(
        {
            hour + offset
            for hour in updated_hours
            for offset in range(-margin_hours, margin_hours + 1)
        }
    )
    return timeline.read(
        hours_to_dates(hours),
        lambda df: df.filter(F.col("hour").isin(hours)).join(
            keys_df, keys_df.columns, "left_semi"
        ),
    )


def merge_by_latest_batch(*group_cols: str) -> Transform:
    """Return a merge function that keeps only the rows from each group's latest batch."""
    return lambda df: keep_first_with_ties(df, group_cols, F.desc("batch_id"))


def build_replacement_rows(
    groups_df: DataFrame, updates_df: DataFrame, batch_id: int
) -> DataFrame:
    """Build each group's new rows for :func:`merge_by_latest_batch`. An empty group gets a tombstone row of nulls."""
    return groups_df.join(updates_df, groups_df.columns, "left").withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
