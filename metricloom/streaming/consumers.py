"""Consumers that write the snapshot stream to tables. Each takes a topic's message stream as input."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import (
    timestamp_literal,
    millis_between,
    ms,
    to_utc_date,
)
from metricloom.operators.asof import STALENESS
from metricloom.operators.documents import decode_documents
from metricloom.operators.fields import Field, decode_wide, unpivot_typed_values
from metricloom.operators.ordered import keep_first_with_ties
from metricloom.operators.series import get_distinct_samples, select_exported_series
from metricloom.operators.snapshots import (
    MESSAGE_ID,
    SNAPSHOT_ID,
    TIME_KEY,
    rebalance_messages,
    decode,
    deduplicate_snapshots,
    metric_count,
    rejection_reason,
    explode_snapshot_values,
    snapshots,
)
from metricloom.plans.schema import InferredSchema
from metricloom.session import cached
from metricloom.streaming.job import AppendJob, UpsertJob


class LongTable(AppendJob):
    """Stores one row per snapshot value, regardless of its key. Requires no schema."""

    split_by = ("day",)

    def transform(self, stream: DataFrame) -> DataFrame:
        values = explode_snapshot_values(
            snapshots(stream),
            *MESSAGE_ID,
            "snapshot_ts",
            to_utc_date("snapshot_ts").alias("day"),
        )
        return values.select(*MESSAGE_ID, "metric", "snapshot_ts", "value_text", "day")


class WideTable(AppendJob):
    """Stores one row per message, with a typed column per field."""

    def __init__(self, spark: SparkSession, folder: str, fields: Sequence[Field]):
        super().__init__(spark, folder)
        self.fields = list(fields)

    @classmethod
    def from_history(
        cls, folder: str, samples: DataFrame, series: DataFrame, job: str
    ) -> WideTable:
        """Infer the schema on the first run and reuse it on later runs, even if the history has changed."""
        schema = InferredSchema(samples.sparkSession, f"{folder}/schema")
        if not schema.is_learned():
            schema.learn(samples, series, job, count_samples=False)
        return cls(samples.sparkSession, folder, schema.load())

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_wide(stream, self.fields)

    def values(self) -> DataFrame:
        """Return the table in long format, indicating whether each value matched its field's type."""
        return unpivot_typed_values(self.result(), self.fields)


class DocumentTable(AppendJob):
    """Stores one row per message, with the payload parsed into a ``VARIANT`` that preserves all keys and JSON types."""

    split_by = ("day",)

    def transform(self, stream: DataFrame) -> DataFrame:
        day = to_utc_date("broker_ts").alias("day")
        return decode_documents(stream).select(
            *MESSAGE_ID, "broker_ts", "snapshot_ts", "problem", "document", day
        )


class Quarantine(UpsertJob):
    """Routes valid snapshots to ``accepted`` and other messages to ``dead_letters`` with their raw payload and a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = self.table("accepted")
        self.dead_letters = self.table("dead_letters")

    def transform(self, stream: DataFrame) -> DataFrame:
        classified = decode(stream).withColumns(
            {"reason": rejection_reason(), "day": to_utc_date("broker_ts")}
        )
        return classified.select(
            *MESSAGE_ID, "broker_ts", "payload", "snapshot_ts", "reason", "day"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.accepted.upsert(
                batch.filter(F.col("reason").isNull()).drop("reason"), batch_id
            )
            self.dead_letters.upsert(
                batch.filter(F.col("reason").isNotNull()).drop("snapshot_ts"), batch_id
            )

    def result(self) -> DataFrame:
        return self.dead_letters.read().select(
            *MESSAGE_ID, "broker_ts", "reason", F.length("payload").alias("n_bytes")
        )


class UniqueSnapshots(UpsertJob):
    """Deduplicates snapshots, keeping the copy that reached the broker first along with its payload."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.snapshots = self.table("snapshots", self.merge)

    @staticmethod
    def merge(records: DataFrame) -> DataFrame:
        candidate = F.struct(
            "broker_ts", "partition_no", "msg_offset", "n_metrics", "payload"
        )
        merged = records.groupBy(*SNAPSHOT_ID, "day").agg(
            F.min(candidate).alias("kept"), F.sum("n_copies").alias("n_copies")
        )
        return merged.select(*SNAPSHOT_ID, "kept.*", "n_copies", "day")

    def transform(self, stream: DataFrame) -> DataFrame:
        derived_columns = {
            "n_metrics": metric_count(),
            "n_copies": F.lit(1),
            "day": to_utc_date("snapshot_ts"),
        }
        return snapshots(stream).withColumns(derived_columns).drop("fields")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.snapshots.upsert(self.merge(batch), batch_id)

    def result(self) -> DataFrame:
        deduplicated = self.snapshots.read()
        return deduplicated.select(
            *SNAPSHOT_ID,
            "partition_no",
            "msg_offset",
            "broker_ts",
            "n_metrics",
            "n_copies",
        )


class LatestValues(UpsertJob):
    """Tracks the latest value per server and metric; a late-arriving older snapshot never overwrites it.

    The state has one row per server and metric and does not grow over time, so it is kept in Spark's state
    store. Each batch upserts the rows it updated. The parallelism for sorting a batch's values is fixed by the
    number of shuffle partitions on the first run, so size that for the largest expected backlog.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, staleness: timedelta = STALENESS
    ):
        super().__init__(spark, folder)
        self.staleness = staleness
        self.values = self.table("values", self.merge, day=None)

    @staticmethod
    def merge(values: DataFrame) -> DataFrame:
        per_metric = values.groupBy("server_id", "metric")
        return per_metric.agg(
            F.min("newest").alias("newest"), F.min("first_ts").alias("first_ts")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        decoded = rebalance_messages(snapshots(stream))
        # Keep the time key as a metric: its row tracks the server's latest snapshot.
        values = decoded.select(
            *MESSAGE_ID,
            "snapshot_ts",
            F.explode("fields").alias("metric", "value_text"),
        )
        negated_ts = (-F.unix_millis("snapshot_ts")).alias("age")
        candidate = F.struct(
            negated_ts, "partition_no", "msg_offset", "snapshot_ts", "value_text"
        )
        return self.merge(
            values.withColumns({"newest": candidate, "first_ts": F.col("snapshot_ts")})
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be consumed for Spark to commit its state. The merge is idempotent.
        self.values.upsert(batch)

    def result(self) -> DataFrame:
        values = self.values.read().select(
            "server_id", "metric", "newest.snapshot_ts", "first_ts", "newest.value_text"
        )
        is_time_key = F.col("metric") == TIME_KEY
        server_timestamps = values.filter(is_time_key).select(
            "server_id", F.col("snapshot_ts").alias("server_ts")
        )
        is_stale = millis_between("snapshot_ts", "server_ts") >= ms(self.staleness)
        return (
            values.filter(~is_time_key)
            .join(server_timestamps, "server_id")
            .withColumn("is_stale", is_stale)
            .drop("server_ts")
        )


class BackfilledLongTable(UpsertJob):
    """A long table backfilled from history before ``cutover`` and fed by the snapshot stream from then on."""

    def __init__(self, spark: SparkSession, folder: str, cutover: datetime):
        super().__init__(spark, folder)
        self.cutover = timestamp_literal(cutover)
        self.values = self.table("values", self.merge)

    @staticmethod
    def merge(values: DataFrame) -> DataFrame:
        """Deduplicate snapshots. A copy with a lower offset replaces the whole snapshot, including metrics it lacks."""
        return keep_first_with_ties(
            values, ["server_id", "ts"], "partition_no", "msg_offset"
        ).distinct()

    def load_history(
        self, samples: DataFrame, series: DataFrame, job: str
    ) -> BackfilledLongTable:
        """Backfill each metric's first series if it belongs to ``job``. No-op if the table already exists."""
        if not self.values.exists():
            pre_cutover = samples.filter(F.col("ts") < self.cutover)
            history = get_distinct_samples(
                pre_cutover,
                select_exported_series(series, pre_cutover, job),
                "server_id",
                "metric",
            )
            null_offsets = {
                "partition_no": F.lit(None).cast("int"),
                "msg_offset": F.lit(None).cast("bigint"),
            }
            self.values.upsert(
                self._stored(history.withColumns(null_offsets), "history")
            )
        return self

    def transform(self, stream: DataFrame) -> DataFrame:
        if not self.values.exists():
            raise RuntimeError("load the history before starting the stream")
        live_snapshots = snapshots(stream).filter(F.col("snapshot_ts") >= self.cutover)
        return live_snapshots.select(*MESSAGE_ID, "snapshot_ts", "fields")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Store the time key too, so that a snapshot with no metrics can still replace a duplicate.
        values = deduplicate_snapshots(batch).select(
            "*", F.explode("fields").alias("metric", "value_text")
        )
        self.values.upsert(
            self._stored(values.withColumnRenamed("snapshot_ts", "ts"), "live"),
            batch_id,
        )

    def result(self) -> DataFrame:
        values = self.values.read().filter(
            (F.col("source") == "history") | (F.col("metric") != TIME_KEY)
        )
        return values.select("server_id", "metric", "ts", "value_text", "source")

    @staticmethod
    def _stored(values: DataFrame, source: str) -> DataFrame:
        projected = values.select(*MESSAGE_ID, "metric", "ts", "value_text")
        return projected.withColumns(
            {"source": F.lit(source), "day": to_utc_date("ts")}
        )
