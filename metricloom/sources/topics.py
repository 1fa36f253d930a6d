"""Message topics backed by Kafka, or by a Parquet directory that emulates it.

Both accept keyless messages as (server_id, tick, payload), deliver them at least once, and return
them with the ``snapshot_messages`` schema plus ``tick``. A later message for the same server and
tick supersedes earlier ones, and a message with a null payload is a tombstone that deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.sources.files import CommitLog
from metricloom.sources.inputs import SCHEMAS
from metricloom.sources.landing import BATCH_BYTES, MAX_FILE_AGE, LandingFolder

DEFAULT_TOPIC = "snapshots"
RECORD_SCHEMA = f"{SCHEMAS['snapshot_messages']}, tick timestamp"
SERVER_HEADER = "server_id"
TICK_HEADER = "tick"

# Kafka's timestamp type for broker-assigned timestamps (LogAppendTime).
_LOG_APPEND_TIME = 1
# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    name: str

    def send(self, messages: DataFrame) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...

    def stream(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class KafkaTopic:
    """One Kafka topic per server, named ``<name>.<server_id>``. Requires Spark's Kafka connector.

    If ``shared_partitions`` is set, all servers share the topic ``name``, which must have that many
    partitions. Records from other producers that lack a server header are then read as server 0.

    ``starting_offsets`` is ``earliest``, ``latest`` or Spark's JSON offset format; a stream ignores it once
    it has a checkpoint. ``options`` are passed to the connector, for example ``kafka.security.protocol``.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "earliest"
    shared_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            **self.options,
        }

    def reader_options(self) -> dict[str, str]:
        pattern_subscription = {"subscribePattern": rf"{re.escape(self.name)}\.[0-9]+"}
        return {
            "kafka.bootstrap.servers": self.brokers,
            **(
                {"subscribe": self.name}
                if self.shared_partitions
                else pattern_subscription
            ),
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            **self.options,
        }

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records. Each server maps to a fixed partition to preserve its ordering."""
        server_id = F.col("server_id")
        topic = (
            F.lit(self.name)
            if self.shared_partitions
            else F.concat(F.lit(f"{self.name}."), server_id.cast("string"))
        )
        return messages.select(
            topic.alias("topic"),
            F.pmod(server_id, self.shared_partitions or 1)
            .cast("int")
            .alias("partition"),
            F.col("payload").cast("binary").alias("value"),
            F.array(
                _encode_header(SERVER_HEADER, server_id),
                _encode_header(TICK_HEADER, F.unix_millis("tick")),
            ).alias("headers"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        if self.shared_partitions:
            server_id = F.coalesce(_decode_header(SERVER_HEADER), F.lit(0))
        else:
            server_id = F.substring_index("topic", ".", -1).try_cast("bigint")
        return records.select(
            server_id.alias("server_id"),
            F.lit(self.name).alias("topic"),
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("timestampType").alias("ts_type"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("payload"),
            F.timestamp_millis(_decode_header(TICK_HEADER)).alias("tick"),
        )


def _encode_header(key: str, value: Column) -> Column:
    return F.struct(
        F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def _decode_header(key: str) -> Column:
    value = F.get(F.filter("headers", lambda header: header["key"] == key), 0)["value"]
    return value.cast("string").try_cast("bigint")


@dataclass(frozen=True)
class FolderTopic:
    """A single-writer directory that emulates a message broker.

    Each write task acts as a partition. Offsets increase with every ``send`` but are not contiguous.
    Readers start at ``starting_offset`` in every partition; use :meth:`end_offset` to skip the backlog.
    """

    path: str
    name: str = DEFAULT_TOPIC
    starting_offset: int | None = None
    batch_bytes: int = BATCH_BYTES
    horizon: timedelta = MAX_FILE_AGE

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.path, RECORD_SCHEMA, self.horizon, self.batch_bytes)

    def send(self, messages: DataFrame) -> None:
        commit_log = CommitLog(messages.sparkSession, self.path)
        version = commit_log.commit({}, commit_log.latest())["version"]
        records = messages.select(
            "server_id",
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().alias("partition_no"),
            (
                F.monotonically_increasing_id() % _ROWS_PER_TASK
                + version * _ROWS_PER_TASK
            ).alias("msg_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.lit(_LOG_APPEND_TIME).alias("ts_type"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("payload").cast("binary").alias("payload"),
            "tick",
        )
        self.deliver(records)

    def deliver(self, records: DataFrame) -> None:
        """Append records that already have offsets, such as archived records."""
        self.landing.deliver(records)

    def end_offset(self, spark: SparkSession) -> int:
        """Return an offset greater than all offsets sent so far and no greater than any future offset."""
        latest_commit = CommitLog(spark, self.path).latest()
        return ((latest_commit["version"] if latest_commit else 0) + 1) * _ROWS_PER_TASK

    def read(self, spark: SparkSession) -> DataFrame:
        return self._wanted(spark.read.schema(RECORD_SCHEMA).parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._wanted(self.landing.stream(spark))

    def _wanted(self, records: DataFrame) -> DataFrame:
        records = records.filter(F.col("topic") == self.name)
        return (
            records
            if self.starting_offset is None
            else records.filter(F.col("msg_offset") >= self.starting_offset)
        )
