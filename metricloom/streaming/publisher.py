"""Streaming snapshot publishers that consume a response stream or poll live servers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricloom.functions.times import EPOCH
from metricloom.operators.asof import PUBLISH_PERIOD
from metricloom.operators.responses import INSTANT, is_usable, get_latest_responses
from metricloom.operators.snapshots import (
    assemble_snapshots,
    encode,
    get_active_messages,
)
from metricloom.plans.live import poll_and_publish
from metricloom.plans.publish import parse_polled_responses
from metricloom.sources.servers import Servers
from metricloom.sources.topics import Topic
from metricloom.streaming.job import (
    UpsertJob,
    add_time_partitions,
    read_pruned_timeline,
    start_query,
)


class Publisher(UpsertJob):
    """Publishes snapshots from a stream of polled responses. New metric names are picked up without a catalog.

    Responses for a tick may arrive in any order and across batches. Each arrival republishes the tick's full
    snapshot; if a retry removes its last metric, the snapshot is retracted. With ``series`` set to
    ``first_in_job``, a value is published even if another job's series is listed before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str,
        topic: Topic,
        series: str = "first",
    ):
        super().__init__(spark, folder)
        self.job = job
        self.topic = topic
        self.series = series
        self.answers = self.timeline("answers", self.merge)

    @staticmethod
    def merge(responses_df: DataFrame) -> DataFrame:
        return responses_df.groupBy(*INSTANT.request, "hour", "day").agg(
            F.max("response_id").alias("response_id"),
            F.max_by("ts", "response_id").alias("ts"),
            F.max_by("value_text", "response_id").alias("value_text"),
            F.bool_or("ever_had_value").alias("ever_had_value"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses_df = (
            parse_polled_responses(stream, self.job, self.series)
            .filter(is_usable())
            .drop("is_rescued")
        )
        return add_time_partitions(
            responses_df.select(*INSTANT.request, "response_id", "ts", "value_text"),
            "tick",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_responses(batch, INSTANT).withColumn(
            "ever_had_value", F.col("value_text").isNotNull()
        )
        updates_df = self.answers.upsert(latest_df, batch_id)
        responses_df = read_pruned_timeline(
            self.answers, updates_df, updates_df.select("server_id", "tick").distinct()
        )
        self.topic.send(
            encode(assemble_snapshots(responses_df.filter("ever_had_value")))
        )

    def result(self) -> DataFrame:
        """Read the currently active messages back from the topic."""
        return get_active_messages(self.topic.read(self.spark))


def start_polling(
    client: Servers,
    job: str,
    topic: Topic,
    checkpoint: str,
    period: timedelta = PUBLISH_PERIOD,
    series: str = "first",
) -> StreamingQuery:
    """Poll the servers and publish once per ``period``. Ticks are epoch-aligned, so slow polls cause no drift."""

    def poll(_: DataFrame, __: int) -> None:
        now = datetime.now(timezone.utc)
        poll_and_publish(client, job, topic, now - (now - EPOCH) % period, now, series)

    trigger_stream = (
        client.addresses.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_query(
        trigger_stream.writeStream.foreachBatch(poll), checkpoint, period
    )
