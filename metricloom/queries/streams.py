"""Queries that run a streaming job until it has processed all available input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import EPOCH, timestamp_literal
from metricloom.operators import snapshots
from metricloom.operators.documents import explode_typed_members
from metricloom.operators.fields import Field, collect_fields
from metricloom.operators.named import KEY_COLUMNS
from metricloom.operators.series import filter_by_job
from metricloom.operators.snapshots import MESSAGE_ID, SNAPSHOT_ID, filter_by_topic
from metricloom.plans.publish import publish_responses, republish_messages
from metricloom.queries.settings import (
    CUTOVER,
    DASHBOARD_FIELDS,
    JOB,
    STATUS_METRICS,
    open_inputs,
)
from metricloom.session import new_work_folder
from metricloom.sources.files import SharedPath
from metricloom.sources.inputs import SCHEMAS
from metricloom.sources.landing import LandingFolder, iter_arrival_batches
from metricloom.sources.topics import FolderTopic, KafkaTopic
from metricloom.streaming import consumers, derived
from metricloom.streaming.closed_rows import ClosedRows
from metricloom.streaming.event_time import SLACK, ClosedTicks, TickPublisher, arrival
from metricloom.streaming.evolving import EvolvingTable
from metricloom.streaming.health import MonitoredConsumer
from metricloom.streaming.job import ProjectionJob, StreamJob
from metricloom.streaming.publisher import Publisher
from metricloom.streaming.samples import TargetTable, TickSampler
from metricloom.streaming.silences import StaleSeries

Job = TypeVar("Job", bound=StreamJob)

# Spark config keys that point broker_relay at a Kafka cluster.
BROKERS_SETTING = "spark.metricloom.brokers"
STARTING_OFFSETS_SETTING = "spark.metricloom.startingOffsets"


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the snapshot topic and log the metadata of every record."""

    def select_metadata(messages: DataFrame) -> DataFrame:
        return messages.select(
            *MESSAGE_ID,
            "topic",
            "broker_ts",
            "ts_type",
            F.length("payload").alias("n_bytes"),
        )

    return (
        ProjectionJob(spark, new_work_folder(spark, "envelopes"), select_metadata)
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each message's payload text to a table, which unlike a console sink can be verified afterwards."""

    def select_payload_text(messages: DataFrame) -> DataFrame:
        return messages.select(
            *MESSAGE_ID, snapshots.payload_text().alias("payload_text")
        )

    return (
        ProjectionJob(spark, new_work_folder(spark, "texts"), select_payload_text)
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exactly one row per message, with every declared field as a raw string."""
    fields = [
        Field(field.name, "string")
        for field in collect_fields(open_inputs(spark, data_dir).declared_fields)
    ]
    table = consumers.WideTable(spark, new_work_folder(spark, "texts"), fields)
    return (
        table.catch_up(_read_message_stream(spark, data_dir)).result().drop("misfits")
    )


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the snapshot stream into a typed column for every field of the declared schema."""
    fields = collect_fields(open_inputs(spark, data_dir).declared_fields)
    table = consumers.WideTable(spark, new_work_folder(spark, "decoded"), fields)
    return (
        table.catch_up(_read_message_stream(spark, data_dir)).result().drop("misfits")
    )


def stream_decode_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every snapshot value exactly once, with the consumer stopped while the later messages arrive."""
    messages = open_inputs(spark, data_dir).messages
    work_dir = new_work_folder(spark, "long-table")
    topic = FolderTopic(f"{work_dir}/topic")
    is_before_cutover = F.col("broker_ts") < timestamp_literal(CUTOVER)
    for batch in (
        messages.filter(is_before_cutover),
        messages.filter(~is_before_cutover),
    ):
        topic.deliver(batch)
        table = consumers.LongTable(spark, f"{work_dir}/consumer").catch_up(
            topic.stream(spark)
        )
    return table.result()


def decode_with_history_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the snapshot stream with a schema inferred from historical samples, and return each typed value."""
    inputs = open_inputs(spark, data_dir)
    table = consumers.WideTable.from_history(
        new_work_folder(spark, "decoded"), inputs.samples, inputs.series, JOB
    )
    return table.catch_up(_read_message_stream(spark, data_dir)).values()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid snapshots and dead-letter records, and return the dead-letter records."""
    return (
        consumers.Quarantine(spark, new_work_folder(spark, "quarantine"))
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def snapshot_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots from the response stream, and read back the messages that were not superseded."""
    work_dir = new_work_folder(spark, "publisher")
    publisher = Publisher(
        spark, f"{work_dir}/job", JOB, FolderTopic(f"{work_dir}/topic")
    )
    return snapshots.summarize_messages(
        publisher.catch_up(
            open_inputs(spark, data_dir).stream("instant_responses")
        ).result()
    )


def publish_decode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline end to end: publish polled responses, then decode the messages into typed columns."""

    def select_dashboard_fields(messages: DataFrame) -> DataFrame:
        columns = (
            field.read(F.col("fields")[field.name]).alias(field.name)
            for field in DASHBOARD_FIELDS
        )
        return snapshots.snapshots(messages).select(
            *SNAPSHOT_ID, snapshots.metric_count().alias("n_metrics"), *columns
        )

    work_dir = new_work_folder(spark, "live-path")
    topic = FolderTopic(f"{work_dir}/topic")
    publish_responses(open_inputs(spark, data_dir).instant_responses, JOB, topic)
    return (
        ProjectionJob(spark, f"{work_dir}/consumer", select_dashboard_fields)
        .catch_up(topic.stream(spark))
        .result()
    )


def broker_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived and newly polled snapshots to a topic, and count the deliveries of each snapshot.

    Uses a Kafka topic if brokers are configured in the session, and a folder-backed topic otherwise.
    """
    inputs = open_inputs(spark, data_dir)
    work_dir = new_work_folder(spark, "relay")
    brokers = spark.conf.get(BROKERS_SETTING, None)
    if brokers:
        topic = KafkaTopic(
            brokers,
            starting_offsets=spark.conf.get(STARTING_OFFSETS_SETTING, "earliest"),
        )
    else:
        topic = FolderTopic(f"{work_dir}/topic")
    republish_messages(inputs.messages, topic)
    publish_responses(inputs.instant_responses, JOB, topic)
    received = (
        consumers.UniqueSnapshots(spark, f"{work_dir}/consumer")
        .catch_up(topic.stream(spark))
        .result()
    )
    return received.select(*SNAPSHOT_ID, F.col("n_copies").alias("n_deliveries"))


def stream_periodic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series in the raw sample stream at ten-second ticks, routing late samples separately."""
    sampler = TickSampler(spark, new_work_folder(spark, "ticks"))
    return (
        sampler.catch_up(open_inputs(spark, data_dir).stream("metric_samples"))
        .finish()
        .result()
    )


def stream_align_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a wide table of the job's status metrics per target from the raw sample stream."""
    inputs = open_inputs(spark, data_dir)
    table = TargetTable(
        spark,
        new_work_folder(spark, "targets"),
        filter_by_job(inputs.series, JOB),
        STATUS_METRICS,
    )
    return table.catch_up(inputs.stream("metric_samples")).result()


def history_then_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a long-format table from stored samples up to the cutover, then extend it from the snapshot stream."""
    inputs = open_inputs(spark, data_dir)
    table = consumers.BackfilledLongTable(
        spark, new_work_folder(spark, "values"), CUTOVER
    )
    return (
        table.load_history(inputs.samples, inputs.series, JOB)
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots, regardless of how often or how late they are redelivered."""
    return (
        consumers.UniqueSnapshots(spark, new_work_folder(spark, "unique"))
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per server and metric, with a staleness flag."""
    return (
        consumers.LatestValues(spark, new_work_folder(spark, "latest"))
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each published metric over five-minute windows with a one-minute slide."""
    return (
        derived.WindowStats(spark, new_work_folder(spark, "windows"))
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute rates of the published counters."""
    return (
        derived.CounterRates(spark, new_work_folder(spark, "rates"))
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_heap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a server's heap usage stays above 80% of its limit for a minute."""
    return (
        derived.HeapAlerts(spark, new_work_folder(spark, "alerts"))
        .catch_up(_read_message_stream(spark, data_dir))
        .result()
    )


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each publisher's messages into periods of continuous activity."""
    sessions = derived.PublisherSessions(spark, new_work_folder(spark, "sessions"))
    return sessions.catch_up(_read_message_stream(spark, data_dir)).result()


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect published gauge values that are outliers against their server's historical baseline."""
    inputs = open_inputs(spark, data_dir)
    job = derived.BaselineDeviations(spark, new_work_folder(spark, "deviations")).learn(
        inputs.samples, inputs.series, JOB
    )
    return job.catch_up(_read_message_stream(spark, data_dir)).result()


def stream_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each message as a parsed document, and return its keys and JSON types, or the reason it has none."""
    table = consumers.DocumentTable(
        spark, new_work_folder(spark, "documents")
    ).catch_up(_read_message_stream(spark, data_dir))
    return explode_typed_members(table.result(), *MESSAGE_ID, "snapshot_ts", "problem")


def stream_watermarked_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each series' value per ten-second tick when the watermark finalizes it, exactly once across a restart."""
    return _run_sample_job(spark, data_dir, ClosedTicks).result()


def stream_sample_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot for every tick finalized by the raw sample watermark, and read the messages back."""
    work_dir = new_work_folder(spark, "tick-publisher")
    ticks = _run_sample_job(spark, data_dir, ClosedTicks).closed()
    series = open_inputs(spark, data_dir).series
    topic = FolderTopic(f"{work_dir}/topic")
    SharedPath(spark, topic.path).make_folder()
    published = (
        TickPublisher(spark, f"{work_dir}/job", series, JOB, topic)
        .catch_up(ticks)
        .result()
    )
    return snapshots.summarize_messages(published).drop("snapshot_ts", "payload")


def stream_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay samples into aligned rows finalized by a watermark, reselecting columns after a mid-stream restart."""
    inputs = open_inputs(spark, data_dir)
    work_dir = new_work_folder(spark, "closed-rows")
    landing = LandingFolder(
        f"{work_dir}/landing", SCHEMAS["metric_samples"], batch_bytes=None
    )
    # Every accepted sample that arrives before the cutover has an event time earlier than this.
    layout_change_ts = CUTOVER + SLACK
    periods = (EPOCH, F.col("ts") < timestamp_literal(layout_change_ts)), (
        layout_change_ts,
        F.col("ts") >= timestamp_literal(layout_change_ts),
    )
    for batch, (period_start, is_in_period) in zip(
        _split_at_cutover(inputs.samples, arrival()), periods
    ):
        landing.deliver(batch)
        job = ClosedRows(spark, f"{work_dir}/job")
        job.choose_columns(
            inputs.samples.filter(is_in_period), inputs.series, JOB, period_start
        ).catch_up(landing.stream(spark))
    cells = F.to_json(F.map_from_arrays("metrics", "cells")).alias("cells")
    return (
        job.finish(landing.stream(spark))
        .rows()
        .select(*KEY_COLUMNS, F.size("metrics").alias("n_columns"), cells)
    )


def stream_stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a series starts, has no samples for five minutes or resumes, exactly once across a restart."""
    return _run_sample_job(spark, data_dir, StaleSeries).result()


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume into a table that adds columns and widens types, restarting mid-stream, and return every value."""
    messages = open_inputs(spark, data_dir).messages
    return _run_message_job(
        spark, _split_at_cutover(messages, F.col("broker_ts")), EvolvingTable
    ).values()


def schema_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the messages in twelve-hour batches, and return the fields added or widened in each schema version."""
    return _run_message_job(
        spark, _iter_message_batches(spark, data_dir), EvolvingTable
    ).versions()


def consumer_health_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the consumer decoded, and lost to invalid payloads, keys and values, per twelve-hour batch."""
    fields = collect_fields(open_inputs(spark, data_dir).declared_fields)
    return _run_message_job(
        spark, _iter_message_batches(spark, data_dir), MonitoredConsumer, fields
    ).result()


def _split_at_cutover(df: DataFrame, arrival_ts: Column) -> list[DataFrame]:
    is_before_cutover = arrival_ts < timestamp_literal(CUTOVER)
    return [df.filter(is_before_cutover), df.filter(~is_before_cutover)]


def _iter_message_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return (
        batch
        for _, batch in iter_arrival_batches(
            open_inputs(spark, data_dir).messages, F.col("broker_ts")
        )
    )


def _run_message_job(
    spark: SparkSession, loads: Iterable[DataFrame], job: type[Job], *settings: object
) -> Job:
    """Deliver the message batches one at a time, restarting the job from its checkpoint after each."""
    work_dir = new_work_folder(spark, "consumer")
    landing = LandingFolder(
        f"{work_dir}/landing", SCHEMAS["snapshot_messages"], batch_bytes=None
    )
    for batch in loads:
        landing.deliver(batch)
        job(spark, f"{work_dir}/job", *settings).catch_up(
            filter_by_topic(landing.stream(spark))
        )
    return job(spark, f"{work_dir}/job", *settings)


def _run_sample_job(spark: SparkSession, data_dir: str, job: type[Job]) -> Job:
    """Deliver the samples in two batches, restarting the job from its checkpoint after each, then end the stream."""
    work_dir = new_work_folder(spark, "watch")
    landing = LandingFolder(
        f"{work_dir}/landing", SCHEMAS["metric_samples"], batch_bytes=None
    )
    for batch in _split_at_cutover(open_inputs(spark, data_dir).samples, arrival()):
        landing.deliver(batch)
        job_instance = job(spark, f"{work_dir}/job").catch_up(landing.stream(spark))
    return job_instance.finish(landing.stream(spark))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(open_inputs(spark, data_dir).stream("snapshot_messages"))
