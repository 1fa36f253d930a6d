"""Queries that publish snapshots and batch-decode archived messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import millis_between
from metricloom.operators import documents, snapshots
from metricloom.operators.fields import (
    Field,
    collect_fields,
    decode_wide,
    unpivot_typed_values,
)
from metricloom.operators.responses import get_catalog_names
from metricloom.operators.snapshots import MESSAGE_ID, filter_by_topic
from metricloom.plans.publish import (
    parse_polled_responses,
    build_polled_snapshots,
    publish_responses,
    replay_store,
)
from metricloom.queries.settings import JOB, open_inputs
from metricloom.session import new_work_folder
from metricloom.sources.topics import FolderTopic


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON snapshot for every polled tick, and read the messages back."""
    inputs = open_inputs(spark, data_dir)
    work_dir = new_work_folder(spark, "publish")
    topic = FolderTopic(f"{work_dir}/topic")
    publish_responses(
        inputs.instant_responses,
        JOB,
        topic,
        catalog_responses=inputs.catalog_responses,
        reports=f"{work_dir}/reports",
    )
    return snapshots.summarize_messages(topic.read(spark))


def snapshot_publish_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored samples as ten-second snapshots, and read the messages back."""
    inputs = open_inputs(spark, data_dir)
    topic = FolderTopic(new_work_folder(spark, "topic"))
    replay_store(inputs.samples, inputs.series, JOB, topic)
    return snapshots.summarize_messages(topic.read(spark)).drop("snapshot_ts")


def snapshot_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each polled tick's snapshot into one row per metric, with its position in the snapshot."""
    polled_snapshots = _load_polled_snapshots(spark, data_dir)
    return polled_snapshots.select(
        "server_id",
        "tick",
        F.posexplode("values").alias("place", "metric", "value_text"),
    )


def snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's timestamp, the metric it was taken from, and its lag relative to the tick."""
    return _load_polled_snapshots(spark, data_dir).select(
        "server_id",
        "tick",
        "snapshot_ts",
        F.map_keys("values")[0].alias("first_metric"),
        millis_between("tick", "snapshot_ts").alias("lag_ms"),
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each polled tick's snapshot to JSON."""
    return snapshots.encode(_load_polled_snapshots(spark, data_dir))


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polled snapshots to a topic, and return the metadata of its records."""
    inputs = open_inputs(spark, data_dir)
    topic = FolderTopic(new_work_folder(spark, "topic"))
    publish_responses(
        inputs.instant_responses, JOB, topic, catalog_responses=inputs.catalog_responses
    )
    return topic.read(spark).select(
        "server_id",
        "topic",
        "tick",
        F.col("msg_key").isNotNull().alias("has_key"),
        F.length("payload").alias("n_bytes"),
    )


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's payload as a string, or null if it is not valid UTF-8."""
    messages = filter_by_topic(open_inputs(spark, data_dir).messages)
    return messages.select(*MESSAGE_ID, snapshots.payload_text().alias("payload_text"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's timestamp and key count, or its rejection reason if it is not a valid snapshot."""
    decoded = snapshots.decode(filter_by_topic(open_inputs(spark, data_dir).messages))
    n_keys = F.array_size(F.map_keys("fields"))
    return decoded.select(
        *MESSAGE_ID,
        "snapshot_ts",
        n_keys.alias("n_keys"),
        snapshots.rejection_reason().alias("reason"),
    )


def flatten_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into one string column per declared field; corrupt messages yield all nulls."""
    inputs = open_inputs(spark, data_dir)
    fields = [
        Field(field.name, "string") for field in collect_fields(inputs.declared_fields)
    ]
    return decode_wide(filter_by_topic(inputs.messages), fields).drop("misfits")


def typed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each declared field's values to the declared type, and flag whether the cast succeeded."""
    inputs = open_inputs(spark, data_dir)
    fields = collect_fields(inputs.declared_fields)
    return unpivot_typed_values(
        decode_wide(filter_by_topic(inputs.messages), fields), fields
    ).drop("double_value")


def message_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON type of every payload key without a schema, and report who sent it and when."""
    decoded = documents.decode_documents(
        filter_by_topic(open_inputs(spark, data_dir).messages)
    )
    return documents.infer_key_types(decoded).drop("sql_type")


def typed_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the polled snapshots with native JSON numbers, then decode every key and type without a schema."""
    encoded = documents.encode_typed(_load_polled_snapshots(spark, data_dir))
    return documents.explode_typed_members(
        documents.decode_documents(encoded), "server_id", "tick"
    )


def _load_polled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = open_inputs(spark, data_dir)
    return build_polled_snapshots(
        parse_polled_responses(inputs.instant_responses, JOB),
        get_catalog_names(inputs.catalog_responses),
    )
