"""Encode and decode snapshots: flat JSON objects holding a server's current value for each metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from metricloom.functions.json_text import STRICT_JSON_OPTIONS, is_json, parse_json
from metricloom.functions.times import from_epoch_seconds, to_epoch_seconds
from metricloom.functions.values import finite
from metricloom.operators.ordered import keep_first
from metricloom.session import get_shuffle_partitions, repartition_without_coalescing
from metricloom.sources.topics import DEFAULT_TOPIC

TIME_KEY = "timestamp"
MESSAGE_ID = ("server_id", "partition_no", "msg_offset")
SNAPSHOT_ID = ("server_id", "snapshot_ts")
OFFSETS_PER_CHUNK = 256

_LEADING_TIME_KEY_PATTERN = rf'\A\{{"{TIME_KEY}": ?[0-9]'


def assemble_snapshots(
    readings: DataFrame, order_by: str = "metric", *extra_keys: str
) -> DataFrame:
    """Aggregate (server_id, tick, metric, ts, value_text) rows into a ``values`` map per server and tick.

    Keys are sorted by ``order_by``, and ``snapshot_ts`` is the first entry's timestamp. Metrics must be unique
    within each group. Readings with a null value are skipped; a tick with only null values gets a null timestamp.
    """
    entry = F.when(
        F.col("value_text").isNotNull(),
        F.struct(F.col(order_by).alias("place"), "metric", "value_text", "ts"),
    )
    ticks = readings.groupBy("server_id", "tick", *extra_keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return ticks.select(
        "server_id",
        "tick",
        F.get("entries", 0)["ts"].alias("snapshot_ts"),
        F.map_from_arrays("entries.metric", "entries.value_text").alias("values"),
    )


def encode(snapshots: DataFrame) -> DataFrame:
    """Serialize snapshots to (server_id, tick, payload), with the timestamp as a JSON number and values as strings.

    A snapshot without a timestamp gets a null payload, which acts as a tombstone for its tick.
    """
    metrics_json = F.substr(F.to_json("values"), F.lit(2))
    payload = F.concat(
        F.lit(f'{{"{TIME_KEY}":'),
        to_epoch_seconds("snapshot_ts"),
        F.lit(","),
        metrics_json,
    )
    return snapshots.select("server_id", "tick", payload.alias("payload"))


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def filter_by_topic(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``fields`` (null unless the payload is a JSON object) and ``snapshot_ts``. Supports streaming.

    ``fields`` is a map, so arbitrary keys are preserved and remain case-sensitive.
    """
    parsed = messages.withColumn(
        "fields", parse_json(payload_text(), MapType(StringType(), StringType()))
    )
    return parsed.withColumn(
        "snapshot_ts", _parse_snapshot_time(F.col("fields")[TIME_KEY])
    )


def decode_keys(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`decode`, but faster: parse only ``keys``, into ``texts.key_0``, ``texts.key_1``, ...

    The fields are renamed because Spark cannot distinguish names that differ only by case.
    """
    field_aliases = [f"key_{i}" for i in range(len(keys))]
    parsed = messages.withColumn(
        "texts", parse_json(payload_text(), _build_string_schema([TIME_KEY, *keys]))
    )
    parsed = parsed.withColumn(
        "texts", F.col("texts").cast(_build_string_schema([TIME_KEY, *field_aliases]))
    )
    return parsed.withColumn(
        "snapshot_ts", _parse_snapshot_time(F.col("texts")[TIME_KEY])
    )


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_snapshot_time(time_text: Column) -> Column:
    """Convert ``time_text`` to a timestamp, or null if the payload's time key does not hold a JSON number."""
    payload = F.col("payload").cast("string")
    # Parsed as strings, 12 and "12" are identical. The regex avoids a second parse for the usual payload layout.
    is_number = (
        payload.rlike(_LEADING_TIME_KEY_PATTERN)
        | F.from_json(payload, f"{TIME_KEY} double", STRICT_JSON_OPTIONS)[
            TIME_KEY
        ].isNotNull()
    )
    return F.when(time_text.isNotNull() & is_number, from_epoch_seconds(time_text))


def rejection_reason() -> Column:
    """Return the reason a decoded message is not a valid snapshot, or null if it is valid."""
    fields = F.col("fields")
    return (
        F.when(F.col("snapshot_ts").isNotNull(), F.lit(None).cast("string"))
        .when(
            fields.isNotNull(),
            F.when(F.size(fields) == 0, "empty").otherwise("no_timestamp"),
        )
        .when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "no_payload")
        .when(payload_text().isNull(), "not_utf8")
        .when(is_json(payload_text()), "not_object")
        .otherwise("not_json")
    )


def snapshots(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid snapshots, including re-sent duplicates."""
    return decode(messages).filter(F.col("snapshot_ts").isNotNull())


def decode_numeric_snapshots(
    messages: DataFrame, metrics: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`snapshots`, with one numeric column per metric (null unless finite) instead of ``fields``."""
    metric_columns = (
        finite(F.col(f"texts.key_{i}")).alias(metric)
        for i, metric in enumerate(metrics)
    )
    decoded = decode_keys(messages, metrics).filter(F.col("snapshot_ts").isNotNull())
    return decoded.select(*MESSAGE_ID, "broker_ts", "snapshot_ts", *metric_columns)


def rebalance_messages(messages: DataFrame) -> DataFrame:
    """Repartition messages evenly ahead of a step that sorts within partitions.

    A scan cannot split a row group, which may hold hundreds of megabytes of payloads. Short offset ranges
    stay together: they compress well, and no single server or burst of duplicates can skew a partition.
    """
    return repartition_without_coalescing(
        messages, "server_id", "partition_no", _offset_bucket(messages)
    )


def _offset_bucket(messages: DataFrame) -> Column:
    """Assign offset chunks round-robin to as many buckets as there are shuffle partitions."""
    return F.floor(F.col("msg_offset") / OFFSETS_PER_CHUNK) % get_shuffle_partitions(
        messages.sparkSession
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by server and timestamp, keeping the lowest partition and offset."""
    # Deduplicate within each offset bucket first, so a burst of duplicates cannot skew the final shuffle.
    bucketed = rebalance_messages(snapshots).withColumn(
        "_lane", _offset_bucket(snapshots)
    )
    partially_deduped = keep_first(
        bucketed, [*SNAPSHOT_ID, "partition_no", "_lane"], "msg_offset"
    ).drop("_lane")
    return keep_first(
        repartition_without_coalescing(partially_deduped, *SNAPSHOT_ID),
        SNAPSHOT_ID,
        "partition_no",
        "msg_offset",
    )


def count_payloads(messages: DataFrame) -> DataFrame:
    """Count identical payloads per server, partition and offset bucket, returning server_id, payload and ``n``.

    A server's payloads stay grouped by offset chunk, so they and the values derived from them compress well.
    """
    bucket_key = ("server_id", "partition_no", "_lane")
    bucketed = repartition_without_coalescing(
        messages.withColumn("_lane", _offset_bucket(messages)), *bucket_key
    )
    return (
        bucketed.groupBy(*bucket_key, "payload")
        .agg(F.count("*").alias("n"))
        .select("server_id", "payload", "n")
    )


def metric_count() -> Column:
    """Return the number of metrics in a decoded snapshot."""
    return F.size("fields") - 1


def explode_snapshot_values(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message and metric with ``columns``, ``metric`` and ``value_text``."""
    values = snapshots.select(
        *columns, F.explode("fields").alias("metric", "value_text")
    )
    return values.filter(F.col("metric") != TIME_KEY)


def get_active_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each server and tick, unless it is a tombstone."""
    latest = keep_first(messages, ("server_id", "tick"), F.desc("msg_offset"))
    return latest.filter(F.col("payload").isNotNull())


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Return a human-readable view of published messages, with ``name=value`` metric pairs and the payload text."""
    entries = F.filter(F.map_entries("fields"), lambda entry: entry["key"] != TIME_KEY)
    pairs = F.transform(
        entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
    )
    return decode(messages).select(
        "server_id",
        "tick",
        "snapshot_ts",
        metric_count().alias("n_metrics"),
        F.array_join(pairs, ",").alias("pairs"),
        F.col("payload").cast("string").alias("payload"),
    )
