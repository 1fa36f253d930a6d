"""Delivery quality reports for samples and snapshots: latency, gaps, drift and reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.times import (
    HOUR,
    MINUTE,
    floor_to_period,
    millis_between,
    ms,
    period_index,
)
from metricloom.functions.values import whole_int32
from metricloom.operators.asof import PUBLISH_PERIOD, STALENESS, look_up
from metricloom.operators.ordered import BLOCK_DURATION, runs, with_previous_unbounded
from metricloom.operators.snapshots import (
    TIME_KEY,
    count_payloads,
    decode,
    deduplicate_snapshots,
    decode_numeric_snapshots,
    explode_snapshot_values,
    snapshots,
)
from metricloom.session import materialize

OFFSETS_PER_BLOCK = 65_536


def summarize_sample_lateness(
    samples: DataFrame, late_after: timedelta = MINUTE
) -> DataFrame:
    """Return duplicate, late, early and out-of-order sample counts and the maximum delay per server and hour.

    A sample is out of order (``n_overtaken``) if a later sample of its series arrived first. A single pass
    detects this within each series and hour. An hour is then rechecked only if its last arrival comes after
    the first arrival of a later hour, so the samples are read and shuffled once.
    """
    hour_keys = ["series_id", "server_id", "hour_start"]
    arrival = F.col("received_at")
    hourly = samples.groupBy(
        "series_id", "server_id", floor_to_period("ts", HOUR).alias("hour_start")
    )
    hourly = hourly.agg(
        F.count("*").alias("n_rows"),
        F.collect_set(F.struct("ts", "received_at")).alias("distinct"),
    )
    later_samples_window = (
        Window.partitionBy(*hour_keys)
        .orderBy(F.desc("ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = hourly.select(*hour_keys, "n_rows", F.inline("distinct"))
    deduplicated = deduplicated.withColumn(
        "is_overtaken",
        F.coalesce(F.min(arrival).over(later_samples_window) < arrival, F.lit(False)),
    )
    delay = millis_between("ts", "received_at")
    counts = {
        "n_samples": F.count("*"),
        "n_repeats": F.max("n_rows") - F.count("*"),
        "n_unknown": F.count_if(arrival.isNull()),
        "n_late": F.count_if(delay > ms(late_after)),
        "n_early": F.count_if(delay < 0),
        "n_overtaken": F.count_if("is_overtaken"),
    }
    hourly = deduplicated.groupBy(*hour_keys).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(delay).alias("max_delay_ms"),
        F.min(arrival).alias("first_arrival"),
        F.max(arrival).alias("last_arrival"),
        F.collect_list(F.when(~F.col("is_overtaken"), arrival)).alias("unbeaten"),
    )
    hourly = materialize(hourly, "series-hours")

    later_hours_window = Window.partitionBy("series_id").orderBy(F.desc("hour_start"))
    later_arrival = F.min("first_arrival").over(
        later_hours_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlapping_hours = hourly.select(
        *hour_keys, "last_arrival", later_arrival.alias("later_arrival")
    )
    overlapping_hours = overlapping_hours.filter("later_arrival < last_arrival").join(
        hourly.select(*hour_keys, "unbeaten"), hour_keys
    )
    n_out_of_order = F.size(
        F.filter("unbeaten", lambda arrival_ts: arrival_ts > F.col("later_arrival"))
    ).cast("bigint")
    partial_counts = hourly.drop("unbeaten").unionByName(
        overlapping_hours.select(*hour_keys, n_out_of_order.alias("n_overtaken")), True
    )
    return partial_counts.groupBy("server_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages of each topic partition."""
    partition_keys = ["server_id", "topic", "partition_no"]
    offset = F.col("msg_offset")
    previous_offset = F.col("previous_msg_offset")
    gaps = with_previous_unbounded(
        messages.select(*partition_keys, "msg_offset", "broker_ts"),
        partition_keys,
        "msg_offset",
        block=F.floor(offset / OFFSETS_PER_BLOCK),
        columns=["broker_ts"],
        keep=offset - previous_offset > 1,
    )
    return gaps.select(
        *partition_keys,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("n_missing"),
        F.col("previous_broker_ts").alias("before_ts"),
        F.col("broker_ts").alias("after_ts"),
    )


def summarize_publish_cadence(
    messages: DataFrame, period: timedelta = PUBLISH_PERIOD
) -> DataFrame:
    """Summarize resends, median and maximum interval, stalls, drift and maximum delay per publisher.

    A stall is an interval longer than two periods. The exact median is computed from a histogram of the
    intervals, which stays small because the distinct intervals cannot sum to more than the time range covered.
    """
    snapshot_times = (
        decode_numeric_snapshots(messages)
        .groupBy("server_id", F.col("snapshot_ts").alias("ts"))
        .agg(
            F.count("*").alias("n_snapshots"),
            F.max(millis_between("snapshot_ts", "broker_ts")).alias("max_delay_ms"),
        )
    )
    histogram = (
        with_previous_unbounded(
            snapshot_times, ["server_id"], "ts", period_index("ts", BLOCK_DURATION)
        )
        .groupBy("server_id", millis_between("previous_ts", "ts").alias("interval"))
        .agg(
            F.count("*").alias("n_times"),
            F.count("previous_ts").alias("n_intervals"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.max("max_delay_ms").alias("max_delay_ms"),
        )
    )
    server_window = Window.partitionBy("server_id")
    interval = F.col("interval")
    n_intervals = F.col("n_intervals")
    is_upper_half = 2 * F.sum(n_intervals).over(
        server_window.orderBy(interval)
    ) >= F.sum(n_intervals).over(server_window)
    is_stall = interval > 2 * ms(period)
    return (
        histogram.withColumn("upper_half", F.when(is_upper_half, interval))
        .groupBy("server_id")
        .agg(
            F.sum("n_snapshots").alias("n_snapshots"),
            F.sum("n_times").alias("n_times"),
            F.min("upper_half").alias("median_interval_ms"),
            F.max(interval).alias("max_interval_ms"),
            F.sum(F.when(is_stall, n_intervals).otherwise(0)).alias("n_stalls"),
            F.sum(
                F.when(~is_stall, n_intervals * (interval - ms(period))).otherwise(0)
            ).alias("drift_ms"),
            F.max("max_delay_ms").alias("max_delay_ms"),
        )
    )


def detect_schema_drift(messages: DataFrame, declared_fields: DataFrame) -> DataFrame:
    """Classify each field against the declared schema as ``undeclared``, ``unseen``, ``mistyped`` or ``ok``."""
    values = decode(messages).select(
        "server_id", "broker_ts", F.explode("fields").alias("field_name", "value_text")
    )
    observed_fields = (
        values.groupBy("field_name", "server_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(whole_int32(F.col("value_text")).isNull()).alias("n_not_int"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .groupBy("field_name")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.count("*").alias("n_servers"),
            F.sum("n_not_int").alias("n_not_int"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    field_type = F.col("field_type")
    fields = (
        observed_fields.join(declared_fields, "field_name", "full")
        .filter(field_type.isNotNull() | (F.col("field_name") != TIME_KEY))
        .fillna(0, ["n_messages", "n_servers", "n_not_int"])
        .withColumn(
            "n_misfits", F.when(field_type == "int", F.col("n_not_int")).otherwise(0)
        )
    )
    status = (
        F.when(field_type.isNull(), "undeclared")
        .when(F.col("n_messages") == 0, "unseen")
        .when(F.col("n_misfits") > 0, "mistyped")
        .otherwise("ok")
    )
    return fields.select(
        "field_name",
        field_type,
        status.alias("status"),
        "n_messages",
        "n_servers",
        "n_misfits",
        "first_seen",
        "last_seen",
    )


def build_change_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from snapshots: one row per run of equal value text, valid until the next run."""
    values = explode_snapshot_values(
        deduplicate_snapshots(snapshots(messages)),
        "server_id",
        F.col("snapshot_ts").alias("ts"),
    )
    values = values.withColumn("n_snapshots", F.lit(1))
    changes = runs(
        values, ["server_id", "metric"], "value_text", {"n_snapshots": F.sum}
    )
    return changes.select(
        "server_id",
        "metric",
        F.col("first_ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.col("last_ts").alias("last_seen"),
        "value_text",
        "n_snapshots",
    )


def reconcile_with_store(
    messages: DataFrame,
    samples: DataFrame,
    series: DataFrame,
    staleness: timedelta = STALENESS,
) -> DataFrame:
    """Count, per server and metric, how many published values match the stored value as of their timestamp."""
    # Collapse resent duplicates into a count before exploding, so heavy resending does not inflate the row count.
    counted_snapshots = snapshots(count_payloads(messages)).withColumnRenamed(
        "snapshot_ts", "ts"
    )
    joined = look_up(
        explode_snapshot_values(counted_snapshots, "server_id", "ts", "n"),
        samples,
        series,
        staleness,
    )
    stored = F.col("stored_text")
    published = F.col("value_text")
    conditions = {
        "n_values": F.lit(True),
        "n_equal": stored == published,
        "n_different": stored.isNotNull() & ~stored.eqNullSafe(published),
        "n_unmatched": stored.isNull(),
    }
    counts = (
        F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return joined.groupBy("server_id", "metric").agg(*counts)
