"""Reports on the metric catalog, sample values, data delivery and target health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricloom.operators.snapshots import filter_by_topic
from metricloom.queries.settings import JOB, get_last_day_samples, open_inputs
from metricloom.reports import catalog, delivery, health, values


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metric name in the fleet, with the servers that advertise it and its stored series."""
    inputs = open_inputs(spark, data_dir)
    return catalog.build_fleet_catalog(inputs.catalog_responses, inputs.series, JOB)


def active_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog metrics had samples in the last day and which were inactive."""
    inputs = open_inputs(spark, data_dir)
    return catalog.summarize_catalog_activity(
        inputs.catalog_responses, get_last_day_samples(inputs), inputs.series
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect metric names added or removed between catalog fetches."""
    return catalog.detect_catalog_changes(
        open_inputs(spark, data_dir).catalog_responses
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which labels drive each metric's cardinality and which have very long values."""
    return catalog.profile_label_cardinality(open_inputs(spark, data_dir).series)


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active series per hour, per day and overall."""
    return catalog.estimate_active_series(open_inputs(spark, data_dir).samples)


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric for constant series, unknown-value sentinels, non-numeric values and 32-bit overflow."""
    inputs = open_inputs(spark, data_dir)
    return values.profile_values(inputs.samples, inputs.series)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each metric per job and day."""
    inputs = open_inputs(spark, data_dir)
    return values.estimate_daily_quantiles(inputs.samples, inputs.series)


def late_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late, duplicate and out-of-order samples per server and hour."""
    return delivery.summarize_sample_lateness(open_inputs(spark, data_dir).samples)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that a consumer skipped."""
    return delivery.find_offset_gaps(open_inputs(spark, data_dir).messages)


def publish_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each publisher's deviation from its ten-second publish interval."""
    return delivery.summarize_publish_cadence(
        filter_by_topic(open_inputs(spark, data_dir).messages)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed payload keys with the declared schema."""
    inputs = open_inputs(spark, data_dir)
    return delivery.detect_schema_drift(
        filter_by_topic(inputs.messages), inputs.declared_fields
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshots into a change history with validity intervals."""
    return delivery.build_change_history(
        filter_by_topic(open_inputs(spark, data_dir).messages)
    )


def snapshot_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published values against the stored samples."""
    inputs = open_inputs(spark, data_dir)
    return delivery.reconcile_with_store(
        filter_by_topic(inputs.messages), inputs.samples, inputs.series
    )


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a target was not scraped at all."""
    inputs = open_inputs(spark, data_dir)
    return health.detect_scrape_gaps(inputs.samples, inputs.series)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed scrapes into outages with a start time, recovery time and duration."""
    inputs = open_inputs(spark, data_dir)
    return health.detect_outages(inputs.samples, inputs.series)


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scrape success rate per job and day, with totals."""
    inputs = open_inputs(spark, data_dir)
    return health.compute_availability(inputs.samples, inputs.series)


def process_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect restarts, with the previous process's uptime and last heap utilization."""
    inputs = open_inputs(spark, data_dir)
    return health.detect_restarts(inputs.samples, inputs.series)


def fleet_heap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heap usage with heap limits across each job's targets, per minute."""
    inputs = open_inputs(spark, data_dir)
    return health.compute_heap_usage(inputs.samples, inputs.series)


def gc_overhead_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten targets per day by fraction of time spent in GC pauses."""
    inputs = open_inputs(spark, data_dir)
    return health.rank_gc_overhead(inputs.samples, inputs.series)
