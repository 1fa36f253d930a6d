"""Queries that run statistical and machine learning models on fleet metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricloom.metrics import CPU_LOAD
from metricloom.models import (
    column_names,
    correlation,
    forecast,
    levels,
    root_cause,
    trends,
    workloads,
)
from metricloom.operators.series import (
    get_finite_samples,
    filter_by_metrics,
    get_numeric_samples,
)
from metricloom.operators.snapshots import filter_by_topic
from metricloom.queries.settings import CUTOVER, JOB, NAME_TRAINING_CUTOFF, open_inputs


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of correlated metrics within each target."""
    inputs = open_inputs(spark, data_dir)
    return correlation.find_correlated_pairs(inputs.samples, inputs.series)


def redundant_metric_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each target's redundant metrics so that an export can keep one per group."""
    inputs = open_inputs(spark, data_dir)
    return correlation.find_redundant_groups(inputs.samples, inputs.series)


def cpu_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each CPU load series at its level shifts."""
    inputs = open_inputs(spark, data_dir)
    return levels.detect_level_segments(
        get_finite_samples(
            inputs.samples, filter_by_metrics(inputs.series, CPU_LOAD), "server_id"
        )
    )


def smoothed_cpu_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each CPU load series and flag spikes."""
    inputs = open_inputs(spark, data_dir)
    smoothed = levels.smooth_exponentially(
        get_numeric_samples(inputs.samples, filter_by_metrics(inputs.series, CPU_LOAD))
    )
    return smoothed.withColumnRenamed("value", "cpu_load")


def heap_leak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a heap usage trend for each run of each process."""
    inputs = open_inputs(spark, data_dir)
    return trends.fit_heap_trends(inputs.samples, inputs.series)


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's anomaly score from CPU load, heap usage and thread count, relative to its server."""
    return trends.compute_anomaly_scores(
        filter_by_topic(open_inputs(spark, data_dir).messages)
    )


def cpu_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each process's predicted and actual CPU load at its next scrape, after the cutover."""
    inputs = open_inputs(spark, data_dir)
    return forecast.forecast_load(inputs.samples, inputs.series, CUTOVER)


def outage_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a running target fails a scrape within two minutes, after the cutover."""
    inputs = open_inputs(spark, data_dir)
    return forecast.predict_outage_risk(inputs.samples, inputs.series, JOB, CUTOVER)


def outage_root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the target's metrics as root cause candidates for each outage."""
    inputs = open_inputs(spark, data_dir)
    return root_cause.rank_causes(inputs.samples, inputs.series)


def target_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's processes into four workload types."""
    inputs = open_inputs(spark, data_dir)
    return workloads.cluster_workloads(inputs.samples, inputs.series)


def export_column_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict column names for headerless exports, training on exports with known column names."""
    inputs = open_inputs(spark, data_dir)
    return column_names.predict_column_names(
        inputs.export_lines, inputs.export_runs, NAME_TRAINING_CUTOFF
    )
