"""The job name, timestamps and metric lists shared by the predefined queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from metricloom import metrics
from metricloom.functions.times import DAY
from metricloom.operators.fields import Field
from metricloom.operators.series import lookback
from metricloom.session import scale_shuffle_partitions, tune_session
from metricloom.sources.inputs import Inputs

JOB = "app"

# Reference time treated as "now" when querying the stored samples.
STORE_END = datetime(2025, 3, 3, tzinfo=timezone.utc)
# Boundary between historical data and the live stream; also the model training cutoff.
CUTOVER = datetime(2025, 3, 2, 12, tzinfo=timezone.utc)
# Exports run before this time form the training set for column name prediction.
NAME_TRAINING_CUTOFF = datetime(2025, 2, 28, tzinfo=timezone.utc)

OVERVIEW_METRICS = (
    metrics.GC_LAST_PAUSE,
    metrics.CPU_LOAD,
    "jvm_gc_runs_total",
    metrics.HEAP_USED,
    metrics.THREADS,
    "process_cpu_used_seconds_total",
    "scrape_took_seconds",
    metrics.UP,
)
RESOURCE_METRICS = (
    metrics.GC_LAST_PAUSE,
    metrics.CPU_LOAD,
    "java_os_free_memory_bytes",
    "jvm_gc_gain_ratio",
    metrics.HEAP_LIMIT,
    metrics.HEAP_USED,
    metrics.THREADS,
    "process_cpu_used_seconds_total",
)
STATUS_METRICS = (
    metrics.CPU_LOAD,
    metrics.HEAP_USED,
    metrics.THREADS,
    metrics.PROCESS_START,
    "scrape_took_seconds",
    metrics.UP,
)
DASHBOARD_FIELDS = (
    Field("java_classes_loaded", "bigint"),
    Field(metrics.CPU_LOAD, "finite"),
    Field("jvm_gc_gain_ratio", "string"),
    Field(metrics.HEAP_USED, "bigint"),
    Field(metrics.THREADS, "bigint"),
    Field(metrics.UP, "bigint"),
)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open the input tables and tune the session for their size."""
    inputs = Inputs(tune_session(spark), data_dir)
    scale_shuffle_partitions(spark, inputs.largest_bytes())
    return inputs


def get_last_day_samples(inputs: Inputs) -> DataFrame:
    """Return the samples in the one-day lookback window ending at :data:`STORE_END`."""
    return lookback(inputs.samples, STORE_END, DAY)
