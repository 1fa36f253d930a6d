"""Queries that select stored series and align their samples by timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.labels import get_series_label
from metricloom.functions.values import finite
from metricloom.metrics import GC_PAUSE_TOTAL, HEAP_USED, UP
from metricloom.operators import asof
from metricloom.operators import series as select
from metricloom.operators.align import filter_to_anchor, pivot_metrics
from metricloom.operators.named import KEY_COLUMNS
from metricloom.operators.series import TARGET_KEY
from metricloom.plans.export import select_daily_columns, build_store_tables
from metricloom.queries.settings import (
    JOB,
    OVERVIEW_METRICS,
    RESOURCE_METRICS,
    STORE_END,
    get_last_day_samples,
    open_inputs,
)
from metricloom.reports import layout_drift
from metricloom.session import materialize
from metricloom.sources.inputs import Inputs


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's samples, deduplicated."""
    return (
        get_last_day_samples(open_inputs(spark, data_dir))
        .select("series_id", "ts", "value_text")
        .distinct()
    )


def first_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first series with a sample in the last day, and its job, per server and metric."""
    inputs = open_inputs(spark, data_dir)
    return select.first_series(
        select.filter_series_with_samples(inputs.series, get_last_day_samples(inputs))
    )


def job_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each first series only if it belongs to the job, with no fallback to a later series."""
    inputs = open_inputs(spark, data_dir)
    return select.select_exported_series(
        inputs.series, get_last_day_samples(inputs), JOB
    )


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's heap usage over the last day, in a column named after the metric."""
    inputs = open_inputs(spark, data_dir)
    samples = get_last_day_samples(inputs)
    selected_series = select.select_exported_series(
        select.filter_by_metrics(inputs.series, HEAP_USED), samples, JOB
    )
    heap_samples = select.get_distinct_samples(samples, selected_series, "server_id")
    return heap_samples.select("server_id", "ts", F.col("value_text").alias(HEAP_USED))


def select_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's samples of the job's young-generation GC counters, excluding the search team."""
    inputs = open_inputs(spark, data_dir)
    counters = select.filter_by_job(
        select.filter_by_metrics(inputs.series, "jvm_gc_runs_total", GC_PAUSE_TOTAL),
        JOB,
    )
    selected_series = counters.filter(
        select.label_equals("gc", "young") & ~select.label_equals("team", "search")
    )
    columns = ("server_id", "metric", "instance", "team")
    samples = select.get_distinct_samples(
        get_last_day_samples(inputs),
        selected_series.withColumn("team", get_series_label("team")),
        *columns,
    )
    return samples.select("series_id", "ts", *columns, "value_text")


def align_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align heap usage with every scrape result of the job's targets, so that outage rows are preserved."""
    samples = _get_target_samples(open_inputs(spark, data_dir), HEAP_USED, UP)
    return filter_to_anchor(
        pivot_metrics(samples, TARGET_KEY, [HEAP_USED, UP], F.col("value_text")), UP
    )


def align_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day's export rows, each with its layout and a JSON object of values keyed by column name."""
    inputs = open_inputs(spark, data_dir)
    records = build_store_tables(
        get_last_day_samples(inputs), inputs.series, JOB
    ).records()
    return records.select(
        *KEY_COLUMNS,
        F.size("values").alias("n_columns"),
        F.to_json("values").alias("cells"),
    )


def export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct column layouts in the last day's export, with the number of servers using each."""
    inputs = open_inputs(spark, data_dir)
    layouts = build_store_tables(
        get_last_day_samples(inputs), inputs.series, JOB
    ).layouts()
    columns = F.size("metrics").alias("n_columns"), F.array_join("metrics", ",").alias(
        "column_names"
    )
    return layouts.select("layout_id", *columns, "n_servers", "first_server")


def export_layout_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each server's date ranges with an unchanged export layout, within which files can be concatenated."""
    inputs = open_inputs(spark, data_dir)
    return layout_drift.find_layout_spans(
        select_daily_columns(inputs.samples, inputs.series, JOB)
    )


def export_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed, moved or sourced from a different series since the previous daily export."""
    inputs = open_inputs(spark, data_dir)
    return layout_drift.detect_column_changes(
        materialize(select_daily_columns(inputs.samples, inputs.series, JOB), "columns")
    )


def align_wide_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the overview metrics, using the first series within the job and anchoring on its scrape timestamps."""
    inputs = open_inputs(spark, data_dir)
    samples = get_last_day_samples(inputs)
    job_series = select.filter_by_job(
        select.filter_by_metrics(inputs.series, *OVERVIEW_METRICS), JOB
    )
    selected_series = select.select_exported_series(job_series, samples, JOB)
    enriched_samples = select.enrich_samples(
        samples, selected_series, "server_id", "metric"
    )
    return filter_to_anchor(
        pivot_metrics(
            enriched_samples, ["server_id"], OVERVIEW_METRICS, F.col("value_text")
        ),
        UP,
    )


def align_wide_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the resource metrics of the job's targets into numeric columns, keeping every timestamp with a sample."""
    samples = _get_target_samples(open_inputs(spark, data_dir), *RESOURCE_METRICS)
    return pivot_metrics(
        samples, TARGET_KEY, RESOURCE_METRICS, finite(F.col("value_text"))
    )


def latest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest value as of ``STORE_END``, using instant query semantics."""
    inputs = open_inputs(spark, data_dir)
    return asof.latest_as_of(inputs.samples, inputs.series, STORE_END)


def periodic_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to its latest value at ten-second ticks, across all stored samples."""
    return asof.values_on_ticks(open_inputs(spark, data_dir).samples)


def _get_target_samples(inputs: Inputs, *metrics: str) -> DataFrame:
    series = select.filter_scraped_series(
        select.filter_by_job(select.filter_by_metrics(inputs.series, *metrics), JOB)
    )
    return select.enrich_samples(inputs.samples, series, *TARGET_KEY, "metric")
