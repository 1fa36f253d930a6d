"""Reports on data loss from the export's two lossy rules: first-series selection and chain alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators.align import classify_chain_outcomes
from metricloom.operators.series import is_reserved
from metricloom.plans.export import get_store_cells, select_store_columns
from metricloom.reports.catalog import count_samples_per_series
from metricloom.session import materialize


def summarize_first_series_losses(
    samples: DataFrame, series: DataFrame, job: str
) -> DataFrame:
    """Count the job's samples excluded from the export per server and metric, with the reason.

    Metrics with ``reserved`` names and metrics ``shadowed`` by another job's first series are excluded
    entirely. For a ``partial`` metric, only the first series is exported.
    """
    matches_job = F.col("job") == job
    metrics = (
        count_samples_per_series(samples)
        .join(series, "series_id")
        .groupBy("server_id", "metric")
        .agg(
            F.min("series_id").alias("first_series_id"),
            F.min_by("job", "series_id").alias("first_job"),
            F.min_by("n_samples", "series_id").alias("n_first"),
            F.count_if(matches_job).alias("n_app_series"),
            F.sum(F.when(matches_job, F.col("n_samples"))).alias("n_app_samples"),
        )
    )
    outcome = (
        F.when(is_reserved(), "reserved")
        .when(~F.col("first_job").eqNullSafe(job), "shadowed")
        .when(F.col("n_app_series") > 1, "partial")
        .otherwise("complete")
    )
    n_exported = F.when(
        outcome.isin("partial", "complete"), F.col("n_first")
    ).otherwise(0)
    return metrics.filter(F.col("n_app_series") > 0).select(
        "server_id",
        "metric",
        "first_series_id",
        "first_job",
        outcome.alias("outcome"),
        "n_app_series",
        "n_app_samples",
        (F.col("n_app_samples") - n_exported).alias("n_lost"),
    )


def summarize_chain_losses(
    samples: DataFrame, series: DataFrame, job: str
) -> DataFrame:
    """Count the samples that chain alignment fills, blanks and drops for each exported column."""
    columns = materialize(select_store_columns(samples, series, job), "columns")
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in ("filled", "blanked", "dropped")
    ]
    totals = classify_chain_outcomes(get_store_cells(samples, columns)).groupBy(
        "server_id", "column_no"
    )
    totals = totals.agg(F.count("*").alias("n_samples"), *counts)
    return columns.join(totals, ["server_id", "column_no"]).select(
        "server_id",
        "metric",
        "column_no",
        "n_samples",
        "n_filled",
        "n_blanked",
        "n_dropped",
    )
