"""Reports on the available metrics, series and labels, and on catalog changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.labels import get_series_labels
from metricloom.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    floor_to_period,
    timestamp_literal,
)
from metricloom.operators.ordered import number_rows, with_previous_unbounded
from metricloom.operators.responses import CATALOG, get_catalog_names, parse_responses

RESPONSE_IDS_PER_BLOCK = 4096
# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def build_fleet_catalog(
    catalog_responses: DataFrame, series: DataFrame, job: str
) -> DataFrame:
    """Return every metric name, numbered in byte order, with counts of advertising servers and stored series."""
    advertised = get_catalog_names(catalog_responses).select(
        "metric", F.lit(True).alias("is_advertised")
    )
    stored = series.select("metric", "job", F.lit(False).alias("is_advertised"))
    per_job = advertised.unionByName(stored, allowMissingColumns=True).groupBy(
        "metric", "job"
    )
    per_job = per_job.agg(
        F.count_if("is_advertised").alias("n_catalogs"),
        F.count_if(~F.col("is_advertised")).alias("n_series"),
    )
    metrics = per_job.groupBy("metric").agg(
        F.sum("n_catalogs").alias("n_catalogs"),
        F.sum("n_series").alias("n_series"),
        F.sum(F.when(F.col("job") == job, F.col("n_series")).otherwise(0)).alias(
            "n_app_series"
        ),
        F.count("job").alias("n_jobs"),
    )
    numbered = number_rows(metrics, "metric", "catalog_pos")
    return numbered.select(
        "metric", "catalog_pos", "n_catalogs", "n_series", "n_app_series", "n_jobs"
    )


def count_samples_per_series(samples: DataFrame) -> DataFrame:
    """Return the deduplicated sample count and latest timestamp for each series."""
    timestamps = samples.select("series_id", "ts").distinct()
    return timestamps.groupBy("series_id").agg(
        F.count("*").alias("n_samples"), F.max("ts").alias("last_ts")
    )


def summarize_catalog_activity(
    catalog_responses: DataFrame, samples: DataFrame, series: DataFrame
) -> DataFrame:
    """Summarize sample activity per server and catalog metric. Each metric without samples wastes a request."""
    activity = (
        count_samples_per_series(samples)
        .join(series, "series_id")
        .groupBy("server_id", "metric")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_samples").alias("n_samples"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    catalog_metrics = get_catalog_names(catalog_responses).join(
        activity, ["server_id", "metric"], "left"
    )
    return catalog_metrics.fillna({"n_series": 0, "n_samples": 0}).select(
        "server_id",
        "metric",
        "catalog_pos",
        (F.col("n_samples") > 0).alias("is_active"),
        "n_series",
        "n_samples",
        "last_ts",
    )


def detect_catalog_changes(catalog_responses: DataFrame) -> DataFrame:
    """Return the metric names added or removed between a server's consecutive parseable catalogs."""
    catalogs = parse_responses(catalog_responses, CATALOG).filter(
        F.col("entries").isNotNull()
    )
    changed_catalogs = with_previous_unbounded(
        catalogs.select("server_id", "response_id", "fetched_at", "entries"),
        ["server_id"],
        "response_id",
        block=F.floor(F.col("response_id") / RESPONSE_IDS_PER_BLOCK),
        columns=["entries"],
        keep=F.col("entries") != F.col("previous_entries"),
    )
    changes = F.create_map(
        F.lit("added"),
        F.array_except("entries", "previous_entries"),
        F.lit("removed"),
        F.array_except("previous_entries", "entries"),
    )
    return changed_catalogs.select(
        "*", F.explode(changes).alias("change", "names")
    ).select(
        "response_id",
        F.explode("names").alias("metric"),
        "server_id",
        "previous_response_id",
        "fetched_at",
        "change",
    )


def profile_label_cardinality(series: DataFrame) -> DataFrame:
    """Return the series count, cardinality, most frequent value and maximum value length per metric and label."""
    labels = series.select(
        "metric", F.sort_array(F.array_distinct(get_series_labels())).alias("labels")
    )
    exploded_labels = labels.withColumn("names", F.col("labels.label_name")).select(
        "metric", "names", F.posexplode("labels").alias("place", "label")
    )
    # A series can have several values for one label, so count the series only for the first value.
    is_first_value = ~F.get("names", F.col("place") - 1).eqNullSafe(
        F.col("label.label_name")
    )
    value_counts = exploded_labels.groupBy(
        "metric", "label.label_name", "label.label_value"
    ).agg(
        F.count("*").alias("n_with_value"), F.count_if(is_first_value).alias("n_series")
    )
    return value_counts.groupBy("metric", "label_name").agg(
        F.sum("n_series").alias("n_series"),
        F.count("*").alias("n_values"),
        F.min(F.struct(-F.col("n_with_value"), "label_value"))["label_value"].alias(
            "top_value"
        ),
        F.max("n_with_value").alias("top_series"),
        F.max(F.octet_length("label_value")).alias("max_value_bytes"),
    )


def estimate_active_series(samples: DataFrame) -> DataFrame:
    """Estimate the number of distinct series per hour, per day and overall.

    A single pass builds hourly HyperLogLog sketches, which are merged for the daily and overall estimates.
    """
    hourly_sketches = samples.groupBy(floor_to_period("ts", HOUR).alias("hour")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.hll_sketch_agg("series_id", HLL_PRECISION_BITS).alias("sketch"),
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_to_period("hour", DAY),
        "all": timestamp_literal(EPOCH),
    }
    periods = F.create_map(
        *(
            expr
            for grain, start in period_starts.items()
            for expr in (F.lit(grain), start)
        )
    )
    return (
        hourly_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_series"),
        )
    )
