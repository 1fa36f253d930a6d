"""Value profiles and distribution statistics for each metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.times import to_utc_date
from metricloom.functions.values import (
    INT32_RANGE,
    UNKNOWN_VALUE_SENTINEL,
    finite,
    is_constant,
)
from metricloom.operators.series import get_finite_samples

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an estimate is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000


def profile_values(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Profile each metric: constant series, unknown-value sentinels, non-finite values, int32 overflows and range."""
    value_text = F.col("value_text")
    value = F.col("value")
    is_unknown = F.col("value_text") == UNKNOWN_VALUE_SENTINEL
    conditions = {
        "n_not_finite": value.isNull(),
        "n_unknown": is_unknown,
        "n_over_int32": ~value.between(*INT32_RANGE),
    }
    deduplicated = (
        samples.select("series_id", "ts", value_text)
        .distinct()
        .withColumn("value", finite(value_text))
    )
    per_series = deduplicated.groupBy("series_id").agg(
        F.count("*").alias("n_samples"),
        is_constant(value_text).alias("is_constant"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
        F.min(F.when(~is_unknown, value)).alias("min_value"),
        F.max(F.when(~is_unknown, value)).alias("max_value"),
    )
    return (
        per_series.join(series, "series_id")
        .groupBy("metric")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_samples").alias("n_samples"),
            F.count_if("is_constant").alias("n_constant_series"),
            *(F.sum(name).alias(name) for name in conditions),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def estimate_daily_quantiles(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles per metric, job and UTC day using mergeable sketches."""
    daily_groups = get_finite_samples(samples, series, "metric", "job").groupBy(
        "metric", "job", to_utc_date("ts").alias("sample_day")
    )
    summary = daily_groups.agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return summary.withColumns(estimates).drop("estimates")
