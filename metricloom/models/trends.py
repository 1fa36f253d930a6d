"""Closed-form models fitted with Spark's mergeable moment aggregates."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.values import stddev_or_null
from metricloom.metrics import CPU_LOAD, HEAP_USED, PROCESS_START, THREADS
from metricloom.operators.align import pivot_target_readings
from metricloom.operators.series import TARGET_KEY, filter_scraped_series
from metricloom.operators.snapshots import (
    SNAPSHOT_ID,
    deduplicate_snapshots,
    decode_numeric_snapshots,
)
from metricloom.session import materialize

# Below this, a server's correlation matrix is too close to singular to be inverted.
MIN_DETERMINANT = 0.001


def fit_heap_trends(
    samples: DataFrame,
    series: DataFrame,
    min_points: int = 20,
    min_r_squared: float = 0.5,
) -> DataFrame:
    """Fit a least-squares line to heap usage per process run, flagging a well-fitting upward trend as a leak."""
    readings = pivot_target_readings(
        samples, filter_scraped_series(series), [HEAP_USED, PROCESS_START]
    ).dropna()
    # Measure time from the process start, when that value is plausible, to preserve floating-point precision.
    origin = F.when(
        F.abs(PROCESS_START) < 1e10, F.rint(F.col(PROCESS_START)) * 1000
    ).otherwise(0.0)
    elapsed_ms = F.unix_millis("ts") - origin
    heap = F.col(HEAP_USED)
    runs = readings.groupBy(*TARGET_KEY, PROCESS_START).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_points"),
        (F.max(elapsed_ms) - F.avg(elapsed_ms)).alias("last_offset"),
        F.avg(heap).alias("mean_heap"),
        F.var_pop(elapsed_ms).alias("time_variance"),
        F.when(F.min(heap) < F.max(heap), F.var_pop(heap)).alias("heap_variance"),
        F.when(F.min(heap) < F.max(heap), F.covar_pop(elapsed_ms, heap))
        .otherwise(0.0)
        .alias("covariance"),
    )
    slope = F.col("covariance") / F.col("time_variance")
    r_squared = F.least(
        F.try_divide(slope * F.col("covariance"), F.col("heap_variance")), F.lit(1.0)
    )
    r_squared = F.when(F.col("heap_variance").isNotNull(), r_squared)
    return runs.filter(F.col("n_points") >= max(min_points, 2)).select(
        *TARGET_KEY,
        "first_ts",
        "last_ts",
        "n_points",
        (slope * 1000).alias("slope_bytes_per_s"),
        (F.col("mean_heap") + slope * F.col("last_offset")).alias("fitted_last_bytes"),
        r_squared.alias("r_squared"),
        ((slope > 0) & (r_squared >= min_r_squared)).alias("is_leaking"),
    )


def compute_anomaly_scores(
    messages: DataFrame, threshold: float = 16.0, min_points: int = 30
) -> DataFrame:
    """Score each snapshot by its squared Mahalanobis distance from its server's mean CPU load, heap and threads.

    The 3x3 correlation matrix is inverted in closed form, so the model needs only one aggregation
    and one join. Servers whose matrix cannot be inverted produce no rows.
    """
    metrics = {"x": CPU_LOAD, "y": HEAP_USED, "z": THREADS}
    points = deduplicate_snapshots(
        decode_numeric_snapshots(messages, list(metrics.values()))
    )
    points = points.select(
        *SNAPSHOT_ID, *(F.col(metric).alias(axis) for axis, metric in metrics.items())
    )
    points = materialize(points.dropna(), "points")

    models = points.groupBy("server_id").agg(
        F.count("*").alias("n_points"),
        *(F.avg(axis).alias(f"mean_{axis}") for axis in metrics),
        *(stddev_or_null(axis).alias(f"spread_{axis}") for axis in metrics),
        *(
            F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(
                a + b
            )
            for a, b in combinations(metrics, 2)
        ),
    )
    xy, xz, yz = F.col("xy"), F.col("xz"), F.col("yz")
    models = models.dropna().withColumn(
        "determinant", 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    )
    models = models.filter(
        (F.col("n_points") >= min_points) & (F.col("determinant") >= MIN_DETERMINANT)
    )

    x, y, z = (
        (F.col(axis) - F.col(f"mean_{axis}")) / F.col(f"spread_{axis}")
        for axis in metrics
    )
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    scored = points.join(materialize(models, "models"), "server_id")
    scored = scored.withColumn(
        "score", (squared_terms + 2 * cross_terms) / F.col("determinant")
    )
    return scored.select(
        *SNAPSHOT_ID, "score", (F.col("score") > threshold).alias("is_anomaly")
    )
