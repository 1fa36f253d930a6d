"""Workload clustering: k-means over each target's mean CPU load, thread count and heap usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.values import stddev_or_null
from metricloom.metrics import CPU_LOAD, HEAP_USED, THREADS
from metricloom.operators.series import (
    TARGET_KEY,
    get_finite_samples,
    filter_by_metrics,
    filter_scraped_series,
)
from metricloom.session import cached, materialize

FEATURES = {"mean_cpu": CPU_LOAD, "mean_threads": THREADS, "mean_heap": HEAP_USED}
MIN_INITIALIZATIONS = 3
MAX_INITIALIZATIONS = 20


def cluster_workloads(samples: DataFrame, series: DataFrame, k: int = 4) -> DataFrame:
    """Return each target's three feature means and its ``cluster_no``, numbered by ascending CPU load.

    Features are standardized first; otherwise heap bytes would dominate the distances.
    """
    values = get_finite_samples(
        samples,
        filter_scraped_series(filter_by_metrics(series, *FEATURES.values())),
        *TARGET_KEY,
        "metric",
    )
    means = (
        F.avg(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
        for name, metric in FEATURES.items()
    )
    targets = materialize(values.groupBy(*TARGET_KEY).agg(*means).dropna(), "targets")

    stats = targets.agg(
        F.count_distinct(*FEATURES).alias("n_points"),
        *(F.struct(F.avg(name), stddev_or_null(name)).alias(name) for name in FEATURES),
    ).first()
    if stats.n_points < 2:
        return targets.withColumn("cluster_no", F.lit(0))
    scaled = (
        (
            (F.col(name) - stats[name][0]) / stats[name][1]
            if stats[name][1]
            else F.lit(0.0)
        )
        for name in FEATURES
    )
    points = targets.withColumn("features", array_to_vector(F.array(*scaled)))

    with cached(points.select("features")) as features:
        model = _fit_best_model(features, min(k, stats.n_points))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *targets.columns, cluster_ranks[F.col("prediction")].alias("cluster_no")
    )


def _fit_best_model(features: DataFrame, k: int) -> KMeansModel:
    """Return the best fit across several seeds, since a single run may hit a poor local optimum or an empty cluster."""
    fits = []
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9).fit(features)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        fits.append((n_empty, model.summary.trainingCost, seed, model))
        if len(fits) >= MIN_INITIALIZATIONS and min(fits)[0] == 0:
            break
    return min(fits)[-1]
