"""Forecast CPU load and predict outage risk from historical fleet metrics.

To avoid data leakage, features never use future data and training uses only labels known before
``split_time``. The returned rows, from ``split_time`` onwards, form a held-out test set.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.times import MINUTE, timestamp_literal, millis_between, ms
from metricloom.metrics import (
    CPU_LOAD,
    GC_LAST_PAUSE,
    HEAP_LIMIT,
    HEAP_PRESSURE_THRESHOLD,
    HEAP_USED,
    THREADS,
    UP,
)
from metricloom.operators.align import pivot_target_readings
from metricloom.operators.ordered import assign_time_blocks, forward_fill, trailing_mean
from metricloom.operators.series import (
    TARGET_KEY,
    get_finite_samples,
    filter_by_job,
    filter_by_metrics,
)
from metricloom.reports.health import get_scrape_results
from metricloom.session import materialize

LOAD_SMOOTHING_PERIODS = (MINUTE, 5 * MINUTE, 15 * MINUTE)
HEALTH_SMOOTHING_PERIOD = 2 * MINUTE


def forecast_load(
    samples: DataFrame,
    series: DataFrame,
    split_time: datetime,
    horizon: timedelta = MINUTE,
) -> DataFrame:
    """Predict each process's CPU load at its next scrape, if that scrape occurs within ``horizon``.

    Load is noisy and mean-reverting, so a linear regression learns how far it moves back towards its
    trailing means. If there is no training data, the prediction is the current load.
    """
    load = F.col("value")
    series_window = Window.partitionBy("series_id", "block").orderBy(
        F.unix_millis("ts")
    )
    deviations = [
        trailing_mean(load, ["series_id"], period) - load
        for period in LOAD_SMOOTHING_PERIODS
    ]
    examples_df = assign_time_blocks(
        get_finite_samples(samples, filter_by_metrics(series, CPU_LOAD)),
        max(LOAD_SMOOTHING_PERIODS),
        horizon,
    ).select(
        "series_id",
        "ts",
        "is_own",
        load.alias("current_load"),
        F.lead(load).over(series_window).alias("actual"),
        F.lead("ts").over(series_window).alias("next_ts"),
        F.array(*(_clip(deviation, 2.0) for deviation in deviations)).alias("features"),
    )
    has_label = millis_between("ts", "next_ts") <= ms(horizon)
    examples_df = materialize(
        examples_df.filter(F.col("is_own") & has_label), "examples"
    )

    predicted_delta = F.lit(0.0)
    train_df = examples_df.filter(F.col("next_ts") < timestamp_literal(split_time))
    if not train_df.isEmpty():
        label = _clip(F.col("actual") - F.col("current_load"), 2.0)
        model = LinearRegression(solver="normal", regParam=1e-4).fit(
            _to_training_data(train_df, label)
        )
        predicted_delta = _linear_predictor(model.coefficients, model.intercept)
    return examples_df.filter(F.col("ts") >= timestamp_literal(split_time)).select(
        "series_id",
        "ts",
        "current_load",
        "actual",
        (F.col("current_load") + predicted_delta).alias("predicted"),
    )


def predict_outage_risk(
    samples: DataFrame,
    series: DataFrame,
    job: str,
    split_time: datetime,
    horizon: timedelta = 2 * MINUTE,
) -> DataFrame:
    """For each successful scrape of the job, predict the probability of a failed scrape within ``horizon``.

    Fits a logistic regression on the target's heap pressure, GC pauses, load and recent failures.
    If the training data does not contain both classes, the risk is the observed outage rate (0 if empty).
    """
    scrapes_df = assign_time_blocks(
        get_scrape_results(samples, filter_by_job(series, job), *TARGET_KEY),
        after=horizon,
    )
    future_window = (
        Window.partitionBy("series_id", "block")
        .orderBy(F.desc("ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_failure_ts = F.min(F.when(F.col("failed"), F.col("ts"))).over(future_window)
    fails_within_horizon = F.coalesce(
        millis_between("ts", next_failure_ts) <= ms(horizon), F.lit(False)
    )
    labels_df = scrapes_df.withColumn("outage_follows", fails_within_horizon).filter(
        F.col("is_own") & ~F.col("failed")
    )
    join_key = F.struct(*TARGET_KEY, "ts").alias("key")
    examples_df = labels_df.select(join_key, "series_id", "ts", "outage_follows").join(
        _build_health_features(samples, series).select(join_key, "features"), "key"
    )
    examples_df = materialize(examples_df.drop("key"), "examples")

    train_df = examples_df.filter(F.col("ts") < timestamp_literal(split_time - horizon))
    base_rate = (
        train_df.agg(F.avg(F.col("outage_follows").cast("double"))).first()[0] or 0.0
    )
    risk = F.lit(base_rate)
    if 0 < base_rate < 1:
        labelled_df = _to_training_data(train_df, F.col("outage_follows"))
        model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(labelled_df)
        risk = 1 / (1 + F.exp(-_linear_predictor(model.coefficients, model.intercept)))
    return examples_df.filter(F.col("ts") >= timestamp_literal(split_time)).select(
        "series_id", "ts", "outage_follows", risk.alias("risk")
    )


def _build_health_features(samples: DataFrame, series: DataFrame) -> DataFrame:
    gauges = [HEAP_USED, HEAP_LIMIT, GC_LAST_PAUSE, CPU_LOAD, THREADS]
    readings_df = assign_time_blocks(
        pivot_target_readings(samples, series, [*gauges, UP]),
        before=HEALTH_SMOOTHING_PERIOD,
    )
    heap_pressure = _clip(
        F.when(F.col(HEAP_LIMIT) > 0, F.col(HEAP_USED) / F.col(HEAP_LIMIT)),
        1.5,
        otherwise=None,
    )
    filled_df = readings_df.select(
        *TARGET_KEY,
        "ts",
        "is_own",
        forward_fill(heap_pressure, TARGET_KEY, HEALTH_SMOOTHING_PERIOD).alias(
            "pressure"
        ),
        trailing_mean(heap_pressure, TARGET_KEY, HEALTH_SMOOTHING_PERIOD).alias(
            "mean_pressure"
        ),
        trailing_mean(1 - F.col(UP), TARGET_KEY, HEALTH_SMOOTHING_PERIOD).alias(
            "failure_share"
        ),
        *(
            forward_fill(F.col(metric), TARGET_KEY, HEALTH_SMOOTHING_PERIOD).alias(
                metric
            )
            for metric in (GC_LAST_PAUSE, CPU_LOAD, THREADS)
        ),
    ).filter("is_own")
    features = [
        F.col("pressure"),
        F.greatest(F.col("pressure") - HEAP_PRESSURE_THRESHOLD, F.lit(0.0)),
        F.col("mean_pressure"),
        F.greatest(F.col("mean_pressure") - HEAP_PRESSURE_THRESHOLD, F.lit(0.0)),
        F.col("pressure").isNull().cast("double"),
        F.col("failure_share"),
        F.log1p(F.abs(GC_LAST_PAUSE)),
        F.col(GC_LAST_PAUSE).isNull().cast("double"),
        F.col(CPU_LOAD),
        F.log1p(F.abs(THREADS)),
    ]
    return filled_df.select(
        *TARGET_KEY,
        "ts",
        F.array(*(_clip(feature, 20.0) for feature in features)).alias("features"),
    )


def _clip(value: Column, bound: float, otherwise: float | None = 0.0) -> Column:
    """Clip to ``[-bound, bound]`` so that a single outlier cannot dominate the fit. Nulls become ``otherwise``."""
    clipped = F.greatest(F.least(value, F.lit(bound)), F.lit(-bound))
    return F.when(value.isNotNull(), clipped).otherwise(otherwise)


def _to_training_data(df: DataFrame, label: Column) -> DataFrame:
    return df.select(
        array_to_vector(F.col("features")).alias("features"),
        label.cast("double").alias("label"),
    )


def _linear_predictor(weights: Sequence[float], intercept: float) -> Column:
    terms = (F.col("features")[i] * float(weight) for i, weight in enumerate(weights))
    return reduce(lambda acc, term: acc + term, terms, F.lit(float(intercept)))
