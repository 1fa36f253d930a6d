"""Counter rates, time-window rollups and linear interpolation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.times import (
    MILLISECOND,
    SECOND,
    floor_to_period,
    millis_between,
    ms,
    period_index,
    period_start,
)
from metricloom.functions.values import finite
from metricloom.operators.ordered import repartition_distinct, with_previous_within

# A longer gap between consecutive samples is treated as missing data.
MAX_STEP = timedelta(minutes=5)
SCRAPE_PERIOD = timedelta(seconds=15)


def compute_counter_steps(
    values: DataFrame, keys: Sequence[str], max_step: timedelta = MAX_STEP
) -> DataFrame:
    """Return one row per pair of consecutive values, with ``increase``, ``is_reset`` and ``step_ms``.

    A decrease means a restart reset the counter, so the increase is the new value itself.
    """
    steps = with_previous_within(values, keys, ["value"], max_step).filter(
        F.col("previous_ts").isNotNull()
    )
    is_reset = F.col("value") < F.col("previous_value")
    return steps.withColumns(
        {
            "increase": F.when(is_reset, F.col("value")).otherwise(
                F.col("value") - F.col("previous_value")
            ),
            "is_reset": is_reset,
            "step_ms": millis_between("previous_ts", "ts"),
        }
    )


def compute_counter_rates(
    values: DataFrame, keys: Sequence[str], window: timedelta
) -> DataFrame:
    """Compute the increase, seconds covered, rate and reset count per key and window.

    Each step is assigned to the window that contains its end timestamp.
    """
    steps = compute_counter_steps(values, keys).withColumn(
        "window_start", floor_to_period("ts", window)
    )
    # A window that evenly divides an hour lies within one block, so also grouping by block avoids a second shuffle.
    block_keys = [] if timedelta(hours=1) % window else ["block"]
    return (
        steps.groupBy(*keys, *block_keys, "window_start")
        .agg(
            F.sum("increase").alias("increase"),
            (F.sum("step_ms") / 1000).alias("covered_s"),
            F.count_if("is_reset").alias("n_resets"),
        )
        .withColumn("rate_per_s", F.col("increase") / F.col("covered_s"))
        .drop("block")
    )


def get_common_period(resolutions: Sequence[timedelta]) -> timedelta:
    """Return the least common multiple of the resolutions."""
    return math.lcm(*map(ms, resolutions)) * MILLISECOND


def rollup(samples: DataFrame, resolutions: Sequence[timedelta]) -> DataFrame:
    """Compute counts and the min, max, mean and last value per series, resolution and window.

    The samples are scanned once at the finest resolution, and coarser resolutions are aggregated from
    that result. Only one shuffle is needed, by series and :func:`get_common_period`.
    """
    finest = min(resolutions)
    if finest % SECOND or any(resolution % finest for resolution in resolutions):
        raise ValueError(
            "resolutions must be whole seconds and multiples of the finest one"
        )
    block = period_index("ts", get_common_period(resolutions)).alias("block")
    values = samples.select(
        "series_id", block, "ts", finite(F.col("value_text")).alias("value")
    )
    values = repartition_distinct(values, ["series_id", "block"])
    finite_ts = F.when(F.col("value").isNotNull(), F.col("ts"))
    panes = values.groupBy(
        "series_id", "block", floor_to_period("ts", finest).alias("pane_start")
    ).agg(
        F.count("*").alias("n_samples"),
        F.count("value").alias("n_finite"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total"),
        F.max_by("value", finite_ts).alias("last_value"),
    )
    windows = F.array(
        *(
            F.struct(
                F.lit(resolution // SECOND).alias("resolution_s"),
                floor_to_period("pane_start", resolution).alias("window_start"),
            )
            for resolution in sorted(set(resolutions))
        )
    )
    return (
        panes.select("*", F.inline(windows))
        .groupBy("series_id", "block", "resolution_s", "window_start")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum("n_finite").alias("n_finite"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.try_divide(F.sum("total"), F.sum("n_finite")).alias("mean_value"),
            F.max_by(
                "last_value", F.when(F.col("n_finite") > 0, F.col("pane_start"))
            ).alias("last_value"),
        )
        .drop("block")
    )


def interpolate(
    values: DataFrame,
    keys: Sequence[str],
    grid: timedelta = SCRAPE_PERIOD,
    max_step: timedelta = MAX_STEP,
) -> DataFrame:
    """Resample values at multiples of ``grid``, returning the keys, ``grid_ts``, ``value_num`` and ``span_ms``.

    A grid point takes the sample at that exact time (span 0), or is linearly interpolated between the two
    adjacent samples. Gaps longer than ``max_step`` are not filled, and nothing is extrapolated.
    """
    last_index = period_index("ts", grid)
    first_index = F.coalesce(
        period_index("previous_ts", grid) + 1, F.ceil(F.unix_millis("ts") / ms(grid))
    )
    points = (
        with_previous_within(values, keys, ["value"], max_step)
        .filter(first_index <= last_index)
        .withColumn("grid_no", F.explode(F.sequence(first_index, last_index)))
        .withColumn("grid_ts", period_start(F.col("grid_no"), grid))
    )
    is_exact_match = F.col("grid_ts") == F.col("ts")
    span = millis_between("previous_ts", "ts")
    interpolated = _interpolate_linear(
        F.col("previous_value"),
        F.col("value"),
        millis_between("previous_ts", "grid_ts") / span,
    )
    return points.select(
        *keys,
        "grid_ts",
        F.when(is_exact_match, F.col("value"))
        .otherwise(interpolated)
        .alias("value_num"),
        F.when(is_exact_match, 0).otherwise(span).alias("span_ms"),
    )


def _interpolate_linear(start: Column, end: Column, fraction: Column) -> Column:
    return start + (end - start) * fraction
