"""Exponential smoothing and change point detection for gauge series."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.models.kernels import GAIN_DECIMALS, segment_series
from metricloom.operators.ordered import (
    BLOCK_DURATION,
    with_running_totals,
    with_previous_within,
)
from metricloom.operators.rates import MAX_STEP
from metricloom.session import materialize, release_materialized

# Weights this small are negligible at double precision.
EPSILON = 1e-30
# Maximum number of values segmented within a single task.
MAX_VALUES_PER_TASK = 4_000_000

# A segment covers row numbers (low, high] of a series and stores the running sums at both bounds.
_SEGMENT_COLUMNS = ["series_id", "low", "high", "low_sum", "high_sum"]
# Bin size for the range join of values to segments. Binning spreads a long segment across tasks.
_JOIN_BLOCK_SIZE = 65_536
_SEGMENT_SCHEMA = "series_id bigint, first_ts timestamp, last_ts timestamp, server_id bigint, n_values bigint, mean_load double"


def smooth_exponentially(
    values: DataFrame,
    alpha: float = 0.2,
    spike_threshold: float = 0.25,
    max_gap: timedelta = MAX_STEP,
) -> DataFrame:
    """Add ``smoothed`` and ``is_spike`` to (series_id, ts, value), skipping nulls and resetting after long gaps.

    The recurrence is linear, so each series is split into short chunks that are smoothed independently
    from zero. A second pass over the chunks' final values computes the level carried into each chunk.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    decay_horizon = math.ceil(math.log(EPSILON) / math.log(decay))
    value = F.col("value")
    is_reset = F.col("previous_ts").isNull()
    age = F.col("age")
    weighted_value = F.when(is_reset, value).otherwise(alpha * value)

    block_window = Window.partitionBy("series_id", "block").orderBy("ts")
    chunk_window = Window.partitionBy("series_id", "block", "piece").orderBy("ts")
    chunks = (
        with_previous_within(values, ["series_id"], ["value"], max_gap)
        .withColumn(
            "opens_piece",
            is_reset | ((F.row_number().over(block_window) - 1) % decay_horizon == 0),
        )
        .withColumn(
            "piece", F.max(F.when(F.col("opens_piece"), F.col("ts"))).over(block_window)
        )
        .withColumn("age", F.row_number().over(chunk_window) - 1)
        .withColumns(
            {
                "own": F.pow(decay, age)
                * F.sum(weighted_value / F.pow(decay, age)).over(chunk_window),
                "inherited_share": F.when(
                    F.first(is_reset).over(chunk_window), 0.0
                ).otherwise(F.pow(decay, age)),
            }
        )
        .withColumn("own_before", F.lag("own", default=0.0).over(chunk_window))
        .select(
            *values.columns,
            "previous_ts",
            "block",
            "piece",
            "own",
            "own_before",
            "inherited_share",
        )
    )
    chunks = materialize(chunks, "pieces")
    chunk_ends = chunks.groupBy("series_id", "block", "piece").agg(
        F.struct(
            F.max_by("own", "ts").alias("own"),
            (decay * F.min("inherited_share")).alias("share"),
        ).alias("end")
    )
    # A block with no reset has a value at least every max_gap, so this many chunks cover the decay horizon.
    lookback = math.ceil(decay_horizon / max(1, BLOCK_DURATION // max_gap)) + 1
    previous_ends = F.collect_list("end").over(
        Window.partitionBy("series_id").orderBy("piece").rowsBetween(-lookback, -1)
    )
    initial_levels = chunk_ends.withColumn("earlier", previous_ends).select(
        "series_id",
        "block",
        "piece",
        F.aggregate(
            "earlier", F.lit(0.0), lambda level, end: end["own"] + end["share"] * level
        ).alias("inherited"),
    )
    previous_level = F.col("own_before") + F.col("inherited_share") * F.col("inherited")
    return chunks.join(initial_levels, ["series_id", "block", "piece"]).select(
        *values.columns,
        F.when(is_reset, value)
        .otherwise(alpha * value + decay * previous_level)
        .alias("smoothed"),
        (~is_reset & (value - previous_level > spike_threshold)).alias("is_spike"),
    )


def detect_level_segments(
    values: DataFrame,
    min_values: int = 20,
    min_gain: float = 0.1,
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Split each series of (series_id, server_id, ts, value) into segments with a stable mean.

    A segment is split at the point that most reduces its squared error, if the reduction exceeds ``min_gain``.
    Segments longer than ``task_values`` are split in distributed passes, one recursion level per pass,
    until they fit in a single task. Both paths produce the same splits. Running sums for long series
    are computed once, and each pass writes only the new segment bounds.
    """
    points = materialize(values, "levels")
    series_stats = points.groupBy("series_id").agg(
        F.count("*").alias("high"), F.avg("value").alias("mean")
    )
    long_series = materialize(
        series_stats.filter(F.col("high") > task_values), "long-series"
    )

    def segment_in_tasks(segment_points: DataFrame) -> DataFrame:
        groups = segment_points.select(*values.columns, "low").groupBy(
            "series_id", "low"
        )
        return groups.applyInArrow(
            lambda segment: segment_series(segment, min_values, min_gain),
            _SEGMENT_SCHEMA,
        )

    unsplit_points = points.withColumn("low", F.lit(0).cast("bigint"))
    if long_series.isEmpty():
        return segment_in_tasks(unsplit_points)
    sum_terms = {"number": F.lit(1), "sum": F.col("value") - F.col("mean")}
    running_sums = with_running_totals(
        points.join(long_series.drop("high"), "series_id"), ["series_id"], sum_terms
    )
    running_sums = materialize(running_sums.drop("mean"), "running-sums")

    pending = long_series.select(
        "series_id",
        F.lit(0).cast("bigint").alias("low"),
        "high",
        F.lit(0.0).alias("low_sum"),
    )
    pending = pending.withColumn("high_sum", F.lit(0.0))
    pass_results = []
    is_pending = ~F.col("is_steady") & (F.col("high") - F.col("low") > task_values)
    while not pending.isEmpty():
        pass_results.append(
            materialize(
                _split_segments(running_sums, pending, min_values, min_gain),
                "stretches",
            )
        )
        pending = pass_results[-1].filter(is_pending).drop("is_steady")
    leaf_segments = materialize(
        reduce(DataFrame.unionByName, pass_results).filter(~is_pending), "stretches"
    )
    release_materialized(*pass_results)

    assigned_points = _join_to_segments(running_sums, leaf_segments)
    stable_segments = assigned_points.filter("is_steady").groupBy(
        "series_id", "low", "server_id"
    )
    stable_segments = stable_segments.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_values"),
        F.avg("value").alias("mean_load"),
    )
    remaining_points = (
        assigned_points.filter("not is_steady")
        .select(unsplit_points.columns)
        .union(unsplit_points.join(long_series, "series_id", "left_anti"))
    )
    return segment_in_tasks(remaining_points).unionByName(stable_segments.drop("low"))


def _join_to_segments(running_sums: DataFrame, segments: DataFrame) -> DataFrame:
    blocks = F.sequence(
        F.floor((F.col("low") + 1) / _JOIN_BLOCK_SIZE),
        F.floor(F.col("high") / _JOIN_BLOCK_SIZE),
    )
    points = running_sums.withColumn(
        "block", F.floor(F.col("number") / _JOIN_BLOCK_SIZE)
    )
    joined = points.join(
        segments.withColumn("block", F.explode(blocks)), ["series_id", "block"]
    )
    return joined.filter(
        (F.col("number") > F.col("low")) & (F.col("number") <= F.col("high"))
    )


def _split_segments(
    running_sums: DataFrame, segments: DataFrame, min_values: int, min_gain: float
) -> DataFrame:
    """Split each segment in two at its best split point, or mark it ``is_steady`` if no split qualifies."""
    n = F.col("high") - F.col("low")
    n_left = F.col("number") - F.col("low")
    cusum = (
        F.col("sum")
        - F.col("low_sum")
        - (F.col("high_sum") - F.col("low_sum")) * n_left / n
    )
    gain = F.round(F.try_divide(cusum * cusum * n / n_left, n - n_left), GAIN_DECIMALS)
    is_valid_split = n_left.between(min_values, n - min_values) & (gain > min_gain)
    best_split = F.max(
        F.when(
            is_valid_split,
            F.struct(gain.alias("gain"), (-n_left).alias("earliness"), "number", "sum"),
        )
    )
    splits = (
        _join_to_segments(running_sums, segments)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(best_split.alias("cut"))
    )

    def build_segment(
        low: str, high: str, low_sum: str, high_sum: str, is_steady: bool
    ) -> Column:
        bounds = (
            F.col(source).alias(field)
            for source, field in zip(
                (low, high, low_sum, high_sum), _SEGMENT_COLUMNS[1:]
            )
        )
        return F.struct(*bounds, F.lit(is_steady).alias("is_steady"))

    left_segment = build_segment("low", "cut.number", "low_sum", "cut.sum", False)
    subsegments = F.array(
        left_segment, build_segment("cut.number", "high", "cut.sum", "high_sum", False)
    )
    unsplit = F.array(build_segment(*_SEGMENT_COLUMNS[1:], True))
    return splits.select(
        "series_id",
        F.inline(F.when(F.col("cut").isNull(), unsplit).otherwise(subsegments)),
    )
