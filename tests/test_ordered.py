"""Tests for the block-partitioned window operators, validated against a sequential pass over each key."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise
from statistics import mean

import pytest
from pyspark.sql import functions as F

from metricloom.functions.times import HOUR, MINUTE, period_index
from metricloom.operators import ordered
from tests.support import assert_rows_equal, at, make_df, sample_row

POINTS_SCHEMA = "key int, ts timestamp, value double"


@pytest.fixture(scope="module")
def points():
    """Return sorted (timestamp, value) pairs per key, covering block boundaries, empty blocks and a single-row key."""
    rng = random.Random(3)
    steps = [0.001, 15, 15, 60, 300, 300.001, 900, 9000]
    by_key = {key: [*accumulate(rng.choices(steps, k=120)), 0] for key in (1, 2)}
    by_key.update({3: [3599.999, 3600, 7200, 10_800, 10_800.001], 4: [5]})
    return {
        key: [(at(t), rng.choice([1.0, 1.0, 1.0, 2.0])) for t in sorted(times)]
        for key, times in by_key.items()
    }


@pytest.fixture(scope="module")
def rows(spark, points):
    return make_df(
        spark,
        POINTS_SCHEMA,
        [(key, *point) for key, series in points.items() for point in series],
    )


def pair_with_previous(series):
    return pairwise([(None, None), *series])


def test_bounded_lag_crosses_block_boundaries_only_within_lookback(points, rows):
    result_df = ordered.with_previous_within(rows, ["key"], ["value"], 5 * MINUTE)
    expected = [
        (key, ts, *(prev if prev[0] and ts - prev[0] <= 5 * MINUTE else (None, None)))
        for key, series in points.items()
        for prev, (ts, _) in pair_with_previous(series)
    ]
    assert_rows_equal(
        result_df.select("key", "ts", "previous_ts", "previous_value"), expected
    )


def test_unbounded_lag_crosses_any_number_of_empty_blocks(points, rows):
    changed = F.col("value") != F.col("previous_value")
    result_df = ordered.with_previous_unbounded(
        rows, ["key"], "ts", period_index("ts", HOUR), ["value"], keep=changed
    )
    expected = [
        (key, ts, prev[0])
        for key, series in points.items()
        for prev, (ts, value) in pairwise(series)
        if prev[1] != value
    ]
    assert_rows_equal(result_df.select("key", "ts", "previous_ts"), expected)


@pytest.mark.parametrize("max_gap", [None, 5 * MINUTE])
def test_runs_are_merged_across_blocks(points, rows, max_gap):
    expected = []
    for key, series in points.items():
        runs = []
        for (prev_ts, prev_value), (ts, value) in pair_with_previous(series):
            if value != prev_value or ts - prev_ts > (max_gap or timedelta.max):
                runs.append((value, []))
            runs[-1][1].append(ts)
        for (value, times), next_run in pairwise([*runs, None]):
            expected.append(
                (
                    key,
                    value,
                    times[0],
                    times[-1],
                    next_run and next_run[1][0],
                    len(times),
                )
            )
    result_df = ordered.runs(
        rows.withColumn("n", F.lit(1)), ["key"], "value", {"n": F.sum}, max_gap
    )
    assert_rows_equal(
        result_df.select("key", "value", "first_ts", "last_ts", "next_ts", "n"),
        expected,
    )


def test_running_totals_accumulate_across_blocks(points, rows):
    expected = [
        (key, ts, total)
        for key, series in points.items()
        for (ts, _), total in zip(series, accumulate(value for _, value in series))
    ]
    assert_rows_equal(
        ordered.with_running_totals(rows, ["key"], {"total": F.col("value")}).select(
            "key", "ts", "total"
        ),
        expected,
    )


def test_trailing_mean_includes_rows_from_previous_block(points, rows):
    window_length = 15 * MINUTE
    mean_col = ordered.trailing_mean(F.col("value"), ["key"], window_length)
    result_df = ordered.assign_time_blocks(rows, before=window_length).withColumn(
        "mean", mean_col
    )
    expected = [
        (
            key,
            ts,
            mean(
                value
                for sample_ts, value in series
                if ts - window_length < sample_ts <= ts
            ),
        )
        for key, series in points.items()
        for ts, _ in series
    ]
    assert_rows_equal(result_df.filter("is_own").select("key", "ts", "mean"), expected)


def test_row_numbers_follow_byte_order_across_range_partitions(spark):
    names = [
        f"{prefix}{i}"
        for prefix in ("a", "B", "é", "\U0001f600", "￮")
        for i in range(40)
    ]
    numbered_df = ordered.number_rows(
        make_df(spark, "name string", [(name,) for name in names]), "name", "place"
    )
    assert_rows_equal(
        numbered_df,
        [(name, i + 1) for i, name in enumerate(sorted(names, key=str.encode))],
    )


def make_sample_rows(points):
    return [
        sample_row(key, (ts - at(0)).total_seconds(), f"{key}@{ts}")
        for key, series in points.items()
        for ts, _ in series
    ]


def current(points, key, as_of_ts, staleness):
    return max(
        (ts for ts, _ in points[key] if as_of_ts - staleness < ts <= as_of_ts),
        default=None,
    )
