"""Tests for approximate aggregates and models, validated against brute-force results or on held-out data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.metrics import CPU_LOAD, HEAP_USED, THREADS, UP
from metricloom.models import (
    column_names,
    correlation,
    forecast,
    levels,
    root_cause,
    trends,
    workloads,
)
from metricloom.queries import models, reports
from metricloom.queries.statements import with_shared_ctes
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    epoch,
    make_df,
    message_row,
    collect_sorted_rows,
    run_sql,
    sample_row,
    series_row,
)

VALUES_SCHEMA = "series_id bigint, server_id bigint, ts timestamp, value double"


def store(spark, targets):
    """Build the samples and series DataFrames from ``targets``, shaped as ``{instance: {metric: {seconds: value}}}``."""
    series, samples = [], []
    for instance, metrics in targets.items():
        for metric, values in metrics.items():
            series.append(series_row(len(series) + 1, metric, instance=instance))
            samples += [
                sample_row(len(series), seconds, value)
                for seconds, value in values.items()
            ]
    return make_df(spark, "metric_samples", samples + samples[::9]), make_df(
        spark, "metric_series", series
    )


def test_approx_series_counts_are_close_to_exact_counts(spark):
    input_dir = data_dir("sf0.01")
    exact_sql = """
        SELECT grain, period_start, min(ts), max(ts), count(DISTINCT series_id)
        FROM raw_samples, LATERAL (VALUES ('hour', date_trunc('hour', ts)), ('day', date_trunc('day', ts)),
                                          ('all', TIMESTAMP '1970-01-01')) periods(grain, period_start)
        GROUP BY ALL"""
    expected = {
        row[:4]: row[4]
        for row in collect_sorted_rows(run_sql(with_shared_ctes(exact_sql), input_dir))
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(reports.approx_active_series(spark, input_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["dirty", "sf0.01"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, fleet_dir, tables
):
    input_dir = fleet_dir if tables == "dirty" else data_dir(tables)
    exact_sql = "SELECT metric, job, ts::DATE, list(num ORDER BY num) FROM samples WHERE num IS NOT NULL GROUP BY ALL"
    groups = {
        row[:3]: row[3]
        for row in collect_sorted_rows(run_sql(with_shared_ctes(exact_sql), input_dir))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            reports.approx_metric_quantiles(spark, input_dir)
        )
    }
    assert actual.keys() == groups.keys()
    for key, (n, min_value, max_value, *estimates) in actual.items():
        values = np.array(groups[key])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert (
                np.abs(np.flatnonzero(values == estimate) + 1 - quantile * n).min()
                <= 0.005 * n + 1
            )


def brute_force_segments(values):
    def cost(segment):
        return np.square(segment - segment.mean()).sum()

    splits = [
        (round(cost(values[:i]) + cost(values[i:]), 9), i)
        for i in range(20, len(values) - 19)
    ]
    if not splits or cost(values) - min(splits)[0] <= 0.1:
        return [values]
    return brute_force_segments(values[: min(splits)[1]]) + brute_force_segments(
        values[min(splits)[1] :]
    )


@pytest.mark.parametrize("task_values", [levels.MAX_VALUES_PER_TASK, 110])
def test_single_task_and_distributed_level_segments_match_brute_force(
    spark, task_values
):
    rng = np.random.default_rng(2)
    series = {
        1: np.repeat([0.1, 0.6, 0.5, 0.2], [90, 25, 60, 70]) + rng.normal(0, 0.04, 245),
        2: np.repeat([0.0, 1.0, 0.0], 40),
        3: np.repeat([0.0, 1.0], [20, 19]),
        4: np.full(150, 0.3),
    }
    rows = [
        (key, 1, at(step * 100), value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        start = 0
        for segment in brute_force_segments(values):
            expected.append(
                (
                    key,
                    at(start * 100),
                    at((start + len(segment) - 1) * 100),
                    1,
                    len(segment),
                    float(segment.mean()),
                )
            )
            start += len(segment)
    assert_rows_equal(
        levels.detect_level_segments(
            make_df(spark, VALUES_SCHEMA, rows), task_values=task_values
        ),
        expected,
    )


def test_tiled_correlation_of_wide_target_matches_numpy(spark):
    rng, width = np.random.default_rng(3), 2_000
    matrix = rng.normal(size=(40, 50))[:, rng.integers(0, 50, width)] + rng.normal(
        0, 0.07, (40, width)
    )
    names = [f"m{i:04}" for i in range(width)]
    samples, series = store(
        spark,
        {
            "a:1": {
                n: dict(enumerate(matrix[:, k].tolist())) for k, n in enumerate(names)
            }
        },
    )
    corr = np.corrcoef(matrix.T)
    expected = [
        (names[a], names[b], corr[a, b])
        for a, b in zip(*np.nonzero(np.triu(np.abs(corr) >= 0.996, 1)))
    ]
    pairs = correlation.find_correlated_pairs(samples, series, 0.996)
    assert_rows_equal(pairs.select("metric_a", "metric_b", "correlation"), expected)

    component_ids = np.arange(width)
    while (
        (next_ids := np.where(np.abs(corr) >= 0.996, component_ids, width).min(axis=1))
        != component_ids
    ).any():
        component_ids = next_ids
    groups = correlation.find_redundant_groups(samples, series, 0.996).select(
        "metric", "representative"
    )
    assert_rows_equal(groups, zip(names, np.array(names)[component_ids].tolist()))


def test_chunked_exponential_smoothing_matches_sequential_recurrence(spark):
    rng = random.Random(4)
    seconds = 0
    level = None
    rows = []
    expected = []
    for step in [
        *rng.choices([0.5, 15, 300, 300.001], [900, 90, 9, 1], k=3000),
        *[300] * 500,
    ]:
        value = rng.random()
        seconds = seconds + step
        level = None if step > 300 else level
        is_spike = level is not None and value - level > 0.25
        level = value if level is None else 0.2 * value + 0.8 * level
        rows.append((1, 1, at(seconds), value))
        expected.append((at(seconds), level, is_spike))
    assert_rows_equal(
        levels.smooth_exponentially(make_df(spark, VALUES_SCHEMA, rows)).select(
            "ts", "smoothed", "is_spike"
        ),
        expected,
    )


def test_chunked_correlation_is_numerically_stable_and_groups_are_transitive(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "PART_VALUES", 40)
    x, y = np.random.default_rng(6).normal(size=(2, 200))
    rotated = {
        f"m{step}": x * np.cos(step / 9) + y * np.sin(step / 9) for step in range(4)
    }
    columns = {
        **rotated,
        "far": 2.0**40 - np.round(x * 1000),
        "flat": np.ones(200),
        "noise": y,
    }
    times = range(0, 200_000, 1000)
    inputs = store(
        spark,
        {"a:1": {name: dict(zip(times, values)) for name, values in columns.items()}},
    )

    pairs = {
        (a, b): corr
        for *_, a, b, _, corr in collect_sorted_rows(
            correlation.find_correlated_pairs(*inputs)
        )
    }
    assert pairs["far", "m1"] == pytest.approx(
        np.corrcoef(-np.round(x * 1000), rotated["m1"])[0, 1], abs=1e-12
    )
    assert abs(pairs["m0", "m3"]) < 0.99
    groups = correlation.find_redundant_groups(*inputs).select(
        "metric", "representative", "group_size"
    )
    assert_rows_equal(
        groups,
        [
            ("flat", "flat", 1),
            ("noise", "noise", 1),
            *((name, "far", 5) for name in ("far", *rotated)),
        ],
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark):
    rng = np.random.default_rng(8)
    valid_points = rng.normal(size=(80, 3)) @ [
        [0.1, 1e8, 2],
        [0, 1e8, 1],
        [0, 0, 3],
    ] + [0.5, 4e9, 30]
    valid_points[5, 0] = 3
    collinear_points = valid_points[:, [0, 1, 1]] * [1, 1, 2]
    points_by_server = {
        1: valid_points,
        2: valid_points[:29],
        3: valid_points * [1, 1, 0],
        4: collinear_points,
    }

    def make_snapshot(step, values):
        return {
            "timestamp": epoch(step),
            **dict(zip((CPU_LOAD, HEAP_USED, THREADS), map(str, values))),
        }

    rows = [
        message_row(step, make_snapshot(step, point), server)
        for server, points in points_by_server.items()
        for step, point in enumerate(points)
    ]
    ignored_payloads = [
        make_snapshot(0, [9, 9, 9]),
        make_snapshot(500, ["NaN", 1, 1]),
        "{",
    ]
    rows += [
        message_row(*message) for message in enumerate(ignored_payloads, start=900)
    ]
    z_scores = (valid_points - valid_points.mean(axis=0)) / valid_points.std(axis=0)
    scores = np.einsum(
        "ij,jk,ik->i", z_scores, np.linalg.inv(np.corrcoef(valid_points.T)), z_scores
    )
    expected = [
        (1, at(step), float(score), bool(score > 16))
        for step, score in enumerate(scores)
    ]
    assert_rows_equal(
        trends.compute_anomaly_scores(make_df(spark, "snapshot_messages", rows)),
        expected,
    )
    assert scores[5] > 16


def test_load_forecast_beats_naive_baseline_on_held_out_data(spark):
    pdf = models.cpu_load_forecast(spark, data_dir("sf0.1")).toPandas()
    assert len(pdf) >= 800
    assert (
        np.square(pdf.predicted - pdf.actual).mean()
        <= 0.95 * np.square(pdf.current_load - pdf.actual).mean()
    )


def test_load_forecast_does_not_leak_future_data(spark):
    rng = random.Random(9)
    loads = {step * 15: rng.random() for step in range(-100, 100)}

    def predict(values, split_ts):
        return forecast.forecast_load(
            *store(spark, {"a:1": {CPU_LOAD: values}}), split_ts
        )

    perturbed_loads = {
        **loads,
        **{seconds: "0.99" for seconds in loads if seconds > 600},
    }
    original_df, perturbed_df = (
        predict(values, at(0)).where(F.col("ts") <= at(600)).drop("actual")
        for values in (loads, perturbed_loads)
    )
    assert_rows_equal(perturbed_df, collect_sorted_rows(original_df))
    untrained_df = predict({0: 0.25, 15: "NaN", 60: 0.5, 120.001: 1}, at(0))
    assert_rows_equal(untrained_df, [(1, at(0), 0.25, 0.5, 0.25)])


@pytest.mark.parametrize(
    "history",
    [{-30: 0.25, -15: 0.5}, {-45: 0.5, -30: 0.5, -15: 0.5}, {-30: 1e300, -15: -1e300}],
)
def test_load_forecast_is_finite_with_degenerate_training_data(spark, history):
    loads = {**history, 0: 0.5, 15: 0.75}
    [(*_, predicted)] = collect_sorted_rows(
        forecast.forecast_load(*store(spark, {"a:1": {CPU_LOAD: loads}}), at(0))
    )
    assert np.isfinite(predicted)


def test_outage_risk_requires_only_the_up_metric(spark):
    scrapes = {-900: 1, -600: 1, -585: 0, 0: 1}
    [(*_, risk)] = collect_sorted_rows(
        forecast.predict_outage_risk(
            *store(spark, {"a:1": {UP: scrapes}}), "app", at(0)
        )
    )
    assert risk == pytest.approx(0.5, abs=0.01)


def test_outage_risk_meets_auc_threshold_on_held_out_data(spark):
    pdf = models.outage_prediction(spark, data_dir("sf0.1")).toPandas()
    n_positive = pdf.outage_follows.sum()
    n_negative = (~pdf.outage_follows).sum()
    auc = (
        pdf.risk.rank()[pdf.outage_follows].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert min(n_positive, n_negative) >= 300 and pdf.risk.between(0, 1).all()
    assert auc >= 0.7


def test_outage_risk_is_constant_when_training_data_has_no_outages(spark):
    scrapes = {-500: 1, 3500: 1, 3500.001: 1, 3560: "NaN", 3620.001: 0, 3700: 1}
    risks = forecast.predict_outage_risk(
        *store(spark, {None: {UP: scrapes}}), "app", at(0)
    )
    assert_rows_equal(
        risks,
        [
            (1, at(3500), False, 0.0),
            (1, at(3500.001), True, 0.0),
            (1, at(3700), False, 0.0),
        ],
    )


def test_metric_that_deviates_before_each_outage_ranks_first(spark):
    rng = random.Random(10)
    times = range(0, 3000, 15)
    targets = {}
    for i in range(4):
        outage_start = 1500 + 300 * i
        targets[f"a:{i}"] = {
            UP: {t: int(t != outage_start) for t in times},
            "cause": {
                t: rng.random() + 3 * (outage_start - 120 <= t < outage_start)
                for t in times
            },
            "after": {
                t: rng.random() + 9 * (outage_start <= t < outage_start + 120)
                for t in times
            },
            "steady_total": {t: t + rng.random() for t in times},
            "flat": dict.fromkeys(times, 1),
        }
    ranking = root_cause.rank_causes(*store(spark, targets))
    expected = [(f"a:{i}", at(1500 + 300 * i), "cause") for i in range(4)]
    assert_rows_equal(
        ranking.where("place = 1").select("instance", "down_from", "metric"), expected
    )
    assert ranking.count() == 4 * 3


def test_workload_clusters_are_compact_and_converged(spark):
    pdf = models.target_clusters(spark, data_dir("sf0.01")).toPandas()
    features = pdf[list(workloads.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(pdf.cluster_no).mean().to_numpy()
    distances = np.square(points.to_numpy()[:, None] - centroids).sum(axis=2)
    assert sorted(set(pdf.cluster_no)) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == pdf.cluster_no).all()
    assert distances.min(axis=1).sum() <= 0.5 * np.square(points.to_numpy()).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    loads = {"a": 0.1, "b": 0.1, "c": 0.9, "d": "NaN"}
    targets = {
        name: {CPU_LOAD: {0: load}, THREADS: {0: 5}, HEAP_USED: {0: 1, 15: 3}}
        for name, load in loads.items()
    }
    clusters = workloads.cluster_workloads(*store(spark, targets))
    assert_rows_equal(
        clusters,
        [
            (1, "a", 0.1, 5.0, 2.0, 0),
            (1, "b", 0.1, 5.0, 2.0, 0),
            (1, "c", 0.9, 5.0, 2.0, 1),
        ],
    )


def test_four_distinct_points_use_all_four_clusters(spark):
    loads = [0.1] * 40 + [0.1001, 0.1002, 0.9]
    targets = {
        str(n): {CPU_LOAD: {0: load}, THREADS: {0: 5}, HEAP_USED: {0: 1}}
        for n, load in enumerate(loads)
    }
    clusters = (
        workloads.cluster_workloads(*store(spark, targets))
        .select("mean_cpu", "cluster_no")
        .distinct()
    )
    assert_rows_equal(clusters, [(0.1, 0), (0.1001, 1), (0.1002, 2), (0.9, 3)])


def test_column_name_prediction_meets_accuracy_threshold_on_held_out_exports(spark):
    labeled_pdf = (
        models.export_column_naming(spark, data_dir("sf0.1"))
        .toPandas()
        .dropna(subset="true_name")
    )
    assert (labeled_pdf.predicted_name == labeled_pdf.true_name).mean() >= 0.85


def test_column_name_prediction_uses_most_common_width_and_does_not_leak_labels(spark):
    texts = defaultdict(
        lambda: ["1.7E9,0.5,1\r", "1.8E9,0.7,1", "1.9E9,0.1", "time,a,b,c", None],
        {4: ["oops"]},
    )
    lines = make_df(
        spark,
        "export_lines",
        [(run, "f", *line) for run in range(1, 5) for line in enumerate(texts[run])],
    )
    names_by_run = {1: ["load", "up"], 2: None, 3: ["wrong"], 4: None}
    runs = make_df(
        spark,
        "export_runs",
        [(run, 1, at(run), names) for run, names in names_by_run.items()],
    )
    expected = [
        (2, 1, None, "load"),
        (2, 2, None, "up"),
        (3, 1, "wrong", "load"),
        (3, 2, None, "up"),
    ]
    assert_rows_equal(column_names.predict_column_names(lines, runs, at(3)), expected)
    assert (
        column_names.predict_column_names(lines, runs, at(0))
        .where("predicted_name is null")
        .count()
        == 6
    )
