"""Root cause analysis for on-call engineers: rank the metrics that were anomalous just before an outage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.times import MINUTE, period_index
from metricloom.functions.values import is_counter, stddev_or_null
from metricloom.metrics import PROCESS_START, UP
from metricloom.operators.ordered import assign_time_blocks, trailing_mean
from metricloom.operators.rates import compute_counter_steps
from metricloom.operators.series import (
    TARGET_KEY,
    get_finite_samples,
    filter_scraped_series,
    get_numeric_samples,
)
from metricloom.reports.health import detect_outages
from metricloom.session import materialize

_OUTAGE_KEY = [*TARGET_KEY, "down_from"]
_CANDIDATE_KEY = [*TARGET_KEY, "metric"]
_EVIDENCE_COLUMNS = ("usual_mean", "mean_before", "shift")


def rank_causes(
    samples: DataFrame, series: DataFrame, lookback: timedelta = 2 * MINUTE
) -> DataFrame:
    """Rank the target's metrics for each outage by their deviation from baseline in the ``lookback`` window.

    ``shift`` is the mean z-score of the values in the window, relative to their series' overall mean and
    standard deviation; counters are converted to rates first. ``agreement``, from 0 to 1, measures how
    consistently the metric shifts in the same direction before outages across the fleet. ``score`` is the
    absolute shift weighted by that agreement, so a coincidental anomaly ranks below one that precedes
    most outages. Metrics that are constant or have no value in the window are excluded.
    """
    outages = materialize(
        detect_outages(samples, filter_scraped_series(series))
        .select(*_OUTAGE_KEY)
        .distinct(),
        "outages",
    )
    candidates = filter_scraped_series(series).filter(
        ~F.col("metric").isin(UP, PROCESS_START)
    )
    candidates = materialize(
        candidates.select("series_id", *_CANDIDATE_KEY).join(
            outages, list(TARGET_KEY), "left_semi"
        ),
        "series",
    )
    signals = materialize(_compute_signals(samples, candidates), "signals")
    outage_metrics = outages.join(
        candidates.select(*_CANDIDATE_KEY).distinct(), list(TARGET_KEY)
    )
    shifts = materialize(
        _aggregate_pre_outage_windows(
            _compute_deviations(signals, outages, lookback), outage_metrics, lookback
        ),
        "leads",
    )

    # Add 1 to the denominator so that a metric seen before only a few outages does not appear consistent.
    fleet_agreement = shifts.groupBy("metric").agg(
        (F.abs(F.sum("shift")) / (F.sum(F.abs("shift")) + 1)).alias("agreement")
    )
    scored = shifts.join(fleet_agreement, "metric").withColumn(
        "score", F.abs("shift") * F.col("agreement")
    )
    rank = F.row_number().over(
        Window.partitionBy(*_OUTAGE_KEY).orderBy(F.desc("score"), "metric")
    )
    return scored.select(
        *_OUTAGE_KEY,
        rank.alias("place"),
        "metric",
        *_EVIDENCE_COLUMNS,
        "agreement",
        "score",
    )


def _compute_signals(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return gauge values unchanged and counters as per-second rates."""
    is_counter_metric = is_counter(F.col("metric"))
    gauges = get_finite_samples(
        samples, series.filter(~is_counter_metric), *_CANDIDATE_KEY
    )
    steps = compute_counter_steps(
        get_numeric_samples(samples, series.filter(is_counter_metric), *_CANDIDATE_KEY),
        ["series_id"],
    )
    rates = steps.withColumn("value", F.col("increase") * 1000 / F.col("step_ms"))
    return gauges.unionByName(rates.select(*gauges.columns))


def _compute_deviations(
    signals: DataFrame, outages: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute z-scores against each series' baseline for values shortly before any outage of their target."""
    baselines = signals.groupBy("series_id").agg(
        F.avg("value").alias("usual_mean"), stddev_or_null("value").alias("spread")
    )
    period = period_index("down_from", lookback)
    periods = outages.select(
        *TARGET_KEY, F.explode(F.array(period - 1, period)).alias("period")
    ).distinct()
    nearby_signals = signals.withColumn("period", period_index("ts", lookback)).join(
        periods, periods.columns, "left_semi"
    )
    return nearby_signals.join(
        materialize(baselines.filter(F.col("spread") > 0), "norms"), "series_id"
    ).select(
        *_CANDIDATE_KEY,
        "ts",
        "usual_mean",
        F.col("value").alias("mean_before"),
        ((F.col("value") - F.col("usual_mean")) / F.col("spread")).alias("shift"),
    )


def _aggregate_pre_outage_windows(
    deviations: DataFrame, outage_metrics: DataFrame, lookback: timedelta
) -> DataFrame:
    """Average the deviations over each outage's lookback window, using a union and a window instead of a range join."""
    markers = outage_metrics.withColumn(
        "ts", F.timestamp_millis(F.unix_millis("down_from") - 1)
    )
    combined = assign_time_blocks(
        markers.unionByName(deviations, allowMissingColumns=True), before=lookback
    )
    means = combined.withColumns(
        {
            name: trailing_mean(F.col(name), _CANDIDATE_KEY, lookback)
            for name in _EVIDENCE_COLUMNS
        }
    )
    outage_means = means.filter(
        F.col("is_own") & F.col("down_from").isNotNull() & F.col("shift").isNotNull()
    )
    return outage_means.select(*_OUTAGE_KEY, "metric", *_EVIDENCE_COLUMNS)
