"""Health reports for scrape targets: gaps, outages, restarts, heap usage and garbage collection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.times import (
    MINUTE,
    floor_to_period,
    millis_between,
    ms,
    period_index,
    to_utc_date,
)
from metricloom.metrics import (
    GC_PAUSE_TOTAL,
    HEAP_LIMIT,
    HEAP_PRESSURE_THRESHOLD,
    HEAP_USED,
    PROCESS_START,
    UP,
)
from metricloom.operators.align import pivot_target_readings
from metricloom.operators.asof import STALENESS
from metricloom.operators.ordered import (
    BLOCK_DURATION,
    assign_time_blocks,
    forward_fill,
    runs,
    with_previous_unbounded,
)
from metricloom.operators.rates import SCRAPE_PERIOD, compute_counter_steps
from metricloom.operators.series import (
    TARGET_KEY,
    enrich_samples,
    filter_by_metrics,
    filter_scraped_series,
    get_numeric_samples,
)

_SERIES_COLUMNS = ("server_id", "job", "instance")


def get_scrape_results(
    samples: DataFrame, series: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated scrapes with series_id, ts, the given series index columns and a ``failed`` flag."""
    scrapes = enrich_samples(
        samples.filter(F.col("value_text").isin("0", "1")),
        filter_by_metrics(series, UP),
        *columns,
    )
    return scrapes.select(
        "series_id", "ts", *columns, (F.col("value_text") == "0").alias("failed")
    ).distinct()


def detect_scrape_gaps(
    samples: DataFrame, series: DataFrame, period: timedelta = SCRAPE_PERIOD
) -> DataFrame:
    """Return gaps longer than 1.5 periods between consecutive scrapes of a target, successful or not."""
    up_series = filter_by_metrics(series, UP)
    scrapes = enrich_samples(samples, up_series).select("series_id", "ts").distinct()
    gap_ms = millis_between("previous_ts", "ts")
    gaps = with_previous_unbounded(
        scrapes,
        ["series_id"],
        "ts",
        period_index("ts", BLOCK_DURATION),
        keep=2 * gap_ms > 3 * ms(period),
    )
    return gaps.join(up_series, "series_id").select(
        "series_id",
        F.col("previous_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        *_SERIES_COLUMNS,
        gap_ms.alias("gap_ms"),
        (F.floor(gap_ms / ms(period) + 0.5) - 1).alias("n_missed"),
    )


def detect_outages(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed scrapes, with the recovery time if any."""
    scrapes = get_scrape_results(samples, series).withColumn("n_failed", F.lit(1))
    outages = runs(scrapes, ["series_id"], "failed", {"n_failed": F.sum}).filter(
        "failed"
    )
    return outages.join(filter_by_metrics(series, UP), "series_id").select(
        "series_id",
        F.col("first_ts").alias("down_from"),
        F.col("last_ts").alias("last_down"),
        F.col("next_ts").alias("recovered_at"),
        *_SERIES_COLUMNS,
        "n_failed",
        millis_between("first_ts", "next_ts").alias("outage_ms"),
    )


def compute_availability(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the scrape success rate per job and day, per job, and for the whole fleet."""
    daily_counts = (
        get_scrape_results(samples, series, "job")
        .groupBy("series_id", "job", to_utc_date("ts").alias("sample_day"))
        .agg(F.count("*").alias("n_scrapes"), F.count_if("failed").alias("n_failed"))
    )
    totals = daily_counts.rollup("job", "sample_day").agg(
        F.grouping_id().alias("depth"),
        F.count_distinct("series_id").alias("n_series"),
        F.count_distinct(F.when(F.col("n_failed") > 0, F.col("series_id"))).alias(
            "n_series_failing"
        ),
        F.sum("n_scrapes").alias("n_scrapes"),
        F.sum("n_failed").alias("n_failed"),
    )
    level = (
        F.when(F.col("depth") == 0, "job_day")
        .when(F.col("depth") == 1, "job")
        .otherwise("all")
    )
    return totals.select(
        level.alias("level"),
        "job",
        "sample_day",
        "n_series",
        "n_series_failing",
        "n_scrapes",
        "n_failed",
        ((F.col("n_scrapes") - F.col("n_failed")) / F.col("n_scrapes")).alias(
            "availability"
        ),
    )


def detect_restarts(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return each change in a target's start time, with the previous process's uptime and last heap usage."""
    readings = pivot_target_readings(
        samples,
        filter_scraped_series(series),
        [PROCESS_START, HEAP_USED],
        cell="value_text",
    )
    start_times = (
        assign_time_blocks(readings, before=STALENESS)
        .withColumn(
            "heap", forward_fill(F.col(HEAP_USED).cast("double"), TARGET_KEY, STALENESS)
        )
        .filter(F.col("is_own") & F.col(PROCESS_START).isNotNull())
        .select(*TARGET_KEY, "block", "ts", F.col(PROCESS_START).alias("start"), "heap")
    )
    previous_start = F.col("previous_start").cast("double")
    is_restart = F.col("start").cast("double") != previous_start
    return with_previous_unbounded(
        start_times,
        TARGET_KEY,
        "ts",
        F.col("block"),
        ["start", "heap"],
        keep=is_restart,
    ).select(
        *TARGET_KEY,
        F.col("ts").alias("seen_at"),
        F.col("previous_ts").alias("last_seen_before"),
        F.col("previous_start").alias("old_start"),
        F.col("start").alias("new_start"),
        (F.unix_millis("previous_ts") / 1000 - previous_start).alias("old_uptime_s"),
        F.col("previous_heap").alias("last_heap_bytes"),
    )


def compute_heap_usage(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Compute heap utilization per job and minute, using each target's latest reading in that minute."""
    readings = pivot_target_readings(
        samples,
        filter_scraped_series(series),
        [HEAP_USED, HEAP_LIMIT],
        keys=_SERIES_COLUMNS,
    )
    latest_readings = (
        readings.filter(F.col(HEAP_USED).isNotNull() & (F.col(HEAP_LIMIT) > 0))
        .groupBy(*_SERIES_COLUMNS, floor_to_period("ts", MINUTE).alias("minute_start"))
        .agg(
            F.max_by(HEAP_USED, "ts").alias("used"),
            F.max_by(HEAP_LIMIT, "ts").alias("limit"),
        )
    )
    return latest_readings.groupBy("job", "minute_start").agg(
        F.count("*").alias("n_targets"),
        F.sum("used").alias("used_bytes"),
        F.sum("limit").alias("limit_bytes"),
        (F.sum("used") / F.sum("limit")).alias("used_ratio"),
        F.count_if(F.col("used") / F.col("limit") > HEAP_PRESSURE_THRESHOLD).alias(
            "n_near_full"
        ),
    )


def rank_gc_overhead(
    samples: DataFrame, series: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` targets by the fraction of observed time spent in GC pauses.

    A target has one counter per collector. Their pauses are summed, but time covered by several counters
    must count only once, so steps are split at block boundaries and overlaps are removed within each block.
    """
    pauses = get_numeric_samples(
        samples,
        filter_scraped_series(filter_by_metrics(series, GC_PAUSE_TOTAL)),
        *TARGET_KEY,
    )
    steps = compute_counter_steps(pauses, ["series_id"]).groupBy(
        *TARGET_KEY, "previous_ts", "ts"
    )
    steps = steps.agg(F.sum("increase").alias("increase"))
    block = F.col("block")
    segments = steps.withColumn(
        "block",
        F.explode(
            F.sequence(
                period_index("previous_ts", BLOCK_DURATION),
                period_index("ts", BLOCK_DURATION),
            )
        ),
    ).select(
        *TARGET_KEY,
        to_utc_date("ts").alias("sample_day"),
        block,
        F.greatest(F.unix_millis("previous_ts"), block * ms(BLOCK_DURATION)).alias(
            "start"
        ),
        F.least(F.unix_millis("ts"), (block + 1) * ms(BLOCK_DURATION)).alias("end"),
        F.when(block == period_index("ts", BLOCK_DURATION), F.col("increase")).alias(
            "increase"
        ),
    )
    block_window = Window.partitionBy(*TARGET_KEY, "sample_day", "block").orderBy(
        "start", "end"
    )
    covered_until = F.max("end").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_overhead = (
        segments.withColumn(
            "new_ms",
            F.greatest(F.col("end") - F.greatest("start", covered_until), F.lit(0)),
        )
        .groupBy("sample_day", *TARGET_KEY)
        .agg(
            (F.sum("increase") / (F.sum("new_ms") / 1000)).alias("overhead"),
            F.sum("increase").alias("pause_s"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("sample_day").orderBy(F.desc("overhead"), *TARGET_KEY)
    )
    return daily_overhead.select(
        "sample_day", rank.alias("place"), *TARGET_KEY, "overhead", "pause_s"
    ).filter(F.col("place") <= top_n)
