"""Skew-resistant lag, run detection and ranking over ordered data, without sorting a whole key in one task.

A window partitioned by key alone sends all rows of a hot key to one task. These operators split each key
into time blocks and compute within each block. Block boundaries are handled either by replicating a short
lookback into the next block, or by a second pass over the boundary rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.times import HOUR, millis_between, ms, period_index
from metricloom.session import materialize, repartition_without_coalescing

BLOCK_DURATION = HOUR

Measures = Mapping[str, Callable[[str], Column]]


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order. Spark also prunes the other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def keep_first_with_ties(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep all rows per key that rank first in ``order_by`` order."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", rank).filter(F.col("_place") == 1).drop("_place")


def assign_time_blocks(
    df: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add a ``block`` column, replicating rows to give each block a lookback of ``before`` and a lookahead of ``after``.

    ``is_own`` is false for the replicated rows; drop them once the windows over ``block`` are computed.
    """
    block_ids = F.sequence(
        period_index("ts", block, -after), period_index("ts", block, before)
    )
    return df.withColumn("block", F.explode(block_ids)).withColumn(
        "is_own", F.col("block") == period_index("ts", block)
    )


def repartition_distinct(
    df: DataFrame, keys: Sequence[str], keep: Column | None = None
) -> DataFrame:
    """Deduplicate rows and partition them by ``keys``, which must identify a bounded group such as one hour of a series.

    This takes one shuffle where deduplicating and then repartitioning would take two, and still deduplicates map-side.
    The ``keep`` predicate is evaluated inside the aggregation, so Spark cannot push it below a selective join.
    """
    row = F.struct(*(name for name in df.columns if name not in keys))
    row_sets = df.groupBy(*keys).agg(
        F.collect_set(row if keep is None else F.when(keep, row)).alias("_rows")
    )
    return row_sets.select(*keys, F.inline("_rows"))


def with_previous_within(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``previous_<column>`` for ``ts`` and ``columns``, null unless the previous row is within ``max_gap``.

    Duplicate rows and rows with a null in ``ts`` or ``columns`` are dropped. The result is partitioned
    by the keys and ``block``.
    """
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in ("ts", *columns)))
    blocks = repartition_distinct(
        assign_time_blocks(df, before=max_gap), [*keys, "block"], is_complete
    )
    window = Window.partitionBy(*keys, "block").orderBy("ts")
    is_within_gap = millis_between(F.lag("ts").over(window), "ts") <= ms(max_gap)
    lag_columns = {
        f"previous_{name}": F.when(is_within_gap, F.lag(name).over(window))
        for name in ("ts", *columns)
    }
    return blocks.withColumns(lag_columns).filter("is_own").drop("is_own")


def with_previous_unbounded(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    columns: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Add ``previous_<column>`` for ``order_by`` and ``columns``, with no limit on the lookback.

    ``order_by`` must be unique within a key and ``block`` must be non-decreasing in it. Only rows that satisfy
    ``keep`` are returned; the rest are filtered early, so the second pass shuffles little besides boundary rows.
    """
    lag_names = (order_by, *columns)
    keep = F.lit(True) if keep is None else keep
    has_previous = F.col(f"previous_{order_by}").isNotNull()

    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    lagged = (
        df.withColumn("_block", block)
        .withColumns(
            {f"previous_{name}": F.lag(name).over(block_window) for name in lag_names}
        )
        .withColumn(
            "_is_end", ~has_previous | F.lead(order_by).over(block_window).isNull()
        )
        .filter(F.col("_is_end") | keep)
    )
    boundary_window = Window.partitionBy(
        *keys, F.when(~F.col("_is_end"), F.col("_block"))
    ).orderBy(order_by)
    lag_columns = {
        f"previous_{name}": F.when(has_previous, F.col(f"previous_{name}")).otherwise(
            F.lag(name).over(boundary_window)
        )
        for name in lag_names
    }
    return lagged.withColumns(lag_columns).filter(keep).drop("_block", "_is_end")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum per key for each entry of ``totals``, ordered by ``ts`` and including the current row."""
    blocks = df.withColumn("_block", period_index("ts", BLOCK_DURATION))
    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .select(
            *keys,
            "_block",
            *(F.sum(name).over(earlier_blocks).alias(name) for name in totals),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.coalesce(name, F.lit(0)) + F.sum(expr).over(running_window)
        for name, expr in totals.items()
    }
    return (
        blocks.join(block_offsets, [*keys, "_block"]).withColumns(sums).drop("_block")
    )


def trailing_mean(value: Column, keys: Sequence[str], duration: timedelta) -> Column:
    """Return the moving average over the trailing ``duration``.

    Rows must come from :func:`assign_time_blocks` with at least that much lookback. The total is the
    difference of two running sums, so the cost per row does not grow with the number of rows in the window.
    """
    window = Window.partitionBy(*keys, "block").orderBy(F.unix_millis("ts"))
    current_frame, expired_frame = (
        window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -ms(duration))
    )
    total = F.sum(value).over(current_frame) - F.coalesce(
        F.sum(value).over(expired_frame), F.lit(0.0)
    )
    return F.try_divide(
        total, F.count(value).over(current_frame) - F.count(value).over(expired_frame)
    )


def forward_fill(value: Column, keys: Sequence[str], max_age: timedelta) -> Column:
    """Return the latest non-null value that is at most ``max_age`` old.

    Rows must come from :func:`assign_time_blocks` with at least that much lookback.
    """
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_value_ts = F.max(F.when(value.isNotNull(), F.col("ts"))).over(running_window)
    return F.when(
        millis_between(last_value_ts, "ts") <= ms(max_age),
        F.last(value, ignorenulls=True).over(running_window),
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    state: str,
    measures: Measures,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``state`` and gaps of at most ``max_gap``.

    ``ts`` must be unique within a key. The result has the keys, the state, ``first_ts``, ``last_ts``,
    ``next_ts`` (the start of the key's next run) and the measures. ``measures`` maps column names to
    associative aggregates, such as ``{"n": F.sum}``; an aggregate may also reference ``run_start``.
    """
    return merge_run_fragments(
        find_run_fragments(df, keys, state, measures, max_gap),
        keys,
        state,
        measures,
        max_gap,
    )


def find_run_fragments(
    df: DataFrame,
    keys: Sequence[str],
    state: str,
    measures: Measures,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Find the runs within each block; :func:`merge_run_fragments` merges them across blocks."""
    window = Window.partitionBy(*keys, "block").orderBy("first_ts")
    single_row_runs = df.withColumns(
        {
            "first_ts": F.col("ts"),
            "last_ts": F.col("ts"),
            "block": period_index("ts", BLOCK_DURATION),
        }
    )
    flagged = repartition_without_coalescing(
        single_row_runs, *keys, "block"
    ).withColumns(
        {
            "next_ts": F.lead("first_ts").over(window),
            "opens_block": F.lag("first_ts").over(window).isNull(),
            "continues": _continues_run(window, state, max_gap),
        }
    )
    return _aggregate_runs(
        flagged,
        window,
        [*keys, "block"],
        state,
        measures,
        F.bool_or("opens_block").alias("opens_block"),
    )


def merge_run_fragments(
    fragments: DataFrame,
    keys: Sequence[str],
    state: str,
    measures: Measures,
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Merge run fragments across block boundaries. Interior fragments are already complete runs."""
    is_interior = ~F.col("opens_block") & F.col("next_ts").isNotNull()
    window = Window.partitionBy(*keys, "inner_block").orderBy("first_ts")
    keyed_fragments = fragments.withColumn(
        "inner_block", F.when(is_interior, F.col("block"))
    )
    flagged = repartition_without_coalescing(
        keyed_fragments, *keys, "inner_block"
    ).withColumns(
        {
            "next_ts": F.coalesce("next_ts", F.lead("first_ts").over(window)),
            "continues": F.col("opens_block") & _continues_run(window, state, max_gap),
        }
    )
    return _aggregate_runs(
        flagged, window, [*keys, "inner_block"], state, measures
    ).drop("inner_block")


def _continues_run(window: Window, state: str, max_gap: timedelta | None) -> Column:
    gap = millis_between(F.lag("last_ts").over(window), "first_ts")
    is_within_gap = (
        gap.isNotNull() if max_gap is None else gap.isNotNull() & (gap <= ms(max_gap))
    )
    return is_within_gap & F.lag(state).over(window).eqNullSafe(F.col(state))


def _aggregate_runs(
    flagged: DataFrame,
    window: Window,
    keys: Sequence[str],
    state: str,
    measures: Measures,
    *extra_aggs: Column,
) -> DataFrame:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_start = F.max(F.when(~F.col("continues"), F.col("first_ts"))).over(
        running_window
    )
    return (
        flagged.withColumn("run_start", run_start)
        .groupBy(*keys, "run_start", state)
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.max_by("next_ts", "last_ts").alias("next_ts"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
            *extra_aggs,
        )
        .withColumnRenamed("run_start", "first_ts")
    )


def number_rows(df: DataFrame, order_by: str, output_column: str) -> DataFrame:
    """Assign global row numbers from 1, ordered by the unique column ``order_by``, without a single-task sort.

    The rows are range-partitioned and materialized; only the partition sizes are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = F.create_map(
        *(
            F.lit(item)
            for (partition_id, _), start in zip(sizes, starts)
            for item in (partition_id, start)
        )
    )
    offset = offsets[F.col("_range")] if sizes else F.lit(0)
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_by)
    )
    return partitioned.withColumn(
        output_column, (offset + local_row_number).cast("int")
    ).drop("_range")
