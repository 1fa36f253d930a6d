"""Backfill gaps in the consumer's snapshot history from stored samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import (
    MILLISECOND,
    millis_between,
    ms,
    period_index,
    period_start,
    to_utc_date,
)
from metricloom.operators.asof import (
    PUBLISH_PERIOD,
    STALENESS,
    first_described_on_ticks,
)
from metricloom.operators.ordered import (
    BLOCK_DURATION,
    keep_first,
    with_previous_unbounded,
)
from metricloom.operators.series import filter_exportable, enrich_samples, is_reserved
from metricloom.operators.snapshots import (
    SNAPSHOT_ID,
    TIME_KEY,
    assemble_snapshots,
    deduplicate_snapshots,
    snapshots,
)
from metricloom.session import (
    materialize,
    repartition_without_coalescing,
    run_writes_concurrently,
    workspace,
)
from metricloom.sources.tables import Table

_GAP_KEY = ["server_id", "gap_start", "gap_end"]


class SnapshotHistory:
    """Snapshot history stored as two tables under ``path``:

    ``snapshots``  one row per server and timestamp with its ``values`` and ``source`` (``live`` or ``backfill``)
    ``holes``      the gaps from the latest run that could not be fully backfilled from the store

    Runs are incremental and idempotent. A live snapshot replaces a backfilled one with the same timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = Table(
            spark,
            f"{path}/snapshots",
            day="day",
            merge=_select_preferred_snapshots,
            sort_by=SNAPSHOT_ID,
        )
        self.holes = Table(spark, f"{path}/holes")

    def repair(
        self,
        messages: DataFrame,
        samples: DataFrame,
        series: DataFrame,
        job: str,
        period: timedelta = PUBLISH_PERIOD,
        staleness: timedelta = STALENESS,
    ) -> None:
        """Upsert the snapshots in ``messages`` and backfill each gap between them longer than two periods.

        Every multiple of ``period`` strictly inside a gap gets the snapshot that polling the store would have produced.
        """
        with workspace(self.spark):
            values = F.map_filter("fields", lambda name, _: name != TIME_KEY).alias(
                "values"
            )
            live = deduplicate_snapshots(
                snapshots(messages).select(
                    *SNAPSHOT_ID, "partition_no", "msg_offset", values
                )
            )
            live = materialize(live, "live")
            gaps = materialize(_find_gaps(live, period), "gaps")
            backfilled = materialize(
                _filled(gaps, samples, series, job, period, staleness), "backfill"
            )

            backfill_counts = backfilled.groupBy(*_GAP_KEY).agg(
                F.count("*").alias("n_filled")
            )
            gaps_with_counts = gaps.join(backfill_counts, _GAP_KEY, "left").fillna(
                {"n_filled": 0}
            )
            n_ticks = (F.col("last_tick") - F.col("first_tick") + 1).alias("n_ticks")
            unfilled_gaps = gaps_with_counts.select(
                *_GAP_KEY, n_ticks, "n_filled"
            ).filter("n_filled < n_ticks")
            combined = live.withColumn("source", F.lit("live")).unionByName(
                backfilled.select(
                    *SNAPSHOT_ID, "values", F.lit("backfill").alias("source")
                ),
                allowMissingColumns=True,
            )
            # Repartition first: the write sorts by day, which right after a scan would decode all of a task's files at once.
            combined = repartition_without_coalescing(
                combined, "server_id", period_index("snapshot_ts", BLOCK_DURATION)
            )
            combined = combined.withColumn("day", to_utc_date("snapshot_ts"))
            run_writes_concurrently(
                self.spark,
                lambda: self.snapshots.upsert(combined),
                lambda: self.holes.replace(unfilled_gaps),
            )

    def read(self) -> DataFrame:
        return self.snapshots.read().select(*SNAPSHOT_ID, "source", "values")


def _find_gaps(live: DataFrame, period: timedelta) -> DataFrame:
    """Return the gaps longer than two periods, with the indices of the first and last tick inside each."""
    is_gap = millis_between("previous_snapshot_ts", "snapshot_ts") > 2 * ms(period)
    block = period_index("snapshot_ts", BLOCK_DURATION)
    return with_previous_unbounded(
        live.select(*SNAPSHOT_ID), ["server_id"], "snapshot_ts", block, keep=is_gap
    ).select(
        "server_id",
        F.col("previous_snapshot_ts").alias("gap_start"),
        F.col("snapshot_ts").alias("gap_end"),
        (period_index("previous_snapshot_ts", period) + 1).alias("first_tick"),
        period_index("snapshot_ts", period, -MILLISECOND).alias("last_tick"),
    )


def _filled(
    gaps: DataFrame,
    samples: DataFrame,
    series: DataFrame,
    job: str,
    period: timedelta,
    staleness: timedelta,
) -> DataFrame:
    """Build snapshots from the store for the ticks inside each gap. Only samples near a gap are replayed."""
    # An outlier timestamp can create a gap of decades, so clip gaps to the store's time range.
    store_bounds = samples.agg(
        period_index(F.min("ts"), period), period_index(F.max("ts"), period, staleness)
    ).first()
    first_tick = F.greatest("first_tick", F.lit(store_bounds[0] or 0))
    last_tick = F.least("last_tick", F.lit(store_bounds[1] or 0))
    gaps_in_range = gaps.filter(first_tick <= last_tick)

    def tick_to_block(tick: Column, offset: timedelta = timedelta(0)) -> Column:
        return period_index(period_start(tick, period), staleness, offset)

    blocks = F.explode(
        F.sequence(tick_to_block(first_tick, -staleness), tick_to_block(last_tick))
    )
    gap_blocks = gaps_in_range.select("server_id", blocks.alias("near")).distinct()
    stored = enrich_samples(
        samples, series.filter(~is_reserved()), "server_id", "metric", "job"
    )
    stored = stored.withColumn("near", period_index("ts", staleness)).join(
        gap_blocks, gap_blocks.columns, "left_semi"
    )
    readings = filter_exportable(
        first_described_on_ticks(stored, period, staleness), job
    )
    replayed = assemble_snapshots(
        readings.withColumn("ts", F.col("tick")), "metric", "block"
    )

    ticks = gaps_in_range.select(
        *_GAP_KEY, F.explode(F.sequence(first_tick, last_tick)).alias("tick")
    )
    return replayed.join(
        ticks.withColumn("tick", period_start(F.col("tick"), period)),
        ["server_id", "tick"],
    )


def _select_preferred_snapshots(rows: DataFrame) -> DataFrame:
    """Deduplicate snapshots: prefer the live one with the lowest partition and offset, else the most complete backfill."""
    order = (
        F.desc("source"),
        "partition_no",
        "msg_offset",
        F.size("values").desc(),
        F.to_json("values"),
    )
    return keep_first(rows, SNAPSHOT_ID, *order)
