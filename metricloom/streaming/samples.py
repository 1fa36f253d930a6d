"""Streaming jobs that consume raw samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import MINUTE, millis_between, ms, to_utc_date
from metricloom.functions.values import quoted
from metricloom.operators.align import pivot_metrics
from metricloom.operators.asof import (
    PUBLISH_PERIOD,
    STALENESS,
    expand_spans,
    tick_spans,
)
from metricloom.operators.ordered import keep_first
from metricloom.operators.series import (
    TARGET_KEY,
    enrich_samples,
    filter_by_metrics,
    filter_scraped_series,
)
from metricloom.streaming.job import UpsertJob


class TickSampler(UpsertJob):
    """Resamples each series to its as-of value at every multiple of ``period``.

    ``ticks`` is filled up to the latest sample seen. The last sample of each series is buffered in ``pending``
    for later ticks, which :meth:`finish` flushes at the end of the input. Samples that arrive more than
    ``patience`` after their event time are written to ``too_late`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: timedelta = PUBLISH_PERIOD,
        staleness: timedelta = STALENESS,
        patience: timedelta = 10 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.period = period
        self.staleness = staleness
        self.patience = patience
        self.ticks = self.table(
            "ticks",
            lambda df: keep_first(df, ["series_id", "tick"], F.desc("sample_ts")),
            time="tick",
        )
        self.too_late = self.table("too_late", DataFrame.distinct)
        self.pending = self.table("pending", day=None)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.coalesce(
            millis_between("ts", "received_at") > ms(self.patience), F.lit(False)
        )
        self.too_late.upsert(
            batch.filter(is_late).distinct().withColumn("day", to_utc_date("ts")),
            batch_id,
        )

        samples_df = batch.filter(~is_late).select("series_id", "ts", "value_text")
        if self.pending.exists():
            samples_df = samples_df.unionByName(self.pending.read())
        spans_df = tick_spans(samples_df, self.period, self.staleness)
        high_water_mark = F.lit(spans_df.agg(F.max("first_tick")).first()[0]).cast(
            "bigint"
        )
        self._deliver(
            spans_df.withColumn("last_tick", F.least("last_tick", high_water_mark)),
            batch_id,
        )
        pending_df = keep_first(
            spans_df.filter(F.col("last_tick") > high_water_mark),
            ["series_id"],
            F.desc("ts"),
        )
        self.pending.replace(pending_df.select(*samples_df.columns))

    def finish(self) -> TickSampler:
        """Flush the ticks after the last sample. Safe to call even if more input arrives later."""
        if self.pending.exists():
            self._deliver(
                tick_spans(self.pending.read(), self.period, self.staleness), None
            )
        return self

    def result(self) -> DataFrame:
        return self.ticks.read().drop("day")

    def _deliver(self, spans_df: DataFrame, batch_id: int | None) -> None:
        self.ticks.upsert(
            expand_spans(spans_df, self.period).withColumn("day", to_utc_date("tick")),
            batch_id,
        )


class TargetTable(UpsertJob):
    """Incrementally builds a wide table of ``metrics`` with one row per target and scrape."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        series: DataFrame,
        metrics: Sequence[str],
    ):
        super().__init__(spark, folder)
        self.series = filter_scraped_series(filter_by_metrics(series, *metrics))
        self.metrics = list(metrics)
        self.rows = self.table("rows", self.merge)

    def merge(self, df: DataFrame) -> DataFrame:
        """Keep the value with the lowest series id in each cell. Cells store that id, so batch order is irrelevant."""
        return df.groupBy(*TARGET_KEY, "ts", "day").agg(
            *(F.min(quoted(name)).alias(name) for name in self.metrics)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        samples_df = enrich_samples(batch, self.series, *TARGET_KEY, "metric")
        pivoted_df = pivot_metrics(
            samples_df, TARGET_KEY, self.metrics, F.struct("series_id", "value_text")
        )
        self.rows.upsert(pivoted_df.withColumn("day", to_utc_date("ts")), batch_id)

    def result(self) -> DataFrame:
        metric_cols = (
            F.col(quoted(name))["value_text"].alias(name) for name in self.metrics
        )
        return self.rows.read().select(*TARGET_KEY, "ts", *metric_cols)
