"""Streaming history export: each aligned row is appended once, after the watermark passes its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import to_epoch_ms, ms, to_utc_date
from metricloom.operators.align import (
    validate_mode,
    build_aligned_rows,
    collect_present_cells,
)
from metricloom.operators.layouts import build_server_layouts
from metricloom.operators.named import KEY_COLUMNS, NamedTables
from metricloom.operators.series import enrich_samples
from metricloom.plans.export import select_store_columns
from metricloom.sources.numbered import NumberedFolderStore
from metricloom.streaming.event_time import PATIENCE, SLACK, EventTimeJob

_COLUMNS_SCHEMA = "server_id bigint, metric string, series_id bigint, column_no int, n_columns int, since_ms bigint"
_MAX_TIMESTAMP_MS = 2**63 - 1


class ClosedRows(EventTimeJob):
    """Per-server wide tables, aligned like :func:`metricloom.operators.align.align`, lagging the samples by minutes.

    A missing value blanks the cells to its left, so a row cannot be written until all its samples have had time
    to arrive. Pending rows are held in state keyed by server and timestamp, which spreads a large server across
    all tasks.

    A stream cannot know in advance which series will be first. Select them with :meth:`choose_columns`, and update
    the selection between runs if needed, for example daily. Each row uses the columns in effect at its timestamp.
    """

    state_key = "server_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mode: str = "chain",
        patience: timedelta = PATIENCE,
        slack: timedelta = SLACK,
    ):
        validate_mode(mode)
        super().__init__(spark, folder, patience, slack)
        self.mode = mode
        self._choices = NumberedFolderStore(
            spark, f"{self.folder}/choices", "since_ms", last="columns"
        )

    def choose_columns(
        self, history: DataFrame, series: DataFrame, job: str, since: datetime
    ) -> Self:
        """Select the series that a batch export of ``history`` would use, effective from ``since``.

        Repeating the call with the same ``since`` is a no-op. Otherwise ``since`` must be later than all previous
        selections and every event time seen so far, so that no pending row mixes two column lists.
        """
        since_ms = to_epoch_ms(since)
        if not self._choices.finished(since_ms):
            if any(
                bound_ms is not None and since_ms <= bound_ms
                for bound_ms in (self._choices.latest(), self._newest_ms())
            ):
                raise ValueError(
                    f"{self.folder} is past {since.isoformat()}; new columns can only hold from later on"
                )
            columns = select_store_columns(history, series, job).withColumn(
                "since_ms", F.lit(since_ms).cast("bigint")
            )
            columns.write.parquet(f"{self._choices.new_attempt(since_ms)}/columns")
        return self

    def is_counted(self) -> Column:
        return super().is_counted() & ~self.is_ahead()

    def transform(self, stream: DataFrame) -> DataFrame:
        layout_columns = ("server_id", "column_no", "n_columns", "since_ms", "until_ms")
        cells = enrich_samples(
            stream.filter(self.is_counted()), self._open_columns(), *layout_columns
        )
        cells = cells.filter(
            (F.unix_millis("ts") >= F.col("since_ms"))
            & (F.unix_millis("ts") < F.col("until_ms"))
        )
        # As grouping keys, these would allow filter pushdown below the watermark, dropping the rows that advance it.
        layout_aggs = (F.max(name).alias(name) for name in ("n_columns", "since_ms"))
        watermarked = self.watermarked(cells.withColumnRenamed("ts", "clock"))
        finalized = (
            watermarked.groupBy("server_id", "clock")
            .agg(collect_present_cells(), *layout_aggs)
            .filter("n_columns is not null")
        )
        rows = build_aligned_rows(
            finalized.withColumnRenamed("clock", "ts"), self.mode, "since_ms"
        )
        return rows.withColumn("day", to_utc_date("ts"))

    def final_moment(self) -> Column:
        return F.unix_millis("clock")

    def rows(self) -> DataFrame:
        """Return the finalized rows of all column selections as (layout_id, server_id, ts, metrics, cells)."""
        join_keys = ["server_id", "since_ms"]
        layouts = build_server_layouts(
            self._choices.read("columns", _COLUMNS_SCHEMA), join_keys
        )
        return (
            self.result()
            .join(layouts, join_keys)
            .select(*KEY_COLUMNS, "metrics", "cells")
        )

    def tables(self, since: datetime | None = None) -> NamedTables:
        """Return the finalized rows of the selection for ``since`` (default: latest) as tables with named columns."""
        since_ms = self._starts()[-1] if since is None else to_epoch_ms(since)
        if not self._choices.finished(since_ms):
            raise KeyError(f"no columns were chosen for {since.isoformat()}")
        rows = self.result().filter(F.col("since_ms") == since_ms).drop("since_ms")
        return NamedTables.of(
            rows, self._choices.read("columns", _COLUMNS_SCHEMA, [since_ms])
        )

    def _starts(self) -> Sequence[int]:
        if not (starts := self._choices.all_finished()):
            raise FileNotFoundError(
                f"no columns have been chosen for {self.folder} yet"
            )
        return starts

    def _open_columns(self) -> DataFrame:
        """Return the column selections not yet expired by the watermark, with ``until_ms`` as their exclusive end."""
        starts = self._starts()
        max_event_ms = self._newest_ms()
        ends = dict(zip(starts, [*starts[1:], _MAX_TIMESTAMP_MS]))
        ends = {
            start: end
            for start, end in ends.items()
            if max_event_ms is None or end > max_event_ms - ms(self.delay)
        }
        end_by_start = F.create_map(
            *(
                F.lit(bound_ms).cast("bigint")
                for interval in ends.items()
                for bound_ms in interval
            )
        )
        return self._choices.read("columns", _COLUMNS_SCHEMA, list(ends)).withColumn(
            "until_ms", end_by_start[F.col("since_ms")]
        )

    def _newest_ms(self) -> int | None:
        """Return the maximum event time seen. It is ahead of the watermark, so it is still in the state store."""
        return (
            self.state().agg(F.max(self.final_moment())).first()[0]
            if self.has_run()
            else None
        )
