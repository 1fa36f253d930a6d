"""Detect when series start, go stale and resume, using keyed state with event-time timeouts."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from metricloom.functions.times import MILLISECOND, ms, to_utc_date
from metricloom.operators.asof import STALENESS
from metricloom.streaming.event_time import PATIENCE, SLACK, EventTimeJob

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Series whose ids differ only in this many low bits share a state key, to amortize the high cost of each Python call.
BLOCK_BITS = 7

_SAMPLE_FIELDS = ("ms", "server_id", "value_text")
_RUN_SCHEMA = (
    "first_ms bigint, first_server_id bigint, first_value_text string, "
    "last_ms bigint, last_server_id bigint, last_value_text string"
)
_STATE_SCHEMA = f"runs array<struct<series_id bigint, is_live boolean, {_RUN_SCHEMA}>>"
_EVENT_SCHEMA = "series_id bigint, event_ms bigint, event string, ms bigint, server_id bigint, value_text string"


class SampleSession(NamedTuple):
    """The first and last samples of a session (a run with no gap over the timeout), each as (epoch ms, server, value)."""

    first: Sequence
    last: Sequence


class SeriesState:
    """The state of one series.

    ``runs`` holds the sessions whose end has not been emitted yet. ``is_live`` is true once the start of the
    first of them has been emitted.
    """

    def __init__(self, silence_ms: int):
        self.silence_ms = silence_ms
        self.runs: list[SampleSession] = []
        self.is_live = False

    def add(self, session: SampleSession, watermark_ms: int) -> None:
        """Merge a session with those within ``silence_ms`` of it. Late data adds no events at or before the watermark."""
        if session.last[0] <= watermark_ms:
            return
        if session.first[0] <= watermark_ms and not self.is_live:
            session = SampleSession(session.last, session.last)
        sorted_sessions, self.runs = (
            sorted([*self.runs, session], key=lambda s: s.first[0]),
            [],
        )
        for current in sorted_sessions:
            if (
                not self.runs
                or current.first[0] - self.runs[-1].last[0] > self.silence_ms
            ):
                self.runs.append(current)
            elif current.last[0] > self.runs[-1].last[0]:
                self.runs[-1] = SampleSession(self.runs[-1].first, current.last)

    def due_ms(self) -> int:
        """Return the time of the next event, assuming no further sample changes it."""
        return (
            self.runs[0].last[0] + self.silence_ms
            if self.is_live
            else self.runs[0].first[0]
        )

    def report(self, watermark_ms: int) -> Iterator[tuple]:
        """Yield the events finalized by the watermark, each with its time and sample, and advance the state."""
        while self.runs and (due_ms := self.due_ms()) <= watermark_ms:
            yield (
                (due_ms, "stale", *self.runs.pop(0).last)
                if self.is_live
                else (due_ms, "live", *self.runs[0].first)
            )
            self.is_live = not self.is_live


class StaleSeries(EventTimeJob):
    """Emits ``live`` at a series' first sample after a gap, and ``stale`` after ``gap_timeout`` without samples.

    A state timeout reports a stale series without waiting for its next sample, then evicts it. A sample exactly
    ``gap_timeout`` after the previous one still keeps the series live. Samples are pre-aggregated into sessions
    before the shuffle, so even a hot series sends few rows to the task that holds its state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_timeout: timedelta = STALENESS,
        patience: timedelta = PATIENCE,
        slack: timedelta = SLACK,
    ):
        if gap_timeout < MILLISECOND:
            raise ValueError("the silence must be at least a millisecond")
        super().__init__(spark, folder, patience, slack)
        self.silence = gap_timeout

    def transform(self, stream: DataFrame) -> DataFrame:
        # Samples future-dated by clock skew are kept, but advance the watermark only up to their arrival time.
        time_cols = F.unix_millis("ts").alias("ms"), F.unix_millis(
            F.least("ts", "received_at")
        ).alias("clock")
        samples_df = stream.where(self.is_counted()).select(
            "series_id", *time_cols, "server_id", "value_text"
        )
        sessions_df = samples_df.mapInPandas(
            partial(_sessionize_partition, ms(self.silence)),
            f"series_id bigint, clock bigint, {_RUN_SCHEMA}",
        )
        sessions_df = sessions_df.withColumns(
            {
                "clock": F.timestamp_millis("clock"),
                "block": F.shiftright("series_id", BLOCK_BITS),
            }
        )
        grouped = self.watermarked(sessions_df).groupBy("block")
        update_fn = partial(_update_block_state, ms(self.silence))
        events_df = grouped.applyInPandasWithState(
            update_fn,
            _EVENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        timestamped_df = events_df.withColumns(
            {
                "event_ts": F.timestamp_millis("event_ms"),
                "sample_ts": F.timestamp_millis("ms"),
            }
        )
        day = to_utc_date("event_ts").alias("day")
        return timestamped_df.select(
            "series_id",
            "event_ts",
            "event",
            "server_id",
            "sample_ts",
            "value_text",
            day,
        )

    def state(self) -> DataFrame:
        """Return the state after the last batch, with one row per session of each tracked series."""
        return super().state().select(F.inline("value.groupState.runs"))

    def final_moment(self) -> Column:
        return F.col("last_ms")


def _sessionize_partition(
    silence_ms: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for samples in batches:
        samples = samples.sort_values(["series_id", "ms"])
        is_session_start = ~samples["series_id"].duplicated() | (
            samples["ms"].diff() > silence_ms
        )
        bounds = {
            "first": samples[is_session_start],
            "last": samples[is_session_start.shift(-1, fill_value=True)],
        }
        session_cols = {
            f"{bound}_{name}": rows[name].to_numpy()
            for bound, rows in bounds.items()
            for name in _SAMPLE_FIELDS
        }
        max_clocks = (
            samples["clock"].groupby(is_session_start.cumsum()).max().to_numpy()
        )
        yield pd.DataFrame(
            {
                "series_id": bounds["first"]["series_id"].to_numpy(),
                "clock": max_clocks,
                **session_cols,
            }
        )


def _update_block_state(
    silence_ms: int, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a block's new sessions into its state and emit the start and end events finalized by the watermark."""
    watermark_ms = state.getCurrentWatermarkMs()
    series_states = defaultdict(partial(SeriesState, silence_ms))
    for series_id, is_live, *bounds in state.get[0] if state.exists else ():
        series_states[series_id].is_live = is_live
        series_states[series_id].runs.append(SampleSession(bounds[:3], bounds[3:]))
    for batch in batches:
        if not state.hasTimedOut and not pd.isna(key[0]):
            for series_id, _, *bounds in (
                batch.drop(columns="block").to_numpy().tolist()
            ):
                series_states[series_id].add(
                    SampleSession(bounds[:3], bounds[3:]), watermark_ms
                )

    events = [
        (series_id, *event)
        for series_id, series in series_states.items()
        for event in series.report(watermark_ms)
    ]
    if state_rows := [
        (series_id, series.is_live, *session.first, *session.last)
        for series_id, series in series_states.items()
        for session in series.runs
    ]:
        state.update((state_rows,))
        # Subtract 1 ms because a timeout fires only once the watermark is strictly past it.
        state.setTimeoutTimestamp(
            min(series.due_ms() for series in series_states.values() if series.runs) - 1
        )
    else:
        state.remove()
    if events:
        yield pd.DataFrame(
            events, columns=["series_id", "event_ms", "event", *_SAMPLE_FIELDS]
        )
