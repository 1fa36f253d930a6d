"""Running monitoring servers as a source, through the Prometheus HTTP API.

The requests are planned as a table, a row per server, metric and time slice, and answered on the
executors. The results have the shape of the recorded response tables. Every evaluation fetches
anew, so store a result before reading it twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.json_text import to_json_string
from metricloom.functions.times import (
    HOUR,
    to_epoch_ms,
    timestamp_literal,
    millis_between,
    ms,
    to_epoch_seconds,
)
from metricloom.sources.http_client import HttpTransport

# The API's endpoints for the list of metric names and for queries.
CATALOG_PATH = "/api/v1/label/__name__/values"
QUERY_PATH = "/api/v1/query"

DEFAULT_SLICE_LENGTH = 6 * HOUR


@dataclass(frozen=True)
class Servers:
    """``addresses`` has server_id and ``address``, such as ``http://monitor.example:9090``."""

    addresses: DataFrame
    transport: Callable[[DataFrame], DataFrame] = HttpTransport()

    def catalogs(self, now: datetime) -> DataFrame:
        requests = self.addresses.withColumn("fetched_at", timestamp_literal(now))
        return self._fetch(requests, ["fetched_at"], F.lit(CATALOG_PATH))

    def history(
        self,
        names: DataFrame,
        start: datetime,
        end: datetime,
        slice_length: timedelta = DEFAULT_SLICE_LENGTH,
    ) -> DataFrame:
        """The raw samples of (server_id, metric) from ``start`` to ``end``, both included.

        Each slice is its own request, which bounds the size of a body. Slices do not overlap.
        """
        first = to_epoch_ms(start)
        last = to_epoch_ms(end)
        step = ms(slice_length)
        if last < first or step < 1:
            raise ValueError(
                "the history must not end before it starts, and slices need a length"
            )
        n_slices = max(1, math.ceil((last - first) / step))
        slice_no = F.col("slice_no")
        slice_end = F.when(slice_no == n_slices - 1, last).otherwise(
            first + (slice_no + 1) * step - 1
        )
        requests = (
            self._per_name(names)
            .withColumn(
                "slice_no",
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_slices - 1))),
            )
            .withColumn("range_start", F.timestamp_millis(first + slice_no * step))
            .withColumn("range_end", F.timestamp_millis(slice_end))
        )
        return self._fetch_slices(requests)

    def slices(self, wanted: DataFrame) -> DataFrame:
        """Single slices of :meth:`history` again, each named by server_id, metric, range_start and range_end."""
        requests = wanted.select("server_id", "metric", "range_start", "range_end")
        return self._fetch_slices(requests.join(self.addresses, "server_id"))

    def _fetch_slices(self, requests: DataFrame) -> DataFrame:
        length = F.format_string(
            "[%dms]", millis_between("range_start", "range_end") + 1
        )
        return self._fetch(
            requests,
            ["metric", "range_start", "range_end"],
            _build_query("range_end", length),
        )

    def current(self, names: DataFrame, ticks: DataFrame | datetime) -> DataFrame:
        """The value of (server_id, metric) at one tick, or at each server's (server_id, tick)."""
        requests = self._per_name(names)
        if isinstance(ticks, datetime):
            requests = requests.withColumn("tick", timestamp_literal(ticks))
        else:
            requests = requests.join(ticks.select("server_id", "tick"), "server_id")
        return self._fetch(
            requests, ["tick", "metric"], _build_query("tick", F.lit(""))
        )

    def _per_name(self, names: DataFrame) -> DataFrame:
        return names.select("server_id", "metric").join(self.addresses, "server_id")

    def _fetch(
        self, requests: DataFrame, columns: Sequence[str], path: Column
    ) -> DataFrame:
        url = F.concat(F.regexp_replace("address", "/+$", ""), path)
        answered = self.transport(
            requests.select("server_id", *columns, url.alias("url"))
        )
        response_id = F.monotonically_increasing_id().alias("response_id")
        return answered.select(
            response_id, "server_id", *columns, "http_status", "body"
        )


def _build_query(time: str, suffix: Column) -> Column:
    """Select by the name label, since a bare name such as ``sum`` would be read as an operator."""
    selector = F.concat(
        F.lit("{__name__="), to_json_string(F.col("metric")), F.lit("}"), suffix
    )
    return F.concat(
        F.lit(f"{QUERY_PATH}?query="),
        F.url_encode(selector),
        F.lit("&time="),
        to_epoch_seconds(time),
    )
