"""Fetching URLs inside tasks. This module is sent to the executors by value."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HttpResult = tuple[int | None, str | None]


def http_get(url: str, timeout: float) -> HttpResult:
    """The status and body of a GET request; both are ``None`` if no answer came."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpTransport:
    """Answers a table of requests from the executors: ``url`` in, ``http_status`` and ``body`` added.

    At most ``tasks`` times ``connections`` requests are in flight; ``tasks`` defaults to the
    cluster's cores. Requests without an answer or with a server-side error are repeated.
    """

    timeout: float = 30.0
    attempts: int = 3
    pause: float = 0.5
    connections: int = 4
    tasks: int | None = None
    get: Callable[[str, float], HttpResult] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        schema = (
            StructType(requests.schema.fields[:])
            .add("http_status", IntegerType())
            .add("body", StringType())
        )
        tasks = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        return requests.repartition(tasks, "url").mapInArrow(self._answer_all, schema)

    def fetch(self, url: str) -> HttpResult:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            status, body = self.get(url, self.timeout)
            if status is not None and status != 429 and status < 500:
                break
        return status, body

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Bodies are large, so only a few are held at a time.
        step = 4 * self.connections
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, step):
                    requests = batch.slice(start, step)
                    statuses, bodies = zip(
                        *pool.map(self.fetch, requests["url"].to_pylist())
                    )
                    answered = requests.append_column(
                        "http_status", pa.array(statuses, pa.int32())
                    )
                    yield answered.append_column("body", pa.array(bodies, pa.string()))
