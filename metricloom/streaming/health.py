"""A consumer that collects ingestion and data loss metrics in the same pass that writes the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from threading import Event

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from metricloom.functions.json_text import nested_literal
from metricloom.functions.times import period_index, period_start
from metricloom.operators.fields import Field, decode_wide
from metricloom.operators.snapshots import TIME_KEY
from metricloom.sources.inputs import SCHEMAS
from metricloom.sources.landing import LOAD_PERIOD
from metricloom.streaming.job import BatchFolderJob

COUNT_COLUMNS = (
    "n_messages",
    "n_corrupt",
    "n_untimed",
    "n_undeclared",
    "n_misfits",
    "n_decoded",
)
# Key for the counts in the observed metrics of a query's progress.
OBSERVATION_NAME = "intake"
# Progress events reach listeners asynchronously, so wait up to this long for the final reports.
REPORT_TIMEOUT_S = 30

_LOG_SCHEMA = ", ".join(
    ["load_start timestamp", *(f"{name} bigint" for name in COUNT_COLUMNS)]
)

ReportCallback = Callable[[int, Mapping[str, int]], None]


class MonitoredConsumer(BatchFolderJob):
    """Appends one typed row per message to :meth:`table`, and logs counts for each load window of length ``period``.

    A message is ``corrupt`` if its payload is not a UTF-8 JSON object, and ``untimed`` if it is an object without a
    numeric timestamp. Every other key of an object counts as ``undeclared``, ``misfit`` (type mismatch) or ``decoded``.
    A batch's rows and log entries are committed atomically.
    """

    last_table = "log"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[Field],
        period: timedelta = LOAD_PERIOD,
    ):
        super().__init__(spark, folder)
        self.fields, self.period = list(fields), period

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_wide(stream, self.fields, intake=self._intake()).observe(
            OBSERVATION_NAME, *_sum_counts()
        )

    def write(self, batch: DataFrame, batch_id: int, folder: str) -> None:
        observation = Observation()
        load_no = F.col("intake.load_no")
        observed = batch.observe(
            observation,
            F.min(load_no).alias("first"),
            F.max(load_no).alias("last"),
            *_sum_counts(),
        )
        observed.write.parquet(f"{folder}/rows")
        totals = observation.get
        if totals.get("n_messages") and totals["first"] == totals["last"]:
            values = (
                F.lit(totals[name]).cast("bigint") for name in ("first", *COUNT_COLUMNS)
            )
            log_entries = (
                self.spark.range(1, numPartitions=1)
                .select(*values)
                .toDF("load_no", *COUNT_COLUMNS)
            )
        else:
            # Observations do not support grouping, so aggregate a backlog per load by rereading only the intake column.
            log_entries = (
                self.spark.read.schema(batch.schema)
                .parquet(f"{folder}/rows")
                .groupBy(load_no)
                .agg(*_sum_counts())
            )
        load_start = period_start(F.col("load_no"), self.period).alias("load_start")
        log_entries.select(load_start, *COUNT_COLUMNS).write.parquet(f"{folder}/log")

    def table(self) -> DataFrame:
        """Return the decoded rows, with per-message counts in ``intake``."""
        empty_df = self.spark.createDataFrame([], SCHEMAS["snapshot_messages"])
        return self.batches.read("rows", self.transform(empty_df).schema)

    def result(self) -> DataFrame:
        """Return the ingestion log: one row per non-empty load window, aggregated across batches."""
        return (
            self.batches.read("log", _LOG_SCHEMA)
            .groupBy("load_start")
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )

    @contextmanager
    def reporting(self, callback: ReportCallback) -> Iterator[None]:
        """Call ``callback`` with each batch's ID and counts while the ``with`` block runs this job to completion."""
        listener = IngestMetricsListener(self.checkpoint, callback)
        self.spark.streams.addListener(listener)
        try:
            yield
            listener.is_quiet.wait(REPORT_TIMEOUT_S)
        finally:
            self.spark.streams.removeListener(listener)

    def _intake(self) -> Column:
        is_object = F.col("texts").isNotNull()
        keys = F.array_remove(
            F.json_object_keys(F.col("payload").cast("string")), TIME_KEY
        )
        declared_keys = nested_literal(
            [field.name for field in self.fields], "array<string>"
        )

        def build_counts(keys: Column) -> Column:
            n_declared = F.size(F.array_intersect(declared_keys, keys))
            n_type_mismatches = F.size("misfits")
            return F.struct(
                period_index("broker_ts", self.period).alias("load_no"),
                F.lit(1).alias("n_messages"),
                (~is_object).cast("int").alias("n_corrupt"),
                (is_object & F.col("snapshot_ts").isNull())
                .cast("int")
                .alias("n_untimed"),
                (F.size(keys) - n_declared).alias("n_undeclared"),
                n_type_mismatches.alias("n_misfits"),
                (n_declared - n_type_mismatches).alias("n_decoded"),
            )

        return F.transform(
            F.array(F.when(is_object, keys).otherwise(F.array())), build_counts
        )[0]


class IngestMetricsListener(StreamingQueryListener):
    """Forwards the observed metrics of each batch of the named query to a callback. Triggers no Spark jobs."""

    def __init__(self, query_name: str, callback: ReportCallback):
        self.query_name = query_name
        self.report = callback
        self.run_id = None
        self.is_quiet = Event()
        self.is_quiet.set()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self.run_id = event.runId
            self.is_quiet.clear()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        counts = event.progress.observedMetrics.get(OBSERVATION_NAME)
        if event.progress.name == self.query_name and counts and counts["n_messages"]:
            self.report(event.progress.batchId, counts.asDict())

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.run_id:
            self.is_quiet.set()


def _sum_counts() -> list[Column]:
    return [F.sum(f"intake.{name}").alias(name) for name in COUNT_COLUMNS]
