"""Command-line interface. Each ``@command`` function is a subcommand whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import json
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from metricloom.operators import series as select
from metricloom.operators.align import ALIGN_MODES
from metricloom.operators.asof import PUBLISH_PERIOD, STALENESS
from metricloom.operators.fields import Field, collect_fields, decode_wide
from metricloom.operators.responses import CATALOG, INSTANT, RANGE
from metricloom.operators.snapshots import filter_by_topic
from metricloom.plans import (
    archive,
    export,
    ingest,
    live,
    publish,
    refresh,
    repair,
    slices,
    store,
    validation,
)
from metricloom.plans.bucketed import BucketedStore
from metricloom.plans.schema import InferredSchema
from metricloom.queries.index import discover_queries
from metricloom.session import build_session, workspace
from metricloom.sources.csv_export import ESCAPE_STYLES, CsvExport
from metricloom.sources.inputs import Inputs
from metricloom.sources.landing import MAX_FILE_AGE, LOAD_PERIOD, LandingFolder
from metricloom.sources.layout_csv import SAVE_MODES, LayoutCsvExport
from metricloom.sources.servers import DEFAULT_SLICE_LENGTH, Servers
from metricloom.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from metricloom.streaming import consumers, derived, publisher
from metricloom.streaming.closed_rows import ClosedRows
from metricloom.streaming.event_time import (
    PATIENCE,
    ClosedTicks,
    EventTimeJob,
    TickPublisher,
)
from metricloom.streaming.evolving import EvolvingTable
from metricloom.streaming.health import MonitoredConsumer
from metricloom.streaming.job import StreamJob, print_stream
from metricloom.streaming.samples import TickSampler
from metricloom.streaming.silences import StaleSeries

KAFKA_SCHEME = "kafka://"
DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
CONSUMERS = {
    "long": consumers.LongTable,
    "evolving": EvolvingTable,
    "documents": consumers.DocumentTable,
    "quarantine": consumers.Quarantine,
    "unique": consumers.UniqueSnapshots,
    "latest": consumers.LatestValues,
    "windows": derived.WindowStats,
    "rates": derived.CounterRates,
    "alerts": derived.HeapAlerts,
    "sessions": derived.PublisherSessions,
}
COMMANDS: dict[str, Callable[..., None]] = {}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``10s``, ``5m``, ``6h`` or ``1d``."""
    match = re.fullmatch(r"([0-9]+)([a-z]+)", text)
    if not match or match[2] not in DURATION_UNITS:
        raise ValueError(text)
    return int(match[1]) * DURATION_UNITS[match[2]]


def moment(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp, defaulting to UTC if it has no time zone."""
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def server(text: str) -> tuple[int, str]:
    """Parse ``ID=URL`` into a server id and address."""
    server_id, address = text.split("=", 1)
    return int(server_id), address


_BROKER_HELP = f"{KAFKA_SCHEME}HOST:PORT, or a folder that stands in for a broker"
OPTIONS = {
    "job": {"required": True, "help": "the job label whose metrics are taken"},
    "input_dir": {"required": True, "help": "the folder of input tables"},
    "output_dir": {
        "required": True,
        "help": "the folder to write to; a stream also keeps its progress there",
    },
    "mode": {
        "choices": ALIGN_MODES,
        "default": "chain",
        "help": "how gaps are aligned (default: chain)",
    },
    "job_first": {
        "action": "store_true",
        "help": "take the job's own first series, whatever other jobs have",
    },
    "allow_holes": {
        "action": "store_true",
        "help": "export without the metrics whose requests keep failing",
    },
    "replace_days": {
        "action": "store_true",
        "help": "drop what the input's days held before",
    },
    "folders": {
        "nargs": "+",
        "required": True,
        "help": "exports as printed by the export commands, or CSV folders",
    },
    "server_id": {
        "type": int,
        "help": "the server of foreign CSV folders; without it, they are this tool's exports",
    },
    "column_names": {
        "nargs": "+",
        "help": "the metrics after the time column of foreign CSV folders",
    },
    "revision": {
        "type": int,
        "default": 0,
        "help": "where loads disagree on a cell, the highest wins (default: 0)",
    },
    "load_period": {
        "type": duration,
        "default": LOAD_PERIOD,
        "help": "the arrivals per load (default: 12h)",
    },
    "escapes": {
        "choices": ESCAPE_STYLES,
        "default": "doubled",
        "help": "quotes inside foreign cells (default: doubled)",
    },
    "save_mode": {
        "choices": SAVE_MODES,
        "default": "error",
        "help": "if there is an export already (default: error)",
    },
    "store_dir": {"required": True, "help": "the output of load-buckets"},
    "buckets": {
        "type": int,
        "help": "the buckets of a new store (default: the session's shuffle partitions)",
    },
    "ticks_dir": {"required": True, "help": "the output of close-ticks"},
    "patience": {
        "type": duration,
        "default": PATIENCE,
        "help": "how late a sample may arrive (default: 10m)",
    },
    "finish": {
        "action": "store_true",
        "help": "the input has ended: deliver what the watermark still holds back",
    },
    "horizon": {
        "type": duration,
        "default": MAX_FILE_AGE,
        "help": "how long file names are remembered (default: 7d)",
    },
    "overwrite": {"action": "store_true", "help": "replace an existing export"},
    "end": {
        "type": moment,
        "default": "now",
        "help": "the last moment to export (default: now)",
    },
    "since": {
        "type": moment,
        "required": True,
        "help": "when the columns found in the lookback before it take over",
    },
    "lookback": {
        "type": duration,
        "default": DAY,
        "help": "how far back to export (default: 1d)",
    },
    "slice_length": {
        "type": duration,
        "default": DEFAULT_SLICE_LENGTH,
        "help": "the history per request (default: 6h)",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the UTC days to export (default: all stored)",
    },
    "rerun": {
        "type": date.fromisoformat,
        "nargs": "*",
        "default": [],
        "help": "finished days to export again",
    },
    "servers": {
        "type": server,
        "nargs": "+",
        "required": True,
        "metavar": "ID=URL",
        "help": "monitoring servers",
    },
    "sink": {"required": True, "help": _BROKER_HELP},
    "source": {"required": True, "help": _BROKER_HELP},
    "topic": {
        "default": DEFAULT_TOPIC,
        "help": f"the topic's name (default: {DEFAULT_TOPIC})",
    },
    "shared_partitions": {
        "type": int,
        "help": "use one Kafka topic of this many partitions, not one per server",
    },
    "starting_offsets": {
        "default": "earliest",
        "help": "earliest (default); Kafka: latest or JSON; folder: a number",
    },
    "reports_dir": {"help": "where to list unreadable responses and reserved names"},
    "period": {
        "type": duration,
        "default": PUBLISH_PERIOD,
        "help": "the time between snapshots (default: 10s)",
    },
    "staleness": {
        "type": duration,
        "default": STALENESS,
        "help": "how long a sample stays current (default: 5m)",
    },
    "every": {
        "type": duration,
        "help": "keep running, with a batch this often (default: catch up and stop)",
    },
    "schema_dir": {
        "required": True,
        "help": "the output of learn-schema, or a Parquet table of declared fields",
    },
    "console": {
        "action": "store_true",
        "help": "print the rows instead of storing them",
    },
    "into": {"choices": CONSUMERS, "required": True, "help": "the table to keep"},
    "name": {"required": True, "help": "one of the names that list-queries prints"},
    "save_to": {
        "help": "a new folder for the result as Parquet (default: print the first rows)"
    },
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def export_responses(spark, job, job_first, input_dir, output_dir, mode, overwrite):
    """Export recorded range query responses as one wide CSV table per server."""
    inputs = Inputs(spark, input_dir)
    options = {
        "mode": mode,
        "series": _get_series_selection_mode(job_first),
        "overwrite": overwrite,
    }
    _warn_unreadable_responses(
        export.export_responses(
            inputs.catalog_responses, inputs.range_responses, job, output_dir, **options
        )
    )


@command
def export_slices(spark, job, job_first, input_dir, output_dir, mode, overwrite):
    """Export range query responses recorded in time slices, and report missing requests."""
    inputs = Inputs(spark, input_dir)
    options = {
        "mode": mode,
        "series": _get_series_selection_mode(job_first),
        "overwrite": overwrite,
    }
    csv_export = slices.export_slices(
        inputs.catalog_responses, inputs.range_slices, job, output_dir, **options
    )
    print(csv_export.folder())
    if n_missing := csv_export.report("missing").count():
        print(
            f"missing requests, whose slices are held back: {n_missing}, listed in reports/missing",
            file=sys.stderr,
        )


@command
def export_store(
    spark, job, job_first, input_dir, output_dir, end, lookback, mode, overwrite
):
    """Export stored samples as one wide CSV table per server."""
    store_dfs = _load_samples_and_series(spark, input_dir, job, job_first)
    csv_export = export.export_store(
        *store_dfs,
        job,
        output_dir,
        end=end,
        length=lookback,
        mode=mode,
        overwrite=overwrite,
    )
    print(csv_export.folder())


@command
def export_layouts(
    spark, job, job_first, input_dir, output_dir, end, lookback, mode, save_mode
):
    """Export stored samples as one CSV table, with a header, per distinct column layout."""
    (samples_df, series_df), csv_export = _load_samples_and_series(
        spark, input_dir, job, job_first
    ), LayoutCsvExport(spark, output_dir)
    with workspace(spark):
        csv_export.write(
            export.build_store_tables(
                select.lookback(samples_df, end, lookback), series_df, job, mode
            ),
            save_mode,
        )
    print(csv_export.folder())


@command
def export_buckets(spark, job, store_dir, output_dir, end, lookback, mode, overwrite):
    """Export from the bucketed store, without shuffling its samples."""
    print(
        BucketedStore(spark, store_dir)
        .export(job, output_dir, end, lookback, mode, overwrite)
        .folder()
    )


@command
def export_daily(spark, job, job_first, input_dir, output_dir, days, rerun, mode):
    """Backfill daily exports for stored days that have no completed export or have changed since the last one."""
    exports = export.DailyExports(spark, output_dir)
    for day in exports.backfill(
        *_load_samples_and_series(spark, input_dir, job, job_first),
        job,
        days=days,
        rerun=rerun,
        mode=mode,
    ):
        print(day, exports.of_day(day).folder())


@command
def export_live(
    spark,
    job,
    job_first,
    servers,
    output_dir,
    end,
    lookback,
    slice_length,
    mode,
    allow_holes,
    overwrite,
):
    """Fetch history from running servers and export it."""
    fetch_options = {
        "end": end,
        "length": lookback,
        "slice_length": slice_length,
        "allow_holes": allow_holes,
    }
    options = {
        "mode": mode,
        "series": _get_series_selection_mode(job_first),
        "overwrite": overwrite,
    }
    _warn_unreadable_responses(
        live.export_live(
            _create_servers(spark, servers), job, output_dir, **fetch_options, **options
        )
    )


@command
def publish_responses(
    spark, job, job_first, input_dir, sink, topic, shared_partitions, reports_dir
):
    """Publish a snapshot for every tick in the recorded instant query responses."""
    inputs = Inputs(spark, input_dir)
    sink_topic = _create_topic(sink, topic, shared_partitions)
    options = {"reports": reports_dir, "series": _get_series_selection_mode(job_first)}
    publish.publish_responses(
        inputs.instant_responses,
        job,
        sink_topic,
        catalog_responses=inputs.catalog_responses,
        **options,
    )


@command
def publish_store(
    spark, job, job_first, input_dir, sink, topic, shared_partitions, period, staleness
):
    """Replay stored samples as periodic snapshots."""
    store_dfs = _load_samples_and_series(spark, input_dir, job, job_first)
    sink_topic = _create_topic(sink, topic, shared_partitions)
    publish.replay_store(
        *store_dfs, job, sink_topic, period=period, staleness=staleness
    )


@command
def publish_stream(
    spark,
    job,
    job_first,
    input_dir,
    output_dir,
    sink,
    topic,
    shared_partitions,
    horizon,
    every,
):
    """Publish snapshots from instant query responses as they arrive."""
    sink_topic = _create_topic(sink, topic, shared_partitions)
    stream_job = publisher.Publisher(
        spark, output_dir, job, sink_topic, _get_series_selection_mode(job_first)
    )
    _run_stream(
        stream_job,
        Inputs(spark, input_dir).landing("instant_responses", horizon),
        every,
    )


@command
def publish_live(
    spark, job, job_first, servers, output_dir, sink, topic, shared_partitions, period
):
    """Poll running servers and publish a snapshot per period, until stopped."""
    sink_topic = _create_topic(sink, topic, shared_partitions)
    selection_mode = _get_series_selection_mode(job_first)
    publisher.start_polling(
        _create_servers(spark, servers),
        job,
        sink_topic,
        output_dir,
        period,
        selection_mode,
    ).awaitTermination()


@command
def learn_schema(spark, job, input_dir, output_dir):
    """Infer the consumer's schema from stored samples."""
    inputs = Inputs(spark, input_dir)
    InferredSchema(spark, output_dir).learn(inputs.samples, inputs.series, job)


@command
def decode(
    spark,
    source,
    topic,
    shared_partitions,
    starting_offsets,
    schema_dir,
    output_dir,
    console,
    horizon,
    every,
):
    """Decode a topic into one typed column per field."""
    source_topic = _create_topic(
        source, topic, shared_partitions, starting_offsets, horizon
    )
    fields = _load_or_infer_fields(spark, schema_dir)
    if console:
        decoded_df = decode_wide(source_topic.stream(spark), fields)
        print_stream(
            decoded_df, f"{output_dir}/console-checkpoint", every
        ).awaitTermination()
    else:
        _run_stream(consumers.WideTable(spark, output_dir, fields), source_topic, every)


@command
def decode_monitored(
    spark,
    source,
    topic,
    shared_partitions,
    starting_offsets,
    schema_dir,
    output_dir,
    load_period,
    horizon,
    every,
):
    """Decode a topic into a table, logging and printing per-batch data loss from bad payloads, keys and values."""
    consumer = MonitoredConsumer(
        spark, output_dir, _load_or_infer_fields(spark, schema_dir), load_period
    )
    with consumer.reporting(
        lambda batch_id, counts: print(json.dumps({"batch": batch_id, **counts}))
    ):
        _run_stream(
            consumer,
            _create_topic(source, topic, shared_partitions, starting_offsets, horizon),
            every,
        )


@command
def consume(
    spark,
    into,
    source,
    topic,
    shared_partitions,
    starting_offsets,
    output_dir,
    horizon,
    every,
):
    """Incrementally update a table from a topic; no schema is required."""
    _run_stream(
        CONSUMERS[into](spark, output_dir),
        _create_topic(source, topic, shared_partitions, starting_offsets, horizon),
        every,
    )


@command
def sample_ticks(spark, input_dir, output_dir, period, staleness, horizon, every):
    """Resample incoming samples to each series' current value once per period."""
    sampler = TickSampler(spark, output_dir, period, staleness)
    _run_stream(
        sampler, Inputs(spark, input_dir).landing("metric_samples", horizon), every
    )
    sampler.finish()


@command
def close_ticks(
    spark, input_dir, output_dir, period, staleness, patience, finish, horizon, every
):
    """Append each series' value per period once the watermark has finalized it."""
    _run_stream_or_finalize(
        ClosedTicks(spark, output_dir, period, staleness, patience),
        input_dir,
        horizon,
        every,
        finish,
    )


@command
def close_rows(
    spark,
    job,
    job_first,
    input_dir,
    output_dir,
    since,
    lookback,
    mode,
    patience,
    finish,
    horizon,
    every,
):
    """Append the export's aligned rows once the watermark has finalized them."""
    (samples_df, series_df), wide_table = _load_samples_and_series(
        spark, input_dir, job, job_first
    ), ClosedRows(spark, output_dir, mode, patience)
    wide_table.choose_columns(
        select.lookback(samples_df, since, lookback), series_df, job, since
    )
    _run_stream_or_finalize(wide_table, input_dir, horizon, every, finish)


@command
def publish_ticks(
    spark,
    job,
    job_first,
    input_dir,
    ticks_dir,
    output_dir,
    sink,
    topic,
    shared_partitions,
    every,
):
    """Publish a snapshot for every tick finalized by close-ticks."""
    series_df = _load_samples_and_series(spark, input_dir, job, job_first)[1]
    sink_topic = _create_topic(sink, topic, shared_partitions)
    stream_job = TickPublisher(spark, output_dir, series_df, job, sink_topic)
    stream_job.start(ClosedTicks(spark, ticks_dir).closed(), every).awaitTermination()


@command
def watch_series(
    spark, input_dir, output_dir, staleness, patience, finish, horizon, every
):
    """Append an event whenever a series starts, goes stale or resumes."""
    _run_stream_or_finalize(
        StaleSeries(spark, output_dir, staleness, patience),
        input_dir,
        horizon,
        every,
        finish,
    )


@command
def validate(spark, input_dir, output_dir):
    """Validate recorded responses and split them into accepted and quarantined records."""
    inputs = Inputs(spark, input_dir)
    responses = {
        kind: inputs.read(f"{kind.name}_responses")
        for kind in (CATALOG, RANGE, INSTANT)
    }
    validation.validate_responses(responses, output_dir)


@command
def load_store(spark, input_dir, output_dir, replace_days):
    """Load raw samples into a cleaned, typed table partitioned by day."""
    samples_df, series_df = map(
        Inputs(spark, input_dir).read_checked, ("metric_samples", "metric_series")
    )
    store.load_samples(samples_df, series_df, output_dir, replace_days=replace_days)


@command
def load_buckets(spark, input_dir, output_dir, buckets):
    """Load raw samples into the bucketed store."""
    samples_df, series_df = map(
        Inputs(spark, input_dir).read_checked, ("metric_samples", "metric_series")
    )
    BucketedStore(spark, output_dir, buckets).load(samples_df, series_df)


@command
def refresh_exports(spark, job, input_dir, output_dir, load_period):
    """Incrementally load samples into a store and export the affected servers and days."""
    inputs = Inputs(spark, input_dir)
    refresh.Refresher(spark, output_dir, job).replay(
        inputs.samples, inputs.series, load_period
    )


@command
def repair_snapshots(spark, job, input_dir, output_dir, topic, period, staleness):
    """Store archived snapshots and backfill the gaps between them from stored samples."""
    inputs = Inputs(spark, input_dir)
    history = repair.SnapshotHistory(spark, output_dir)
    history.repair(
        filter_by_topic(inputs.messages, topic),
        inputs.samples,
        inputs.series,
        job,
        period,
        staleness,
    )
    print(f"gaps that the store cannot fill: {history.holes.read().count()}")


@command
def downsample(spark, input_dir, output_dir, replace_days):
    """Write five-minute and hourly rollups of every series."""
    store.downsample(
        Inputs(spark, input_dir).samples, output_dir, replace_days=replace_days
    )


@command
def merge_history(spark, input_dir, output_dir):
    """Merge range query responses into a history table, seeding it from stored samples on the first run."""
    inputs = Inputs(spark, input_dir)
    history = store.History(spark, output_dir)
    if not history.samples.exists():
        history.load(inputs.samples, inputs.series)
    history.merge(inputs.range_responses)


@command
def read_exports(spark, input_dir, output_dir):
    """Import previous headerless exports as long-format samples."""
    inputs = Inputs(spark, input_dir)
    archive.import_export_lines(inputs.export_lines, inputs.export_runs, output_dir)


@command
def archive_exports(spark, input_dir, output_dir):
    """Upsert previous exports into an archive, with the latest export taking precedence."""
    inputs = Inputs(spark, input_dir)
    archive.ExportArchive(spark, output_dir).load(
        inputs.export_lines, inputs.export_runs
    )


@command
def ingest_folders(
    spark, folders, server_id, column_names, escapes, output_dir, revision
):
    """Load folders of headerless wide CSV files into a long-format archive."""
    folder_archive = ingest.FolderArchive(spark, output_dir)
    if server_id is not None:
        folder_archive.load_folders(
            [ingest.CsvFolder(path, server_id, column_names) for path in folders],
            revision,
            escapes,
        )
    elif column_names:
        raise SystemExit(
            "column names belong to foreign folders, which need --server-id too"
        )
    else:
        folder_archive.load_exports(folders, revision)
    print(f"lines in quarantine: {folder_archive.quarantine.read().count()}")


@command
def list_queries():
    """Print the name and summary of each built-in query."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


@command
def query(spark, name, input_dir, save_to):
    """Run a built-in query."""
    if name not in discover_queries():
        raise SystemExit(f"there is no query named {name}; see list-queries")
    with workspace(spark):
        result_df = discover_queries()[name](spark, input_dir)
        if save_to:
            result_df.write.parquet(save_to)
        else:
            result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "metricloom", description="Export, publish and decode monitoring metrics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters:
            if parameter != "spark":
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")]
    if "spark" in inspect.signature(handler).parameters:
        options["spark"] = build_session()
    try:
        handler(**options)
    except (FileExistsError, live.IncompleteHistory) as error:
        raise SystemExit(str(error)) from None


def _run_stream(
    job: StreamJob, source: Topic | LandingFolder, every: timedelta | None
) -> None:
    """Run a streaming job. Report skipped source files after a catch-up run, or before a continuous run starts."""
    if every is None:
        job.catch_up(source.stream(job.spark))
    file_source = source.landing if isinstance(source, FolderTopic) else source
    if isinstance(file_source, LandingFolder):
        for missed in (
            file_source.audit(job.spark, job.checkpoint)
            .filter("status = 'missed'")
            .toLocalIterator()
        ):
            print(
                f"not read, as it came behind the horizon: {missed.file}",
                file=sys.stderr,
            )
    if every is not None:
        job.start(source.stream(job.spark), every).awaitTermination()


def _run_stream_or_finalize(
    job: EventTimeJob,
    folder: str,
    horizon: timedelta,
    every: timedelta | None,
    finish: bool,
) -> None:
    # Process the backlog in a single batch, since its files may not be in event-time order.
    sample_source = Inputs(job.spark, folder).landing(
        "metric_samples", horizon, batch_bytes=None
    )
    _run_stream(job, sample_source, every)
    if finish:
        job.finish(sample_source.stream(job.spark))


def _warn_unreadable_responses(csv_export: CsvExport) -> None:
    print(csv_export.folder())
    if n_unreadable := csv_export.report("unreadable").count():
        print(
            f"unreadable responses: {n_unreadable}, listed in reports/unreadable",
            file=sys.stderr,
        )


def _get_series_selection_mode(job_first: bool) -> str:
    return "first_in_job" if job_first else "first"


def _load_samples_and_series(
    spark: SparkSession, folder: str, job: str, job_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the samples and the candidate series from which each metric's first series is selected."""
    inputs = Inputs(spark, folder)
    return inputs.samples, (
        select.filter_by_job(inputs.series, job) if job_first else inputs.series
    )


def _create_servers(
    spark: SparkSession, addresses: Sequence[tuple[int, str]]
) -> Servers:
    return Servers(spark.createDataFrame(addresses, "server_id bigint, address string"))


def _create_topic(
    broker: str,
    name: str,
    partitions: int | None,
    offsets: str = "earliest",
    horizon: timedelta = MAX_FILE_AGE,
) -> Topic:
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(broker.removeprefix(KAFKA_SCHEME), name, offsets, partitions)
    if offsets != "earliest" and not offsets.isdigit():
        raise SystemExit("a folder is read from the earliest offset or from a number")
    return FolderTopic(
        broker, name, int(offsets) if offsets.isdigit() else None, horizon=horizon
    )


def _load_or_infer_fields(spark: SparkSession, folder: str) -> list[Field]:
    inferred_schema = InferredSchema(spark, folder)
    return (
        inferred_schema.load()
        if inferred_schema.is_learned()
        else collect_fields(spark.read.parquet(folder))
    )
