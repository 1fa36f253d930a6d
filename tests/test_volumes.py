"""Test the jobs' shuffle volume and how much data each task processes."""

import json

import pytest
from pyspark.sql import functions as F
from metricloom.operators.responses import RANGE
from metricloom.operators.snapshots import (
    rebalance_messages,
    deduplicate_snapshots,
    snapshots,
)
from metricloom.plans.bucketed import BucketedStore
from metricloom.plans.refresh import Refresher
from metricloom.plans.repair import SnapshotHistory
from metricloom.plans.validation import validate_responses
from metricloom.queries import jobs, reports, streams
from metricloom.queries.settings import open_inputs
from metricloom.reports.delivery import reconcile_with_store, build_change_history
from metricloom.session import materialize, tune_session
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.landing import iter_arrival_batches
from metricloom.sources.tables import Table
from metricloom.streaming.consumers import LatestValues
from metricloom.streaming.derived import WindowStats
from metricloom.streaming.evolving import EvolvingTable
from tests.support import (
    assert_rows_equal,
    at,
    epoch,
    get_executed_plan,
    make_df,
    message_row,
    result_body,
    collect_sorted_rows,
    sample_row,
    series_row,
    collect_stage_metrics,
    write_table,
    write_tables,
)

N_SERIES = 20
N_SAMPLES = N_SERIES * 240
N_MESSAGES = 3000


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast disabled and task counts driven only by input size."""
    session = tune_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    return session


def make_series(spark):
    return make_df(
        spark,
        "metric_series",
        [series_row(series_id, f"m{series_id}") for series_id in range(N_SERIES)],
    )


def make_samples(spark):
    """Build one hour of samples at a 15-second scrape interval."""
    ts = F.timestamp_seconds(int(epoch(0)) + F.floor(F.col("id") / N_SERIES) * 15)
    return spark.range(N_SAMPLES, numPartitions=1).select(
        (F.col("id") % N_SERIES).alias("series_id"),
        F.lit(1).cast("bigint").alias("server_id"),
        ts.alias("ts"),
        F.col("id").cast("string").alias("value_text"),
        ts.alias("received_at"),
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            visit(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(cluster, tmp_path):
    for size_mb, expected in ((1, 4), (20, 10), (200, 100), (1, 100)):
        # A dummy file is enough because only its size is read.
        with open(tmp_path / "metric_samples.parquet", "wb") as dummy_file:
            dummy_file.truncate(size_mb * 2**20)
        open_inputs(cluster, str(tmp_path))
        assert int(cluster.conf.get("spark.sql.shuffle.partitions")) == expected


def test_export_replicates_server_columns_only_to_spanned_time_buckets(
    cluster, tmp_path, monkeypatch
):
    counts = []
    monkeypatch.setattr(
        CsvExport,
        "write",
        lambda _, df, *args, **kwargs: counts.extend(
            [count_shuffled_rows(df), df.count()]
        ),
    )
    store = BucketedStore(cluster, f"{tmp_path}/store").load(
        make_samples(cluster), make_series(cluster)
    )
    store.export("app", f"{tmp_path}/export", at(3600))
    assert counts[0] < 20 and counts[1] == 240


def test_sample_scan_limits_files_per_task(cluster, tmp_path):
    folder = write_tables(tmp_path, {"metric_series": [series_row(1, "m")]})
    for part in range(24):
        write_table(tmp_path, "metric_samples", [sample_row(1, part, part)], part)
    partition_counts = (
        open_inputs(cluster, folder).samples.groupBy(F.spark_partition_id()).count()
    )
    assert max(partition["count"] for partition in partition_counts.collect()) <= 4
    assert_rows_equal(
        reports.approx_metric_quantiles(cluster, folder).select(
            "n_values", "max_value"
        ),
        [(24, 23.0)],
    )


@pytest.fixture
def decoding_tasks(cluster, tmp_path, monkeypatch):
    """Return a function that runs a query over 24 message files and counts the tasks that decode them.

    ``server_id`` is replaced with the partition ID, so each distinct server in the result is one task.
    """

    def count_tasks(query, module):
        folder = write_tables(tmp_path, {})
        for part in range(24):
            message = message_row(part, {"timestamp": epoch(10 * part), "up": "1"})
            write_table(tmp_path, "snapshot_messages", [message], part)
        partition_id = F.spark_partition_id().cast("bigint")
        monkeypatch.setattr(
            f"{module}.snapshots",
            lambda df: snapshots(df.withColumn("server_id", partition_id)),
        )
        return query(cluster, folder).select("server_id").distinct().count()

    return count_tasks


def test_latest_values_limits_backlog_files_per_task(decoding_tasks):
    assert (
        decoding_tasks(streams.stream_latest_values, "metricloom.streaming.consumers")
        >= 6
    )


def test_window_stats_limits_backlog_files_per_task(decoding_tasks):
    assert (
        decoding_tasks(streams.stream_window_stats, "metricloom.streaming.derived") >= 6
    )


def test_repair_limits_message_files_per_task(decoding_tasks):
    assert decoding_tasks(jobs.snapshot_gap_backfill, "metricloom.plans.repair") >= 6


def test_common_field_values_are_not_shuffled_by_field_name(cluster, tmp_path):
    rows = [
        message_row(
            n, {"timestamp": epoch(n), "up": "1", **({} if n else {"once": "x"})}
        )
        for n in range(200)
    ]
    table = EvolvingTable(cluster, str(tmp_path))
    table.process(table.transform(make_df(cluster, "snapshot_messages", rows)), 0)
    values = table.values().select(
        "field_name", "field_type", "long_value", "text_value"
    )
    assert count_shuffled_rows(values) < 20
    assert_rows_equal(
        values, [("once", "string", None, "x"), *[("up", "bigint", 1, None)] * 200]
    )


def test_validation_selects_latest_responses_without_sorting(
    cluster, tmp_path, monkeypatch
):
    written_dfs, original_write = {}, Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: written_dfs.update({table.path: df})
        or original_write(table, df),
    )
    responses = make_df(
        cluster,
        "range_responses",
        [(n, 1, "m", at(0), at(1), 200, result_body()) for n in range(3)],
    )
    validate_responses({RANGE: responses}, str(tmp_path))
    [in_use_df] = (df for path, df in written_dfs.items() if path.endswith("in_use"))
    assert "Sort" not in get_executed_plan(in_use_df)
    assert_rows_equal(in_use_df.select("response_id"), [(2,)])


def test_change_history_limits_message_files_per_task(decoding_tasks):
    assert decoding_tasks(reports.snapshot_changes, "metricloom.reports.delivery") >= 6


@pytest.fixture
def one_file(cluster, tmp_path):
    """Return one server's messages, stored in a single row group.

    Each of the 1,000 snapshots is sent three times, with the message offset as its value.
    """
    rows = [
        message_row(n, {"timestamp": epoch(10 * (n % 1000)), "sent": str(n)})
        for n in range(N_MESSAGES)
    ]
    return open_inputs(
        cluster, write_tables(tmp_path / "in", {"snapshot_messages": rows})
    ).messages


def has_sort_after_scan(df):
    """Execute the DataFrame and return whether any stage sorts a Parquet scan with no shuffle in between."""

    def visit(node, has_sort):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan(), has_sort)
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan(), False)
        if node.nodeName().startswith("Scan parquet"):
            return has_sort
        has_sort = has_sort or node.nodeName() == "Sort"
        return any(
            visit(node.children().apply(i), has_sort)
            for i in range(node.children().size())
        )

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan(), False)


def test_rebalance_spreads_duplicate_snapshots_across_partitions(cluster):
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = [message_row(n, {"timestamp": epoch(0)}) for n in range(N_MESSAGES)]
    messages = make_df(cluster, "snapshot_messages", rows).coalesce(1)
    partitions = (
        rebalance_messages(messages)
        .groupBy(F.spark_partition_id())
        .agg(F.collect_list("msg_offset").alias("offsets"))
    )
    assert (
        max(len(partition.offsets) for partition in partitions.collect())
        < 0.6 * N_MESSAGES
    )
    assert_rows_equal(rebalance_messages(messages), collect_sorted_rows(messages))


def test_latest_values_does_not_sort_row_group_in_single_task(
    cluster, one_file, tmp_path
):
    job = LatestValues(cluster, f"{tmp_path}/job")
    assert not has_sort_after_scan(job.transform(one_file))
    job.process(job.transform(one_file), 0)
    assert_rows_equal(job.result(), [(1, "sent", at(9990), at(0), "999", False)])


def test_window_stats_does_not_sort_row_group_in_single_task(
    cluster, one_file, tmp_path, monkeypatch
):
    written_dfs, original_write = {}, Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: written_dfs.update({table.path: df})
        or original_write(table, df),
    )
    job = WindowStats(cluster, f"{tmp_path}/job")
    job.process(job.transform(one_file), 0)
    assert not has_sort_after_scan(written_dfs[job.inputs.path])
    assert_rows_equal(
        job.result().agg(F.sum("n_values"), F.max("max_value")), [(5 * 1000, 999.0)]
    )


def test_repair_does_not_sort_row_group_in_single_task(
    cluster, one_file, tmp_path, monkeypatch
):
    captured_dfs = {}
    monkeypatch.setattr(
        "metricloom.plans.repair.materialize",
        lambda df, label: materialize(captured_dfs.setdefault(label, df), label),
    )
    history = SnapshotHistory(cluster, f"{tmp_path}/history")
    history.repair(one_file, make_samples(cluster), make_series(cluster), "app")
    assert not has_sort_after_scan(captured_dfs["live"])
    assert_rows_equal(
        history.read().select("source", "values.sent"),
        [("live", str(n)) for n in range(1000)],
    )


def test_arrival_batches_from_one_file_are_not_sorted_in_single_task(cluster, tmp_path):
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = [
        sample_row(1, seconds, seconds, delay=0) for seconds in range(0, 24 * 3600, 30)
    ]
    samples = open_inputs(
        cluster, write_tables(tmp_path, {"metric_samples": rows})
    ).samples
    actual_rows = []
    for _, batch in iter_arrival_batches(samples, F.col("received_at")):
        assert batch.select("_metadata.file_path").distinct().count() > 1
        actual_rows += collect_sorted_rows(batch)
    assert_rows_equal(actual_rows, rows)


def test_change_history_does_not_sort_row_group_in_single_task(one_file):
    changes = build_change_history(one_file).select(
        "valid_from", "value_text", "n_snapshots"
    )
    assert not has_sort_after_scan(changes)
    assert_rows_equal(changes, [(at(10 * n), str(n), 1) for n in range(1000)])


def count_min_sort_tasks(df):
    """Execute the DataFrame and return the lowest task count of any sort. A sort directly after a scan counts as 0."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        task_counts = (
            [node.outputPartitioning().numPartitions()]
            if node.nodeName() == "Sort"
            else []
        )
        return task_counts + [
            n_tasks
            for i in range(node.children().size())
            for n_tasks in visit(node.children().apply(i))
        ]

    df.collect()
    return min(visit(df._jdf.queryExecution().executedPlan()))


def test_repair_sorts_snapshots_and_samples_across_all_shuffle_partitions(
    cluster, tmp_path, monkeypatch
):
    cluster.conf.set("spark.sql.shuffle.partitions", 8)
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    task_counts, original_upsert = {}, Table.upsert

    def record_sort_tasks(df, label):
        task_counts[label] = count_min_sort_tasks(df)
        return df

    monkeypatch.setattr(
        "metricloom.plans.repair.materialize",
        lambda df, label: materialize(record_sort_tasks(df, label), label),
    )
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, df: original_upsert(
            table, record_sort_tasks(df.sortWithinPartitions("day"), "both")
        ),
    )
    tables = {
        "snapshot_messages": [
            message_row(n, {"timestamp": epoch(600 * n), "m": "sent"}) for n in range(2)
        ],
        "metric_samples": [sample_row(n % 2, 10 * (n // 2), n) for n in range(120)],
        "metric_series": [series_row(series_id, "m") for series_id in range(2)],
    }
    inputs = open_inputs(cluster, write_tables(tmp_path / "in", tables))
    history = SnapshotHistory(cluster, tmp_path)
    history.repair(inputs.messages, inputs.samples, inputs.series, "app")
    assert (task_counts["live"], task_counts["backfill"], task_counts["both"]) == (
        8,
        8,
        8,
    )
    expected = [
        (at(0), "sent"),
        *((at(10 * n), str(2 * n)) for n in range(1, 60)),
        (at(600), "sent"),
    ]
    assert_rows_equal(history.read().select("snapshot_ts", "values.m"), expected)


def test_duplicate_snapshots_are_partially_deduplicated_before_final_shuffle(cluster):
    rows = [message_row(n, {"timestamp": epoch(0)}) for n in range(N_MESSAGES)]
    deduplicated_df = deduplicate_snapshots(
        snapshots(make_df(cluster, "snapshot_messages", rows))
    ).select("msg_offset")
    assert count_shuffled_rows(deduplicated_df) < N_MESSAGES + 10
    assert_rows_equal(deduplicated_df, [(0,)])


def test_change_history_sorts_across_all_shuffle_partitions_regardless_of_compression(
    cluster, one_file
):
    cluster.conf.set("spark.sql.shuffle.partitions", 8)
    changes = build_change_history(one_file).select(
        "valid_from", "valid_to", "value_text"
    )
    assert count_min_sort_tasks(changes) == 8
    assert_rows_equal(
        changes,
        [
            (at(10 * n), at(10 * n + 10) if n < 999 else None, str(n))
            for n in range(1000)
        ],
    )


def test_refresh_shuffles_batch_once_and_skips_unaffected_hours(cluster, tmp_path):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    exporter = Refresher(cluster, str(tmp_path), "app")
    series = materialize(make_series(cluster), "series")

    def count_load_shuffle_records(samples):
        stages = collect_stage_metrics(
            cluster, lambda: exporter.load(samples, series, at(0))
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert (
        count_load_shuffle_records(materialize(make_samples(cluster), "samples"))
        < 1.2 * N_SAMPLES
    )
    assert (
        count_load_shuffle_records(
            make_df(cluster, "metric_samples", [sample_row(0, 7200, 1)])
        )
        < 0.2 * N_SAMPLES
    )
    assert_rows_equal(
        exporter.history().select("n_stored", "n_rows", "n_filled"),
        [(N_SAMPLES + 1, 240, N_SAMPLES)],
    )


@pytest.mark.parametrize("busy", ["server", "series"])
def test_refresh_writes_skewed_server_or_series_from_multiple_tasks(
    cluster, tmp_path, busy
):
    """Cover two kinds of skew: many targets of one server scraped at once, and one series with all the samples."""
    rows = [
        sample_row(n, 0, 1) if busy == "server" else sample_row(0, n, 1)
        for n in range(N_SAMPLES)
    ]
    series = make_df(
        cluster,
        "metric_series",
        [series_row(n, "up", instance=f"host:{n}") for n in range(N_SAMPLES)],
    )
    exporter = Refresher(cluster, str(tmp_path), "app")
    exporter.load(make_df(cluster, "metric_samples", rows), series, at(0))
    rows_per_file = exporter.store().groupBy("_metadata.file_path").count()
    assert max(file["count"] for file in rows_per_file.collect()) < 0.6 * N_SAMPLES


def get_shuffled_columns(df):
    """Execute the DataFrame and return the column names of every shuffle, including repeats."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        columns = (
            list(node.schema().fieldNames()) if node.nodeName() == "Exchange" else []
        )
        return columns + [
            name
            for i in range(node.children().size())
            for name in visit(node.children().apply(i))
        ]

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


def test_reconcile_shuffles_raw_payloads_and_bundles_only_once(cluster, one_file):
    samples = materialize(make_samples(cluster), "samples")
    columns = get_shuffled_columns(
        reconcile_with_store(one_file, samples, make_series(cluster))
    )
    # An aggregated bundle is shuffled only to match it with the published values, not to join the series index.
    assert (columns.count("bundle"), columns.count("payload")) == (1, 1)


def test_reconcile_aggregates_duplicate_messages_before_shuffling_values(cluster):
    payload = {
        "timestamp": epoch(0),
        **{f"m{series_id}": str(series_id) for series_id in range(N_SERIES)},
    }
    messages = make_df(
        cluster,
        "snapshot_messages",
        [message_row(n, payload) for n in range(N_MESSAGES)],
    )
    report = reconcile_with_store(messages, make_samples(cluster), make_series(cluster))
    assert count_shuffled_rows(report) < 1.2 * N_MESSAGES
    assert_rows_equal(
        report,
        [
            (1, f"m{series_id}", N_MESSAGES, N_MESSAGES, 0, 0)
            for series_id in range(N_SERIES)
        ],
    )


def test_reconcile_handles_nulls_duplicates_and_empty_inputs(cluster):
    payload = {"timestamp": epoch(1), "m": "1", "blank": "1", "unset": None}
    message_rows = [message_row(0, payload)] * 2 + [
        message_row(None, payload, partition=None),
        message_row(1, None),
    ]
    messages = make_df(
        cluster,
        "snapshot_messages",
        [*message_rows, message_row(0, payload, server=None)],
    )
    series_entries = [
        (1, "m"),
        (1, "m"),
        (1, "unset"),
        (2, "blank"),
        (3, None),
        (None, "m"),
    ]
    series = make_df(
        cluster, "metric_series", [series_row(*entry) for entry in series_entries]
    )
    invalid_samples = [
        (2, 1, at(0), None, None),
        (1, 1, None, "2", None),
        sample_row(None, 0, 2),
        sample_row(3, 0, 2),
    ]
    samples = make_df(
        cluster, "metric_samples", [sample_row(1, -1, 1), *invalid_samples] * 2
    )
    known_server_rows = [
        (1, "m", 3, 3, 0, 0),
        (1, "blank", 3, 0, 0, 3),
        (1, "unset", 3, 0, 3, 0),
    ]
    null_server_rows = [
        (None, metric, 1, 0, 0, 1) for metric in ("m", "blank", "unset")
    ]
    assert_rows_equal(
        reconcile_with_store(messages, samples, series),
        known_server_rows + null_server_rows,
    )
    assert_rows_equal(
        reconcile_with_store(messages, samples.limit(0), series).agg(
            F.sum("n_unmatched")
        ),
        [(12,)],
    )
    assert_rows_equal(reconcile_with_store(messages.limit(0), samples, series), [])
