"""Test that every streaming job matches its batch result despite out-of-order, incremental input and crashes.

The job is stopped after each part of the input and recreated for the next. After the second part, the
last checkpoint commit is deleted to simulate a crash just before committing, so that batch is replayed.
"""

import random
from pathlib import Path

import pytest

from metricloom.operators.series import filter_by_job
from metricloom.operators.snapshots import filter_by_topic, summarize_messages
from metricloom.queries.settings import CUTOVER, JOB, STATUS_METRICS
from metricloom.queries.statements import load_statement
from metricloom.sources.inputs import Inputs
from metricloom.sources.tables import Table
from metricloom.sources.topics import FolderTopic
from metricloom.streaming import consumers, derived
from metricloom.streaming.job import print_stream
from metricloom.streaming.publisher import Publisher
from metricloom.streaming.samples import TargetTable, TickSampler
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    epoch,
    make_df,
    message_row,
    run_cases_concurrently,
    sample_row,
    series_row,
    write_table,
)

N_PARTS = 3


def make_job_factory(job_class):
    return lambda inputs, folder: job_class(inputs.spark, folder)


def with_history(inputs, folder):
    return consumers.BackfilledLongTable(inputs.spark, folder, CUTOVER).load_history(
        inputs.samples, inputs.series, JOB
    )


def with_baselines(inputs, folder):
    return derived.BaselineDeviations(inputs.spark, folder).learn(
        inputs.samples, inputs.series, JOB
    )


def with_learned_fields(inputs, folder):
    return consumers.WideTable.from_history(folder, inputs.samples, inputs.series, JOB)


JOB_FACTORIES = {
    "stream_decode_restart": make_job_factory(consumers.LongTable),
    "message_quarantine": make_job_factory(consumers.Quarantine),
    "stream_dedup_snapshots": make_job_factory(consumers.UniqueSnapshots),
    "stream_latest_values": make_job_factory(consumers.LatestValues),
    "stream_window_stats": make_job_factory(derived.WindowStats),
    "stream_counter_rates": make_job_factory(derived.CounterRates),
    "stream_heap_alerts": make_job_factory(derived.HeapAlerts),
    "stream_publisher_sessions": make_job_factory(derived.PublisherSessions),
    "stream_periodic_snapshots": make_job_factory(TickSampler),
    "history_then_live_table": with_history,
    "stream_baseline_deviation": with_baselines,
    "decode_with_history_schema": with_learned_fields,
    "snapshot_publish_stream": lambda inputs, folder: Publisher(
        inputs.spark, folder, JOB, FolderTopic(f"{folder}/topic")
    ),
    "stream_align_wide": lambda inputs, folder: TargetTable(
        inputs.spark, folder, filter_by_job(inputs.series, JOB), STATUS_METRICS
    ),
}
INPUT_OVERRIDES = {
    "snapshot_publish_stream": "instant_responses",
    "stream_periodic_snapshots": "metric_samples",
    "stream_align_wide": "metric_samples",
}
RESULT_OVERRIDES = {
    "decode_with_history_schema": lambda job: job.values(),
    "snapshot_publish_stream": lambda job: summarize_messages(job.result()),
    "stream_periodic_snapshots": lambda job: job.finish().result(),
}


def delete_last_commit(folder):
    commits_dir = Path(folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def outcomes(request, spark, fleet, fleet_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(name):
        table = INPUT_OVERRIDES.get(name, "snapshot_messages")
        input_dir = root / name
        folder = f"{root}/{name}/job"
        rows = random.Random(name).sample(fleet[table], len(fleet[table]))
        for part in range(N_PARTS):
            write_table(input_dir, table, rows[part::N_PARTS], part)
            stream = Inputs(spark, input_dir).stream(table)
            stream = filter_by_topic(stream) if table == "snapshot_messages" else stream
            job = JOB_FACTORIES[name](Inputs(spark, fleet_dir), folder).catch_up(stream)
            if part == 1:
                delete_last_commit(folder)
        result = RESULT_OVERRIDES.get(name, type(job).result)(job.catch_up(stream))
        assert assert_matches_sql(result, load_statement(name), fleet_dir) > 0

    yield from run_cases_concurrently(request, run_case)


def deliver_payloads(spark, folder, part, payloads):
    """Write payloads keyed by offset as messages, and return a stream of all messages written so far."""
    write_table(
        folder,
        "snapshot_messages",
        [message_row(*message) for message in payloads.items()],
        part,
    )
    return Inputs(spark, folder).stream("snapshot_messages")


def test_late_snapshot_merges_two_sessions(spark, tmp_path):
    job = derived.PublisherSessions(spark, f"{tmp_path}/job")
    job.catch_up(
        deliver_payloads(
            spark,
            tmp_path,
            0,
            {1: {"timestamp": epoch(3570)}, 2: {"timestamp": epoch(3630)}},
        )
    )
    assert job.result().count() == 2
    job.catch_up(
        deliver_payloads(spark, tmp_path, 1, {3: {"timestamp": epoch(3600)}, 4: "{}"})
    )
    assert_rows_equal(job.result(), [(1, at(3570), at(3630), 3, 3)])


def test_io_per_message_is_independent_of_episode_count(spark, tmp_path, monkeypatch):
    scanned_dfs, original_scan = [], Table._scan

    def spy_scan(table, state, segments):
        scanned_dfs.append(original_scan(table, state, segments))
        return scanned_dfs[-1]

    def count_rows_read_and_written(n_episodes):
        folder = tmp_path / str(n_episodes)
        history = {n: {"timestamp": epoch(-n * 600)} for n in range(n_episodes)}
        job = derived.PublisherSessions(spark, f"{folder}/job").catch_up(
            deliver_payloads(spark, folder, 0, history)
        )
        with monkeypatch.context() as patch:
            # An upsert returns a scan of the rows it wrote, so this counts both reads and writes.
            patch.setattr(Table, "_scan", spy_scan)
            job.catch_up(
                deliver_payloads(
                    spark, folder, 1, {-1: {"timestamp": epoch(38 * 3600)}}
                )
            )
        assert job.result().count() == n_episodes + 1
        return sum(scanned_dfs.pop().count() for _ in range(len(scanned_dfs)))

    assert count_rows_read_and_written(500) == count_rows_read_and_written(5)


def test_batch_with_late_and_new_messages_does_not_rewrite_intervening_sessions(
    spark, tmp_path
):
    history = {n: {"timestamp": epoch(-n * 600)} for n in range(500)}
    job = derived.PublisherSessions(spark, f"{tmp_path}/job").catch_up(
        deliver_payloads(spark, tmp_path, 0, history)
    )
    job.catch_up(
        deliver_payloads(
            spark,
            tmp_path,
            1,
            {-1: {"timestamp": epoch(10)}, -2: {"timestamp": epoch(10 - 490 * 600)}},
        )
    )
    assert_rows_equal(
        job.result().groupBy(job.result().columns[3]).count(), [(1, 498), (2, 2)]
    )
    assert 2 <= job.episodes.read().filter("batch_id = 1").count() <= 16


def test_late_low_heap_reading_retracts_alert(spark, tmp_path):
    def make_heap_payload(seconds, used_bytes):
        return {
            "timestamp": epoch(seconds),
            "jvm_heap_used_bytes": str(used_bytes),
            "jvm_heap_limit_bytes": "100",
        }

    job = derived.HeapAlerts(spark, f"{tmp_path}/job")
    job.catch_up(
        deliver_payloads(
            spark,
            tmp_path,
            0,
            {
                1: make_heap_payload(-30, 81),
                2: make_heap_payload(30, 95),
                3: make_heap_payload(40, 90),
            },
        )
    )
    assert_rows_equal(job.result(), [(1, at(-30), at(30), at(40), 0.95)])
    job.catch_up(deliver_payloads(spark, tmp_path, 1, {4: make_heap_payload(0, 80)}))
    assert job.result().isEmpty()


def test_inferred_schema_persists_across_restart_with_different_history(
    spark, tmp_path
):
    def create_job(metric, value_text):
        samples = [sample_row(1, 0, value_text)]
        series = [series_row(1, metric)]
        history = make_df(spark, "metric_samples", samples), make_df(
            spark, "metric_series", series
        )
        return consumers.WideTable.from_history(str(tmp_path), *history, JOB)

    assert create_job("up", "1").fields == create_job("other", "text").fields


def test_dead_letters_preserve_raw_payload(spark, tmp_path):
    job = consumers.Quarantine(spark, f"{tmp_path}/job")
    job.catch_up(
        deliver_payloads(
            spark, tmp_path, 0, {1: {"timestamp": epoch(0)}, 2: b"\xff\xfe"}
        )
    )
    assert_rows_equal(job.accepted.read().select("msg_offset"), [(1,)])
    assert_rows_equal(
        job.dead_letters.read().select("payload", "reason"), [(b"\xff\xfe", "not_utf8")]
    )


def test_samples_beyond_allowed_lateness_go_to_side_table(spark, tmp_path):
    samples = [
        sample_row(1, 0, "in time", delay=600),
        sample_row(1, 15, "late", delay=600.001),
    ]
    write_table(tmp_path, "metric_samples", samples)
    sampler = TickSampler(spark, f"{tmp_path}/job").catch_up(
        Inputs(spark, tmp_path).stream("metric_samples")
    )
    assert_rows_equal(sampler.too_late.read().select("value_text"), [("late",)])
    assert_rows_equal(
        sampler.finish().result(),
        [(1, at(tick), at(0), "in time") for tick in range(0, 300, 10)],
    )


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table snapshot_messages"):
        Inputs(spark, tmp_path).stream("snapshot_messages")


def test_print_stream_writes_batches_to_console(spark, tmp_path, capsys):
    stream = deliver_payloads(spark, tmp_path, 0, {123456: "{}"})
    print_stream(
        stream.select("msg_offset"), f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert "123456" in capsys.readouterr().out
