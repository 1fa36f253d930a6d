"""Tests for collecting consumer ingestion metrics in a single pass over each batch."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from metricloom import cli
from metricloom.operators.fields import Field, collect_fields
from metricloom.operators.snapshots import filter_by_topic
from metricloom.queries.statements import load_statement
from metricloom.sources.inputs import Inputs
from metricloom.streaming.health import COUNT_COLUMNS, MonitoredConsumer
from metricloom.streaming.job import print_stream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    message_row,
    run_sql,
    write_table,
)

FIELDS = [Field("up", "int"), Field("intake", "string")]
# Synthetic payloads, some intentionally malformed.
PAYLOADS = [
    {"timestamp": 1, "up": "1", "UP": "1"},
    {"up": str(2**31), "intake": "x"},
    {},
    '{"up": "1"',
    None,
    "[1]",
]
MESSAGES = [message_row(offset, payload) for offset, payload in enumerate(PAYLOADS)]
EXPECTED_LOG_ENTRY = (at(0), 6, 3, 2, 1, 1, 2)


def test_counts_are_collected_in_same_pass_as_write(spark, tmp_path):
    write_table(tmp_path, "snapshot_messages", MESSAGES)
    job = MonitoredConsumer(spark, f"{tmp_path}/job", FIELDS)
    reports = []
    with job.reporting(lambda batch_id, counts: reports.append((batch_id, counts))):
        query = job.start(Inputs(spark, tmp_path).stream("snapshot_messages"))
        query.awaitTermination()
    # Spark adds to numInputRows on every scan of the batch, so a second pass would inflate it.
    assert query.lastProgress.numInputRows == len(MESSAGES)
    assert reports == [(0, dict(zip(COUNT_COLUMNS, EXPECTED_LOG_ENTRY[1:])))]
    assert_rows_equal(job.result(), [EXPECTED_LOG_ENTRY])
    assert_rows_equal(
        job.table().filter("msg_offset < 2").select("up", "intake_"),
        [(1, None), (None, "x")],
    )


def test_health_log_is_independent_of_batch_boundaries(spark, fleet_dir, tmp_path):
    inputs = Inputs(spark, fleet_dir)
    job = MonitoredConsumer(
        spark, str(tmp_path), collect_fields(inputs.declared_fields)
    )
    for batch_id in (0, 1, 1, 2):
        job.process(
            job.transform(
                filter_by_topic(inputs.messages).filter(f"msg_offset % 2 = {batch_id}")
            ),
            batch_id,
        )
    assert (
        assert_matches_sql(
            job.result(), load_statement("consumer_health_log"), fleet_dir
        )
        > 2
    )
    assert job.table().count() == filter_by_topic(inputs.messages).count()


def test_failure_between_row_and_log_writes_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    job = MonitoredConsumer(spark, str(tmp_path), FIELDS)
    write_parquet = DataFrameWriter.parquet
    batch_df = job.transform(make_df(spark, "snapshot_messages", MESSAGES))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda self, path: (
                1 / 0 if path[-3:] == "log" else write_parquet(self, path)
            ),
        )
        job.process(batch_df, 0)
    assert job.table().isEmpty() and job.result().isEmpty()
    job.process(batch_df, 0)
    assert job.table().count() == len(MESSAGES)
    assert_rows_equal(job.result(), [EXPECTED_LOG_ENTRY])


def test_decode_monitored_prints_counts_per_batch(spark, fleet_dir, tmp_path, capsys):
    source, schema_dir = (
        f"{fleet_dir}/snapshot_{name}.parquet" for name in ("messages", "fields")
    )
    cli.main(
        [
            "decode-monitored",
            "--source",
            source,
            "--schema-dir",
            schema_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    expected_log = run_sql(load_statement("consumer_health_log"), fleet_dir).to_pydict()
    assert json.loads(capsys.readouterr().out) == {
        "batch": 0,
        **{name: sum(expected_log[name]) for name in COUNT_COLUMNS},
    }


def test_console_sink_counts_and_previews_batch_in_single_pass(spark, tmp_path, capsys):
    for part in range(5):
        write_table(tmp_path, "snapshot_messages", MESSAGES, part)
    query = print_stream(
        Inputs(spark, tmp_path).stream("snapshot_messages"),
        f"{tmp_path}/checkpoint",
        n_rows=4,
    )
    query.awaitTermination()
    assert "Batch 0: 30 rows, 26 not shown" in capsys.readouterr().out
    assert query.lastProgress.numInputRows == 30
