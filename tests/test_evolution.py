"""Tests for schema evolution: adding columns and widening types during streaming ingestion."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metricloom import cli
from metricloom.operators import evolution
from metricloom.operators.snapshots import filter_by_topic
from metricloom.queries.statements import load_statement
from metricloom.sources.inputs import Inputs
from metricloom.streaming.evolving import EvolvingTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    make_df,
    message_row,
    write_table,
)


def consume_payloads(spark, base_dir, part, payloads):
    """Append the payloads to the source, restart the consumer and return its table."""
    rows = [
        message_row(100 * part + n, payload, arrival=part)
        for n, payload in enumerate(payloads)
    ]
    write_table(base_dir, "snapshot_messages", rows, part)
    source = f"{base_dir}/snapshot_messages.parquet"
    cli.main(
        [
            "consume",
            "--into",
            "evolving",
            "--source",
            source,
            "--output-dir",
            f"{base_dir}/job",
        ]
    )
    return EvolvingTable(spark, f"{base_dir}/job")


def test_restart_adds_and_widens_fields_and_preserves_existing_values(spark, tmp_path):
    job = consume_payloads(
        spark,
        tmp_path,
        0,
        [{"heap": "007", "load": "0.50", "up": "1"}, {"heap": str(2**63 - 1)}, "cut{"],
    )
    assert job.table().dtypes[5:] == [
        ("heap", "bigint"),
        ("load", "double"),
        ("up", "bigint"),
    ]
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("job/batches/**/*.parquet")
    }

    job = consume_payloads(spark, tmp_path, 1, [{"heap": "NaN", "UP": "2"}])
    assert job.table().dtypes[5:] == [
        ("heap", "double"),
        ("load", "double"),
        ("up", "bigint"),
        ("UP_", "bigint"),
    ]
    assert_rows_equal(
        job.table().select("heap", "up", "UP_"),
        [(7.0, 1, None), (2.0**63, None, None), (math.nan, None, 2)],
    )

    consume_payloads(spark, tmp_path, 2, [{"heap": "5"}])
    job = consume_payloads(spark, tmp_path, 3, [{"heap": "full", "load": ""}])
    raw_values = [
        ("007", "0.50"),
        (str(2**63 - 1), None),
        ("NaN", None),
        ("5", None),
        ("full", ""),
    ]
    assert_rows_equal(job.table("heap", "load").select("heap", "load"), raw_values)
    type_changes = [
        (1, "heap", None, "bigint"),
        (2, "heap", "bigint", "double"),
        (3, "heap", "double", "string"),
    ]
    assert_rows_equal(
        job.versions().filter("field_name in ('heap', 'UP')"),
        [*type_changes, (2, "UP", None, "bigint")],
    )
    assert original_mtimes and original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }


def test_table_is_independent_of_message_order_batch_boundaries_and_replays(
    spark, fleet_dir, tmp_path
):
    job = EvolvingTable(spark, str(tmp_path))
    messages_df = filter_by_topic(Inputs(spark, fleet_dir).messages)
    for batch_id, bucket_filter in ((0, "= 0"), (1, "= 1"), (1, "= 1"), (2, "> 1")):
        job.process(
            job.transform(
                messages_df.filter(f"pmod(hash(msg_offset), 90) {bucket_filter}")
            ),
            batch_id,
        )
    assert_matches_sql(
        job.values(), load_statement("stream_schema_evolution"), fleet_dir
    )
    with pytest.raises(ValueError, match="out of turn"):
        job.process(job.transform(messages_df), 0)


def test_batch_failing_after_schema_write_stays_uncommitted_and_is_retried(
    spark, tmp_path, monkeypatch
):
    job = consume_payloads(spark, tmp_path, 0, [{"up": "1"}])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(evolution, "to_stored", lambda *args: 1 / 0)
        consume_payloads(spark, tmp_path, 1, [{"up": "0.5"}])
    assert_rows_equal(job.fields().select("field_type"), [("bigint",)])
    assert_rows_equal(
        consume_payloads(spark, tmp_path, 2, []).table().select("up"), [(1.0,), (0.5,)]
    )


def test_sparse_keys_are_table_columns_but_not_parquet_columns(spark, tmp_path):
    wide_payload = {f"key'{i}": str(i) for i in range(3000)}
    messages = [
        message_row(0, wide_payload),
        *(message_row(n, {"up": "1"}) for n in range(1, 20)),
    ]
    job = EvolvingTable(spark, str(tmp_path))
    for batch_id, rows in enumerate([messages, [message_row(20, {"key'7": "1.5"})]]):
        job.process(job.transform(make_df(spark, "snapshot_messages", rows)), batch_id)
    assert pq.read_table(f"{job.batches.finished(0)}/rows").num_columns == 8
    assert job.values().count() == 3000 + 19 + 1
    assert_rows_equal(
        job.table("key'7").dropna(subset="key'7").select("msg_offset", "key'7"),
        [(0, 7.0), (20, 1.5)],
    )
    assert (
        "rare"
        not in get_executed_plan(job.table("up").select("up")).split("ReadSchema")[1]
    )
    with pytest.raises(KeyError):
        job.table("never_sent")
