"""Test output tables: overwrites, upserts, replayed batches and failed writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from metricloom import session
from metricloom.sources.files import CommitLog
from metricloom.sources.tables import COMPACTION_FAN_IN, Table
from tests.support import assert_rows_equal, make_df

ROWS_SCHEMA = "key string, day date, n bigint"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def add_up(rows):
    return rows.groupBy("key", "day").agg(F.sum("n").alias("n"))


def test_replace_overwrites_only_matching_day_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), day="day")
    table.replace(
        make_df(
            spark, ROWS_SCHEMA, [("a", MONDAY, 1), ("a", TUESDAY, 2), ("b", TUESDAY, 3)]
        )
    )
    table.replace(make_df(spark, ROWS_SCHEMA, [("c", TUESDAY, 4)]))
    assert_rows_equal(table.read(), [("a", MONDAY, 1), ("c", TUESDAY, 4)])
    assert_rows_equal(table.read([MONDAY]), [("a", MONDAY, 1)])


def test_upsert_merges_rows_and_is_idempotent_on_replay(spark, tmp_path):
    table = Table(spark, str(tmp_path), day="day", merge=add_up)
    batch = make_df(spark, ROWS_SCHEMA, [("a", MONDAY, 1), (None, TUESDAY, 1)])
    n_batches = COMPACTION_FAN_IN + 2
    for batch_id in range(n_batches):
        table.upsert(batch, batch_id)
    assert_rows_equal(
        table.upsert(batch, n_batches - 1), [("a", MONDAY, 1), (None, TUESDAY, 1)]
    )
    assert_rows_equal(
        table.read(), [("a", MONDAY, n_batches), (None, TUESDAY, n_batches)]
    )
    assert len(table.unused_folders()) == COMPACTION_FAN_IN
    with pytest.raises(ValueError, match="out of turn"):
        table.upsert(batch, 0)


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path), day="day", merge=add_up)
    batch = make_df(spark, ROWS_SCHEMA, [("a", MONDAY, 1), ("b", TUESDAY, 1)])
    table.upsert(batch, 0)
    table.upsert(batch, 1)
    table.compact([MONDAY])
    table.upsert(batch, 1)
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert_rows_equal(table.read(), [("a", MONDAY, 2), ("b", TUESDAY, 2)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = make_df(spark, ROWS_SCHEMA, [("a", MONDAY, 1)])
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(df.withColumn("n", F.raise_error("lost executor").cast("bigint")))
    assert_rows_equal(table.read(), [("a", MONDAY, 1)])


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_conflicting_commit_raises(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(1, 7):
        previous_commit = log.latest()
        assert (
            log.commit({"by": "first"}, previous_commit)
            == log.latest()
            == {"by": "first", "version": version}
        )
    with pytest.raises(FileExistsError):
        log.commit({"by": "second"}, previous_commit)


def test_staged_rows_are_written_to_shared_folder_and_deleted_on_exit(spark):
    with session.staged(
        make_df(spark, ROWS_SCHEMA, [("a", MONDAY, 1)]), "test"
    ) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists() and staged_file.is_relative_to(
            session.get_shared_folder(spark).removeprefix("file:")
        )
    assert not staged_file.parent.exists()


def test_tune_session_preserves_explicit_config(spark):
    new_session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert session.tune_session(new_session).conf.get(key) == "true"
    new_session.conf.set(key, "false")
    assert session.tune_session(new_session).conf.get(key) == "false"
