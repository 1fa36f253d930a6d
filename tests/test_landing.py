"""Tests for a file stream that evicts old entries from its seen-files cache, and for its audit of skipped files."""

import os
from pathlib import Path

from metricloom import cli
from metricloom.functions.times import HOUR
from metricloom.sources.inputs import SCHEMAS
from metricloom.sources.landing import LandingFolder
from metricloom.streaming.job import ProjectionJob
from tests.support import assert_rows_equal, epoch, message_row, write_table


def write_landing_file(base_dir, hour, part=None):
    """Write a single-message file and set its modification time to the given hour."""
    part = hour if part is None else part
    write_table(
        base_dir,
        "snapshot_messages",
        [message_row(part, {"timestamp": 1, "up": "1"})],
        part,
    )
    os.utime(
        base_dir / "snapshot_messages.parquet" / f"part-{part:03d}.parquet",
        (epoch(3600 * hour),) * 2,
    )


def get_file_statuses(spark, landing, job):
    return {
        int(Path(row.file).stem[-3:]): row.status
        for row in landing.audit(spark, job.checkpoint).collect()
    }


def test_stream_tracks_only_files_within_max_file_age(spark, tmp_path):
    landing = LandingFolder(
        f"{tmp_path}/snapshot_messages.parquet", SCHEMAS["snapshot_messages"], 2 * HOUR
    )
    job = ProjectionJob(spark, f"{tmp_path}/job", lambda df: df.select("msg_offset"))
    seen_file_counts = []
    for hours in (range(5), range(5, 40)):
        for hour in hours:
            write_landing_file(tmp_path, hour)
        query = job.start(landing.stream(spark))
        query.awaitTermination()
        seen_file_counts.append(
            query._jsq.streamingQuery().sources().head().seenFiles().size()
        )
    assert seen_file_counts == [3, 3]
    assert_rows_equal(job.result(), [(hour,) for hour in range(40)])
    assert get_file_statuses(spark, landing, job) == {
        hour: "forgotten" if hour < 37 else "remembered" for hour in range(40)
    }


def test_file_older_than_max_file_age_is_reported_and_can_be_redelivered(
    spark, tmp_path
):
    base_dir = tmp_path / "odd name%"
    landing = LandingFolder(
        f"{base_dir}/snapshot_messages.parquet", SCHEMAS["snapshot_messages"], 2 * HOUR
    )
    job = ProjectionJob(spark, f"{tmp_path}/job", lambda df: df.select("msg_offset"))
    write_landing_file(base_dir, 10)
    assert get_file_statuses(spark, landing, job) == {10: "waiting"}
    job.catch_up(landing.stream(spark))
    write_landing_file(base_dir, 7)
    write_landing_file(base_dir, 8)
    assert get_file_statuses(spark, landing, job) == {
        7: "missed",
        8: "waiting",
        10: "remembered",
    }
    assert_rows_equal(job.catch_up(landing.stream(spark)).result(), [(8,), (10,)])

    landing.deliver(landing.missed_rows(spark, job.checkpoint))
    assert_rows_equal(job.catch_up(landing.stream(spark)).result(), [(7,), (8,), (10,)])


def test_consume_command_reports_skipped_files(spark, tmp_path, capsys):
    for hour in (10, 3):
        write_landing_file(tmp_path, hour)
        source_args = [
            "--source",
            f"{tmp_path}/snapshot_messages.parquet",
            "--horizon",
            "6h",
        ]
        cli.main(
            [
                "consume",
                "--into",
                "long",
                *source_args,
                "--output-dir",
                f"{tmp_path}/job",
            ]
        )
    (line,) = (
        line
        for line in capsys.readouterr().err.splitlines()
        if "behind the horizon" in line
    )
    assert line.endswith("part-003.parquet")
