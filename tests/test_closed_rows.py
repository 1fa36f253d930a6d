"""Tests for the watermarked history export: finalized rows, restarts, column changes and bounded state."""

import random

import pytest

from metricloom import cli
from metricloom.operators.align import ALIGN_MODES
from metricloom.plans.export import build_store_tables
from metricloom.sources.layout_csv import LayoutCsvExport
from metricloom.streaming.closed_rows import ClosedRows
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    collect_sorted_rows,
    sample_row,
    series_row,
    write_tables,
)
from tests.test_event_time import SampleFeeder

SERIES = [series_row(1, "heap"), series_row(2, "load"), series_row(3, "up")]


def choose_job_columns(job, seconds, *series_ids):
    history_df = make_df(
        job.spark,
        "metric_samples",
        [sample_row(series_id, 0, 0) for series_id in series_ids],
    )
    return job.choose_columns(
        history_df, make_df(job.spark, "metric_series", SERIES), "app", at(seconds)
    )


@pytest.mark.parametrize("mode", ALIGN_MODES)
def test_finalized_rows_match_batch_export_with_bounded_state(spark, tmp_path, mode):
    rng = random.Random(5)
    feed = SampleFeeder(spark, tmp_path, ClosedRows, mode=mode)
    scrapes = [
        [sample_row(n, t, t + n) for n in rng.choices([1, 2, 3], k=4)]
        for t in range(0, 7200, 15)
    ]
    choose_job_columns(feed.job(), 0, 1, 2, 3)
    state_sizes = [
        feed(sum(scrapes[start : start + 240], [])).state().count()
        for start in (0, 240)
    ]
    # State holds 11 minutes of scrapes, inclusive of both endpoints.
    assert state_sizes == [45, 45]
    store_dfs = make_df(spark, "metric_samples", sum(scrapes, [])), make_df(
        spark, "metric_series", SERIES
    )
    assert_rows_equal(
        feed.finish().rows(),
        collect_sorted_rows(build_store_tables(*store_dfs, "app", mode).rows()),
    )


def test_late_sample_completes_row_with_old_columns_after_column_change(
    spark, tmp_path
):
    feed = SampleFeeder(spark, tmp_path, ClosedRows)
    choose_job_columns(feed.job(), 0, 1, 3)
    assert (
        feed(
            [
                sample_row(3, -1, "too early"),
                sample_row(1, 10, "a"),
                sample_row(2, 10, "b"),
            ]
        )
        .rows()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="only hold from later on"):
        choose_job_columns(feed.job(), 10, 1, 2, 3)
    choose_job_columns(choose_job_columns(feed.job(), 20, 2, 3), 20, 1)

    late_samples = [
        sample_row(3, 10, "c", delay=600),
        sample_row(3, 11, "too late", delay=601),
    ]
    future_sample = sample_row(3, 99_000, "from the future", delay=-98_000)
    feed(
        [
            *late_samples,
            future_sample,
            *(sample_row(n, 20, text) for n, text in ((1, "d"), (2, "e"), (3, "f"))),
        ]
    )
    job = feed.finish()
    expected = [
        (at(10), ["heap", "up"], ["a", "c"]),
        (at(20), ["load", "up"], ["e", "f"]),
    ]
    assert_rows_equal(job.rows().select("ts", "metrics", "cells"), expected)
    assert_rows_equal(
        job.tables(at(0)).of_server(1).select("ts", "heap"), [(at(10), "a")]
    )
    assert collect_sorted_rows(job._open_columns().select("metric")) == [
        ("load",),
        ("up",),
    ]
    with pytest.raises(KeyError):
        job.tables(at(5))


def test_job_without_columns_fails_to_start(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no columns"):
        SampleFeeder(spark, tmp_path, ClosedRows)([sample_row(1, 0, 0)])


def test_close_rows_output_can_be_exported_as_csv(spark, tmp_path):
    samples = [
        sample_row(1, -5, "history"),
        sample_row(1, 5, "live"),
        sample_row(3, 5, "no column yet"),
    ]
    input_dir = write_tables(
        tmp_path / "tables", {"metric_samples": samples, "metric_series": SERIES}
    )
    dir_args = ["--input-dir", input_dir, "--output-dir", f"{tmp_path}/job"]
    cli.main(
        [
            "close-rows",
            "--job",
            "app",
            *dir_args,
            "--since",
            at(0).isoformat(),
            "--finish",
        ]
    )
    csv_export = LayoutCsvExport(spark, f"{tmp_path}/csv")
    csv_export.write(ClosedRows(spark, f"{tmp_path}/job").tables())
    assert_rows_equal(
        csv_export.rows().select("ts", "metrics", "cells"),
        [(at(5), ["heap"], ["live"])],
    )
