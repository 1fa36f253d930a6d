"""Tests for watermarked ticks and stale series detection: finalized results, restarts and bounded state."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metricloom import cli
from metricloom.queries.statements import load_statement
from metricloom.sources.inputs import Inputs
from metricloom.sources.topics import FolderTopic
from metricloom.streaming.silences import StaleSeries
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    epoch,
    collect_sorted_rows,
    sample_row,
    series_row,
    write_table,
    write_tables,
)


class SampleFeeder:
    """Append samples to the input stream, restarting the job from its checkpoint on each call."""

    def __init__(self, spark, folder, job, **job_kwargs):
        self.folder = folder
        self.inputs = Inputs(spark, folder)
        self.n_loads = 0
        self.job = lambda: job(spark, f"{folder}/job", **job_kwargs)

    def __call__(self, samples):
        write_table(self.folder, "metric_samples", samples, self.n_loads)
        self.n_loads += 1
        return self.job().catch_up(self.inputs.stream("metric_samples"))

    def finish(self):
        return self.job().finish(self.inputs.stream("metric_samples"))


def select_events(job):
    return job.result().select("series_id", "event_ts", "event", "value_text")


@pytest.mark.parametrize("job, name", [(StaleSeries, "stream_stale_series")])
def test_mid_stream_restarts_do_not_change_result(
    spark, fleet, fleet_dir, tmp_path, job, name
):
    cutoffs = [at(seconds) for seconds in (-200, 300, 43_500, 86_300)]
    loads = defaultdict(list)
    for row in random.Random(3).sample(
        fleet["metric_samples"], len(fleet["metric_samples"])
    ):
        loads[sum((row[4] or row[2]) >= cutoff for cutoff in cutoffs)].append(row)
    feed = SampleFeeder(spark, tmp_path, job)
    for load_index in sorted(loads):
        feed(loads[load_index])
    assert (
        assert_matches_sql(feed.finish().result(), load_statement(name), fleet_dir) > 0
    )


def test_stale_series_is_reported_once_and_evicted_from_state(spark, tmp_path):
    feed = SampleFeeder(spark, tmp_path, StaleSeries)
    feed([sample_row(1, 0, "a"), sample_row(1, 300, "b")])
    job = feed([sample_row(2, 1300, "other")])
    initial_events = [(1, at(0), "live", "a"), (1, at(600), "stale", "b")]
    assert_rows_equal(select_events(job), initial_events)
    assert collect_sorted_rows(job.state().select("series_id")) == [(2,)]

    feed([sample_row(1, 1600, "back")])
    later_events = [
        (2, at(1300), "live", "other"),
        (2, at(1600), "stale", "other"),
        (1, at(1600), "live", "back"),
    ]
    assert_rows_equal(select_events(feed.finish()), initial_events + later_events)


def test_late_sample_fills_gap_despite_clock_skew_in_another_series(spark, tmp_path):
    series_id = 2**62 + 1
    feed = SampleFeeder(spark, tmp_path, StaleSeries)
    feed(
        [
            sample_row(series_id, 0, "a"),
            sample_row(series_id, 600, "c"),
            sample_row(2, 9000, "ahead", delay=-8100),
        ]
    )
    feed([sample_row(series_id, 300, "b", delay=600)])
    expected = [
        (series_id, at(0), "live", "a"),
        (series_id, at(900), "stale", "c"),
        (2, at(9000), "live", "ahead"),
    ]
    assert_rows_equal(select_events(feed.finish()), expected)


def test_watermark_advances_without_samples_and_late_data_warns(spark, tmp_path):
    feed = SampleFeeder(spark, tmp_path, StaleSeries)
    feed([sample_row(1, 0, "a")]).advance(at(300))
    expected = [(1, at(0), "live", "a"), (1, at(300), "stale", "a")]
    assert feed([]).state().isEmpty()
    with pytest.warns(UserWarning, match="after their time was closed"):
        assert_rows_equal(select_events(feed([sample_row(1, 0, "a")])), expected)


def test_high_frequency_series_uses_single_state_row(spark, tmp_path):
    job = SampleFeeder(spark, tmp_path, StaleSeries)(
        [sample_row(1, step / 1000, step) for step in range(50_000)]
    )
    assert collect_sorted_rows(
        job.state().select("first_value_text", "last_value_text")
    ) == [("0", "49999")]


def test_tick_commands_publish_raw_samples_as_snapshots(spark, tmp_path):
    tables = {
        "metric_samples": [sample_row(1, 5, 1)],
        "metric_series": [series_row(1, "up")],
    }
    input_args = ["--input-dir", write_tables(tmp_path / "tables", tables)]
    cli.main(
        [
            "close-ticks",
            *input_args,
            "--output-dir",
            f"{tmp_path}/ticks",
            "--staleness",
            "20s",
            "--finish",
        ]
    )
    for _ in range(2):
        dir_args = [
            "--ticks-dir",
            f"{tmp_path}/ticks",
            "--output-dir",
            f"{tmp_path}/job",
            "--sink",
            f"{tmp_path}/topic",
        ]
        cli.main(["publish-ticks", "--job", "app", *input_args, *dir_args])
    published_df = (
        FolderTopic(f"{tmp_path}/topic")
        .read(spark)
        .select(F.col("payload").cast("string"))
    )
    assert_rows_equal(
        published_df,
        [(f'{{"timestamp":{epoch(tick):.3f},"up":"1"}}',) for tick in (10, 20)],
    )
