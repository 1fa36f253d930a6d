"""Tests for the bucketed store, covering partition pruning and shuffle avoidance."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from metricloom import cli
from metricloom.metrics import HEAP_USED, UP
from metricloom.operators.align import ALIGN_MODES
from metricloom.operators.series import lookback
from metricloom.plans.bucketed import BucketedStore
from metricloom.plans.export import build_store_tables
from metricloom.session import tune_session
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.inputs import Inputs
from tests.support import (
    assert_rows_equal,
    at,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    sample_row,
    series_row,
    write_tables,
)

END, LENGTH = at(44_000), timedelta(hours=12)


@pytest.fixture(scope="module")
def store(spark, fleet_dir, tmp_path_factory):
    """Load the three-day fleet dataset with auto-broadcast disabled to simulate a very large series index."""
    session = tune_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    inputs = Inputs(session, fleet_dir)
    return BucketedStore(session, str(tmp_path_factory.mktemp("it's a store")), 6).load(
        inputs.samples, inputs.series
    )


def get_operators_above_scan(plan):
    """Return the operator names on the path from the store scan to the root of the plan."""
    lines = plan.splitlines()
    (scan_index,) = (
        index for index, line in enumerate(lines) if "metricloom_samples" in line
    )
    operators, depth = [], len(lines[scan_index])
    for line in reversed(lines[: scan_index + 1]):
        match = re.search(r"(?:\*\(\d+\) )?([A-Za-z]\w*)", line)
        if match.start() < depth:
            operators = [*operators, match[1]]
            depth = match.start()
    return operators


def test_lookback_prunes_day_partitions(store):
    plan = get_executed_plan(store.lookback(END, LENGTH))
    assert store.samples().select("day").distinct().count() == 3
    assert re.findall(r"/day=([0-9-]+)", plan) == ["2025-03-02"]
    assert "(1 paths)" in plan and "GreaterThanOrEqual(ts," in plan


def test_align_pair_avoids_shuffle(store):
    plan = get_executed_plan(store.align_pair("app", HEAP_USED, UP, END, LENGTH))
    assert "Bucketed: true" in plan and "In(metric," in plan
    assert "Exchange" not in plan and "Join" not in plan


def test_first_series_aggregates_before_shuffle(store):
    operators = get_operators_above_scan(
        get_executed_plan(store.first_series(END, LENGTH))
    )
    assert any(
        "Aggregate" in operator for operator in operators[: operators.index("Exchange")]
    )
    assert not any("Join" in operator for operator in operators)


@pytest.mark.parametrize("mode", ALIGN_MODES)
def test_export_joins_and_aligns_without_shuffling_samples(store, fleet_dir, mode):
    aligned_df, _ = store.tables("app", END, LENGTH, mode)._aligned(F.lit(True))
    operators = get_operators_above_scan(get_executed_plan(aligned_df))
    assert (
        "SortMergeJoin" in operators
        and "ObjectHashAggregate" in operators
        and "Exchange" not in operators
    )

    inputs = Inputs(store.spark, fleet_dir)
    expected_df = build_store_tables(
        lookback(inputs.samples, END, LENGTH), inputs.series, "app", mode
    ).rows()
    assert_rows_equal(
        aligned_df, collect_sorted_rows(expected_df.select(aligned_df.columns))
    )


def test_lookup_for_late_and_recent_samples_returns_only_matching_slots(store):
    timestamps = at(-300), at(86_400)
    incoming_keys = [(2, int(ts.timestamp()) // 600, ts.date()) for ts in timestamps]
    existing_df = store._beside(
        make_df(store.spark, "server_id bigint, slot bigint, day date", incoming_keys)
    )
    plan = get_executed_plan(existing_df)
    assert sorted(re.findall(r"/day=([0-9-]+)", plan)) == ["2025-03-01", "2025-03-03"]
    assert "Exchange" not in get_operators_above_scan(plan)
    assert_rows_equal(
        existing_df.select("server_id", "slot", "day").distinct(), incoming_keys
    )


def test_skewed_server_is_distributed_across_all_buckets(spark, tmp_path):
    samples_df = make_df(
        spark,
        "metric_samples",
        [sample_row(1, second, 1) for second in range(0, 86_400, 20)],
    )
    store = BucketedStore(spark, str(tmp_path), 4).load(
        samples_df, make_df(spark, "metric_series", [series_row(1, "up")])
    )
    bucket_sizes = [
        row["count"]
        for row in store.samples().groupBy("_metadata.file_path").count().collect()
    ]
    assert len(bucket_sizes) == 4 and max(bucket_sizes) < 0.4 * sum(bucket_sizes)


def test_store_recovers_table_from_files_and_deduplicates_samples(spark, tmp_path):
    store_path = f"{tmp_path}/store"
    series = [series_row(1, "up")]
    for batch, seconds in enumerate([(-5, 0, 0), (-20, 0, 30)]):
        tables = {
            "metric_samples": [sample_row(n, t, t) for n in (1, 9) for t in seconds],
            "metric_series": series,
        }
        input_dir = write_tables(tmp_path / str(batch), tables)
        cli.main(
            [
                "load-buckets",
                "--input-dir",
                input_dir,
                "--output-dir",
                store_path,
                "--buckets",
                "3",
            ]
        )
        spark.sql(f"DROP TABLE {BucketedStore(spark, store_path).name}")
    options = ["--job", "app", "--store-dir", store_path, "--end", at(30).isoformat()]
    cli.main(["export-buckets", *options, "--output-dir", f"{tmp_path}/csv"])
    assert_rows_equal(
        CsvExport(spark, f"{tmp_path}/csv").server_table(1),
        [(at(t), str(t)) for t in (-20, -5, 0, 30)],
    )
    assert BucketedStore(spark, store_path).samples().count() == 4
    with pytest.raises(ValueError, match="has 3 buckets"):
        BucketedStore(spark, store_path, 8)
