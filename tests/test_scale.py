"""Test the query plan properties that the jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from metricloom.metrics import CPU_LOAD, HEAP_USED, THREADS
from metricloom.models.trends import compute_anomaly_scores
from metricloom.operators.align import align
from metricloom.operators.named import NamedTables
from metricloom.operators.rates import rollup
from metricloom.operators.series import enrich_samples
from metricloom.queries import messages, models, reports, scans, selections
from metricloom.session import materialize, tune_session
from tests.support import data_dir, make_df

N_ROWS = 90_000
N_PARTITIONS = 16


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_no_skew(df):
    # Hash every column so the optimizer cannot prune the columns and the work that computes them.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("count"), F.max(F.hash(*df.columns))
    )
    sizes = [partition["count"] for partition in partition_stats.collect()]
    assert max(sizes) < 2 * sum(sizes) / N_PARTITIONS


def scored_snapshots(rows):
    values = (
        F.hash("id", F.lit(name)).cast("string").alias(name)
        for name in (CPU_LOAD, HEAP_USED, THREADS)
    )
    payload = F.to_json(F.struct(F.col("id").alias("timestamp"), *values))
    envelope = {
        "partition_no": F.lit(0),
        "msg_offset": F.col("id"),
        "broker_ts": F.now(),
    }
    return compute_anomaly_scores(
        rows.withColumns({**envelope, "payload": payload.cast("binary")})
    )


def named_cells(rows):
    cells = rows.select(
        "server_id",
        F.timestamp_seconds("id").alias("ts"),
        F.array(F.xxhash64("id")).alias("cells"),
    )
    columns = rows.select(
        "server_id", F.lit("m").alias("metric"), F.lit(1).alias("column_no")
    ).distinct()
    return NamedTables.of(materialize(cells, "cells"), columns).of_fleet()


@pytest.fixture
def cluster(spark):
    """Return a session that plans small tables the way a cluster plans large ones."""
    session = tune_session(spark.newSession())
    settings = {
        "spark.sql.shuffle.partitions": N_PARTITIONS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def test_align_uses_one_shuffle_and_no_join(spark):
    cells = make_df(
        spark,
        "server_id bigint, ts timestamp, column_no int, n_columns int, value_text string",
        [],
    )
    plan = get_physical_plan(align(materialize(cells, "cells")))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query", [scans.range_scan, scans.instant_scan, reports.catalog_changes]
)
def test_each_body_is_parsed_once(spark, query):
    assert get_physical_plan(query(spark, data_dir("sf0.001"))).count("from_json(") == 1


def test_scan_pushes_down_time_filters_and_prunes_columns(cluster):
    plan = get_physical_plan(selections.first_series(cluster, data_dir("sf0.001")))
    [scan] = (line for line in plan.splitlines() if "metric_samples" in line)
    assert "GreaterThanOrEqual(ts" in scan and "LessThanOrEqual(ts" in scan
    assert "value_text" not in scan and "received_at" not in scan


@pytest.mark.parametrize(
    "query", [reports.late_sample_report, models.smoothed_cpu_load]
)
def test_samples_are_not_rescanned_after_materialization(cluster, query):
    assert "metric_samples" not in get_physical_plan(
        query(cluster, data_dir("sf0.001"))
    )


def test_bloom_filter_drops_unselected_series_before_shuffle(cluster):
    cluster.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    assert "might_contain" in get_physical_plan(
        selections.align_pair(cluster, data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "query",
    [
        messages.json_encode,
        messages.typed_snapshot,
        reports.gc_overhead_top,
        reports.process_restarts,
        reports.snapshot_changes,
        reports.snapshot_history_reconcile,
        selections.latest_as_of,
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_or_single_partition(cluster, query):
    plan = get_physical_plan(query(cluster, data_dir("sf0.001")))
    assert not re.findall(
        "Python|InArrow|InPandas|Broadcast|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize("operator", [scored_snapshots, named_cells])
def test_skewed_server_is_spread_across_partitions(cluster, operator):
    df = cluster.range(N_ROWS, numPartitions=N_PARTITIONS)
    row_id = F.col("id")
    assert_no_skew(
        operator(
            df.withColumn(
                "server_id", F.when(row_id % 3 == 0, 0).otherwise(F.floor(row_id / 200))
            )
        )
    )
