"""End-to-end jobs that combine the exporter, publisher, sample store and consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.snapshots import (
    SNAPSHOT_ID,
    filter_by_topic,
    summarize_messages,
)
from metricloom.plans.export import DailyExports, export_responses
from metricloom.plans.ingest import FolderArchive
from metricloom.plans.publish import publish_responses
from metricloom.plans.refresh import Refresher
from metricloom.plans.repair import SnapshotHistory
from metricloom.queries.settings import JOB, open_inputs
from metricloom.session import run_writes_concurrently, new_work_folder
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.tables import Table
from metricloom.sources.topics import FolderTopic


def export_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored day to CSV folders, then ingest them into a long-format archive using only those files."""
    inputs = open_inputs(spark, data_dir)
    work_dir = new_work_folder(spark, "ingest")
    exports = DailyExports(spark, f"{work_dir}/exports")
    archive = FolderArchive(spark, f"{work_dir}/archive")
    exports.backfill(inputs.samples, inputs.series, JOB)
    archive.load_exports(exports.folders())
    return archive.read()


def own_series_export_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and publish each response's first series within the job, and count the values this recovers."""
    inputs = open_inputs(spark, data_dir)
    work_dir = new_work_folder(spark, "own-series")
    catalogs = inputs.catalog_responses
    topic = FolderTopic(f"{work_dir}/topic")
    strategy = "first_in_job"
    run_writes_concurrently(
        spark,
        lambda: export_responses(
            catalogs, inputs.range_responses, JOB, f"{work_dir}/export", series=strategy
        ),
        lambda: publish_responses(
            inputs.instant_responses,
            JOB,
            topic,
            catalog_responses=catalogs,
            reports=f"{work_dir}/reports",
            series=strategy,
        ),
    )
    export = CsvExport(spark, f"{work_dir}/export")
    rescued = (
        export.report("rescued")
        .groupBy("server_id")
        .agg(F.collect_list("column_no").alias("rescued"))
    )
    rows = export.rows().join(
        export.columns().join(rescued, "server_id", "left"), "server_id"
    )
    non_null_rescued = F.filter(
        "rescued", lambda column_no: F.get("cells", column_no - 1).isNotNull()
    )
    exported = rows.select(
        F.lit("export").alias("kind"),
        "server_id",
        "ts",
        _format_pairs(F.col("column_names"), F.col("cells")).alias("pairs"),
        F.array_size(non_null_rescued).alias("n_rescued"),
    )
    rescued = (
        Table(spark, f"{work_dir}/reports/rescued")
        .read()
        .groupBy("server_id", "tick")
        .count()
    )
    messages = summarize_messages(topic.read(spark)).join(
        rescued, ["server_id", "tick"], "left"
    )
    published = messages.select(
        F.lit("snapshot"), "server_id", "tick", "pairs", F.col("count").cast("int")
    )
    return exported.union(published).fillna({"n_rescued": 0})


def late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay samples in arrival order, re-export the days affected by each batch, and return the load history."""
    inputs = open_inputs(spark, data_dir)
    exporter = Refresher(spark, new_work_folder(spark, "refresh"), JOB)
    exporter.replay(inputs.samples, inputs.series)
    return exporter.history()


def snapshot_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer's snapshots, with gaps backfilled from the stored samples."""
    inputs = open_inputs(spark, data_dir)
    history = SnapshotHistory(spark, new_work_folder(spark, "snapshot-history"))
    history.repair(filter_by_topic(inputs.messages), inputs.samples, inputs.series, JOB)
    entries = history.read().withColumn(
        "entries", F.sort_array(F.map_entries("values"))
    )
    pairs = _format_pairs(F.col("entries.key"), F.col("entries.value"))
    return entries.select(
        *SNAPSHOT_ID,
        "source",
        F.size("entries").alias("n_metrics"),
        pairs.alias("pairs"),
    )


def _format_pairs(names: Column, texts: Column) -> Column:
    """Format the arrays as comma-separated ``name=text`` pairs, skipping null texts."""
    return F.array_join(
        F.zip_with(names, texts, lambda name, text: F.concat(name, F.lit("="), text)),
        ",",
    )
