"""Queries that write wide CSV exports, audit their data loss, and read existing exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.named import KEY_COLUMNS
from metricloom.plans.archive import ExportArchive, import_export_lines
from metricloom.plans.export import (
    DailyExports,
    export_responses,
    read_export_rows,
    export_store,
    build_response_tables,
    build_store_tables,
)
from metricloom.plans.slices import export_slices
from metricloom.queries.settings import (
    JOB,
    STORE_END,
    get_last_day_samples,
    open_inputs,
)
from metricloom.reports.export_loss import (
    summarize_chain_losses,
    summarize_first_series_losses,
)
from metricloom.session import new_work_folder
from metricloom.sources.layout_csv import LayoutCsvExport


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each server's day of responses as a wide CSV table, and read the rows back."""
    inputs = open_inputs(spark, data_dir)
    output = new_work_folder(spark, "export")
    return read_export_rows(
        export_responses(inputs.catalog_responses, inputs.range_responses, JOB, output)
    )


def history_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with named columns from each server's day of responses and return its cells, writing no export."""
    inputs = open_inputs(spark, data_dir)
    return build_response_tables(
        inputs.catalog_responses, inputs.range_responses, JOB
    ).cells()


def sliced_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export history that was fetched in time slices, excluding incomplete slices, and read the rows back."""
    inputs = open_inputs(spark, data_dir)
    return read_export_rows(
        export_slices(
            inputs.catalog_responses,
            inputs.range_slices,
            JOB,
            new_work_folder(spark, "export"),
        )
    )


def history_export_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last day of stored samples as a wide CSV table per server, and read the rows back."""
    inputs = open_inputs(spark, data_dir)
    return read_export_rows(
        export_store(
            inputs.samples,
            inputs.series,
            JOB,
            new_work_folder(spark, "export"),
            end=STORE_END,
        )
    )


def history_export_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an export for every stored day, and summarize the completed exports."""
    inputs = open_inputs(spark, data_dir)
    exports = DailyExports(spark, new_work_folder(spark, "daily-exports"))
    exports.backfill(inputs.samples, inputs.series, JOB)
    return exports.summary()


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last day as one CSV table with a header per layout, and read all of them back."""
    inputs = open_inputs(spark, data_dir)
    export = LayoutCsvExport(spark, new_work_folder(spark, "csv"))
    export.write(build_store_tables(get_last_day_samples(inputs), inputs.series, JOB))
    cells = F.to_json(F.map_from_arrays("metrics", "cells")).alias("cells")
    return export.rows().select(
        *KEY_COLUMNS, F.size("metrics").alias("n_columns"), cells
    )


def first_series_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the job's samples that are lost by exporting only each metric's first series."""
    inputs = open_inputs(spark, data_dir)
    return summarize_first_series_losses(
        get_last_day_samples(inputs), inputs.series, JOB
    )


def chain_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the samples that alignment keeps, blanks and drops for each exported column."""
    inputs = open_inputs(spark, data_dir)
    return summarize_chain_losses(get_last_day_samples(inputs), inputs.series, JOB)


def export_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headerless exports back into long-format samples with metric names and exact timestamps."""
    inputs = open_inputs(spark, data_dir)
    return import_export_lines(
        inputs.export_lines, inputs.export_runs, new_work_folder(spark, "read-back")
    ).read()


def export_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping exports into one archive, resolving conflicts in favor of the latest export."""
    inputs = open_inputs(spark, data_dir)
    archive = ExportArchive(spark, new_work_folder(spark, "archive"))
    archive.load(inputs.export_lines, inputs.export_runs)
    return archive.read()
