"""Import historical CSV exports and merge them into a single archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import to_utc_date
from metricloom.operators.export_lines import (
    LINE_ID,
    filter_invalid_lines,
    validate_lines,
    explode_filled_cells,
)
from metricloom.operators.ordered import keep_first
from metricloom.session import staged, run_writes_concurrently
from metricloom.sources.tables import Table, overwrite_tables

CELL_KEY = ("server_id", "metric", "ts")


def import_export_lines(lines: DataFrame, runs: DataFrame, output: str) -> Table:
    """Convert export lines to long-format samples. Writes three tables under ``output`` and returns the first:

    ``samples``     one row per non-empty cell of a valid line
    ``quarantine``  invalid lines, with the rejection reason
    ``unnamed``     exports with no recorded column names
    """
    spark = lines.sparkSession
    unnamed_runs = runs.filter(F.col("column_names").isNull()).drop("column_names")
    with staged(validate_lines(lines, runs), "lines") as validated_lines:
        samples = explode_filled_cells(validated_lines, runs).drop("run_at")
        overwrite_tables(
            spark,
            output,
            samples=samples,
            quarantine=filter_invalid_lines(validated_lines),
            unnamed=unnamed_runs,
        )
    return Table(spark, f"{output}/samples")


class ExportArchive:
    """An archive of overlapping exports in which the latest export takes precedence.

    ``cells`` stores each export's value for each cell, so upserts are idempotent and independent
    of load order. :meth:`read` resolves conflicts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.cells = Table(
            spark,
            f"{path}/cells",
            day="day",
            merge=_aggregate_cells_per_export,
            sort_by=CELL_KEY,
        )
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            merge=lambda lines: keep_first(lines, LINE_ID, "reason"),
        )

    def load(self, lines: DataFrame, runs: DataFrame) -> None:
        with staged(validate_lines(lines, runs), "lines") as validated_lines:
            cells = explode_filled_cells(validated_lines, runs).filter(
                F.col("metric").isNotNull()
            )
            cells = _aggregate_cells_per_export(
                cells.withColumns(
                    {"least_text": F.col("value_text"), "day": to_utc_date("ts")}
                )
            )
            invalid_lines = filter_invalid_lines(validated_lines)
            run_writes_concurrently(
                lines.sparkSession,
                lambda: self.cells.upsert(cells),
                lambda: self.quarantine.upsert(invalid_lines),
            )

    def read(self) -> DataFrame:
        """Return each cell's latest value, the number of exports that populate it and whether they conflict."""
        cells = self.cells.read().groupBy(*CELL_KEY)
        archive = cells.agg(
            F.max(F.struct("run_at", "export_id", "value_text")).alias("newest"),
            F.count("*").alias("n_exports"),
            (F.min("least_text") != F.max("value_text")).alias("has_conflict"),
        )
        return archive.select(
            *CELL_KEY,
            "newest.value_text",
            "newest.export_id",
            "n_exports",
            "has_conflict",
        )


def _aggregate_cells_per_export(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*CELL_KEY, "export_id", "run_at", "day").agg(
        F.max("value_text").alias("value_text"), F.min("least_text").alias("least_text")
    )
