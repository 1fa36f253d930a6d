"""Ingest folders of headerless wide CSV files, from this library or other sources, into a long-format archive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import from_epoch_seconds, to_utc_date
from metricloom.functions.values import is_decimal
from metricloom.operators.ordered import keep_first
from metricloom.session import staged, run_writes_concurrently
from metricloom.sources.csv_export import read_columns_from_exports, parse_csv_fields
from metricloom.sources.files import SharedPath, normalize_uri
from metricloom.sources.tables import Table

CELL_KEY = ("server_id", "metric", "ts")


@dataclass(frozen=True)
class CsvFolder:
    """A folder of one server's ``*.csv`` files and, if known, the metric names that follow the time column."""

    path: str
    server_id: int
    column_names: Sequence[str] | None


class FolderArchive:
    """An archive of three tables under ``path``. Loads are idempotent and order-independent.

    ``cells``       one row per server, metric and timestamp with a non-empty cell, its text unchanged
    ``quarantine``  the distinct invalid lines, with their source file and rejection reason
    ``unnamed``     the folders with unknown column names; their lines are quarantined

    Conflicting cells are resolved by the highest ``revision``, then by the greatest value text.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.cells = Table(
            spark,
            f"{path}/cells",
            day="export_day",
            merge=_deduplicate_cells,
            sort_by=CELL_KEY,
        )
        self.quarantine = Table(spark, f"{path}/quarantine", merge=DataFrame.distinct)
        self.unnamed = Table(spark, f"{path}/unnamed", merge=DataFrame.distinct)

    def load_exports(self, folders: Sequence[str], revision: int = 0) -> None:
        """Load this library's exports, given by :meth:`CsvExport.folder`, using the column names stored with them."""
        if folders:
            paths = [f"{folder}/rows" for folder in folders]
            self._load(
                paths, read_columns_from_exports(self.spark, folders), revision, "json"
            )
        else:
            self.load_folders([], revision)

    def load_folders(
        self, folders: Sequence[CsvFolder], revision: int = 0, escapes: str = "doubled"
    ) -> None:
        """Load folders whose lines hold epoch seconds, with an optional exponent, and one cell per column name.

        For ``escapes``, see :func:`parse_csv_fields`. Lines that violate this quoting style are quarantined.
        """
        folders_by_uri = {
            SharedPath(self.spark, folder.path).uri(): folder for folder in folders
        }
        rows = [
            (uri, folder.server_id, folder.column_names)
            for uri, folder in folders_by_uri.items()
        ]
        layouts = self.spark.createDataFrame(
            rows, "folder string, server_id bigint, column_names array<string>"
        )
        self._load(
            [folder.path for folder in folders_by_uri.values()],
            layouts,
            revision,
            escapes,
        )

    def read(self) -> DataFrame:
        return self.cells.read().select(
            *CELL_KEY, "export_day", "column_no", "value_text"
        )

    def _load(
        self, paths: Sequence[str], layouts: DataFrame, revision: int, escapes: str
    ) -> None:
        lines = self.spark.createDataFrame(
            [], "line_text string, file_name string"
        ).limit(0)
        if paths:
            raw_lines = self.spark.read.text(
                list(paths), recursiveFileLookup=True, pathGlobFilter="*.csv"
            )
            lines = raw_lines.select(
                F.col("value").alias("line_text"),
                F.col("_metadata.file_path").alias("file_name"),
            )
        lines = lines.withColumn(
            "folder", normalize_uri(F.regexp_replace("file_name", "/[^/]*$", ""))
        )
        layouts = layouts.withColumn("folder", normalize_uri(F.col("folder")))
        with staged(_validate_lines(lines, layouts, escapes), "lines") as validated:
            named_cells = F.arrays_zip(
                F.col("column_names").alias("metric"),
                F.col("cells").alias("value_text"),
            )
            cells = validated.filter(F.col("reason").isNull()).select(
                "server_id", "ts", F.posexplode(named_cells)
            )
            cells = cells.filter(F.col("col.value_text") != "").select(
                "server_id",
                "col.metric",
                "ts",
                to_utc_date("ts").alias("export_day"),
                (F.col("pos") + 1).alias("column_no"),
                "col.value_text",
                F.lit(revision).cast("bigint").alias("revision"),
            )
            rejected = validated.filter(F.col("reason").isNotNull()).select(
                "folder", "file_name", "line_text", "reason"
            )
            unnamed = rejected.filter(F.col("reason") == "no_column_names").select(
                "folder"
            )
            unnamed = unnamed.union(
                layouts.filter(F.col("column_names").isNull()).select("folder")
            )
            run_writes_concurrently(
                self.spark,
                lambda: self.cells.upsert(_deduplicate_cells(cells)),
                lambda: self.quarantine.upsert(rejected.distinct()),
                lambda: self.unnamed.upsert(unnamed.distinct()),
            )


def _validate_lines(lines: DataFrame, layouts: DataFrame, escapes: str) -> DataFrame:
    """Parse each line into ``ts`` and ``cells``; invalid lines keep their text and get a rejection ``reason``."""
    parsed = lines.withColumn(
        "fields", parse_csv_fields(F.col("line_text"), escapes)
    ).join(layouts, "folder", "left")
    time_text = F.get("fields", 0)
    n_cells = F.size("fields") - 1
    n_columns = F.array_size("column_names")
    timestamped = parsed.withColumn(
        "ts", F.when(is_decimal(time_text), from_epoch_seconds(time_text))
    )
    reason = (
        F.when(n_columns.isNull(), "no_column_names")
        .when(F.col("line_text") == "", "blank")
        .when(~F.is_valid_utf8("line_text"), "not_utf8")
        .when(F.col("fields").isNull(), "broken_quotes")
        .when(F.col("ts").isNull(), "no_time")
        .when(n_cells < n_columns, "too_few_fields")
        .when(n_cells > n_columns, "too_many_fields")
    )
    is_valid = F.col("reason").isNull()
    return timestamped.withColumn("reason", reason).select(
        "folder",
        "file_name",
        "server_id",
        "column_names",
        "ts",
        "reason",
        F.when(is_valid, F.slice("fields", 2, F.size("fields"))).alias("cells"),
        F.when(~is_valid, F.make_valid_utf8("line_text")).alias("line_text"),
    )


def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    return keep_first(
        cells, CELL_KEY, F.desc("revision"), F.desc("value_text"), "column_no"
    )
