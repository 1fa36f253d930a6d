"""Export of all servers' wide tables as CSV files with headers, partitioned by layout and written in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.times import MINUTE, from_epoch_seconds, period_index
from metricloom.operators.named import KEY_COLUMNS, NamedTables, expand_cells_to_columns
from metricloom.session import staged
from metricloom.sources.csv_export import (
    VERBATIM_CSV_OPTIONS,
    format_csv_cells,
    parse_csv_fields,
    format_csv_line,
)
from metricloom.sources.numbered import NumberedFolderStore

SAVE_MODES = ("error", "ignore", "overwrite")
CELLS_PER_FILE = 10_000_000

_HEADER_PREFIX = "server_id,time,"
_LAYOUTS_SCHEMA = "layout_id string, metrics array<string>, n_servers bigint, first_server bigint, n_rows bigint"


class LayoutCsvExport:
    """A versioned CSV export under ``path``. The current version is stored in :meth:`folder`:

    - ``rows/layout_id=<id>/part=<n>/*.csv``: a header, then server ID, timestamp in epoch seconds and one cell per column;
    - ``layouts/*.json``: each layout's columns, server count and row count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = NumberedFolderStore(spark, path, "version", last="rows")

    def write(
        self,
        tables: NamedTables,
        save_mode: str = "error",
        cells_per_file: int = CELLS_PER_FILE,
    ) -> None:
        """Write a new version. If one exists, ``error`` fails, ``ignore`` skips the write and ``overwrite`` supersedes it.

        Superseded versions are not deleted. No column names or rows are collected to the driver.
        """
        if save_mode not in SAVE_MODES:
            raise ValueError(
                f"save_mode must be one of {SAVE_MODES}, not {save_mode!r}"
            )
        if save_mode != "overwrite" and self.versions.latest() is not None:
            if save_mode == "error":
                raise FileExistsError(
                    f"{self.versions.root.path} already holds an export; choose another save mode"
                )
            return
        folder = self.versions.new_attempt()
        line = F.concat(
            F.col("server_id").cast("string"),
            F.lit(","),
            format_csv_line("ts", F.col("cells")),
        )
        with staged(
            tables.rows().select(*KEY_COLUMNS, line.alias("line")), "lines"
        ) as lines_df:
            row_counts_df = lines_df.groupBy("layout_id").agg(
                F.count("*").alias("n_rows")
            )
            tables.layouts().join(row_counts_df, "layout_id").write.json(
                f"{folder}/layouts"
            )
            output_df = _partition_with_headers(
                lines_df, self._layouts(folder), cells_per_file
            )
            output_df.write.options(**VERBATIM_CSV_OPTIONS).partitionBy(
                "layout_id", "part"
            ).csv(f"{folder}/rows")

    def folder(self) -> str:
        if (version := self.versions.latest()) is None:
            raise FileNotFoundError(
                f"{self.versions.root.path} holds no finished export"
            )
        return self.versions.finished(version)

    def layouts(self) -> DataFrame:
        return self._layouts(self.folder())

    def rows(self) -> DataFrame:
        """Read all files in a single scan, with the same schema as :meth:`NamedTables.rows`."""
        return (
            self._cells()
            .join(self.layouts(), "layout_id")
            .select(*KEY_COLUMNS, "metrics", "cells")
        )

    def of_layout(self, layout_id: str) -> DataFrame:
        """Read only this layout's partition, as a wide table with one column per metric."""
        layout_filter = F.col("layout_id") == layout_id
        layout = self.layouts().filter(layout_filter).first()
        if layout is None:
            raise KeyError(f"the export holds no layout {layout_id}")
        return expand_cells_to_columns(
            self._cells().filter(layout_filter), layout.metrics, "server_id", "ts"
        )

    def _layouts(self, folder: str) -> DataFrame:
        return self.spark.read.schema(_LAYOUTS_SCHEMA).json(f"{folder}/layouts")

    def _cells(self) -> DataFrame:
        reader = self.spark.read.schema(
            "line string, layout_id string, part bigint"
        ).options(**VERBATIM_CSV_OPTIONS)
        lines_df = reader.csv(f"{self.folder()}/rows").filter(
            ~F.col("line").startswith(_HEADER_PREFIX)
        )
        return lines_df.withColumn("fields", parse_csv_fields(F.col("line"))).select(
            "layout_id",
            F.get("fields", 0).cast("bigint").alias("server_id"),
            from_epoch_seconds(F.get("fields", 1)).alias("ts"),
            F.slice("fields", 3, F.size("fields")).alias("cells"),
        )


def _partition_with_headers(
    lines_df: DataFrame, layouts_df: DataFrame, cells_per_file: int
) -> DataFrame:
    """Hash-partition each layout's lines into files by server and minute, with the header first in each file."""
    n_parts = F.ceil(F.col("n_rows") * F.size("metrics") / cells_per_file)
    header = F.concat(F.lit(_HEADER_PREFIX), format_csv_cells(F.col("metrics"))).alias(
        "line"
    )
    headers_df = layouts_df.select(
        "layout_id", header, F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part")
    )
    bucketed_df = lines_df.join(
        layouts_df.select("layout_id", n_parts.alias("n_parts")), "layout_id"
    )
    bucketed_df = bucketed_df.withColumn(
        "part", F.pmod(F.xxhash64("server_id", period_index("ts", MINUTE)), "n_parts")
    )
    output_df = (
        bucketed_df.drop("n_parts")
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition("layout_id", "part")
    )
    return output_df.sortWithinPartitions(
        "layout_id", "part", F.asc_nulls_first("server_id"), "ts"
    ).drop("server_id", "ts")
