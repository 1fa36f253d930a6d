"""Wide CSV exports partitioned by server, where each server has its own columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metricloom.functions.json_text import from_json_string, to_json_string
from metricloom.functions.times import from_epoch_seconds, to_epoch_seconds
from metricloom.session import run_writes_concurrently
from metricloom.sources.files import CommitLog

UNFILLED_MARKER = '""'
ROWS_PER_FILE = 500_000
COLUMNS_SCHEMA = "server_id bigint, column_names array<string>"

_NEEDS_QUOTES_PATTERN = r'[,"\\\x00-\x1f]'
# Regex for the content of a quoted cell, by escape style.
_QUOTED_CELL_PATTERNS = {
    "doubled": r'(?:[^"]++|"")*+',
    "backslash": r'(?:[^"\\]++|\\["\\]?+)*+',
    "json": r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+',
}
ESCAPE_STYLES = tuple(_QUOTED_CELL_PATTERNS)
_WIDE_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The column count varies by server, so each line is preformatted and written verbatim.
VERBATIM_CSV_OPTIONS = {**_WIDE_CSV_OPTIONS, "sep": "\x01", "quote": ""}


class CsvExport:
    """A versioned CSV export of all servers. The current version is stored in :meth:`folder`:

    - ``rows/server_id=<id>/*.csv``: no header, the timestamp in epoch seconds, then one cell per column;
    - ``columns/*.json``: each server's ordered column names;
    - ``reports/<name>/``: Parquet tables describing the excluded data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path)

    def is_finished(self) -> bool:
        return self.log.latest() is not None

    def check_writable(self, overwrite: bool) -> None:
        """Raise ``FileExistsError`` if the path contains an export or unrelated files, unless ``overwrite`` is set."""
        if overwrite:
            return
        unrelated_files = [
            name
            for name in self.log.root.names()
            if not name.startswith(("commit=", "_log"))
        ]
        if unrelated_files or self.is_finished():
            raise FileExistsError(
                f"{self.log.root.path} already exists; ask for overwrite to replace the export"
            )

    def write(
        self,
        rows_df: DataFrame,
        columns_df: DataFrame,
        reports: Mapping[str, DataFrame] | None = None,
        overwrite: bool = False,
        *,
        gathered: bool = False,
        source: Mapping | None = None,
    ) -> None:
        """Write ``rows_df`` (server_id, ts, cells) and ``columns_df`` (server_id, column_no, metric).

        The new version is committed only after all writes succeed. Set ``gathered`` to skip the shuffle
        if the rows are already partitioned by server. ``source`` is stored as metadata for :meth:`source`.
        """
        self.check_writable(overwrite)
        previous_commit = self.log.latest()
        folder_name = self.log.new_folder()
        folder = f"{self.log.root.path}/{folder_name}"
        # Rebalancing yields one file per server, but splits a server that is too large for one task.
        lines_df = rows_df.select(
            "server_id", "ts", format_csv_line("ts", F.col("cells")).alias("line")
        )
        lines_df = (
            lines_df if gathered else lines_df.hint("rebalance", "server_id")
        ).sortWithinPartitions("server_id", "ts")
        lines_df = lines_df.drop("ts")
        writer = lines_df.write.options(
            **VERBATIM_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        ).partitionBy("server_id")
        sorted_columns = F.sort_array(F.collect_list(F.struct("column_no", "metric")))
        column_names_df = columns_df.groupBy("server_id").agg(
            sorted_columns["metric"].alias("column_names")
        )
        run_writes_concurrently(
            self.spark,
            partial(writer.csv, f"{folder}/rows"),
            partial(column_names_df.write.json, f"{folder}/columns"),
            *(
                partial(report_df.write.parquet, f"{folder}/reports/{name}")
                for name, report_df in (reports or {}).items()
            ),
        )
        self.log.commit({"folder": folder_name, "source": source}, previous_commit)

    def source(self) -> Mapping | None:
        """Return the source metadata stored with the current version."""
        return (self.log.latest() or {}).get("source")

    def folder(self) -> str:
        latest_commit = self.log.latest()
        if latest_commit is None:
            raise FileNotFoundError(f"{self.log.root.path} holds no finished export")
        return f"{self.log.root.path}/{latest_commit['folder']}"

    def rows(self) -> DataFrame:
        """Read the export as server_id, ts and ``cells``, an array in which unfilled cells are null."""
        reader = self.spark.read.schema("line string, server_id bigint").options(
            **VERBATIM_CSV_OPTIONS
        )
        return _parse_lines(reader.csv(f"{self.folder()}/rows"))

    def columns(self) -> DataFrame:
        return self.spark.read.schema(COLUMNS_SCHEMA).json(f"{self.folder()}/columns")

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder()}/reports/{name}")

    def server_table(self, server_id: int) -> DataFrame:
        """Return one server's export as a wide table with one column per metric."""
        columns_row = self.columns().filter(F.col("server_id") == server_id).first()
        if columns_row is None:
            raise KeyError(f"the export holds nothing of server {server_id}")
        cell_exprs = [
            f"cells[{index}]" for index in range(len(columns_row.column_names))
        ]
        server_df = self.rows().filter(F.col("server_id") == server_id)
        return server_df.selectExpr("ts", *cell_exprs).toDF(
            "time", *columns_row.column_names
        )


def read_rows_from_exports(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read :meth:`CsvExport.rows` from the current folders of several exports in a single scan."""
    lines_df = spark.read.text(
        [f"{folder}/rows" for folder in folders], recursiveFileLookup=True
    )
    server_id = F.regexp_extract(
        "_metadata.file_path", r"server_id=(-?\d+)/[^/]*$", 1
    ).cast("bigint")
    return _parse_lines(
        lines_df.select(F.col("value").alias("line"), server_id.alias("server_id"))
    )


def read_columns_from_exports(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read :meth:`CsvExport.columns` from several exports, adding each server's partition path as ``folder``."""
    columns_df = spark.read.schema(COLUMNS_SCHEMA).json(
        [f"{folder}/columns" for folder in folders]
    )
    export_root = F.regexp_replace("_metadata.file_path", "/columns/[^/]*$", "")
    return columns_df.select(
        "*",
        F.format_string("%s/rows/server_id=%d", export_root, "server_id").alias(
            "folder"
        ),
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    fields_df = lines_df.select(
        "server_id", parse_csv_fields(F.col("line")).alias("fields")
    )
    return fields_df.select(
        "server_id",
        from_epoch_seconds(F.get("fields", 0)).alias("ts"),
        F.slice("fields", 2, F.size("fields")).alias("cells"),
    )


def format_csv_line(ts: Column | str, cells: Column) -> Column:
    """Format an export line: the timestamp in epoch seconds, followed by the cells."""
    return F.concat(to_epoch_seconds(ts), F.lit(","), format_csv_cells(cells))


def format_csv_cells(cells: Column) -> Column:
    """Join the cells with commas, quoting those that contain special characters as JSON strings."""
    is_plain = ~F.array_join(cells, "").rlike(_NEEDS_QUOTES_PATTERN)
    escaped = F.transform(
        cells,
        lambda cell: F.when(
            cell.rlike(_NEEDS_QUOTES_PATTERN), to_json_string(cell)
        ).otherwise(cell),
    )
    fields = F.when(is_plain, cells).otherwise(escaped)
    return F.array_join(fields, ",", UNFILLED_MARKER)


def parse_csv_fields(line: Column, escape_style: str = "json") -> Column:
    """Parse a line into an array of fields, with null for unfilled cells. Return null if the line is malformed.

    ``escape_style`` sets how a quote inside a quoted cell is escaped: ``doubled`` (RFC 4180) or ``backslash``
    (Spark's default). With ``json``, the style of :func:`format_csv_line`, a quoted cell is a JSON string.
    """
    if escape_style not in ESCAPE_STYLES:
        raise ValueError(
            f"escapes must be one of {ESCAPE_STYLES}, not {escape_style!r}"
        )

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        if escape_style == "doubled":
            return F.replace(inner, F.lit('""'), F.lit('"'))
        return (
            from_json_string(field)
            if escape_style == "json"
            else F.regexp_replace(inner, r'\\(["\\])', "$1")
        )

    field_pattern = rf'\G,("{_QUOTED_CELL_PATTERNS[escape_style]}"|(?!")[^,]*+)(?=,|\z)'
    matches = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field_pattern))
    is_plain = ~F.regexp_replace(line, rf",{UNFILLED_MARKER}(?=,|\z)", "").contains('"')
    fields = F.when(is_plain, F.split(line, ",")).when(
        F.array_join(matches, ",") == line, matches
    )
    return F.transform(
        fields,
        lambda field: F.when(~field.startswith('"'), field).when(
            field != UNFILLED_MARKER, unquote(field)
        ),
    )


def write_wide_csv(
    wide_df: DataFrame, path: str, header: bool = True, save_mode: str = "error"
) -> None:
    """Write a fixed-schema table as plain CSV, with ``ts`` in epoch seconds.

    If the path exists, ``error`` fails, ``ignore`` skips the write and ``append`` adds files. Overwrite is unsupported
    because it deletes the path; :class:`metricloom.sources.layout_csv.LayoutCsvExport` overwrites without deleting.
    """
    if save_mode not in ("error", "ignore", "append"):
        raise ValueError(
            f"save_mode must be error, ignore or append, not {save_mode!r}"
        )
    writer = wide_df.withColumn("ts", to_epoch_seconds("ts")).write.mode(save_mode)
    writer.options(
        **_WIDE_CSV_OPTIONS,
        header=header,
        nullValue=UNFILLED_MARKER,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_wide_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = True
) -> DataFrame:
    """Read the output of :func:`write_wide_csv`, given the schema of the original table."""
    csv_schema = StructType(
        [
            StructField("ts", StringType()) if field.name == "ts" else field
            for field in schema
        ]
    )
    df = (
        spark.read.schema(csv_schema)
        .options(**_WIDE_CSV_OPTIONS, header=header, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return df.withColumn("ts", from_epoch_seconds(F.col("ts")))
