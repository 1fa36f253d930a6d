"""Parse and validate the raw lines of earlier headerless CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.times import from_epoch_seconds
from metricloom.functions.values import is_decimal
from metricloom.sources.csv_export import UNFILLED_MARKER

LINE_ID = ("export_id", "file_name", "line_no")


def split_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and split them into ``fields``; ``has_time`` is true if the first field is numeric."""
    fields = F.split(F.regexp_replace("line_text", r"\r\z", ""), ",")
    parsed = lines.select(*LINE_ID, "line_text").distinct().withColumn("fields", fields)
    return parsed.withColumn(
        "has_time", F.coalesce(is_decimal(F.get("fields", 0)), F.lit(False))
    )


def validate_lines(lines: DataFrame, export_runs: DataFrame) -> DataFrame:
    """Return each distinct line with its ``ts`` and a rejection ``reason``, which is null for valid lines."""
    widths = export_runs.select(
        "export_id",
        F.array_size("column_names").alias("width"),
        F.lit(True).alias("is_known"),
    )
    parsed = split_lines(lines).join(widths, "export_id", "left")
    parsed = parsed.withColumn(
        "ts", F.when(F.col("has_time"), from_epoch_seconds(F.get("fields", 0)))
    )
    n_cells = F.size("fields") - 1
    reason = (
        F.when(F.col("is_known").isNull(), "unknown_export")
        .when(F.col("width").isNull(), "no_column_names")
        .when(F.col("line_text").isNull() | F.col("line_text").isin("", "\r"), "blank")
        .when(F.col("ts").isNull(), "no_time")
        .when(n_cells < F.col("width"), "too_few_fields")
        .when(n_cells > F.col("width"), "too_many_fields")
    )
    return parsed.select(*LINE_ID, "line_text", "ts", reason.alias("reason"))


def filter_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter(F.col("reason").isNotNull()).select(
        *LINE_ID, "line_text", "reason"
    )


def explode_filled_cells(
    validated_lines: DataFrame, export_runs: DataFrame
) -> DataFrame:
    """Explode valid lines to one row per filled cell, taking metric names from the export's column list."""
    valid_lines = validated_lines.filter(F.col("reason").isNull()).join(
        export_runs, "export_id"
    )
    fields = F.split(F.regexp_replace("line_text", r"\r\z", ""), ",")
    named_cells = F.arrays_zip(
        F.col("column_names").alias("metric"),
        get_value_cells(fields).alias("value_text"),
    )
    cells = valid_lines.select(
        *LINE_ID,
        "server_id",
        "run_at",
        "ts",
        F.posexplode(named_cells).alias("place", "cell"),
    )
    return cells.filter(is_filled(F.col("cell.value_text"))).select(
        *LINE_ID,
        (F.col("place") + 1).alias("column_no"),
        "server_id",
        "cell.metric",
        "ts",
        "cell.value_text",
        "run_at",
    )


def get_value_cells(fields: Column) -> Column:
    """Return the fields after the leading timestamp."""
    return F.slice(fields, 2, 2**30)


def is_filled(cell: Column) -> Column:
    return ~cell.isin("", UNFILLED_MARKER)
