"""Pivot metrics from long to wide format on exact timestamps, using a single aggregation and no joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.values import finite, quoted
from metricloom.operators.series import TARGET_KEY, enrich_samples, filter_by_metrics

ALIGN_MODES = ("chain", "anchor", "outer")


def number_columns(
    metrics: DataFrame, order_by: str = "metric", per: Sequence[str] = ("server_id",)
) -> DataFrame:
    """Add a 1-based ``column_no``, sorted by ``order_by``, and ``n_columns``. Expects one row per server and metric."""
    window = Window.partitionBy(*per)
    return metrics.withColumns(
        {
            "column_no": F.row_number().over(window.orderBy(order_by)),
            "n_columns": F.count("*").over(window).cast("int"),
        }
    )


def align(
    cells: DataFrame, mode: str = "chain", partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Pivot (server_id, ts, column_no, n_columns, value_text) into rows of (server_id, ts, cells).

    Columns vary by server, so each row holds an array with null for missing cells.

    ``chain``   equivalent to right-joining each column onto the preceding ones: keeps the last column's
                timestamps, and a missing value in one column nulls every column to its left
    ``anchor``  the same rows as ``chain``, but keeps every sample at those timestamps
    ``outer``   keeps every timestamp at which any column has a sample

    No shuffle is needed if the input is already ``partitioned_by`` columns derived from server and timestamp.
    """
    validate_mode(mode)
    return build_aligned_rows(
        cells.groupBy("server_id", *partitioned_by, "ts", "n_columns").agg(
            collect_present_cells()
        ),
        mode,
    )


def validate_mode(mode: str) -> None:
    if mode not in ALIGN_MODES:
        raise ValueError(f"mode must be one of {ALIGN_MODES}, not {mode!r}")


def collect_present_cells() -> Column:
    """Aggregate the distinct cells of one server and timestamp into ``present``, in descending column order."""
    return F.sort_array(
        F.collect_set(F.struct("column_no", "value_text")), asc=False
    ).alias("present")


def build_aligned_rows(
    rows: DataFrame, mode: str, *passthrough_columns: str
) -> DataFrame:
    """Build the output of :func:`align` from rows aggregated with :func:`collect_present_cells` and ``n_columns``."""
    present = F.col("present")
    n_columns = F.col("n_columns")
    if mode != "outer":
        rows = rows.filter(F.get(present, 0)["column_no"] == n_columns)
    if mode == "chain":
        rows = rows.withColumn(
            "tail",
            F.filter(
                present, lambda cell, index: cell["column_no"] == n_columns - index
            ),
        )
        null_padding = F.array_repeat(
            F.lit(None).cast("string"), n_columns - F.size("tail")
        )
        cells = F.concat(null_padding, F.reverse(F.col("tail")["value_text"]))
    else:
        rows = rows.withColumn("by_column", F.map_from_entries(present))
        cells = F.transform(
            F.sequence(F.lit(1), n_columns),
            lambda column_no: F.col("by_column")[column_no],
        )
    return rows.select("server_id", "ts", cells.alias("cells"), *passthrough_columns)


def classify_chain_outcomes(cells: DataFrame) -> DataFrame:
    """Classify how ``chain`` mode treats each sample, returning (server_id, column_no, outcome) without values.

    The outcome is ``filled``, ``blanked`` (a later column is missing) or ``dropped`` (the last column is missing).
    """
    n_columns = F.col("n_columns")
    rows = cells.groupBy("server_id", "ts", "n_columns").agg(
        F.sort_array(F.collect_set("column_no"), asc=False).alias("present")
    )
    samples = rows.withColumn("has_row", F.get("present", 0) == n_columns).select(
        "server_id",
        "n_columns",
        "has_row",
        F.posexplode("present").alias("back", "column_no"),
    )
    outcome = F.when(F.col("column_no") == n_columns - F.col("back"), "filled").when(
        F.col("has_row"), "blanked"
    )
    return samples.select(
        "server_id", "column_no", outcome.otherwise("dropped").alias("outcome")
    )


def pivot_metrics(
    samples: DataFrame, keys: Sequence[str], metrics: Sequence[str], value: Column
) -> DataFrame:
    """Pivot ``value`` to one row per key and ``ts`` and one column per metric, resolving duplicates by lowest series id."""
    cells = (
        F.min_by("_cell", F.when(F.col("metric") == name, F.col("series_id"))).alias(
            name
        )
        for name in metrics
    )
    return samples.withColumn("_cell", value).groupBy(*keys, "ts").agg(*cells)


def filter_to_anchor(wide_df: DataFrame, metric: str) -> DataFrame:
    """Filter text values pivoted by :func:`pivot_metrics` to the rows where ``metric`` has a sample."""
    return wide_df.filter(F.col(quoted(metric)).isNotNull())


def pivot_target_readings(
    samples: DataFrame,
    series: DataFrame,
    metrics: Sequence[str],
    keys: Sequence[str] = TARGET_KEY,
    cell: str = "value",
) -> DataFrame:
    """Pivot to one row per target and scrape, taking each metric from the lowest series id with a finite value.

    Set ``cell`` to ``value`` for the numeric value or ``value_text`` for its text.
    """
    enriched = enrich_samples(
        samples, filter_by_metrics(series, *metrics), "metric", *keys
    )
    readings = enriched.withColumn("value", finite(F.col("value_text")))
    readings = readings.withColumn(
        "series_id", F.when(F.col("value").isNotNull(), F.col("series_id"))
    )
    return pivot_metrics(readings, keys, metrics, F.col(cell))
