"""Reports on column layout drift between daily exports.

Columns are selected independently for each day, and the files have no header. Reading by position or
concatenating days silently mixes up metrics as soon as one is added or removed. Both reports take the ``columns``
from :func:`metricloom.plans.export.select_daily_columns`; each window partition holds one row per day for one server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.layouts import build_server_layouts


def find_layout_spans(columns: DataFrame) -> DataFrame:
    """Return each server's spans of exported days that share a layout, whose files can be safely concatenated.

    A day on which the server has no columns does not end a span. A layout that reappears later starts a new span.
    """
    daily_layouts = (
        build_server_layouts(columns, ["server_id", "day"])
        .withColumn("n_columns", F.size("metrics"))
        .drop("metrics")
    )
    server_window = Window.partitionBy("server_id").orderBy("day")
    daily_layouts = daily_layouts.withColumn(
        "is_new", ~F.col("layout_id").eqNullSafe(F.lag("layout_id").over(server_window))
    )
    spans = daily_layouts.withColumn(
        "span_no", F.count_if("is_new").over(server_window)
    )
    return spans.groupBy("server_id", "span_no", "layout_id", "n_columns").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
    )


def detect_column_changes(columns: DataFrame) -> DataFrame:
    """Return one row per column changed since the server's previous exported day. ``change`` is the first match of:

    ``added``, ``removed``  the metric is exported on only one of the two days
    ``replaced``            the metric's first series changed, so the name now refers to a different target
    ``moved``               the same series is at a different column position
    """
    previous_day = F.lag("day").over(Window.partitionBy("server_id").orderBy("day"))
    day_pairs = (
        columns.select("server_id", "day")
        .distinct()
        .withColumn("previous_day", previous_day)
        .dropna()
    )
    current = columns.select("server_id", "day", "metric", "column_no", "series_id")
    previous = current.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("day", "column_no", "series_id")}
    )
    join_keys = ["server_id", "day", "previous_day", "metric"]
    joined = current.join(day_pairs, ["server_id", "day"]).join(
        previous.join(day_pairs, ["server_id", "previous_day"]), join_keys, "full"
    )
    change = (
        F.when(F.col("previous_column_no").isNull(), "added")
        .when(F.col("column_no").isNull(), "removed")
        .when(F.col("series_id") != F.col("previous_series_id"), "replaced")
        .when(F.col("column_no") != F.col("previous_column_no"), "moved")
    )
    compared_columns = (
        "column_no",
        "previous_column_no",
        "series_id",
        "previous_series_id",
    )
    return joined.select(*join_keys, change.alias("change"), *compared_columns).filter(
        F.col("change").isNotNull()
    )
