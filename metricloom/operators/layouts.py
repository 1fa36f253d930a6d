"""Group servers by layout: the ordered list of columns they export.

A fleet has far more metric names than any single server. Per-layout processing scales with the number of
actual cells, whereas one table over all metrics would scale with the row count times the fleet's metric count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layouts share a group as long as it is at most twice as wide as the narrowest of them, or no wider than this.
PADDING_EXEMPT_WIDTH = 64
MAX_LAYOUTS_PER_GROUP = 64


def hash_layout(metrics: Column) -> Column:
    """Return a deterministic 128-bit hash of a column list. Each name is length-prefixed before hashing."""
    prefixed_names = F.transform(
        metrics,
        lambda name: F.concat(F.octet_length(name).cast("string"), F.lit(":"), name),
    )
    return F.substring(F.sha2(F.array_join(prefixed_names, ""), 256), 1, 32)


def build_server_layouts(
    columns: DataFrame, keys: Sequence[str] = ("server_id",)
) -> DataFrame:
    """Aggregate (``keys``, column_no, metric) rows into one (``keys``, layout_id, metrics) row per key."""
    ordered_metrics = F.sort_array(F.collect_list(F.struct("column_no", "metric")))[
        "metric"
    ]
    metric_lists = columns.groupBy(*keys).agg(ordered_metrics.alias("metrics"))
    return metric_lists.select(
        *keys, hash_layout(F.col("metrics")).alias("layout_id"), "metrics"
    )


def summarize_layouts(server_layouts: DataFrame) -> DataFrame:
    """Aggregate :func:`build_server_layouts` output to one row per layout, with ``n_servers`` and ``first_server``."""
    aggregates = F.count("*").alias("n_servers"), F.min("server_id").alias(
        "first_server"
    )
    return server_layouts.groupBy("layout_id", "metrics").agg(*aggregates)


def group_layouts(
    layouts: Iterable[tuple[str, Sequence[str]]],
) -> Iterator[dict[str, Sequence[str]]]:
    """Pack consecutive (id, metrics) layouts into groups that each fit one table with bounded null padding.

    Many layouts differ by only a column or two, and every table adds query planning time. A layout is never split.
    """
    group: dict[str, Sequence[str]] = {}
    group_metrics: set[str] = set()
    for layout_id, metrics in layouts:
        min_width = min(map(len, [metrics, *group.values()]))
        if group and (
            len(group_metrics.union(metrics)) > max(PADDING_EXEMPT_WIDTH, 2 * min_width)
            or len(group) == MAX_LAYOUTS_PER_GROUP
        ):
            yield group
            group, group_metrics = {}, set()
        group[layout_id] = metrics
        group_metrics.update(metrics)
    if group:
        yield group
