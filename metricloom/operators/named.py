"""Expose aligned rows as wide tables with one named column per metric, by server, layout or group of layouts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.json_text import nested_literal
from metricloom.functions.names import disambiguate_names
from metricloom.functions.values import quoted
from metricloom.operators.layouts import (
    summarize_layouts,
    group_layouts,
    build_server_layouts,
)
from metricloom.session import materialize

KEY_COLUMNS = ("layout_id", "server_id", "ts")


def expand_cells_to_columns(
    rows: DataFrame, metrics: Sequence[str], *keys: str
) -> DataFrame:
    """Select ``keys`` and expand ``cells`` to one column per metric; see :func:`disambiguate_names` for collisions."""
    metric_exprs = (
        f"cells[{index}] as {quoted(name)}"
        for index, name in enumerate(disambiguate_names(metrics, KEY_COLUMNS))
    )
    return rows.selectExpr(*keys, *metric_exprs)


@dataclass(frozen=True)
class LayoutGroup:
    """A wide ``table`` with the metrics of several ``layouts`` in byte order; null where a server lacks a metric."""

    table: DataFrame
    layouts: Mapping[str, Sequence[str]]
    column_of: Mapping[str, str]

    @classmethod
    def of(cls, rows: DataFrame, layouts: Mapping[str, Sequence[str]]) -> LayoutGroup:
        metrics = sorted(set().union(*layouts.values()))
        column_by_metric = dict(zip(metrics, disambiguate_names(metrics, KEY_COLUMNS)))
        indexed = rows.withColumn(
            "places",
            _lookup_by_layout(
                layouts, lambda layout: _find_indices(metrics, layout), "int"
            ),
        )
        metric_exprs = (
            f"get(cells, places[{index}]) as {quoted(name)}"
            for index, name in enumerate(column_by_metric.values())
        )
        return cls(
            indexed.selectExpr(*KEY_COLUMNS, *metric_exprs), layouts, column_by_metric
        )

    def unnamed(self) -> DataFrame:
        """Pack the named columns back into (server_id, ts, metrics, cells), following each server's own layout."""
        values = F.expr(
            f"cast(array({', '.join(map(quoted, self.column_of.values()))}) as array<string>)"
        )
        indices = _lookup_by_layout(
            self.layouts,
            lambda layout: _find_indices(layout, list(self.column_of)),
            "int",
        )
        # Bind the array to a lambda argument so it is built once per row rather than once per cell.
        cells = F.transform(
            F.array(values), lambda row: F.transform(indices, lambda index: row[index])
        )[0]
        metrics = _lookup_by_layout(self.layouts, list, "string")
        return self.table.select(
            "server_id", "ts", metrics.alias("metrics"), cells.alias("cells")
        )


class NamedTables:
    """Views of a fleet's aligned rows by metric name. Any number of columns can be discovered at runtime.

    ``load_aligned`` takes a predicate on ``server_id`` and returns the matching servers' rows (server_id, ts, cells)
    and columns (server_id, column_no, metric). It is called lazily when a table is requested, and is filtered to
    one server for that server's table. Only the requested table's column names are collected to the driver.
    """

    def __init__(self, load_aligned: Callable[[Column], tuple[DataFrame, DataFrame]]):
        self._aligned = load_aligned

    @classmethod
    def of(cls, rows: DataFrame, columns: DataFrame) -> NamedTables:
        """Create an instance from rows that are already aligned."""
        return cls(
            lambda server_filter: (
                rows.filter(server_filter),
                columns.filter(server_filter),
            )
        )

    def servers(self) -> DataFrame:
        """Return (server_id, layout_id, metrics) for every server with at least one column."""
        return self._fleet[1]

    def layouts(self) -> DataFrame:
        """Return (layout_id, metrics, n_servers, first_server) for every distinct layout."""
        return summarize_layouts(self.servers())

    def rows(self) -> DataFrame:
        """Return all rows as (layout_id, server_id, ts, metrics, cells)."""
        return (
            self._fleet[0]
            .join(self.servers(), "server_id")
            .select(*KEY_COLUMNS, "metrics", "cells")
        )

    def records(self) -> DataFrame:
        """Return all rows with a ``values`` map keyed by metric name."""
        return self.rows().select(
            *KEY_COLUMNS, F.map_from_arrays("metrics", "cells").alias("values")
        )

    def of_server(self, server_id: int) -> DataFrame:
        """Return one server's table: ``ts``, then its metric columns in layout order."""
        rows, columns = self._aligned(F.col("server_id") == server_id)
        layout = build_server_layouts(columns).first()
        if layout is None:
            raise KeyError(f"server {server_id} has no column")
        return expand_cells_to_columns(rows, layout.metrics, "ts")

    def of_layout(self, layout_id: str) -> DataFrame:
        """Return the table of all servers with this layout: ``server_id``, ``ts``, then its metric columns in order."""
        layout_filter = F.col("layout_id") == layout_id
        layout = self.servers().filter(layout_filter).first()
        if layout is None:
            raise KeyError(f"no server has the layout {layout_id}")
        return expand_cells_to_columns(
            self._by_layout.filter(layout_filter), layout.metrics, "server_id", "ts"
        )

    def sheets(self) -> Iterator[LayoutGroup]:
        """Yield the whole fleet as groups of similar layouts. Each group's table scans only its own rows."""
        sorted_layouts = (
            self.layouts()
            .orderBy(F.floor(F.log2(F.size("metrics"))), "metrics")
            .select("layout_id", "metrics")
        )
        for layouts in group_layouts(sorted_layouts.collect()):
            yield LayoutGroup.of(
                self._by_layout.filter(F.col("layout_id").isin(*layouts)), layouts
            )

    def cells(self) -> DataFrame:
        """Unpivot :meth:`sheets` to one row per cell in each server's layout, including unfilled cells."""
        tables = [group.unnamed() for group in self.sheets()] or [self.rows()]
        while len(tables) > 1:
            tables = [
                *map(DataFrame.unionByName, tables[::2], tables[1::2]),
                *tables[len(tables) // 2 * 2 :],
            ]

        def build_cell(metric: Column, index: Column) -> Column:
            text = F.col("cells")[index]
            return F.struct(
                metric.alias("column_name"),
                (index + 1).alias("column_no"),
                text.alias("value_text"),
            )

        return tables[0].select(
            "server_id", "ts", F.inline(F.transform("metrics", build_cell))
        )

    def of_fleet(self) -> DataFrame:
        """Return all servers in one table. Every row has every metric, so this suits fleets with similar layouts."""
        layouts = {
            layout.layout_id: layout.metrics for layout in self.layouts().collect()
        }
        return LayoutGroup.of(self.rows(), layouts).table.drop("layout_id")

    @cached_property
    def _fleet(self) -> tuple[DataFrame, DataFrame]:
        rows, columns = self._aligned(F.lit(True))
        return rows, materialize(build_server_layouts(columns), "layouts")

    @cached_property
    def _by_layout(self) -> DataFrame:
        return materialize(
            self.rows().drop("metrics").hint("rebalance", "layout_id"),
            "rows",
            split_by="layout_id",
        )


def _find_indices(names: Sequence[str], candidates: Sequence[str]) -> list[int]:
    """Return each name's zero-based index in ``candidates``, or -1 if it is missing."""
    index_by_name = {name: index for index, name in enumerate(candidates)}
    return [index_by_name.get(name, -1) for name in names]


def _lookup_by_layout(
    layouts: Mapping[str, Sequence[str]],
    build_array: Callable[[Sequence[str]], list],
    element_type: str,
) -> Column:
    """Return an array column holding the result of ``build_array`` for the metrics of each row's layout."""
    arrays_by_layout = {
        layout_id: build_array(metrics) for layout_id, metrics in layouts.items()
    }
    return F.element_at(
        nested_literal(arrays_by_layout, f"map<string, array<{element_type}>>"),
        F.col("layout_id"),
    )
