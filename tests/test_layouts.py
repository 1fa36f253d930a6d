"""Tests for per-layout wide tables and CSV files, whose cost scales with cell count, not fleet-wide column count."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricloom import cli
from metricloom.operators.layouts import PADDING_EXEMPT_WIDTH, group_layouts
from metricloom.operators.named import NamedTables
from metricloom.plans.export import build_response_tables
from metricloom.sources.inputs import Inputs
from metricloom.sources.layout_csv import LayoutCsvExport
from tests.support import assert_rows_equal, at, epoch, make_df, collect_sorted_rows

SMALL_FLEET = {
    1: ["b", "a"],
    2: ["b", "a"],
    3: ["a", "b"],
    4: ["a,b"],
    5: ["A", "a", "TS", "x.`y"],
    6: ["ab"],
}


def make_wide_tables(spark, metrics_by_server, n_rows=2):
    """Build wide tables in which each cell value encodes its server, row and metric."""
    columns = [
        (server, pos, name)
        for server, names in metrics_by_server.items()
        for pos, name in enumerate(names, 1)
    ]
    rows = [
        (server, at(60 * row), [f"{server}/{row}/{name}" for name in names])
        for server, names in metrics_by_server.items()
        for row in range(n_rows)
    ]
    return NamedTables.of(
        make_df(spark, "server_id bigint, ts timestamp, cells array<string>", rows),
        make_df(spark, "server_id bigint, column_no int, metric string", columns),
    )


def make_expected_cells(metrics_by_server, n_rows=2):
    return [
        (server, at(60 * row), name, pos, f"{server}/{row}/{name}")
        for server, names in metrics_by_server.items()
        for pos, name in enumerate(names, 1)
        for row in range(n_rows)
    ]


def make_disjoint_metrics(n_servers):
    return {
        server: [f"s{server}_m{i}" for i in range(20)] for server in range(n_servers)
    }


def test_servers_share_layout_only_if_column_names_and_order_match(spark):
    layouts = make_wide_tables(spark, SMALL_FLEET).layouts()
    assert_rows_equal(
        layouts.select("first_server", "n_servers"),
        [(1, 2), (3, 1), (4, 1), (5, 1), (6, 1)],
    )
    assert layouts.select("layout_id").distinct().count() == 5


def test_layout_table_contains_all_servers_with_that_layout(spark):
    tables = make_wide_tables(spark, SMALL_FLEET, 1)
    layout_by_server = dict(
        collect_sorted_rows(tables.servers().select("server_id", "layout_id"))
    )
    assert tables.of_layout(layout_by_server[5]).columns == [
        "server_id",
        "ts",
        "A",
        "a_",
        "TS_",
        "x.`y",
    ]
    assert_rows_equal(
        tables.of_layout(layout_by_server[1]).select("server_id", "a"),
        [(1, "1/0/a"), (2, "2/0/a")],
    )
    with pytest.raises(KeyError):
        tables.of_layout("unknown")


@pytest.mark.parametrize(
    "metrics_of",
    [
        SMALL_FLEET,
        make_disjoint_metrics(20),
        {1: ["up"], 2: [f"m{i}" for i in range(1200)]},
    ],
    ids=["clashing names", "nothing in common", "very wide"],
)
def test_wide_tables_preserve_all_cells(spark, metrics_of):
    assert_rows_equal(
        make_wide_tables(spark, metrics_of).cells(), make_expected_cells(metrics_of)
    )


def test_cell_count_scales_linearly_with_server_count(spark):
    def count_cells(n_servers):
        layout_groups = make_wide_tables(
            spark, make_disjoint_metrics(n_servers), 1
        ).sheets()
        return sum(
            len(group.layouts) * len(group.table.columns) for group in layout_groups
        )

    assert count_cells(200) < 4.1 * count_cells(50)


def test_padding_is_limited_to_twice_the_row_width():
    layouts = [(str(width), [f"m{i}" for i in range(width)]) for width in range(1, 400)]
    groups = list(group_layouts(layouts))
    assert [item for group in groups for item in group.items()] == layouts
    assert len(groups) < 10
    assert all(
        len(set().union(*g.values()))
        <= max(PADDING_EXEMPT_WIDTH, 2 * min(map(len, g.values())))
        for g in groups
    )


def test_single_server_table_does_not_read_other_servers_responses(spark, fleet_dir):
    inputs = Inputs(spark, fleet_dir)
    guarded_body = F.when(F.col("server_id") == 2, F.col("body")).otherwise(
        F.raise_error("another server's body was read")
    )
    responses = inputs.catalog_responses, inputs.range_responses
    server_df = build_response_tables(
        *(df.withColumn("body", guarded_body) for df in responses), "app"
    ).of_server(2)
    expected_df = (
        build_response_tables(*responses, "app").rows().filter("server_id = 2")
    )
    assert_rows_equal(
        server_df,
        [
            (ts, *cells)
            for ts, cells in collect_sorted_rows(expected_df.select("ts", "cells"))
        ],
    )
    assert not server_df.isEmpty()


def test_each_output_file_is_plain_csv_with_header(spark, tmp_path):
    export = LayoutCsvExport(spark, str(tmp_path))
    export.write(make_wide_tables(spark, SMALL_FLEET, 30), cells_per_file=40)
    files = [
        list(csv.reader(file.read_text().splitlines()))
        for file in Path(export.folder()).rglob("*.csv")
    ]
    actual = [
        (int(row[0]), float(row[1]), name, text)
        for header, *rows in files
        for row in rows
        for name, text in zip(header[2:], row[2:], strict=True)
    ]
    cells = make_expected_cells(SMALL_FLEET, 30)
    assert_rows_equal(
        actual,
        [(server, ts.timestamp(), name, text) for server, ts, name, _, text in cells],
    )
    assert len(files) == 3 + 2 + 1 + 3 + 1

    layout_df = export.of_layout(
        export.layouts().filter("first_server = 1").first().layout_id
    )
    assert_rows_equal(
        layout_df.filter(F.unix_seconds("ts") == epoch(0)).select("b"),
        [("1/0/b",), ("2/0/b",)],
    )


def test_save_modes_never_delete_previous_export_files(spark, fleet_dir, tmp_path):
    export = LayoutCsvExport(spark, str(tmp_path))
    export.write(make_wide_tables(spark, {7: ["old"]}))
    original_dir = export.folder()
    options = ["--job", "app", "--input-dir", fleet_dir, "--output-dir", str(tmp_path)]
    with pytest.raises(SystemExit, match="already holds an export"):
        cli.main(["export-layouts", *options])
    cli.main(["export-layouts", *options, "--save-mode", "ignore"])
    assert export.folder() == original_dir
    cli.main(
        ["export-layouts", *options, "--save-mode", "overwrite", "--end", "2025-03-03"]
    )
    assert collect_sorted_rows(export.rows().select("server_id").distinct()) == [
        (1,),
        (2,),
        (4,),
    ]
    assert list(Path(original_dir).rglob("*.csv"))
