"""Tests for wide tables, CSV folder ingestion, late-arriving data, snapshot backfill and shadowed metrics."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricloom import cli
from metricloom.functions.names import disambiguate_names
from metricloom.operators.fields import collect_fields, column_names
from metricloom.plans import export
from metricloom.plans.ingest import CsvFolder, FolderArchive
from metricloom.plans.publish import publish_responses
from metricloom.plans.refresh import Refresher
from metricloom.plans.repair import SnapshotHistory
from metricloom.plans.slices import export_slices
from metricloom.queries import messages, streams
from metricloom.queries.settings import get_last_day_samples
from metricloom.queries.statements import with_shared_ctes
from metricloom.session import materialize, release_materialized, workspace
from metricloom.sources.csv_export import read_wide_csv, write_wide_csv
from metricloom.sources.inputs import Inputs
from metricloom.sources.topics import FolderTopic
from tests.support import (
    assert_rows_equal,
    at,
    catalog_body,
    epoch,
    make_df,
    message_row,
    result_body,
    collect_sorted_rows,
    run_sql,
    sample_row,
    series_row,
)


def make_result_series(job, value_text, *seconds):
    return {
        "metric": {"job": job},
        "values": [[epoch(t), value_text] for t in seconds],
        "value": [epoch(0), value_text],
    }


def catalog(spark, *names):
    return make_df(
        spark, "catalog_responses", [(0, 1, at(0), 200, catalog_body(*names))]
    )


def make_range_responses(spark, bodies):
    rows = [
        (n, 1, name, at(0), at(60), 200, body)
        for n, (name, body) in enumerate(bodies.items())
    ]
    return make_df(spark, "range_responses", rows)


def collect_non_null_cells(wide_df, n_keys):
    cells = (
        (*row[:n_keys], name, text)
        for row in collect_sorted_rows(wide_df)
        for name, text in zip(wide_df.columns, row)
    )
    return [cell for cell in cells if isinstance(cell[-1], str)]


def test_names_differing_only_by_case_are_disambiguated():
    assert disambiguate_names(["A", "TS", "a", "a_"], ["ts"]) == [
        "A",
        "TS_",
        "a__",
        "a_",
    ]


def test_server_table_has_named_columns_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(export, "CELLS_PER_TASK", 2)
    seconds_by_metric = {"Up": (0, 60), "a.b`c": (0,), "up": (0, 60, 120)}
    bodies = {
        name: result_body(make_result_series("app", name, *seconds))
        for name, seconds in seconds_by_metric.items()
    }
    server_df = export.build_response_tables(
        catalog(spark, *seconds_by_metric), make_range_responses(spark, bodies), "app"
    ).of_server(1)
    assert server_df.columns == ["ts", "Up", "a.b`c", "up_"]
    assert_rows_equal(
        server_df,
        [
            (at(0), "Up", "a.b`c", "up"),
            (at(60), None, None, "up"),
            (at(120), None, None, "up"),
        ],
    )


@pytest.mark.parametrize("through_csv", [False, True])
def test_wide_table_contains_every_exported_cell(
    spark, fleet_dir, tmp_path, through_csv
):
    chained_cells_sql = """
        SELECT server_id, ts, metric, value_text FROM (
            SELECT *, max(column_no) OVER (PARTITION BY server_id) - column_no + 1 AS from_right FROM exported)
        QUALIFY from_right = row_number() OVER (PARTITION BY server_id, ts ORDER BY from_right)"""
    cells = collect_sorted_rows(run_sql(with_shared_ctes(chained_cells_sql), fleet_dir))
    metric_names = sorted(
        run_sql(with_shared_ctes("SELECT DISTINCT metric FROM exported"), fleet_dir)[
            0
        ].to_pylist()
    )
    column_by_metric = dict(
        zip(metric_names, disambiguate_names(metric_names, ["server_id", "ts"]))
    )
    inputs = Inputs(spark, fleet_dir)
    wide_df = export.build_store_tables(
        get_last_day_samples(inputs), inputs.series, "app"
    ).of_fleet()
    if through_csv:
        for save_mode in ("error", "ignore"):
            write_wide_csv(wide_df, f"{tmp_path}/csv", save_mode=save_mode)
        wide_df = read_wide_csv(spark, f"{tmp_path}/csv", wide_df.schema)
    assert wide_df.columns == ["server_id", "ts", *column_by_metric.values()]
    assert_rows_equal(
        collect_non_null_cells(wide_df, 2),
        [
            (server, ts, column_by_metric[name], text)
            for server, ts, name, text in cells
        ],
    )


@pytest.mark.parametrize("query", [messages.flatten_snapshot, streams.stream_append])
def test_declared_fields_are_flattened_to_string_columns(spark, fleet_dir, query):
    fields = collect_fields(Inputs(spark, fleet_dir).declared_fields)
    column_by_field = dict(zip((field.name for field in fields), column_names(fields)))
    values_sql = "SELECT server_id, partition_no, msg_offset, metric, value_text FROM message_values"
    values = collect_sorted_rows(run_sql(with_shared_ctes(values_sql), fleet_dir))
    wide_df = query(spark, fleet_dir)
    assert wide_df.columns[4:] == list(column_by_field.values())
    assert (
        wide_df.count()
        == run_sql(with_shared_ctes("FROM messages"), fleet_dir).num_rows
    )
    assert_rows_equal(
        collect_non_null_cells(wide_df, 3),
        [
            (*row[:3], column_by_field[row[3]], row[4])
            for row in values
            if row[3] in column_by_field
        ],
    )


def test_first_in_job_exports_and_publishes_shadowed_metric(spark, tmp_path):
    bodies = {
        "heap": result_body(
            make_result_series("other", "theirs", 0),
            make_result_series("app", "ours", 0),
            make_result_series("app", "later", 0),
        ),
        "up": result_body(make_result_series("app", "1", 0)),
    }
    catalog_df = catalog(spark, *bodies)
    options = {"series": "first_in_job"}
    csv_export = export.export_responses(
        catalog_df,
        make_range_responses(spark, bodies),
        "app",
        f"{tmp_path}/export",
        **options,
    )
    assert_rows_equal(csv_export.server_table(1), [(at(0), "ours", "1")])
    assert_rows_equal(csv_export.report("rescued"), [(1, "heap", 1)])

    responses = [
        (n, 1, at(0), name, 200, body) for n, (name, body) in enumerate(bodies.items())
    ]
    responses = make_df(spark, "instant_responses", responses)
    topic = FolderTopic(f"{tmp_path}/topic")
    publish_responses(responses, "app", topic, catalog_responses=catalog_df, **options)
    assert json.loads(topic.read(spark).first().payload) == {
        "timestamp": epoch(0),
        "heap": "ours",
        "up": "1",
    }


def test_slices_are_merged_and_incomplete_slices_are_excluded(spark, tmp_path):
    def make_pool_series(name, *seconds):
        return {
            **make_result_series("app", name, *seconds),
            "metric": {"job": "app", "pool": name},
        }

    attempts = [
        ("heap", 0, 60, result_body(make_pool_series("a", 0))),
        (
            "heap",
            0,
            60,
            result_body(make_pool_series("z", 0, 60), make_pool_series("a", 0)),
        ),
        ("heap", 0, 60, "<html>"),
        ("heap", 60, 120, result_body(make_pool_series("a", 90))),
        ("heap", 121, 180, result_body(make_pool_series("z", 150))),
        ("theirs", 0, 60, result_body(make_result_series("other", "1", 0))),
        ("up", 0, 60, result_body(make_result_series("app", "first", 0, 60))),
        ("up", 60, 120, result_body(make_result_series("app", "revised", 60, 90))),
        ("up", 121, 180, None),
        ("heap", 181, 240, None),
        ("up", 181, 240, result_body(make_result_series("app", "1", 200))),
    ]
    rows = [
        (n, 1, name, at(start), at(end), 200, body)
        for n, (name, start, end, body) in enumerate(attempts)
    ]
    catalog_df = catalog(spark, "heap", "theirs", "time", "up")
    csv_export = export_slices(
        catalog_df, make_df(spark, "range_slices", rows), "app", str(tmp_path)
    )
    assert_rows_equal(
        csv_export.server_table(1),
        [(at(0), "z", "first"), (at(60), "z", "revised"), (at(90), None, "revised")],
    )
    assert_rows_equal(
        csv_export.report("missing").select("metric", "range_start"),
        [("up", at(121)), ("heap", at(181))],
    )


def test_external_folders_are_loaded_once_and_bad_lines_are_quarantined(
    spark, tmp_path
):
    # Synthetic data with intentionally malformed lines.
    lines = [
        '1.740873600017E9,"",1',
        "1740873615,0.00050,0",
        "",
        "time,a,b",
        "1740873630,1",
        "1740873645,1,2,3",
    ]
    for name in ("a b", "nameless"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0.csv").write_bytes("\r\n".join([*lines, ""]).encode())
        (tmp_path / name / "_SUCCESS").touch()
    archive = FolderArchive(spark, f"{tmp_path}/archive")
    archive.load_folders(
        [
            CsvFolder(f"{tmp_path}/a b/", 7, ["heap", "up"]),
            CsvFolder(f"{tmp_path}/nameless", 8, None),
        ]
    )
    options = [
        "--folders",
        f"{tmp_path}/a b",
        "--server-id",
        "7",
        "--column-names",
        "heap",
        "up",
    ]
    cli.main(["ingest-folders", *options, "--output-dir", f"{tmp_path}/archive"])

    expected = [
        ("up", at(0.017), 2, "1"),
        ("heap", at(15), 1, "0.00050"),
        ("up", at(15), 2, "0"),
    ]
    assert_rows_equal(
        archive.read().select("metric", "ts", "column_no", "value_text"), expected
    )
    quarantined_df = (
        archive.quarantine.read()
        .filter(F.col("file_name").endswith("b/part-0.csv"))
        .select("line_text", "reason")
    )
    assert_rows_equal(
        quarantined_df,
        zip(lines[2:], ["blank", "no_time", "too_few_fields", "too_many_fields"]),
    )
    assert [Path(row.folder).name for row in archive.unnamed.read().collect()] == [
        "nameless"
    ]


@pytest.mark.parametrize(
    "escapes, texts",
    [
        (
            "doubled",
            ['a"b', r"C:\temp", None, "x,y", None, None, 'in"side', r"a\\b", None],
        ),
        (
            "backslash",
            [None, r"C:\temp", 'a"b', "x,y", None, None, 'in"side', r"a\b", None],
        ),
    ],
)
def test_external_csv_cell_is_preserved_or_line_is_quarantined(
    spark, tmp_path, escapes, texts
):
    # Synthetic data with intentionally malformed quotes and invalid bytes.
    cells = [
        b'"a""b"',
        rb'"C:\temp"',
        rb'"a\"b"',
        b'"x,y"',
        b'"12',
        b'""b',
        b'in"side',
        rb'"a\\b"',
        b"\xff",
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_bytes(
        b"".join(b"%d,%s\n" % (epoch(n), cell) for n, cell in enumerate(cells))
    )
    archive = FolderArchive(spark, f"{tmp_path}/archive")
    archive.load_folders([CsvFolder(f"{tmp_path}/csv", 1, ["note"])], escapes=escapes)
    assert_rows_equal(
        archive.read().select("ts", "value_text"),
        [(at(n), text) for n, text in enumerate(texts) if text],
    )
    assert_rows_equal(
        archive.quarantine.read().groupBy("reason").count(),
        [("broken_quotes", 3), ("not_utf8", 1)],
    )


@pytest.mark.parametrize("n_servers", [5, 500])
def test_late_sample_rewrites_only_its_server_day_partition(spark, tmp_path, n_servers):
    series_df = make_df(
        spark,
        "metric_series",
        [series_row(n, "up", server=n) for n in range(n_servers)],
    )
    exporter = Refresher(spark, str(tmp_path), "app")
    exporter.load(
        make_df(
            spark, "metric_samples", [sample_row(n, 30, 1) for n in range(n_servers)]
        ),
        series_df,
        at(0),
    )
    exporter.load(
        make_df(spark, "metric_samples", [sample_row(3, 15, 0)]), series_df, at(60)
    )

    commit_dir = exporter.loads.finished(2)
    assert [
        spark.read.parquet(f"{commit_dir}/{table}").count()
        for table in ("samples", "log")
    ] == [1, 1]
    (csv_file,) = Path(commit_dir).rglob("*.csv")
    assert csv_file.read_text().split() == [f"{epoch(15):.3f},0", f"{epoch(30):.3f},1"]
    assert exporter.exports().count() == n_servers
    assert_rows_equal(
        exporter.exports().filter("server_id = 3"),
        [(3, at(0).date(), ["up"], str(csv_file.parent))],
    )


def test_failed_or_repeated_load_causes_no_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    series_df = make_df(spark, "metric_series", [series_row(1, "up")])
    exporter = Refresher(spark, str(tmp_path), "app")
    initial_df = make_df(
        spark,
        "metric_samples",
        [sample_row(1, -5, 1), sample_row(1, 0, 1), sample_row(9, 0, 1)],
    )
    late_df = make_df(
        spark, "metric_samples", [sample_row(1, -20, 0), sample_row(1, 0, 1)]
    )
    yesterday, today = at(-1).date(), at(0).date()
    assert exporter.load(initial_df, series_df, at(0)) == [yesterday, today]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Refresher, "_export", lambda *args, **kwargs: 1 / 0)
        exporter.load(late_df, series_df, at(60))
    assert exporter.load(late_df, series_df, at(60)) == [yesterday]
    assert exporter.load(initial_df, series_df, at(0)) == []
    expected = [
        (at(0), yesterday, 1, 1, 1),
        (at(0), today, 1, 1, 1),
        (at(60), yesterday, 1, 2, 2),
    ]
    assert_rows_equal(
        exporter.history().select(
            "load_start", "export_day", "n_new", "n_stored", "n_rows"
        ),
        expected,
    )


def test_load_deduplicates_null_and_empty_values_even_after_series_changes_server(
    spark, tmp_path
):
    exporter = Refresher(spark, str(tmp_path), "app")
    day = at(0).date()
    series_df = make_df(
        spark,
        "metric_series",
        [*[series_row(1, "up")] * 2, series_row(2, "up", server=None)],
    )
    unmatched_rows = [(None, 1, at(0), "1", None), (9, 1, None, "1", at(0))]
    rows = [
        (1, 1, at(0), None, None),
        sample_row(1, 300, ""),
        sample_row(2, 0, 1),
        *unmatched_rows,
    ]
    samples_df = make_df(spark, "metric_samples", rows * 2)
    assert exporter.load(samples_df.limit(0), series_df, at(0)) == []
    assert exporter.load(samples_df, series_df, at(0)) == [day]
    moved_series_df = make_df(
        spark,
        "metric_series",
        [series_row(1, "up", server=7), series_row(2, "up", server=None)],
    )
    assert exporter.load(samples_df, moved_series_df, at(60)) == []
    assert_rows_equal(
        exporter.store(),
        [
            (1, day, 1, at(0), None),
            (1, day, 1, at(300), ""),
            (None, day, 2, at(0), "1"),
        ],
    )
    # A series duplicated in the index is stored once but counted for both entries.
    assert_rows_equal(
        exporter.history(),
        [(at(0), 1, day, 4, 4, 1, 2, 1), (at(0), None, day, 1, 1, 0, 0, 0)],
    )


def test_gaps_are_backfilled_once_and_remaining_gaps_are_reported(spark, tmp_path):
    seconds = [0, 20, 40.001, 1_000]
    live_messages = [
        message_row(n, {"timestamp": epoch(t), "up": "live"})
        for n, t in enumerate(seconds)
    ]
    live_messages = make_df(
        spark, "snapshot_messages", [*live_messages, message_row(9, {"timestamp": 5})]
    )
    samples_df = make_df(
        spark, "metric_samples", [sample_row(1, -240, "old"), sample_row(1, 35, "new")]
    )
    history = SnapshotHistory(spark, str(tmp_path))
    for _ in range(2):
        history.repair(
            live_messages,
            samples_df,
            make_df(spark, "metric_series", [series_row(1, "up")]),
            "app",
        )
    backfilled_df = (
        history.read()
        .filter("source = 'backfill'")
        .select("snapshot_ts", F.col("values")["up"])
    )
    old_value_rows = [(at(t), "old") for t in (*range(-240, 0, 10), 30)]
    assert_rows_equal(
        backfilled_df, [*old_value_rows, *((at(t), "new") for t in range(40, 335, 10))]
    )
    assert history.read().filter("source = 'live'").count() == 5
    gaps_df = history.holes.read().select("gap_end", "n_ticks", "n_filled")
    assert_rows_equal(
        gaps_df, [(at(0), int(epoch(0)) // 10 - 1, 24), (at(1_000), 95, 29)]
    )


def test_materialized_dataframes_can_be_released(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(3), "test")
    with workspace(spark):
        released_df = materialize(outer_df, "test")
        scoped_df = materialize(outer_df, "test")
        release_materialized(released_df)
        assert not exists_on_disk(released_df) and exists_on_disk(scoped_df)
    assert not exists_on_disk(scoped_df) and exists_on_disk(outer_df)
