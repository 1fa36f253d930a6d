"""Tests for the CLI, run in the shared test Spark session."""

import inspect
import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from metricloom import cli
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.topics import FolderTopic
from tests.support import (
    assert_rows_equal,
    at,
    epoch,
    result_body,
    run_cases_concurrently,
    sample_row,
    series_row,
    write_tables,
)

OUTPUT_GLOBS = {
    "export-responses --job app": "commit=*/rows/server_id=1/*.csv",
    "export-daily --job app": "export_day=2025-03-01/commit=*/rows/server_id=1/*.csv",
    "sample-ticks --period 1m": "ticks/commit=*/day=*/*.parquet",
    "validate": "quarantine/commit=*/*.parquet",
    "load-store": "samples/commit=*/sample_day=*/*.parquet",
    "repair-snapshots --job app": "holes/commit=*/*.parquet",
    "downsample": "commit=*/day=*/*.parquet",
    "merge-history": "samples/commit=*/day=*/*.parquet",
    "read-exports": "samples/commit=*/*.parquet",
    "archive-exports": "cells/commit=*/day=*/*.parquet",
}


@pytest.fixture(scope="module", autouse=True)
def in_our_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield


def run(command):
    cli.main(command.split())


@pytest.fixture(scope="module")
def outcomes(request, fleet_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")

    def check_command(command):
        output_dir = root / command.split()[0]
        run(f"{command} --input-dir {fleet_dir} --output-dir {output_dir}")
        assert list(output_dir.glob(OUTPUT_GLOBS[command]))

    yield from run_cases_concurrently(request, check_command)


@pytest.mark.parametrize("case", OUTPUT_GLOBS)
def test_command_writes_its_output(outcomes, case):
    outcomes[case].result()


@pytest.fixture
def tiny(tmp_path):
    samples = [
        sample_row(1, -7200, "0"),
        sample_row(1, 0, "1"),
        sample_row(1, 15, "8000000000"),
    ]
    return write_tables(
        tmp_path / "in",
        {"metric_samples": samples, "metric_series": [series_row(1, "heap", "shop")]},
    )


def test_export_applies_job_end_and_lookback_and_refuses_to_overwrite(
    spark, tiny, tmp_path
):
    command = f"export-store --job shop --input-dir {tiny} --output-dir {tmp_path}/out --end 2025-03-02 --lookback 1h"
    run(command)
    assert_rows_equal(CsvExport(spark, f"{tmp_path}/out").rows(), [(1, at(0), ["1"])])
    with pytest.raises(SystemExit, match="already exists"):
        run(command)


def test_job_first_exports_metric_shadowed_by_another_job(spark, tmp_path):
    series = [
        series_row(1, "heap", "other"),
        series_row(2, "heap"),
        series_row(3, "up"),
    ]
    samples = [sample_row(series_id, 0, series_id) for series_id in (1, 2, 3)]
    input_dir = write_tables(
        tmp_path / "in", {"metric_samples": samples, "metric_series": series}
    )
    for name, flag, expected_cells in [
        ("plain", "", ["3"]),
        ("own", "--job-first", ["2", "3"]),
    ]:
        run(
            f"export-store --job app {flag} --input-dir {input_dir} --output-dir {tmp_path}/{name} --end 2025-03-02"
        )
        assert_rows_equal(
            CsvExport(spark, f"{tmp_path}/{name}").rows(), [(1, at(0), expected_cells)]
        )


def test_job_first_includes_shadowed_metric_in_streaming_publisher(spark, tmp_path):
    body = result_body(
        *(
            {"metric": {"job": job}, "value": [epoch(0), job]}
            for job in ("other", "app")
        )
    )
    input_dir = write_tables(
        tmp_path / "in", {"instant_responses": [(1, 1, at(0), "heap", 200, body)]}
    )
    run(
        f"publish-stream --job app --job-first --input-dir {input_dir} --output-dir {tmp_path}/job --sink {tmp_path}/out"
    )
    [record] = FolderTopic(f"{tmp_path}/out").read(spark).collect()
    assert json.loads(record.payload) == {"timestamp": epoch(0), "heap": "app"}


def test_unreachable_server_is_reported(tmp_path, capsys):
    export_command = f"export-live --job app --servers 1=unknown://nowhere.test --output-dir {tmp_path}"
    with pytest.raises(SystemExit, match="1 requests failed"):
        run(export_command)
    run(f"{export_command} --allow-holes")
    assert "unreadable responses: 1" in capsys.readouterr().err


def test_publish_learn_schema_and_decode(spark, tiny, tmp_path, capsys):
    run(
        f"publish-store --job shop --input-dir {tiny} --sink {tmp_path}/bus --topic t --period 20s --staleness 20s"
    )
    run(f"learn-schema --job shop --input-dir {tiny} --output-dir {tmp_path}/schema")
    decode_command = (
        f"decode --source {tmp_path}/bus --topic t --schema-dir {tmp_path}/schema"
    )
    run(f"{decode_command} --output-dir {tmp_path}/wide")
    decoded_df = spark.read.parquet(f"{tmp_path}/wide/table").select(
        "snapshot_ts", "heap"
    )
    assert_rows_equal(decoded_df, [(at(-7200), 0), (at(0), 1), (at(20), 8_000_000_000)])

    run(f"{decode_command} --output-dir {tmp_path}/shown --console")
    stdout = capsys.readouterr().out
    assert "8000000000" in stdout and "0 not shown" in stdout
    # Rows already printed to the console must still be written by a later run.
    run(f"{decode_command} --output-dir {tmp_path}/shown")
    assert (
        spark.read.parquet(f"{tmp_path}/shown/table").count()
        == int(re.search(r"(\d+) rows", stdout)[1])
        > 0
    )
    run(
        f"consume --into long --source {tmp_path}/bus --topic t --output-dir {tmp_path}/long"
    )
    assert spark.read.parquet(f"{tmp_path}/long/table").count() == 3


def test_batch_and_streaming_response_publishers_write_to_sink(
    spark, fleet_dir, tmp_path
):
    run(
        f"publish-responses --job app --input-dir {fleet_dir} --sink {tmp_path}/a --reports-dir {tmp_path}/reports"
    )
    run(
        f"publish-stream --job app --input-dir {fleet_dir} --sink {tmp_path}/b --output-dir {tmp_path}/job"
    )
    assert not any(
        FolderTopic(f"{tmp_path}/{sink}").read(spark).isEmpty() for sink in "ab"
    )


def test_queries_are_listed_and_run_by_name(spark, tiny, tmp_path, capsys):
    run("list-queries")
    assert "metric_catalog: Every metric name" in capsys.readouterr().out
    run(f"query --name metric_catalog --input-dir {tiny} --save-to {tmp_path}/result")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"), [("heap", 1, 0, 1, 0, 1)]
    )
    with pytest.raises(SystemExit, match="no query named"):
        run(f"query --name nothing --input-dir {tiny}")


def test_parses_option_values():
    assert cli.duration("500ms") == timedelta(seconds=0.5)
    assert cli.moment("2025-03-02T01:00+01:00") == cli.moment("2025-03-02") == at(0)
    assert cli.server("7=http://a.test/?x=1") == (7, "http://a.test/?x=1")
    with pytest.raises(ValueError):
        cli.duration("1 week")


def test_readme_lists_every_command_and_query():
    readme = (Path(inspect.getfile(cli)).parents[1] / "README.md").read_text()
    assert [
        name
        for name in (*cli.COMMANDS, *cli.discover_queries())
        if f"`{name}`" not in readme
    ] == []
