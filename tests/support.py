"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.sources.inputs import SCHEMAS

START = datetime(2025, 3, 2, tzinfo=timezone.utc)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`, rounded to the millisecond."""
    return START + timedelta(milliseconds=round(seconds * 1000))


def epoch(seconds: float) -> float:
    """Return the same timestamp as :func:`at`, in epoch seconds."""
    return round(START.timestamp() + seconds, 3)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_table(
    input_dir: Path, name: str, rows: Iterable[Sequence], part: int = 0
) -> None:
    """Write one Parquet part file to an input table."""
    (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        input_dir / f"{name}.parquet" / f"part-{part:03d}.parquet",
    )


def write_tables(input_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables; any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(input_dir, name, tables.get(name, []))
    return str(input_dir)


def series_row(
    series_id, metric, job="app", instance="a:1", server=1, labels=()
) -> tuple:
    return (
        series_id,
        server,
        metric,
        job,
        instance,
        [{"label_name": n, "label_value": v} for n, v in labels],
    )


def sample_row(series_id, seconds, value, server=1, delay=1) -> tuple:
    return (
        series_id,
        server,
        at(seconds),
        str(value),
        None if delay is None else at(seconds + delay),
    )


def message_row(
    offset, payload, server=1, partition=0, arrival=0, topic="snapshots"
) -> tuple:
    """Build a message row; ``payload`` is a dict (serialised as JSON), a string, bytes or ``None``."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return (
        server,
        topic,
        partition,
        offset,
        at(arrival),
        0,
        None,
        text.encode() if isinstance(text, str) else text,
    )


def catalog_body(*names: str) -> str:
    return json.dumps({"status": "success", "data": list(names)})


def result_body(*series: dict) -> str:
    return json.dumps({"status": "success", "data": {"result": list(series)}})


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return _sort_rows(zip(*columns))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected_rows = _sort_rows(map(tuple, expected))
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"found {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(statement: str, input_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, input_dir: str | Path) -> int:
    """Assert that ``df`` has the same columns and rows as the DuckDB result, and return the row count."""
    expected = run_sql(statement, input_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, collect_sorted_rows(expected))
    return expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run ``job`` and return the metrics for every Spark stage it triggered."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``check`` to a thread pool for each selected ``case``. Intended for module-scoped fixtures.

    Spark jobs on small inputs spend most of their time waiting, so running cases concurrently is much faster.
    """
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params["case"]
        for item in selected_items
        if "case" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(check, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | list | dict)
        ]
        return repr(exact_values), [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted((tuple(map(_to_utc, row)) for row in rows), key=sort_key)


def _to_utc(value: object) -> object:
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float | int):
        return (math.isnan(got) and math.isnan(want)) or math.isclose(
            got, want, rel_tol=1e-8, abs_tol=1e-9
        )
    return got == want
