"""Tests that exact queries match their reference SQL on clean and dirty data, and all queries handle empty input."""

import pytest

from metricloom.queries.index import discover_queries
from metricloom.queries.statements import load_statement, list_statement_names
from tests.support import (
    assert_matches_sql,
    data_dir,
    run_cases_concurrently,
    write_tables,
)

CASES = [
    *(
        (name, dataset)
        for dataset in ("dirty", "sf0.01")
        for name in list_statement_names()
    ),
    *((name, "empty") for name in discover_queries()),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, fleet_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    fixture_dirs = {"dirty": fleet_dir, "empty": empty_dir}

    def check_case(case):
        name, dataset = case
        input_dir = fixture_dirs.get(dataset) or data_dir(dataset)
        result = discover_queries()[name](spark, input_dir)
        if dataset == "empty":
            assert result.isEmpty()
        else:
            assert assert_matches_sql(result, load_statement(name), input_dir) > 0

    yield from run_cases_concurrently(request, check_case)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_rows(outcomes, case):
    outcomes[case].result()


def test_every_query_has_a_docstring():
    assert [
        name for name, query in discover_queries().items() if not query.__doc__
    ] == []
