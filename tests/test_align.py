"""Tests that single-aggregation alignment matches the equivalent chained joins."""

import random
from functools import reduce

import pytest

from metricloom.operators.align import align, classify_chain_outcomes
from tests.support import assert_rows_equal, at, make_df

CELLS_SCHEMA = (
    "server_id bigint, ts timestamp, column_no int, n_columns int, value_text string"
)


def make_cells(spark, columns_by_server):
    """Build a cells DataFrame from ``{server_id: [{seconds: text}, ...]}``, duplicating every row."""
    rows = [
        (server_id, at(seconds), column_index + 1, len(columns), text)
        for server_id, columns in columns_by_server.items()
        for column_index, column in enumerate(columns)
        for seconds, text in column.items()
    ]
    return make_df(spark, CELLS_SCHEMA, rows * 2)


def random_columns(seed, n_columns):
    rng = random.Random(seed)
    return [
        {t: f"{column_index}:{t}" for t in range(60) if rng.random() < 0.8}
        for column_index in range(n_columns)
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "chain",
            {1: ["a1", "b1", "c1"], 2: [None, None, "c2"], 4: [None, "b4", "c4"]},
        ),
        (
            "anchor",
            {1: ["a1", "b1", "c1"], 2: ["a2", None, "c2"], 4: [None, "b4", "c4"]},
        ),
        (
            "outer",
            {
                1: ["a1", "b1", "c1"],
                2: ["a2", None, "c2"],
                3: ["a3", "b3", None],
                4: [None, "b4", "c4"],
            },
        ),
    ],
)
def test_modes_handle_missing_samples_differently(spark, mode, expected):
    sample_times = {"a": (1, 2, 3), "b": (1, 3, 4), "c": (1, 2, 4)}
    columns = [{t: f"{name}{t}" for t in times} for name, times in sample_times.items()]
    assert_rows_equal(
        align(make_cells(spark, {1: columns}), mode),
        [(1, at(t), cells) for t, cells in expected.items()],
    )


@pytest.mark.parametrize(("mode", "how"), [("chain", "right"), ("outer", "full")])
def test_single_aggregation_matches_chained_joins(spark, mode, how):
    columns_by_server = {
        1: random_columns(1, 6),
        2: random_columns(2, 3),
        3: random_columns(3, 1),
    }
    expected = []
    for server_id, columns in columns_by_server.items():
        metric_dfs = [
            make_df(
                spark,
                f"ts timestamp, m{column_index} string",
                [(at(t), text) for t, text in column.items()],
            )
            for column_index, column in enumerate(columns)
        ]
        joined_df = reduce(lambda left, right: left.join(right, "ts", how), metric_dfs)
        expected += [
            (server_id, row.pop("ts"), list(row.values()))
            for row in joined_df.toArrow().to_pylist()
        ]
    assert_rows_equal(align(make_cells(spark, columns_by_server), mode), expected)


def test_timestamps_one_millisecond_apart_do_not_match(spark):
    assert_rows_equal(
        align(make_cells(spark, {1: [{0.001: "a"}, {0: "b"}]})),
        [(1, at(0), [None, "b"])],
    )


def test_classifies_chain_outcome_for_every_sample(spark):
    columns = random_columns(4, 5)

    def get_expected_outcome(column_index, t):
        if t not in columns[-1]:
            return "dropped"
        return (
            "filled"
            if all(t in later_column for later_column in columns[column_index:])
            else "blanked"
        )

    expected = [
        (1, column_index + 1, get_expected_outcome(column_index, t))
        for column_index, column in enumerate(columns)
        for t in column
    ]
    assert_rows_equal(
        classify_chain_outcomes(make_cells(spark, {1: columns})), expected
    )


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        align(make_cells(spark, {}), "inner")
