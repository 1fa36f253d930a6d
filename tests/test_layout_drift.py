"""Tests for detecting added, removed and moved columns between daily exports, using hand-computed expected rows."""

import pytest

from metricloom.plans.export import select_daily_columns
from metricloom.reports.layout_drift import detect_column_changes, find_layout_spans
from tests.support import assert_rows_equal, at, make_df, sample_row, series_row

# Series IDs of server 1 with samples on each day. On day 2, its only active series belongs to another job.
ACTIVE_SERIES = {0: (2, 4), 1: (2, 4), 2: (1,), 3: (3, 4), 4: (1, 3, 4, 5), 5: (3, 4)}


def day(offset):
    return at(86_400 * offset).date()


@pytest.fixture(scope="module")
def columns(spark):
    series = [
        series_row(1, "heap", job="other"),
        series_row(2, "heap"),
        series_row(3, "heap"),
        series_row(4, "up"),
    ]
    series += [series_row(5, "users"), series_row(6, "up", server=2)]
    samples = [
        sample_row(n, 86_400 * offset, 1)
        for offset, active in ACTIVE_SERIES.items()
        for n in (*active, 6, 6)
    ]
    return select_daily_columns(
        make_df(spark, "metric_samples", samples),
        make_df(spark, "metric_series", series),
        "app",
    )


def test_span_continues_over_empty_day_and_recurring_layout_starts_new_span(columns):
    spans = find_layout_spans(columns)
    expected = [
        (1, 1, day(0), day(3), 3),
        (1, 2, day(4), day(4), 1),
        (1, 3, day(5), day(5), 1),
    ]
    assert_rows_equal(
        spans.drop("layout_id", "n_columns"), [*expected, (2, 1, day(0), day(5), 6)]
    )
    assert spans.select("layout_id").distinct().count() == 3


def test_detects_all_change_types_relative_to_previous_exported_day(columns):
    assert_rows_equal(
        detect_column_changes(columns),
        [
            (1, day(3), day(1), "heap", "replaced", 1, 1, 3, 2),
            (1, day(4), day(3), "heap", "removed", None, 1, None, 3),
            (1, day(4), day(3), "up", "moved", 1, 2, 4, 4),
            (1, day(4), day(3), "users", "added", 2, None, 5, None),
            (1, day(5), day(4), "heap", "added", 1, None, 3, None),
            (1, day(5), day(4), "up", "moved", 2, 1, 4, 4),
            (1, day(5), day(4), "users", "removed", None, 2, None, 5),
        ],
    )
