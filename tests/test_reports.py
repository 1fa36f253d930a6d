"""Test the reports on small inputs with hand-computed expected results, including boundary cases."""

import pytest

from metricloom.metrics import GC_PAUSE_TOTAL, HEAP_LIMIT, HEAP_USED, PROCESS_START, UP
from metricloom.queries.index import discover_queries
from tests.support import (
    assert_rows_equal,
    at,
    catalog_body,
    epoch,
    message_row,
    run_cases_concurrently,
    sample_row,
    series_row,
    write_tables,
)

TODAY, YESTERDAY = at(0).date(), at(-1).date()


def make_sample_tables(*series):
    """Build tables from (series_row, {seconds: value}) pairs. Samples are duplicated, which must not affect results."""
    samples = [
        sample_row(row[0], *sample, server=row[1])
        for row, values in series
        for sample in values.items()
    ]
    return {"metric_series": [row for row, _ in series], "metric_samples": samples * 2}


def make_message_tables(*snapshots):
    """Build messages from (seconds, values) pairs, with increasing offsets and all arriving at second 100."""
    payloads = (
        {"timestamp": epoch(seconds), **values} for seconds, values in snapshots
    )
    return {
        "snapshot_messages": [
            message_row(n, payload, arrival=100) for n, payload in enumerate(payloads)
        ]
    }


def catalogs(*bodies):
    return {
        "catalog_responses": [(n, 1, at(n), 200, body) for n, body in enumerate(bodies)]
    }


CASES = {
    "scrape_gaps": (
        make_sample_tables(
            (
                series_row(1, UP, job=None),
                {0: 1, 22.5: 0, 45.001: 1, 82.501: 1, 7282.501: 1},
            )
        ),
        [
            (1, at(22.5), at(45.001), 1, None, "a:1", 22_501, 1),
            (1, at(45.001), at(82.501), 1, None, "a:1", 37_500, 2),
            (1, at(82.501), at(7282.501), 1, None, "a:1", 7_200_000, 479),
        ],
    ),
    "outage_episodes": (
        make_sample_tables(
            (
                series_row(1, UP),
                {0: 0, 15: "NaN", 9000: 0, 9015: 1, 9030: 0, 9045: "1.0"},
            )
        ),
        [
            (1, at(0), at(9000), at(9015), 1, "app", "a:1", 2, 9_015_000),
            (1, at(9030), at(9030), None, 1, "app", "a:1", 1, None),
        ],
    ),
    "target_availability": (
        make_sample_tables(
            (series_row(1, UP), {-0.001: 0, 0: 1, 15: 1, 30: 2}),
            (series_row(2, UP, job=None), {0: 1}),
        ),
        [
            ("job_day", "app", YESTERDAY, 1, 1, 1, 1, 0.0),
            ("job_day", "app", TODAY, 1, 0, 2, 0, 1.0),
            ("job_day", None, TODAY, 1, 0, 1, 0, 1.0),
            ("job", "app", None, 1, 1, 3, 1, 2 / 3),
            ("job", None, None, 1, 0, 1, 0, 1.0),
            ("all", None, None, 2, 1, 4, 1, 0.75),
        ],
    ),
    "process_restarts": (
        make_sample_tables(
            (
                series_row(1, PROCESS_START),
                {0: "1000", 400: "1e3", 415: "2000", 800.001: "2000", 815: "3000"},
            ),
            (series_row(2, HEAP_USED), {100: 7, 400.001: 8, 500: 9}),
        ),
        [
            (1, "a:1", at(415), at(400), "1e3", "2000", epoch(400) - 1000, 7.0),
            (
                1,
                "a:1",
                at(815),
                at(800.001),
                "2000",
                "3000",
                epoch(800.001) - 2000,
                None,
            ),
        ],
    ),
    "fleet_heap_usage": (
        make_sample_tables(
            (series_row(1, HEAP_USED), {0: 10, 30: 80, 45: 99}),
            (series_row(2, HEAP_LIMIT), {0: 100, 30: 100, 45: 0}),
            (series_row(3, HEAP_USED, instance="b:1"), {59.999: 81, 60: 5}),
            (series_row(4, HEAP_LIMIT, instance="b:1"), {59.999: 100}),
        ),
        [("app", at(0), 2, 161.0, 200.0, 0.805, 1)],
    ),
    "gc_overhead_top": (
        make_sample_tables(
            # Two collectors overlap from 100 to 300, and intervals longer than five minutes are ignored.
            (series_row(1, GC_PAUSE_TOTAL), {0: 10, 300: 13, 600.001: 99}),
            (series_row(2, GC_PAUSE_TOTAL), {100: 50, 250: "NaN", 400: 1}),
            (series_row(3, GC_PAUSE_TOTAL, instance="B:1"), {0: 0, 100: 1}),
        ),
        [(TODAY, 1, 1, "B:1", 0.01, 1.0), (TODAY, 2, 1, "a:1", 0.01, 4.0)],
    ),
    "late_sample_report": (
        {
            "metric_samples": [
                *[sample_row(1, 0, 1, delay=60)] * 3,
                sample_row(1, 15, 1, delay=45),
                sample_row(1, 30, 1, delay=None),
                sample_row(1, 45, 1, delay=7_200),
                sample_row(1, 50, 1, delay=60.001),
                sample_row(1, 3_599, 1, delay=2),
                sample_row(1, 3_602, 1, delay=-1.001),
            ]
        },
        [
            (1, at(0), 6, 2, 1, 2, 0, 2, 7_200_000),
            (1, at(3_600), 1, 0, 0, 0, 1, 0, -1_001),
        ],
    ),
    "offset_gaps": (
        {
            "snapshot_messages": [
                *(
                    message_row(offset, None, arrival=n)
                    for n, offset in enumerate([5, 6, 8, 2**33])
                ),
                message_row(7, None, topic="other"),
            ]
        },
        [
            (1, "snapshots", 0, 7, 7, 1, at(1), at(2)),
            (1, "snapshots", 0, 9, 2**33 - 1, 2**33 - 9, at(2), at(3)),
        ],
    ),
    "publish_cadence": (
        make_message_tables(
            *((seconds, {}) for seconds in (0, 0, 9, 19.5, 39.5, 59.501))
        ),
        [(1, 6, 5, 10_500, 20_001, 1, 9_500, 100_000)],
    ),
    "schema_drift_report": (
        {
            **make_message_tables(
                (0, {"n": "2147483647", "N": "1", "s": "x"}),
                (1, {"n": "2147483648"}),
                (2, {"n": "1.0"}),
            ),
            "snapshot_fields": [
                ("n", 1, "int"),
                ("s", 2, "string"),
                ("dead", 3, "int"),
            ],
        },
        [
            ("n", "int", "mistyped", 3, 1, 2, at(100), at(100)),
            ("N", None, "undeclared", 1, 1, 0, at(100), at(100)),
            ("s", "string", "ok", 1, 1, 0, at(100), at(100)),
            ("dead", "int", "unseen", 0, 0, 0, None, None),
        ],
    ),
    "snapshot_changes": (
        make_message_tables(
            (9_000, {"m": "1"}),
            (0, {"m": "1"}),
            (0, {"m": "re-sent"}),
            (10, {}),
            (9_010, {"m": "1.0"}),
        ),
        [
            (1, "m", at(0), at(9_010), at(9_000), "1", 2),
            (1, "m", at(9_010), None, at(9_010), "1.0", 1),
        ],
    ),
    "snapshot_history_reconcile": (
        {
            **make_sample_tables(
                (series_row(1, "m", job=None), {0: "NaN"}),
                (series_row(2, "m"), {100: "1"}),
            ),
            **make_message_tables(
                (0, {"m": "NaN"}),
                (299.999, {"m": "1"}),
                (300, {"m": "1"}),
                (400, {"m": "1"}),
            ),
        },
        [(1, "m", 4, 2, 1, 1)],
    ),
    "first_series_loss": (
        make_sample_tables(
            (series_row(1, "a", job=None), {86_400: 1}),
            (series_row(2, "a"), {0: 1, 1: 1}),
            (series_row(3, "b", job="other"), {-0.001: 1}),
            (series_row(4, "b"), {0: 1}),
            (series_row(5, "b"), {0: 1, 1: 1}),
            (series_row(6, "time"), {0: 1}),
        ),
        [
            (1, "a", 1, None, "shadowed", 1, 2, 2),
            (1, "b", 4, "app", "partial", 2, 3, 2),
            (1, "time", 6, "app", "reserved", 1, 1, 1),
        ],
    ),
    "chain_loss_audit": (
        make_sample_tables(
            (series_row(1, "B"), {0: 1, 15: 1, 30.001: 1}),
            (series_row(2, "a"), {0: 1, 30: 1}),
            (series_row(3, UP), {0: 1, 15: 1, 30: 1}),
        ),
        [(1, "B", 1, 3, 1, 1, 1), (1, "a", 2, 2, 2, 0, 0), (1, UP, 3, 3, 3, 0, 0)],
    ),
    "metric_catalog": (
        {
            **catalogs(catalog_body("old"), catalog_body("Z", "a"), "<html>"),
            "metric_series": [
                series_row(1, "a"),
                series_row(2, "a", job=None),
                series_row(3, "a ", job="App"),
            ],
        },
        [("Z", 1, 1, 0, 0, 0), ("a", 2, 1, 2, 1, 1), ("a ", 3, 0, 1, 0, 1)],
    ),
    "active_metrics": (
        {
            **catalogs(catalog_body("a", "b")),
            **make_sample_tables(
                (series_row(1, "a", job=None), {0: 1, 86_400: 1, 86_400.001: 1}),
                (series_row(2, "b"), {-0.001: 1}),
                (series_row(3, "unlisted"), {0: 1}),
            ),
        },
        [(1, "a", 1, True, 1, 2, at(86_400)), (1, "b", 2, False, 0, 0, None)],
    ),
    "catalog_changes": (
        catalogs(
            catalog_body("a"),
            '{"data":[',
            catalog_body("A"),
            catalog_body("A"),
            catalog_body(),
        ),
        [
            (2, "a", 1, 0, at(2), "removed"),
            (2, "A", 1, 0, at(2), "added"),
            (4, "A", 1, 3, at(4), "removed"),
        ],
    ),
    "label_cardinality": (
        {
            "metric_series": [
                series_row(
                    1,
                    "m",
                    None,
                    None,
                    labels=[("team", "éé"), ("team", "éé"), ("gone", None)],
                ),
                series_row(2, "m", "app", None, labels=[("team", "z")]),
            ]
        },
        [("m", "job", 1, 1, "app", 1, 3), ("m", "team", 2, 2, "z", 1, 4)],
    ),
    "metric_profile": (
        make_sample_tables(
            (series_row(1, "m"), {0: -1, 1: "+Inf", 2: 2**31, 3: -(2**31), 4: "1e999"}),
            (series_row(2, "m"), {0: 5, 1: 5}),
            (series_row(3, "unknown"), {0: -1}),
        ),
        [
            ("m", 2, 7, 1, 2, 1, 1, -(2.0**31), 2.0**31),
            ("unknown", 1, 1, 1, 0, 1, 0, None, None),
        ],
    ),
    "heap_leak_trend": (
        make_sample_tables(
            # Three process runs: 20 increasing points, 20 constant points, and only 19 points.
            (series_row(1, PROCESS_START), {15 * n: n // 20 for n in range(59)}),
            (
                series_row(2, HEAP_USED),
                {15 * n: 100 + 30 * n if n < 20 else 7 for n in range(59)},
            ),
        ),
        [
            (1, "a:1", at(0), at(285), 20, 2.0, 670.0, 1.0, True),
            (1, "a:1", at(300), at(585), 20, 0.0, 7.0, None, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")

    def run_case(name):
        tables, expected = CASES[name]
        assert_rows_equal(
            discover_queries()[name](spark, write_tables(root / name, tables)), expected
        )

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("case", CASES)
def test_report_returns_expected_rows(outcomes, case):
    outcomes[case].result()
