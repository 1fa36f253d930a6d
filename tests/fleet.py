"""Synthetic test data for a small fleet, covering every kind of data quality issue in the input tables.

Times are in seconds after ``START``. The time ranges cross midnight, hour boundaries and the noon cutover,
and the last one ends exactly at the end of the sample store's data.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

from tests.support import (
    at,
    catalog_body,
    epoch,
    message_row,
    result_body,
    sample_row,
    series_row,
)

TIME_RANGES = ((-900, 600), (42_600, 44_100), (85_800, 86_400))
EDGE_CASE_VALUES = ("NaN", "+Inf", "-Inf", "-1", "1e400", "1.5e1", "0")
MALFORMED_BODIES = (
    None,
    "",
    '{"status":"success","data":["cut',
    "<html>502</html>",
    '{"status":"error"}',
    "[]",
)
INVALID_PAYLOADS = (
    None,
    b"",
    b'{"timestamp": 1740873600, "up": "\xff"}',
    '{"timestamp": 1740873600, "up": "1"',
    '{"timestamp": 1740873600} trailing',
    "{'timestamp': 1740873600}",
    "[1]",
    '"text"',
    "null",
    "{}",
    {"up": "1"},
    {"Timestamp": "1740873600", "up": "1"},
)
# (server, job, instance, labels). One target is repeated under new series ids.
TARGETS = (
    (1, "app", "a:1", (("gc", "young"), ("team", "Search"))),
    (1, "app", "a:1", (("gc", "young"), ("team", "Search"))),
    (
        1,
        "other",
        'ü "x":2',
        (("gc", "old"), ("gc", "young"), (None, "x"), ("team", None)),
    ),
    (2, "app", "b:1", (("gc", "young"), ("team", "search"))),
    (2, None, "b:2", ()),
    (3, "App", "c:1", (("path", "x" * 3000),)),
    (3, "app", "c:2", (("gc", "young"),)),
    (4, "app", None, ()),
)


def generate_dirty_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(11)
    series, samples = _generate_series_and_samples(rng)
    runs, lines = _generate_exports(rng)
    return {
        "metric_series": series,
        "metric_samples": samples,
        "catalog_responses": _generate_catalog_responses(rng, series),
        "range_responses": _generate_range_responses(rng, series, samples),
        "instant_responses": _generate_instant_responses(rng, series),
        "snapshot_messages": _generate_messages(rng),
        "snapshot_fields": [
            ("timestamp", 1, "string"),
            ("up", 2, "int"),
            ("jvm_heap_limit_bytes", 3, "int"),
            ("java_os_cpu_load", 4, "string"),
            ("misspelt':", 5, "string"),
        ],
        "export_runs": runs,
        "export_lines": lines,
    }


def _generate_scrape_times(rng: random.Random, period: int) -> Iterator[float]:
    for start, end in TIME_RANGES:
        gap_start = rng.randrange(start, end - 400)
        for second in range(start, end + 1, period):
            if second == end or rng.random() < 0.2:
                yield second
            elif rng.random() > 0.05 and not gap_start < second < gap_start + 330:
                yield second + rng.randrange(1, 20) / 1000


def _simulate_process(
    rng: random.Random, period: int
) -> Iterator[tuple[float, dict[str, str]]]:
    """Yield scrape times and metric value strings for a process with occasional restarts and outages."""
    start_time = 1_740_000_000
    age = 0
    outage_remaining = 0
    base_cpu_load = 0.2
    for seconds in _generate_scrape_times(rng, period):
        if rng.random() < 0.015:
            start_time = start_time + 1000
            age = 0
            base_cpu_load = rng.random() * 0.6
        age = age + 1
        outage_remaining = (
            rng.randrange(1, 4) if rng.random() < 0.03 else max(outage_remaining - 1, 0)
        )
        heap_used = 2**31 + age * 40_000_000 % 2**31 + rng.randrange(10**6)
        values = {
            "java_classes_loaded": 1900 + age,
            "java_gc_last_pause_millis": rng.randrange(200),
            "java_os_cpu_load": round(base_cpu_load + rng.random() * 0.4, 6),
            "java_os_free_memory_bytes": 2**70 - heap_used * 2**30,
            "jvm_gc_gain_ratio": "0.50",
            "jvm_gc_pause_seconds_total": round(age * 0.3 + rng.random() * 0.2, 3),
            "jvm_gc_runs_total": age // 3,
            "jvm_heap_limit_bytes": 2**32,
            "jvm_heap_used_bytes": heap_used,
            "jvm_threads_live": rng.randrange(20, 40),
            "JVM_threads_live": 7,
            "process_cpu_used_seconds_total": age * 1.25,
            "process_started_seconds": rng.choice([start_time, f"{start_time}.0"]),
            "time": 1,
            "timestamp": 2,
        }
        values = (
            {}
            if outage_remaining
            else {name: value for name, value in values.items() if rng.random() > 0.03}
        )
        values.update(
            scrape_took_seconds=round(rng.random(), 3), up=int(not outage_remaining)
        )
        edge_cases = {
            name: rng.choice(EDGE_CASE_VALUES)
            for name in values
            if "classes" not in name and rng.random() < 0.02
        }
        yield seconds, {
            name: str(value) for name, value in {**values, **edge_cases}.items()
        }


def _generate_series_and_samples(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    # A series from another job shadows a metric on server 1; an older series with no samples does not.
    series = [
        series_row(1, "jvm_gc_gain_ratio", "other", "z:1"),
        series_row(2, "up", "other", "z:1"),
    ]
    samples = [sample_row(1, 30, 1), sample_row(999_999, 30, "unknown series")]
    id_counter = count(10)
    for server, job, instance, labels in TARGETS:
        series_ids = defaultdict(id_counter.__next__)
        for seconds, values in _simulate_process(rng, 15):
            for metric, text in values.items():
                delay = rng.choices(
                    [0.5, None, -2, 60, 600, 7200], [80, 4, 4, 4, 4, 4]
                )[0]
                samples += [
                    sample_row(series_ids[metric], seconds, text, server, delay)
                ] * rng.choice([1] * 20 + [3])
        series += [
            series_row(series_id, metric, job, instance, server, labels)
            for metric, series_id in series_ids.items()
        ]
    series.append((next(id_counter), 2, "rule:text", "app", None, None))
    samples.append(sample_row(series[-1][0], 86_400, "starting", server=2))
    return series, samples


def _simulate_retries(
    rng: random.Random, body: str, stale_body: str
) -> list[str | None]:
    malformed_body = rng.choice(MALFORMED_BODIES)
    return rng.choices(
        [
            [body],
            [malformed_body, body],
            [body, malformed_body],
            [stale_body, body],
            [malformed_body],
        ],
        [6, 1, 1, 1, 0.5],
    )[0]


def _group_series_by_metric(
    series: list[tuple],
) -> dict[tuple[int, str], dict[str, int]]:
    """Group series by (server, metric), mapping each JSON-encoded label set to its first series id."""
    series_by_metric = defaultdict(dict)
    for series_id, server, metric, job, instance, extra_labels in series:
        labels = {"__name__": metric, "job": job, "instance": instance}
        labels.update(
            (entry["label_name"], entry["label_value"]) for entry in extra_labels or ()
        )
        non_null_labels = {
            name: value for name, value in labels.items() if None not in (name, value)
        }
        series_by_metric[server, metric].setdefault(
            json.dumps(non_null_labels), series_id
        )
    return series_by_metric


def _generate_catalog_responses(rng: random.Random, series: list[tuple]) -> list[tuple]:
    rows = []
    for server in (1, 2, 3):
        names = sorted(
            {
                "dead_metric",
                *(
                    metric
                    for series_server, metric in _group_series_by_metric(series)
                    if series_server == server
                ),
            }
        )
        bodies = [
            catalog_body(*names[3:]),
            *MALFORMED_BODIES,
            catalog_body(),
            catalog_body(*names[1:]),
        ]
        for body in [*bodies, catalog_body(*names[1:]), None]:
            rows.append(
                (
                    len(rows) * 1500,
                    server,
                    at(len(rows)),
                    rng.choice([200, 503, None]),
                    body,
                )
            )
    return rows


def _generate_range_responses(
    rng: random.Random, series: list[tuple], samples: list[tuple]
) -> list[tuple]:
    values_by_series = defaultdict(dict)
    for series_id, _, ts, text, _ in samples:
        if ts >= at(43_200) and rng.random() > 0.02:
            values_by_series[series_id][ts.timestamp()] = (
                "revised" if rng.random() < 0.05 else text
            )
    rows = []
    for (server, metric), ids_by_labels in _group_series_by_metric(series).items():
        result = [
            {
                "metric": json.loads(labels),
                "values": [
                    *sorted(values_by_series[series_id].items()),
                    [int(epoch(90_000)), "1"],
                ],
            }
            for labels, series_id in ids_by_labels.items()
            if values_by_series[series_id] or rng.random() < 0.5
        ]
        for body in _simulate_retries(rng, result_body(*result), result_body()):
            rows.append((len(rows), server, metric, at(43_200), at(129_600), 200, body))
    return rows


def _generate_instant_responses(rng: random.Random, series: list[tuple]) -> list[tuple]:
    rows = []
    for tick in (100_790.5, 100_800.6, 100_810.7):
        for (server, metric), ids_by_labels in _group_series_by_metric(series).items():
            sample = [
                epoch(tick + rng.randrange(900) / 1000),
                rng.choice(["12", "0.5", "8000000000", *EDGE_CASE_VALUES]),
            ]
            full_body = result_body(
                *(
                    {"metric": json.loads(labels), "value": sample}
                    for labels in ids_by_labels
                )
            )
            # At the last tick, an empty retry retracts every metric of server 4.
            is_retracted = (server, tick) == (4, 100_810.7)
            bodies = (
                [full_body, result_body()]
                if is_retracted
                else _simulate_retries(rng, full_body, result_body())
            )
            rows += [
                (len(rows) + attempt, server, at(tick), metric, 200, body)
                for attempt, body in enumerate(bodies)
            ]
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for server in (1, 2, 3):
        messages = [(0, payload) for payload in INVALID_PAYLOADS]
        for seconds, values in _simulate_process(rng, 10):
            values.pop("timestamp", None)
            snapshot = {
                "timestamp": epoch(seconds),
                **values,
                **({"odd.key `x`": "é"} if rng.random() < 0.05 else {}),
            }
            if rng.random() < 0.1:
                snapshot = dict(reversed(snapshot.items()))
            messages.append((seconds + rng.choice([0.2] * 30 + [7200]), snapshot))
            if rng.random() < 0.1:
                revised_snapshot = {
                    "timestamp": epoch(seconds),
                    "up": "1",
                    "jvm_gc_runs_total": "5",
                }
                messages.append(
                    (
                        seconds + rng.choice([0.1, 5, 9000]),
                        rng.choice([snapshot, revised_snapshot]),
                    )
                )
        offset = 2**33 - 200
        for arrival_time, payload in sorted(messages, key=lambda message: message[0]):
            offset += rng.choice([1] * 40 + [5, 70_000])
            topic = "audit" if rng.random() < 0.02 else "snapshots"
            rows.append(
                message_row(
                    offset,
                    payload,
                    server,
                    int(rng.random() < 0.1),
                    arrival_time,
                    topic,
                )
            )
    return rows


def _generate_exports(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    runs = [
        (1, 1, at(-200_000), ["a", "b", "up"]),
        (2, 1, at(-100_000), ["b", None, "up"]),
        (3, 1, at(-100_000), ["up", "up"]),
        (4, 2, at(-100_000), None),
    ]
    lines = [(99, "orphan.csv", 1, "1.7407E9,1")]
    for export_id, _, _, names in runs:
        texts = [None, "", "\r", "time,a,b,up", "1.7407E9", "1.7407E9,1,1,1,1"]
        for step in range(20):
            cells = (rng.choice(["1", "2", "NaN", '""', ""]) for _ in names or "ab")
            texts.append(
                f"1.7407{step:02d}000123E9," + ",".join(cells) + rng.choice(["", "\r"])
            )
        lines += [
            (export_id, f"part-{index % 2}.csv", index + 1, text)
            for index, text in enumerate(texts)
        ]
    return runs, lines + lines[::7]
