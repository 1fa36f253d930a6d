"""Tests for fetching from live servers, using a stub function in place of HTTP calls."""

import json
import re
import time
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from metricloom.functions.times import HOUR, SECOND
from metricloom.plans.live import IncompleteHistory, export_live, poll_and_publish
from metricloom.sources.csv_export import CsvExport
from metricloom.sources.http_client import HttpTransport, http_get
from metricloom.sources.servers import Servers
from metricloom.sources.topics import FolderTopic
from metricloom.streaming.publisher import start_polling
from tests.support import assert_rows_equal, at, epoch, make_df

# Maps each metric to its series in server response order, as (labels, sample offsets in seconds).
STORED_SERIES = {
    "broken": [({"job": "app"}, [0])],
    "heap": [
        ({"job": "app", "pool": "z"}, [3600, 7200]),
        ({"job": "app", "pool": "a"}, [0, 3599.999, 3600]),
    ],
    "shadowed": [({"job": "other"}, [7200]), ({"job": "app"}, [0, 7200])],
    "up": [({"job": "app"}, [-0.001, 0, 3599.999, 3600, 7200, 7200.001])],
}

TWO_HOUR_RANGE = {"end": at(7200), "length": 2 * HOUR, "slice_length": HOUR}


def make_fake_servers(spark):
    stored = {
        name: [(labels, list(map(epoch, ts))) for labels, ts in series]
        for name, series in STORED_SERIES.items()
    }

    def fake_get(url, timeout):
        request = urlsplit(url)
        if request.hostname == "down.test":
            return None, None
        if request.path == "/api/v1/label/__name__/values":
            return 200, json.dumps({"data": list(stored)})
        query = {key: value for key, [value] in parse_qs(request.query).items()}
        name, range_ms = re.fullmatch(
            r'\{__name__="(\w+)"\}(?:\[(\d+)ms\])?', query["query"]
        ).groups()
        end = float(query["time"])

        def is_in_range(t):
            return 0 <= round((end - t) * 1000) < int(range_ms)

        if range_ms is None:
            result = [
                {"metric": labels, "value": [end, "1"]} for labels, _ in stored[name]
            ]
        elif name == "broken" and end > stored[name][0][1][0] + 3600:
            return 500, "overloaded"
        else:
            result = [
                {"metric": labels, "values": values}
                for labels, times in stored[name]
                if (
                    values := [
                        [t, labels.get("pool", "1")] for t in times if is_in_range(t)
                    ]
                )
            ]
        return 200, json.dumps({"data": {"result": result}})

    addresses = make_df(
        spark,
        "server_id bigint, address string",
        [(1, "http://up.test/"), (2, "http://down.test")],
    )
    return Servers(addresses, HttpTransport(pause=0, tasks=2, get=fake_get))


def test_sliced_export_matches_single_request_export(spark, tmp_path):
    export = export_live(
        make_fake_servers(spark),
        "app",
        str(tmp_path),
        **TWO_HOUR_RANGE,
        refetches=0,
        allow_holes=True,
    )
    assert_rows_equal(export.columns(), [(1, ["heap", "up"])])
    expected_heap = {0: None, 3599.999: None, 3600: "z", 7200: "z"}
    assert_rows_equal(
        export.server_table(1),
        [(at(t), text, "1") for t, text in expected_heap.items()],
    )
    failures = export.report("unreadable").select(
        "kind", "server_id", "metric", "http_status"
    )
    assert_rows_equal(
        failures, [("catalog", 2, None, None), ("range", 1, "broken", 500)]
    )


@pytest.mark.parametrize("n_failures", [1, 9])
def test_failed_slice_of_last_column_is_retried_or_aborts_export(
    spark, tmp_path, n_failures
):
    base_client, calls = make_fake_servers(spark), []

    def flaky_transport(requests):
        responses = base_client.transport(requests)
        if "metric" not in requests.columns:
            return responses.withColumn(
                "body", F.replace("body", F.lit('"broken", '), F.lit(""))
            )
        calls.append(requests)
        should_fail = (
            (F.col("metric") == "up")
            & (F.col("range_end") == at(7200))
            & F.lit(len(calls) <= n_failures)
        )
        return responses.withColumn("body", F.when(~should_fail, F.col("body")))

    client = Servers(base_client.addresses.filter("server_id = 1"), flaky_transport)
    if n_failures == 1:
        export = export_live(
            client, "app", str(tmp_path), **TWO_HOUR_RANGE, refetches=1
        )
        assert_rows_equal(
            export.server_table(1).select("time"),
            [(at(t),) for t in (0, 3599.999, 3600, 7200)],
        )
        assert len(calls) == 2
    else:
        with pytest.raises(IncompleteHistory, match="1 requests failed.*'up'"):
            export_live(client, "app", str(tmp_path), **TWO_HOUR_RANGE, refetches=1)
        assert not CsvExport(spark, str(tmp_path)).is_finished()


def test_poll_publishes_one_snapshot_per_reachable_server(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    poll_and_publish(make_fake_servers(spark), "app", topic, at(10), at(10))
    [record] = topic.read(spark).collect()
    assert json.loads(record.payload) == {
        "timestamp": epoch(10),
        "broken": "1",
        "heap": "1",
        "up": "1",
    }


def test_first_in_job_includes_metric_shadowed_by_another_job(spark, tmp_path):
    client = make_fake_servers(spark)
    topic = FolderTopic(f"{tmp_path}/topic")
    options = {"series": "first_in_job"}
    export = export_live(
        client,
        "app",
        f"{tmp_path}/export",
        **TWO_HOUR_RANGE,
        refetches=0,
        allow_holes=True,
        **options,
    )
    assert_rows_equal(export.columns(), [(1, ["heap", "shadowed", "up"])])
    assert_rows_equal(
        export.server_table(1).filter("shadowed is not null").select("time"),
        [(at(0),), (at(7200),)],
    )
    poll_and_publish(client, "app", topic, at(10), at(10), **options)
    [record] = topic.read(spark).collect()
    assert json.loads(record.payload)["shadowed"] == "1"


def test_poll_timestamps_align_to_interval(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    query = start_polling(
        make_fake_servers(spark), "app", topic, f"{tmp_path}/checkpoint", 2 * SECOND
    )
    deadline = time.monotonic() + 120
    while query.isActive and not query.recentProgress and time.monotonic() < deadline:
        time.sleep(0.1)
    query.stop()
    times = [
        json.loads(record.payload)["timestamp"]
        for record in topic.read(spark).collect()
    ]
    assert times and all(t % 2 == 0 for t in times)


def test_retries_only_transient_failures():
    def fetch_final_status(*statuses):
        responses = iter((status, "body") for status in statuses)
        return HttpTransport(pause=0, get=lambda url, timeout: next(responses)).fetch(
            "http://any.test"
        )[0]

    assert fetch_final_status(None, 503, 200) == 200
    assert fetch_final_status(429, 400, 200) == 400
    assert fetch_final_status(500, 500, 502, 200) == 502


def test_request_without_response_does_not_raise():
    assert http_get("unknown://nowhere.test", 1) == (None, None)
