"""Tests for WARC processing. All pages and archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import json
import re
import zlib
from html.parser import HTMLParser

import pytest

from metricloom.llm import warc
from metricloom.llm.web_pages import BLOCK_TAGS, HEADERS_SCHEMA, extract_visible_text
from tests.llm.corpus import random_string, random_text, with_conflicting_columns
from tests.support import make_df

RECORDS_SCHEMA = f"headers {HEADERS_SCHEMA}, block binary"
PAGE_HTML = """<!DOCTYPE html><title>A &amp; B</title><style>p{}</style><script>x="</p>"</script><!-- <p>no -->
<P class="a>b">One <b>bo</b>ld
line<br>1 < 2 &eacute; &lt;i&gt;<a data-href=no href='/next?a=1&amp;b'>link</a>"""
EXPECTED_TEXT = "One bold line\n1 < 2 é <i>link"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(
    name: str,
    block: bytes,
    record_type: str = "response",
    length: int | None = None,
    digest: str = "",
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "warc-record-id": f"<urn:test:{name}>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": f"http://example.org/{name}",
        "X-Note": "folded\r\n line",
        "WARC-Block-Digest": digest or sha1(block),
        "Content-Length": len(block) if length is None else length,
    }
    header_text = "WARC/1.0\r\n" + "".join(
        f"{field}: {value}\r\n" for field, value in headers.items()
    )
    return header_text.encode() + b"\r\n" + block + b"\r\n\r\n"


def make_http_response(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def collect_by_source(derived_df) -> dict:
    records = [
        (dict(map(tuple, row["headers"])), bytes(row["block"]))
        for row in derived_df.collect()
    ]
    return {
        (headers["WARC-Refers-To"][10:-1], headers["WARC-Type"]): (headers, block)
        for headers, block in records
    }


def read_blocks_sequentially(content: bytes) -> list[bytes]:
    """Return the blocks of a valid archive, using each record's Content-Length to find the next."""
    stream, blocks = io.BytesIO(content), []
    while stream.readline():
        header_bytes = b"".join(iter(stream.readline, b"\r\n"))
        blocks.append(
            stream.read(int(re.search(rb"Content-Length: (\d+)", header_bytes)[1]))
        )
        stream.read(4)
    return blocks


def read_blocks_and_errors(spark, input_dir) -> tuple[list[bytes], list[str]]:
    rows = warc.read_records(spark, str(input_dir)).select("block", "problem").collect()
    return sorted(bytes(block) for block, error in rows if not error), sorted(
        error for _, error in rows if error
    )


class ReferenceTextParser(HTMLParser):
    """Reference implementation of visible text extraction, built on the standard library's HTML parser."""

    text, hidden_by = "", None

    def handle_starttag(self, tag, attributes):
        self.text += "\n" * (tag in BLOCK_TAGS)
        self.hidden_by = tag if tag in ("script", "style", "title") else None

    def handle_endtag(self, tag):
        self.text += "\n" * (tag in BLOCK_TAGS)
        self.hidden_by = None

    def handle_data(self, data):
        self.text += "" if self.hidden_by else data.replace("\n", " ")


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunked_body = (
        b"5\r\n"
        + compressed[:5]
        + f"\r\n{len(compressed) - 5:x}\r\n".encode()
        + compressed[5:]
        + b"\r\n0\r\n\r\n"
    )
    records = [
        make_warc_record("info", b"software: test", "warcinfo"),
        make_warc_record(
            "page",
            make_http_response(
                PAGE_HTML.encode(), "Content-Type: text/html", "Server: a", "Server: b"
            ),
        ),
        make_warc_record(
            "packed",
            make_http_response(
                chunked_body, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
        ),
        make_warc_record(
            "latin",
            make_http_response(
                "é\n ok".encode("latin-1"),
                "Content-Type: text/plain; charset=ISO-8859-1",
            ),
        ),
        make_warc_record(
            "nested",
            make_http_response(
                make_warc_record("in", b"\xff") * 3, "Content-Type: application/warc"
            ),
        ),
        make_warc_record("long", make_http_response(b"<p>word" * 300_000)),
        make_warc_record("empty", make_http_response(b"")),
        make_warc_record(
            "bad-zip", make_http_response(b"nonsense", "Content-Encoding: gzip")
        ),
        make_warc_record("altered", make_http_response(b"text"), digest=sha1(b"other")),
        make_warc_record("overlong", make_http_response(b"text"), length=10),
        make_warc_record("cut", make_http_response(b"text"), length=999),
    ]
    archive_dir = tmp_path_factory.mktemp("archive")
    (archive_dir / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (archive_dir / "other.warc").write_bytes(
        make_warc_record("plain", make_http_response(b"<p>plain"))
    )
    (archive_dir / "notes.warc").write_bytes(b"not an archive")
    return str(archive_dir)


@pytest.fixture(scope="module")
def derived(spark, archive):
    return warc.derive_records(warc.read_records(spark, archive))


def test_extracts_visible_text():
    assert extract_visible_text(PAGE_HTML) == ("A & B", ["/next?a=1&b"], EXPECTED_TEXT)
    assert (
        extract_visible_text("<a " * 100_000)
        == extract_visible_text("<script>" * 100_000)
        == (None, [], "")
    )


def test_visible_text_matches_reference_parser():
    fragments = "<p>|</p>|<br/>|<b>|</b>|word| |\n|&amp;|<style-guide>|<title-bar>|<svg><title/></svg>".split(
        "|"
    )
    fragments += [
        "<!-- <p>no -->",
        "<script>a<b</script>",
        "<STYLE media=all>p{}</STYLE>",
        "<title>no</title>",
    ]
    for seed in range(300):
        page, parser = random_string(seed, fragments, 60), ReferenceTextParser()
        parser.feed(page)
        parser.close()
        lines = (" ".join(line.split()) for line in parser.text.split("\n"))
        assert extract_visible_text(page)[2] == "\n".join(filter(None, lines))


def test_decompresses_multi_member_gzip_zlib_and_raw_deflate_payloads(spark):
    payloads = [
        gzip.compress(b"one ") + gzip.compress(b"two"),
        *(zlib.compress(b"one two", wbits=n) for n in (9, -15)),
    ]
    headers = [{"name": "WARC-Type", "value": "response"}]
    df = make_df(
        spark,
        RECORDS_SCHEMA,
        [
            (headers, make_http_response(payload, "Content-Encoding: deflate"))
            for payload in payloads
        ],
    )
    conversions = (
        warc.derive_records(df)
        .filter(warc.get_header("WARC-Type") == "conversion")
        .collect()
    )
    assert [bytes(row["block"]) for row in conversions] == [b"one two"] * 3


def test_file_split_across_partitions_matches_sequential_read(spark, tmp_path):
    content = b"".join(
        make_warc_record(str(n), make_http_response(random_text(n, n % 90).encode()))
        for n in range(400)
    )
    (tmp_path / "crawl.warc").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9973")
    assert read_blocks_and_errors(session, tmp_path) == (
        sorted(read_blocks_sequentially(content)),
        [],
    )


@pytest.mark.parametrize(
    "length, problem",
    [(5_000, "truncated"), (10**8, "truncated"), (2**31, "too large")],
)
def test_invalid_content_length_does_not_drop_subsequent_records(
    spark, tmp_path, length, problem
):
    valid_content = b"".join(
        make_warc_record(str(n), make_http_response(random_text(n, 9).encode()))
        for n in range(1000)
    )
    (tmp_path / "crawl.warc").write_bytes(
        make_warc_record("bad", b"short", length=length) + valid_content
    )
    assert read_blocks_and_errors(spark, tmp_path) == (
        sorted(read_blocks_sequentially(valid_content)),
        [problem],
    )


def test_truncated_gzip_file_retains_complete_records(spark, tmp_path):
    records = [
        make_warc_record(str(n), make_http_response(random_text(n, 900).encode()))
        for n in range(50)
    ]
    (tmp_path / "late.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-500]
    )
    (tmp_path / "early.warc.gz").write_bytes(gzip.compress(records[0])[:100])
    complete_blocks = sorted(read_blocks_sequentially(b"".join(records[:-1])))
    assert read_blocks_and_errors(spark, tmp_path) == (
        complete_blocks,
        ["unreadable from here"] * 2,
    )


def test_reads_all_records_and_reports_corruption(spark, archive):
    rows = (
        warc.read_records(spark, archive)
        .select(warc.get_header("WARC-Record-ID"), "problem")
        .collect()
    )
    assert len(rows) == 13
    assert {(record_id or "")[10:-1]: error for record_id, error in rows if error} == {
        "altered": "digest mismatch",
        "overlong": "longer than declared",
        "cut": "truncated",
        "": "no record",
    }


def test_derived_records_reference_source_and_preserve_headers_and_digests(derived):
    records = collect_by_source(derived)
    texts = {
        name: block.decode()
        for (name, record_type), (_, block) in records.items()
        if record_type == "conversion"
    }
    long_text = "\n".join(["word"] * 300_000)
    assert texts == {
        "page": EXPECTED_TEXT,
        "packed": EXPECTED_TEXT,
        "latin": "é\n ok",
        "long": long_text,
        "empty": "",
        "plain": "plain",
    }
    metadata_by_name = {
        name: json.loads(block)
        for (name, record_type), (_, block) in records.items()
        if record_type == "metadata"
    }
    corrupt_names = {
        name for name, metadata in metadata_by_name.items() if "problem" in metadata
    }
    assert corrupt_names == {"bad-zip", "altered", "overlong", "cut"}
    assert (
        len(metadata_by_name) == 11
        and len({headers["WARC-Record-ID"] for headers, _ in records.values()}) == 17
    )

    metadata, (headers, block) = metadata_by_name["page"], records["page", "conversion"]
    assert metadata["conversion"] == {
        "record_id": headers["WARC-Record-ID"],
        "block_digest": headers["WARC-Block-Digest"],
    }
    assert re.fullmatch(
        r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
        headers["WARC-Record-ID"],
    )
    assert headers["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
    assert (headers["WARC-Date"], headers["Content-Length"]) == (
        "2024-01-02T03:04:05Z",
        str(len(block)),
    )
    assert metadata["source"]["block_digest"].startswith("sha1:")
    assert {"name": "X-Note", "value": "folded line"} in metadata["source"]["headers"]
    assert [header["value"] for header in metadata["http"]["headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert metadata["page"] == {
        "payload_bytes": len(PAGE_HTML),
        "title": "A & B",
        "links": ["/next?a=1&b"],
    }


def test_write_read_round_trip_is_lossless(spark, archive, derived, tmp_path):
    valid_df = (
        warc.read_records(spark, archive)
        .filter("problem is null")
        .select("headers", "block")
        .union(derived)
    )
    warc.write_records(valid_df, str(tmp_path / "copy"))
    reloaded_df = (
        warc.read_records(spark, str(tmp_path / "copy"))
        .filter("problem is null")
        .select("headers", "block")
    )
    assert sorted(map(tuple, reloaded_df.collect())) == sorted(
        map(tuple, valid_df.collect())
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    minimal_headers = [
        {"name": "WARC-Type", "value": "response"},
        {"name": None, "value": None},
    ]
    rows = [
        (None, None),
        (minimal_headers, None),
        (minimal_headers, make_http_response(b"same")),
        (minimal_headers, make_http_response(b"same")),
    ]
    actual = warc.derive_records(
        with_conflicting_columns(
            make_df(spark, RECORDS_SCHEMA, rows), "title", "source_id"
        )
    ).collect()
    assert len(actual) == 5 and len({str(row) for row in actual}) == 3
    assert warc.derive_records(make_df(spark, RECORDS_SCHEMA, [])).isEmpty()
