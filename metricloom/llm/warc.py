"""Read and write web archives (WARC, ISO 28500), and derive metadata and plain-text records.

A records DataFrame has ``headers``, an array of ``name``/``value`` structs in file order, and a binary
``block``. Reading adds ``problem``, which is null for valid records. Records are never shuffled.
"""

from __future__ import annotations

import base64
import hashlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.batches import (
    BATCH_BYTES,
    configure_text_session,
    with_arrow_columns,
)
from metricloom.llm.web_pages import (
    HEADERS_SCHEMA,
    PAGE_SCHEMA,
    headers_to_dict,
    parse_headers,
    read_responses,
)

# Lookahead limit for reassembling a block that contains a record delimiter; longer blocks are reported as "too large".
MAX_BLOCK_BYTES = 2**30

_BLANK_LINE = b"\r\n\r\n"
_MAGIC = b"WARC/1."
_RECORD_DELIMITER = _BLANK_LINE + _MAGIC
_GZIP_SUFFIX = ".gz"
_UNREADABLE_MESSAGE = "unreadable from here"
# Estimated size of a record's headers, used for batch sizing.
_HEAD_BYTES = 512
_RECORD_SCHEMA = f"file string, headers {HEADERS_SCHEMA}, block binary, problem string"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC 1.0 or 1.1 files, with the source path in ``file``.

    Spark streams the files and splits them on the record delimiter, so no file is loaded fully into memory.
    Blocks that contain the delimiter, such as nested archives, are reassembled using ``Content-Length``.
    Corrupt records are returned with a ``problem``, and an incorrect length does not affect later records.
    A truncated gzipped file yields the records before the truncation plus an ``unreadable from here`` row.
    Gzipped files are decompressed a second time to detect those that fail in their first record. Spark
    splits large plain files across tasks; a block with an embedded delimiter right at a split boundary
    is reported as truncated.
    """
    file = F.col("_metadata.file_path").alias("file")
    is_gzipped = F.col("_metadata.file_name").endswith(_GZIP_SUFFIX)
    chunk_cols = (
        file,
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("piece"),
    )
    plain_df = (
        configure_text_session(spark)
        .read.text(path, lineSep=_RECORD_DELIMITER.decode())
        .filter(~is_gzipped)
        .select(*chunk_cols)
    )
    gzip_df = spark.read.option("ignoreCorruptFiles", True).text(
        path, lineSep=_RECORD_DELIMITER.decode()
    )
    gzip_df = gzip_df.filter(is_gzipped).select(*chunk_cols)
    gzip_files_df = (
        spark.read.format("binaryFile").load(path).filter(is_gzipped).select(file)
    )
    unreadable_files_df = gzip_files_df.join(
        gzip_df.select("file").distinct(), "file", "left_anti"
    )
    errors_df = unreadable_files_df.select(
        "file", F.array().cast(HEADERS_SCHEMA), F.lit(b""), F.lit(_UNREADABLE_MESSAGE)
    )
    return (
        plain_df.union(gzip_df)
        .mapInArrow(_assemble_records, _RECORD_SCHEMA)
        .union(errors_df)
    )


def write_records(records: DataFrame, path: str) -> None:
    """Write one gzipped WARC file per partition to a new directory. Line breaks in header values become spaces."""
    fields = F.transform(
        "headers", lambda field: F.concat_ws(": ", field["name"], field["value"])
    )
    header_lines = F.transform(
        fields, lambda line: F.regexp_replace(line, "[\r\n]", " ")
    )
    header_bytes = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), header_lines).cast("binary"),
        F.lit(_BLANK_LINE),
    )
    # Casting to string preserves the raw bytes, even if they are not valid UTF-8.
    serialised_df = records.select(
        F.concat(header_bytes, _to_binary(F.col("block"))).cast("string")
    )
    writer = serialised_df.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE.decode())


def build_records(df: DataFrame, block: Column, fields: dict[str, Column]) -> DataFrame:
    """Build one record per row, with the non-null ``fields``, block digest and content length as headers."""
    field_cols = [
        value.cast("string").alias(f"field{i}")
        for i, value in enumerate(fields.values())
    ]
    blocks_df = df.select(_to_binary(block).alias("block"), *field_cols)
    header_cols = {name: F.col(f"field{i}") for i, name in enumerate(fields)}
    header_cols |= {
        "WARC-Block-Digest": digest(F.col("block")),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    headers = F.array(
        *(
            F.struct(F.lit(name).alias("name"), value.alias("value"))
            for name, value in header_cols.items()
        )
    )
    return blocks_df.select(
        F.filter(headers, lambda field: field["value"].isNotNull()).alias("headers"),
        "block",
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record for each ``response``, plus a ``conversion`` for HTML or plain text.

    Both reference the response in ``WARC-Refers-To`` and inherit its date and target URI. The conversion
    block is the visible text in UTF-8. The metadata block is JSON containing all the response's WARC and
    HTTP headers, its original digests, the page title and links, and the conversion's ID and digest.

    IDs are derived deterministically from the response ID, so reruns and duplicate responses produce
    identical records. A response without an ID gets one derived from its target URI and block digest.
    A corrupt or unreadable response, or one with a null block, produces only a metadata record that
    reports the problem. An empty page produces an empty conversion. Other record types and rows with
    null headers are skipped. Extra columns are dropped, and empty input produces empty output.
    """
    problem = (
        F.col("problem") if "problem" in records.columns else F.lit(None).cast("string")
    )
    responses_df = records.filter(F.lower(get_header("WARC-Type")) == "response")
    responses_df = responses_df.select(
        "headers", _to_binary(F.col("block")).alias("block"), problem.alias("problem")
    )
    fallback_id = record_id(
        F.concat_ws(" ", get_header("WARC-Target-URI"), digest(F.col("block")))
    )
    responses_df = responses_df.withColumn(
        "source_id", F.coalesce(get_header("WARC-Record-ID"), fallback_id)
    )
    pages_df = with_arrow_columns(
        responses_df, F.col("block"), read_responses, PAGE_SCHEMA
    ).drop("block")
    pages_df = pages_df.withColumn("problem", F.coalesce("problem", "page_problem"))
    pages_df = pages_df.withColumn(
        "page_text", F.when(F.col("problem").isNull(), F.col("page_text"))
    )

    conversion_id, metadata_id = (
        record_id(F.concat("source_id", F.lit(record_type)))
        for record_type in ("conversion", "metadata")
    )
    conversion = F.struct(
        conversion_id.alias("record_id"),
        digest(F.col("page_text")).alias("block_digest"),
    )
    source = F.struct(
        F.col("source_id").alias("record_id"),
        get_header("WARC-Block-Digest").alias("block_digest"),
        get_header("WARC-Payload-Digest").alias("payload_digest"),
        "headers",
    )
    metadata = F.struct(
        source.alias("source"),
        F.struct(
            F.col("http_status").alias("status"), F.col("http_headers").alias("headers")
        ).alias("http"),
        F.struct("payload_bytes", "title", "links").alias("page"),
        F.when(F.col("page_text").isNotNull(), conversion).alias("conversion"),
        "problem",
    )

    def build_record_struct(
        record_type: str, record_id: Column, media_type: str, content: Column
    ) -> Column:
        return F.struct(
            F.lit(record_type).alias("kind"),
            record_id.alias("id"),
            F.lit(media_type).alias("type"),
            content.alias("content"),
        )

    record_structs = F.array(
        build_record_struct(
            "metadata", metadata_id, "application/json", F.to_json(metadata)
        ),
        build_record_struct(
            "conversion", conversion_id, "text/plain; charset=utf-8", F.col("page_text")
        ),
    )
    inherited_cols = [
        get_header("WARC-Date").alias("date"),
        get_header("WARC-Target-URI").alias("target"),
        "source_id",
    ]
    derived_df = pages_df.select(*inherited_cols, F.inline(record_structs)).filter(
        F.col("content").isNotNull()
    )
    header_to_column = {
        "WARC-Type": "kind",
        "WARC-Record-ID": "id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target",
        "WARC-Refers-To": "source_id",
        "Content-Type": "type",
    }
    return build_records(
        derived_df,
        F.col("content"),
        {name: F.col(col_name) for name, col_name in header_to_column.items()},
    )


def get_header(name: str, headers: str | Column = "headers") -> Column:
    """Return the first value of a header, matched case-insensitively, or null if it is missing."""
    return F.get(
        F.filter(headers, lambda field: F.lower(field["name"]) == name.lower()), 0
    )["value"]


def digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def record_id(name: Column) -> Column:
    """Build a deterministic record ID: a version 8 UUID derived from the SHA-256 digest of ``name``."""
    return F.regexp_replace(
        F.sha2(name, 256),
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _to_binary(content: Column) -> Column:
    return F.coalesce(content.cast("binary"), F.lit(b""))


class _Record:
    """A record's parsed headers and its block up to the next record delimiter."""

    def __init__(self, chunk: bytes):
        header_bytes, _, block = chunk.removeprefix(_MAGIC).partition(_BLANK_LINE)
        version, _, header_lines = header_bytes.partition(b"\r\n")
        self.headers, self.start = (
            (parse_headers(header_lines), block) if version.isdigit() else ([], chunk)
        )
        self.values = headers_to_dict(self.headers)
        content_length = self.values.get("content-length", "")
        self.length = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 20
            else -1
        )
        self.n_missing = (
            self.length - len(self.start) if self.length <= MAX_BLOCK_BYTES else 0
        )

    def read(self, extra_chunks: Sequence[bytes] = ()) -> tuple[bytes, str | None]:
        """Return the block extended with ``extra_chunks``, and its validation error, if any."""
        block = _RECORD_DELIMITER.join([self.start, *extra_chunks])
        if self.length < 0:
            return block, "no valid length" if self.headers else "no record"
        if len(block) < self.length:
            return block, "too large" if self.length > MAX_BLOCK_BYTES else "truncated"
        block, trailing = block[: self.length], block[self.length :]
        if trailing.strip(b"\r\n"):
            return block, "longer than declared"
        return block, (
            None
            if _is_digest_valid(self.values.get("warc-block-digest", ""), block)
            else "digest mismatch"
        )


def _is_digest_valid(digest_header: str, block: bytes) -> bool:
    """Check the block against its digest. A missing digest or unknown algorithm counts as valid."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().rstrip("=").lower(),
    )


def _parse_records(chunks: Iterator[bytes], is_gzipped: bool) -> Iterator[tuple]:
    """Yield ``(headers, block, problem)`` for each record in one file split."""
    lookahead: deque[bytes] = deque()
    lookahead_bytes, is_terminated = 0, False
    while lookahead or (chunk := next(chunks, None)) is not None:
        if lookahead:
            chunk = lookahead.popleft()
            lookahead_bytes -= len(_RECORD_DELIMITER) + len(chunk)
        record = _Record(chunk)
        while (
            lookahead_bytes < record.n_missing
            and (next_chunk := next(chunks, None)) is not None
        ):
            lookahead.append(next_chunk)
            lookahead_bytes += len(_RECORD_DELIMITER) + len(next_chunk)
        extra_chunks, extra_bytes = [], 0
        while extra_bytes < record.n_missing <= lookahead_bytes:
            extra_chunks.append(lookahead.popleft())
            extra_bytes += len(_RECORD_DELIMITER) + len(extra_chunks[-1])
        block, problem = record.read(extra_chunks)
        if problem and extra_chunks:
            # The declared length was wrong, so push the consumed chunks back to be parsed as separate records.
            lookahead.extendleft(reversed(extra_chunks))
            (block, problem), extra_bytes = record.read(), 0
        lookahead_bytes -= extra_bytes
        is_terminated = (
            chunk.endswith(_BLANK_LINE) if problem else extra_bytes > record.n_missing
        )
        yield record.headers, block, problem
    # Only a file's last record retains its trailing blank line. If that is missing, the next record was truncated.
    if is_gzipped and not is_terminated:
        yield [], b"", _UNREADABLE_MESSAGE


def _assemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    headers_type = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
    schema = pa.schema(
        {
            "file": pa.string(),
            "headers": headers_type,
            "block": pa.binary(),
            "problem": pa.string(),
        }
    )
    input_rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    rows, n_bytes = [], 0
    for (file, _), split_rows in groupby(input_rows, itemgetter(0, 1)):
        for headers, block, problem in _parse_records(
            map(itemgetter(2), split_rows), file.endswith(_GZIP_SUFFIX)
        ):
            rows.append((file, headers, block, problem))
            n_bytes += len(block) + _HEAD_BYTES
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
                rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
