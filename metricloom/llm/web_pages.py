"""Parse archived HTTP responses into status, headers, payload, visible text and links."""

from __future__ import annotations

import html
import re
import zlib
from contextlib import suppress

import pyarrow as pa

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
PAGE_SCHEMA = (
    f"http_status int, http_headers {HEADERS_SCHEMA}, payload_bytes long, title string, links array<string>, "
    "page_text string, page_problem string"
)

# Guards against decompression bombs: payloads that expand beyond this size are reported as unreadable.
MAX_INFLATED_BYTES = 128 * 2**20

# HTML elements that start a new line in the extracted text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)

# Every alternative can also end at end of input, so malformed markup is scanned once rather than again from each "<".
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|template|noscript|title)(?![^\s/>])[^>]*+(?<!/)>?(.*?)(?:</\1\s*>|\Z)
    | </?([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF_RE = re.compile(
    r"""(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_STATUS_LINE_RE = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})")
_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER_RE = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[^\r\n]*\r\n")


def read_responses(blocks: pa.Array) -> list[tuple]:
    """Parse an array of HTTP responses into the columns of :data:`PAGE_SCHEMA`."""
    return list(zip(*map(_parse_response, blocks.to_pylist())))


def parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse headers into ordered ``(name, value)`` pairs, unfolding continuation lines."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def extract_visible_text(page: str) -> tuple[str | None, list[str], str]:
    """Return the title, unresolved link targets and visible text, with one line per block element."""
    title, links, fragments, pos = None, [], [], 0
    for markup in _MARKUP_RE.finditer(page):
        fragments.append(page[pos : markup.start()].replace("\n", " "))
        pos = markup.end()
        hidden_tag, content, tag, attributes = markup.groups("")
        if tag.lower() in BLOCK_TAGS:
            fragments.append("\n")
        elif tag in ("a", "A") and (href_match := _HREF_RE.search(attributes)):
            links.append(html.unescape("".join(href_match.groups(""))))
        elif title is None and hidden_tag.lower() == "title":
            title = " ".join(html.unescape(content).split())
    fragments.append(page[pos:].replace("\n", " "))
    lines = (
        " ".join(line.split()) for line in html.unescape("".join(fragments)).split("\n")
    )
    return title, links, "\n".join(filter(None, lines))


def _parse_response(block: bytes) -> tuple:
    status_match = _STATUS_LINE_RE.match(block)
    if not status_match:
        return None, [], None, None, [], None, "no HTTP response"
    header_bytes, payload = (*_HEADER_END_RE.split(block, maxsplit=1), b"")[:2]
    headers = parse_headers(header_bytes.partition(b"\n")[2])
    header_map = headers_to_dict(headers)
    content_type = header_map.get("content-type", "text/html").lower()
    title, links, text, problem = None, [], None, None
    try:
        payload = _decode_http_encodings(payload, header_map)
        if "html" in content_type:
            title, links, text = extract_visible_text(
                _decode_text(payload, content_type)
            )
        elif content_type.startswith("text/plain"):
            text = _decode_text(payload, content_type)
    except (ValueError, zlib.error) as error:
        problem = f"unreadable payload: {error}"
    return int(status_match[1]), headers, len(payload), title, links, text, problem


def _decode_http_encodings(payload: bytes, headers: dict[str, str]) -> bytes:
    # Some crawlers store the de-chunked payload but keep the Transfer-Encoding header.
    if "chunked" in headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_HEADER_RE.match(payload):
        chunks, pos = [], 0
        while (chunk_header := _CHUNK_HEADER_RE.match(payload, pos)) and (
            size := int(chunk_header[1], 16)
        ):
            pos = min(chunk_header.end() + size, len(payload))
            chunks.append(payload[chunk_header.end() : pos])
        payload = b"".join(chunks)
    content_encoding = headers.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        payload = _decompress(payload)
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"unknown coding {content_encoding}")
    return payload


def _decompress(payload: bytes) -> bytes:
    """Decompress gzip (all members), zlib, or the raw deflate stream that some servers send instead of zlib."""
    prefix = int.from_bytes(payload[:2])
    has_header = payload.startswith(_GZIP_MAGIC) or (
        prefix & 0x0F00 == 0x0800 and prefix % 31 == 0
    )
    members, remaining_bytes = [], MAX_INFLATED_BYTES
    while not members or payload.startswith(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        )
        members.append(decompressor.decompress(payload, remaining_bytes + 1))
        payload = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(members[-1])
        if remaining_bytes < 0 or not decompressor.eof:
            raise ValueError("it is cut off or inflates beyond the limit")
    return b"".join(members)


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode using the header's charset, then one declared in the first kilobyte (as browsers do), then UTF-8."""
    if charset_match := _CHARSET_RE.search(content_type.encode()) or _CHARSET_RE.search(
        payload, 0, 1024
    ):
        with suppress(LookupError, UnicodeError):
            return (
                payload.decode(charset_match[1].decode(), "replace")
                .encode()
                .decode("utf-8-sig")
            )
    return payload.decode("utf-8-sig", "replace")
