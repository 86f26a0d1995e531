"""Parse archived HTTP responses into their status, headers and text content, if any."""

from __future__ import annotations

import re
import zlib
from typing import Any

import pyarrow as pa

from quejario.llm import warc
from quejario.llm.html_outline import extract_outline

RESPONSE_TYPE = (
    f"status int, headers {warc.HEADERS_TYPE}, payload_at int, "
    "title string, links array<string>, text string, fault string"
)
MAX_INFLATED_BYTES = 64 << 20

_ARROW_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "headers": warc.HEADERS_ARROW_TYPE,
        "payload_at": pa.int32(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "fault": pa.string(),
    }
)
_STATUS = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,8})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


def read_responses(blocks: pa.Array) -> pa.Array:
    """Parse HTTP responses. `text` is null if `fault` is set or the type is not HTML/plain text."""
    return pa.array([_read(block.as_py()) for block in blocks], _ARROW_TYPE)


def _read(block: bytes) -> dict[str, Any]:
    if not (status := _STATUS.match(block)):
        return {"payload_at": 0, "fault": "not_http"}
    separator = _END_OF_HEADERS.search(block)
    headers = warc.parse_headers(
        block[: separator.start()].decode("latin-1").split("\n")[1:]
    )
    response = {
        "status": int(status[1]),
        "headers": headers,
        "payload_at": separator.end(),
    }
    header_map = {name.lower(): value.lower() for name, value in headers}
    content_type = header_map.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return response

    body = block[separator.end() :]
    if "chunked" in header_map.get("transfer-encoding", ""):
        body = _dechunk_body(body)
    if header_map.get("content-encoding", "") not in ("", "identity"):
        if (body := _decompress_body(body)) is None:
            return response | {"fault": "undecodable"}
    text = _decode_body(body, content_type)
    if content_type.startswith("text/plain"):
        return response | {"text": text}
    return response | extract_outline(text)._asdict()


def _dechunk_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store a dechunked body but keep the header; such a body is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if offset == size_match.end():
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes | None:
    """Decompress a gzip or deflate body.

    Return None for any other encoding, a truncated body or a decompression bomb.
    """
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        return decompressed if decompressor.eof else None
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to the page's charset, then UTF-8."""
    for source in (content_type, body[:1024].decode("latin-1")):
        if charset_match := _CHARSET.search(source):
            try:
                return (
                    body.decode(charset_match[1], "replace")
                    .encode(errors="replace")
                    .decode()
                )
            except (LookupError, UnicodeError):
                continue
    return body.decode(errors="replace")
