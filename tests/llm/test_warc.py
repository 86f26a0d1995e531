"""Tests for WARC processing, using synthetic archives, some of them deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from pathlib import Path

from quejario.llm import warc
from quejario.llm.derivatives import derive_records
from quejario.llm.html_outline import extract_outline
from tests.builders import make_df
from tests.comparing import assert_same_rows

SCHEMA = f"headers {warc.HEADERS_TYPE}, block binary, http string, kind string"
PAGE_HTML = '<title> Café </title><nav><a href="/menú">Menú</a></nav><p>Té &amp; pan<script>x</script>'
EXPECTED_TEXT = "Menú\nTé & pan"


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_warc_record(
    record_id: str | None, block: bytes | None, headers: dict | None = None
) -> tuple:
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id} | (headers or {})
    return [field for field in fields.items() if field[1]], block, "extra", "extra"


def collect_derived_records(records_df) -> list[tuple[dict, bytes]]:
    return [
        (dict(row.headers), bytes(row.block))
        for row in derive_records(records_df).collect()
    ]


def test_extract_outline_handles_malformed_html():
    page = "<A title='a>b' HREF=/x?a&amp;b>1 < 2</a><!-- <p> --><BR>t<i>e</i>a<style>p{}</style>\n!"
    assert extract_outline(page) == ("", ["/x?a&b"], "1 < 2\ntea !")
    for unclosed in ("<a ", "<!--", "<script>", "<p x='"):
        assert extract_outline("text" + unclosed * 100_000).text == "text"


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    block = make_http_response(
        PAGE_HTML.encode(), "Content-Type: text/html", "X-Folded: a", " b"
    )
    inherited = {
        "WARC-Target-URI": "http://example.org/",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    digests = {
        "WARC-Block-Digest": digest(b"wrong"),
        "warc-payload-digest": digest(PAGE_HTML.encode()),
    }
    source = make_warc_record("<urn:x:1>", block, inherited | digests)
    (metadata, summary_json), (conversion, text) = collect_derived_records(
        make_df(spark, SCHEMA, [source])
    )

    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert text.decode() == EXPECTED_TEXT
    for headers, content, sibling in (
        (metadata, summary_json, conversion),
        (conversion, text, metadata),
    ):
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 3
        assert (
            headers["WARC-Concurrent-To"]
            == sibling["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert headers["WARC-Refers-To"] == "<urn:x:1>"
        assert headers["WARC-Refers-To-Block-Digest"] == digest(b"wrong")
        assert headers["WARC-Refers-To-Payload-Digest"] == digest(PAGE_HTML.encode())
        assert headers["WARC-Block-Digest"] == digest(content)
        assert headers["Content-Length"] == str(len(content))
        assert inherited.items() <= headers.items()

    summary = json.loads(summary_json)
    assert [tuple(field.values()) for field in summary["warc_headers"]] == source[0]
    assert summary["http_headers"][1] == {"name": "X-Folded", "value": "a b"}
    assert (summary["http_status"], summary["title"], summary["links"]) == (
        200,
        "Café",
        ["/menú"],
    )
    assert summary["block_digest"]["computed"] == digest(block)
    assert (
        summary["block_digest"]["matches"],
        summary["payload_digest"]["matches"],
    ) == (False, True)


def test_derive_records_handles_encodings_and_invalid_records(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    long_text = "word " * 500_000
    chunks = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        "latin": (
            make_http_response(
                PAGE_HTML.encode("latin-1"), "Content-Type: text/html; charset=latin1"
            ),
            EXPECTED_TEXT,
        ),
        "own charset": (
            make_http_response(f"<meta charset=cp1252>{PAGE_HTML}".encode("cp1252")),
            EXPECTED_TEXT,
        ),
        "bad charset": (
            make_http_response(
                PAGE_HTML.encode(), "Content-Type: text/html; charset=hex"
            ),
            EXPECTED_TEXT,
        ),
        "coded": (
            make_http_response(
                chunks, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
            ),
            EXPECTED_TEXT,
        ),
        "long": (
            make_http_response(long_text.encode(), "Content-Type: text/plain"),
            long_text,
        ),
        "no body": (make_http_response(b""), ""),
        "image": (make_http_response(b"\x89PNG", "Content-Type: image/png"), None),
        "undecodable": (
            make_http_response(gzipped[:-9], "Content-Encoding: gzip"),
            None,
        ),
        "not_http": (b"", None),
    }
    rows = [make_warc_record(name, block) for name, (block, _) in cases.items()]
    rows += [
        make_warc_record("request", b"GET /", {"WARC-Type": "request"}),
        make_warc_record("null", None),
    ]
    rows += [
        (None, b"", None, None),
        make_warc_record(None, b"no id"),
        make_warc_record(None, b"no id"),
    ]
    results = collect_derived_records(make_df(spark, SCHEMA, rows))
    actual = {
        (headers["WARC-Refers-To"], headers["WARC-Type"]): block.decode()
        for headers, block in results
    }
    for name, (_, text) in cases.items():
        assert actual.get((name, "conversion")) == text
        expected_fault = name if name in ("undecodable", "not_http") else None
        assert json.loads(actual[name, "metadata"]).get("fault") == expected_fault
    assert len(results) == 17 and results[-1] == results[-2]
    assert collect_derived_records(make_df(spark, SCHEMA, [])) == []


def test_write_and_read_round_trip(spark, tmp_path):
    rows = [
        make_warc_record(
            f"<urn:x:{n}>", make_http_response(b"\r\n\r\nWARC/1.1\r\n\xff" * n)
        )
        for n in range(40)
    ]
    source_df = make_df(spark, SCHEMA, rows).select("headers", "block").coalesce(1)
    records_df = source_df.union(derive_records(source_df))
    output_dir = tmp_path / "año 1%20"
    manifest_df = warc.write_warc(records_df, str(output_dir), file_bytes=4000)
    assert manifest_df.count() == len(list(output_dir.iterdir())) > 2

    def normalize_records(df):
        headers_expr = (
            "to_json(filter(headers, field -> field.name <> 'Content-Length'))"
        )
        return df.selectExpr(headers_expr, "block")

    assert_same_rows(
        normalize_records(warc.read_warc_files(manifest_df)),
        normalize_records(records_df),
    )
    assert_same_rows(
        normalize_records(warc.read_warc(spark, str(output_dir))),
        normalize_records(records_df),
    )
    content = gzip.decompress(next(output_dir.iterdir()).read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: ") and content.endswith(
        b"\r\n\r\n"
    )


def test_read_warc_reports_corrupt_records_and_continues(spark, tmp_path):
    record = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    archives = {
        "a.warc": record
        + b"junk\r\nmore\r\n"
        + b"WARC/1.0\r\n\r\nlost\r\n"
        + record
        + record[:-5],
        "b.warc.gz": gzip.compress(record) + gzip.compress(record)[:12],
        "empty.warc": b"",
        "notes.txt": record,
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    expected_faults = [None, "stray_bytes", "no_length", None, "cut_off"]
    assert_same_rows(
        [(Path(row.file).name, row.fault) for row in rows],
        [("a.warc", fault) for fault in expected_faults]
        + [("b.warc.gz", None), ("b.warc.gz", "broken_gzip")],
    )
