"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has `headers`, a list of (name, value) pairs in file order, and a binary `block`.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quejario.llm.tasks import Batches, map_batches, resolve_filesystem
from quejario.storage import files
from quejario.storage.scratch import stage

HEADERS_TYPE = "array<struct<name: string, value: string>>"
HEADERS_ARROW_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
DEFAULT_FILE_BYTES = 1 << 30

Headers = list[tuple[str, str]]

_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": HEADERS_ARROW_TYPE,
        "block": pa.binary(),
        "fault": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 20
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null."""
    matches = F.filter(headers, lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def build_headers(values: dict[str, Column | str]) -> Column:
    """Build an array of headers, omitting those with a null value."""
    fields = [
        F.struct(F.lit(name).alias("name"), F.lit(value).cast("string").alias("value"))
        for name, value in values.items()
    ]
    return F.filter(F.array(*fields), lambda field: field["value"].isNotNull())


def format_sha1_digest(sha1: Column) -> Column:
    """Format a hexadecimal SHA-1 as a WARC digest: `sha1:` followed by 32 Base32 digits."""
    chunks = [
        F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0")
        for i in range(1, 40, 10)
    ]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*chunks), *_BASE32_ALPHABETS))


def record_id(*name_parts: Column) -> Column:
    """Build a name-based UUID, so record ids are stable across task retries and reruns."""
    digest = F.md5(F.concat_ws("\n", *name_parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped `*.warc*` files from a file path, folder or glob."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path)
    )
    return read_warc_files(files_df.select(F.col("path").alias("file")))


def read_warc_files(files_df: DataFrame) -> DataFrame:
    """Read each `file` into one row per record: (file, headers, block, fault).

    Each task streams a file one record at a time. Corrupt input produces a row with an error code
    in `fault` and a null block, and reading resumes at the next record, if any.
    """

    def read_partition(batches: Batches) -> Batches:
        for uri in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            fs, path = resolve_filesystem(uri)
            rows, buffered_bytes = [], 0
            with fs.open_input_file(path) as file:
                is_gzipped = file.read_at(2, 0) == b"\x1f\x8b"
                file.seek(0)
                stream = io.BufferedReader(file, _READ_BYTES)
                for record in _iter_records(
                    gzip.open(stream) if is_gzipped else stream
                ):
                    rows.append(dict(zip(_READ_SCHEMA.names, (uri, *record))))
                    buffered_bytes += len(record[1] or b"") + 100 * (len(record[0]) + 1)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    schema = f"file string, headers {HEADERS_TYPE}, block binary, fault string"
    return map_batches(files_df.select("file"), read_partition, schema)


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Write `.warc.gz` files, one gzip member per record, and return a (file, n_records) manifest.

    Content-Length is computed from the block; a null block is written as empty. Headers with a null
    name or value are omitted, and line breaks in headers become spaces. Each task attempt writes
    uniquely named files, so a failure may leave orphan files: always read from the manifest.
    """
    folder = files.qualify_uri(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        members = (
            gzip.compress(record.as_py(), compresslevel=4, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        for first_member in members:
            fs, path = resolve_filesystem(folder)
            fs.create_dir(path)
            name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(f"{path}/{name}", None, _READ_BYTES) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    n_records += 1
                    if file.tell() >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file": f"{folder}/{name}", "n_records": n_records}]
            )

    df = records.select(_serialise_record().alias("record"))
    manifest = stage(
        map_batches(df, write_partition, "file string, n_records long"), "warc-files"
    )
    return manifest.repartition(max(1, manifest.count()))


def parse_headers(lines: list[str]) -> Headers:
    """Parse `name: value` lines, treating an indented line as a continuation of the last header."""
    fields: Headers = []
    for line in lines:
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def _serialise_record() -> Column:
    block = F.coalesce("block", F.lit(b""))
    headers = F.filter(
        "headers", lambda field: F.lower(field["name"]) != "content-length"
    )

    def format_header(field: Column) -> Column:
        line = F.concat(field["name"], F.lit(": "), field["value"])
        return F.regexp_replace(line, "[\r\n]+", " ")

    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.transform(headers, format_header), length
    )
    return F.concat(head.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n"))


def _iter_records(
    stream: BinaryIO,
) -> Iterator[tuple[Headers, bytes | None, str | None]]:
    is_resyncing = False
    try:
        while line := stream.readline(_READ_BYTES):
            if line.startswith(b"WARC/"):
                headers, block, fault = _read_record(stream)
                is_resyncing = fault is not None
                yield headers, block, fault
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield [], None, "stray_bytes"
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield [], None, "broken_gzip"


def _read_record(stream: BinaryIO) -> tuple[Headers, bytes | None, str | None]:
    lines = []
    while line := stream.readline(_READ_BYTES).rstrip(b"\r\n"):
        lines.append(line.decode(errors="replace"))
    headers = parse_headers(lines)
    length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        return headers, None, "no_length"
    # Read in chunks so a bad Content-Length cannot allocate more bytes than the file contains.
    chunks, remaining_bytes = [], int(length)
    while chunk := stream.read(min(remaining_bytes, _READ_BYTES)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return (
        (headers, None, "cut_off")
        if remaining_bytes
        else (headers, b"".join(chunks), None)
    )
