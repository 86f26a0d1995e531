"""Derive metadata and plain-text conversion records from WARC response records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quejario.llm import http_response, warc
from quejario.llm.tasks import make_arrow_udf
from quejario.llm.warc import header

# Headers specific to the source record. Derived records inherit all other headers.
_OWN_HEADERS = [
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-concurrent-to",
    "warc-block-digest",
    "warc-payload-digest",
    "warc-identified-payload-type",
    "content-type",
    "content-length",
]


def derive_records(records: DataFrame) -> DataFrame:
    """Build derived records (headers, block) from each response in `records` (headers, block).

    Every response produces a `metadata` record. Its JSON block contains all source and HTTP
    headers, the status, title and links, and both the declared and computed digests. An HTML or
    plain-text response also produces a `conversion` record with all visible text, even if empty.

    Both reference the source in WARC-Refers-To and each other in WARC-Concurrent-To. They inherit
    the source's other headers, and store its digests as WARC-Refers-To-Block-Digest and
    -Payload-Digest. Ids are deterministic, so duplicate sources produce identical derived records.

    Other record types and rows with null headers or a null block are skipped. Decoding errors are
    reported in the metadata's `fault` field. A source without an id is referenced by an id
    generated from its content. Other columns are ignored. No shuffle is required.
    """
    parse_udf = make_arrow_udf(
        records.sparkSession, http_response.read_responses, http_response.RESPONSE_TYPE
    )
    is_response = (F.lower(header("WARC-Type")) == "response") & F.col(
        "block"
    ).isNotNull()
    payload = F.substr("block", F.col("http.payload_at") + 1)
    fallback_id = warc.record_id(F.to_json("headers"), F.col("block_sha1"))
    sources = (
        records.where(is_response)
        .select("headers", "block", parse_udf("block").alias("http"))
        .withColumns({"block_sha1": F.sha1("block"), "payload_sha1": F.sha1(payload)})
        .withColumns(
            {
                "source_id": F.coalesce(header("WARC-Record-ID"), fallback_id),
                "block_digest": _verify_digest(
                    "WARC-Block-Digest", F.col("block_sha1")
                ),
                "payload_digest": _verify_digest(
                    "WARC-Payload-Digest", F.col("payload_sha1")
                ),
            }
        )
    )
    has_text = F.col("http.text").isNotNull()
    metadata = _derived_record(
        "metadata", F.when(has_text, "conversion"), "application/json", _summary_json()
    )
    conversion = _derived_record(
        "conversion", F.lit("metadata"), "text/plain; charset=utf-8", F.col("http.text")
    )
    derived = sources.select(
        "headers",
        "source_id",
        "block_digest",
        "payload_digest",
        F.inline(F.slice(F.array(metadata, conversion), 1, 1 + has_text.cast("int"))),
    )
    return derived.withColumn("sha1", F.sha1("block")).select(
        _build_headers().alias("headers"), "block"
    )


def _verify_digest(header_name: str, sha1: Column) -> Column:
    """Compare the declared digest to `sha1`; `matches` is null unless it is Base32 or hex SHA-1."""
    declared = header(header_name)
    computed = warc.format_sha1_digest(sha1)
    encodings = [F.lower(computed), F.concat(F.lit("sha1:"), sha1)]
    matches = F.when(
        F.lower(declared).startswith("sha1:"), F.lower(declared).isin(*encodings)
    )
    return F.struct(
        declared.alias("declared"), computed.alias("computed"), matches.alias("matches")
    )


def _summary_json() -> Column:
    fields = [
        F.col("headers").alias("warc_headers"),
        "block_digest",
        "payload_digest",
        F.col("http.status").alias("http_status"),
        F.col("http.headers").alias("http_headers"),
        "http.title",
        "http.links",
        "http.fault",
    ]
    return F.to_json(F.struct(*fields))


def _derived_record(
    record_type: str, sibling_type: Column, content_type: str, content: Column
) -> Column:
    return F.struct(
        F.lit(record_type).alias("kind"),
        sibling_type.alias("sibling"),
        F.lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _build_headers() -> Column:
    def build_record_id(type_column: str) -> Column:
        id_parts = (
            F.col(type_column),
            F.col("source_id"),
            F.col("block_digest.computed"),
        )
        return F.when(F.col(type_column).isNotNull(), warc.record_id(*id_parts))

    def get_source_digest(digest_column: str) -> Column:
        return F.coalesce(f"{digest_column}.declared", f"{digest_column}.computed")

    record_headers = {
        "WARC-Type": F.col("kind"),
        "WARC-Record-ID": build_record_id("kind"),
        "WARC-Refers-To": F.col("source_id"),
        "WARC-Concurrent-To": build_record_id("sibling"),
        "WARC-Refers-To-Block-Digest": get_source_digest("block_digest"),
        "WARC-Refers-To-Payload-Digest": get_source_digest("payload_digest"),
        "WARC-Block-Digest": warc.format_sha1_digest(F.col("sha1")),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.octet_length("block"),
    }
    inherited = F.filter(
        "headers", lambda field: ~F.lower(field["name"]).isin(_OWN_HEADERS)
    )
    return F.concat(warc.build_headers(record_headers), inherited)
