"""Convert pages to web archive (WARC 1.1) records, and records back to captures and pages.

A crawler stores each fetch as separate request, response and metadata records, which are linked
by ``WARC-Concurrent-To`` and may span files. ``assemble_captures`` joins them on those
identifiers into one nested row. ``warc_files`` reads and writes the records.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import null_to_empty
from starmill.llm.warc_files import LINE_END, write_records
from starmill.operators.joins import lookup_join
from starmill.operators.staging import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record types that can be the primary record of a capture.
_PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1_000
) -> None:
    """Write request, response and metadata records for each page to WARC files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` gets the response record, and the others get revisit records that reference it.
    The metadata record stores the ``page-id``.

    Null HTML becomes an empty payload, long payloads are never truncated, and a null or empty URL
    becomes ``about:blank``. Duplicate rows write identical records, which read back as one
    capture; different rows with the same id produce separate captures. Rows with a null id are
    dropped, other columns are ignored, and empty input produces an archive with no records.
    """
    url = F.coalesce(F.nullif(null_to_empty("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    html = null_to_empty("html")
    hashed_pages = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id",
        url.alias("url"),
        html.alias("html"),
        F.sha1(html).alias("sha1"),
        F.when(F.octet_length(html) >= min_revisit_bytes, F.sha2(html, 256)).alias(
            "content"
        ),
    )
    originals = materialize(
        hashed_pages.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("lowest"),
        )
        .filter(F.col("original.page_id") != F.col("lowest"))
        .drop("lowest")
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = F.explode(_build_page_records(F.lit(date))).alias("record")
    write_records(
        lookup_join(hashed_pages, originals, "content").select(records), folder
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group WARC records into one row per capture.

    Returns ``capture_id``, ``response``, and the ``requests`` and ``metadata`` arrays. Each record
    is a struct of the input columns; drop ``payload`` first if it is not needed.

    A request or metadata record is joined to a primary record (response, revisit or resource) by
    a direct reference in either direction, or failing that, through another record it references.
    An unmatched record becomes a capture with a null response. Records are deduplicated by id,
    and other record types are dropped.
    """
    record_type = F.col("record_type")
    record = F.struct(*records.columns)
    is_primary = record_type.isin(*_PRIMARY_RECORD_TYPES)
    records = materialize(
        records.filter(is_primary | record_type.isin("request", "metadata"))
    )
    primary_records = records.filter(is_primary)
    secondary_records = records.filter(~is_primary)

    def collect_records(target_type: str) -> Column:
        return F.array_sort(
            F.collect_list(F.when(record_type == target_type, record)),
            lambda left, right: F.when(left.record_id < right.record_id, -1).otherwise(
                1
            ),
        )

    secondary_by_capture = (
        secondary_records.dropDuplicates(["record_id"])
        .join(_resolve_capture_ids(records, primary_records), "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    responses = primary_records.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("capture_id"), record.alias("response")
    )
    return responses.join(secondary_by_capture, "capture_id", "full").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def archived_pages(captures: DataFrame) -> DataFrame:
    """Reconstruct the pages written by ``write_archives``, resolving revisits to their originals.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload,
    ``record_type``, ``refers_to`` (the original's page id) and ``url``. The full ``payload`` is
    also returned if the captures include it.
    """
    page_id = F.get("metadata", 0)["fields"]["page-id"].try_cast("long")
    has_payload = "payload" in captures.schema["response"].dataType.names
    payload_columns = ["response.payload_bytes", "response.payload_sha1"]
    if has_payload:
        payload_columns.append("response.payload")
    responses = materialize(
        captures.filter(F.col("response").isNotNull()).select(
            "capture_id",
            "response.record_type",
            "response.refers_to",
            "response.target_uri",
            F.struct(page_id.alias("page_id"), *payload_columns).alias("own"),
        )
    )
    originals = responses.select("capture_id", "own").toDF("refers_to", "original")
    resolved = F.when(F.col("record_type") == "revisit", F.col("original")).otherwise(
        F.col("own")
    )
    return lookup_join(responses, originals, "refers_to").select(
        "own.page_id",
        resolved["payload_bytes"].alias("payload_bytes"),
        resolved["payload_sha1"].alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        F.col("target_uri").alias("url"),
        *([resolved["payload"].alias("payload")] if has_payload else []),
    )


def _resolve_capture_ids(records: DataFrame, primary_records: DataFrame) -> DataFrame:
    """Map ``record_id`` to ``capture_id`` for records one or two hops from a primary record."""

    def explode_references(df: DataFrame, id_alias: str, ref_alias: str) -> DataFrame:
        return df.select(
            F.col("record_id").alias(id_alias),
            F.explode("concurrent_to").alias(ref_alias),
        )

    primary_ids = primary_records.select(F.col("record_id").alias("capture_id"))
    direct_links = materialize(
        explode_references(records, "record_id", "capture_id")
        .join(primary_ids, "capture_id", "left_semi")
        .unionByName(explode_references(primary_records, "capture_id", "record_id"))
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    indirect_links = explode_references(records, "record_id", "via").join(
        direct_links.withColumnRenamed("record_id", "via"), "via"
    )
    return (
        direct_links.unionByName(indirect_links, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.min(F.struct(F.isnotnull("via"), "capture_id"))["capture_id"].alias(
                "capture_id"
            )
        )
    )


def _build_page_records(date: Column) -> Column:
    """Build a page's request, response and metadata records, without trailing blank lines."""
    page_id, url, html, sha1, original = map(
        F.col, ("page_id", "url", "html", "sha1", "original")
    )
    is_revisit = original["page_id"] != page_id

    def build_record(
        role: str, record_type: Column, headers: dict[str, Column], block: Column
    ) -> Column:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(role, page_id, url, sha1, date),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            **headers,
            "Content-Length": F.octet_length(block),
        }
        return F.concat(_head(F.lit("WARC/1.1"), headers), block)

    concurrent_to_header = {
        "WARC-Concurrent-To": _record_id("response", page_id, url, sha1, date)
    }
    host, target = (
        F.regexp_extract(url, "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = build_record(
        "request",
        F.lit("request"),
        {
            **concurrent_to_header,
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        _head(F.format_string("GET /%s HTTP/1.1", target), {"Host": host}),
    )
    http_headers = _head(
        F.lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length(html),
        },
    )
    original_id = _record_id(
        "response", original["page_id"], original["url"], sha1, date
    )
    response = build_record(
        "response",
        F.when(is_revisit, "revisit").otherwise("response"),
        {
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, original_id),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(is_revisit, http_headers).otherwise(F.concat(http_headers, html)),
    )
    metadata = build_record(
        "metadata",
        F.lit("metadata"),
        {**concurrent_to_header, "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("page-id: "), page_id, F.lit(LINE_END)),
    )
    return F.array(request, response, metadata)


def _head(start_line: Column, headers: dict[str, Column]) -> Column:
    """Format a header section: the start line, the non-null headers and a blank line."""
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in headers.items())
    return F.concat_ws(LINE_END, start_line, *lines, F.lit(LINE_END))


def _record_id(role: str, *capture_keys: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same identifiers."""
    digest = F.md5(F.concat_ws(" ", F.lit(role), *capture_keys))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
