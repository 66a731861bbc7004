"""Test WARC round trips and capture assembly with the record orderings of other crawlers."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from starmill.llm import warc
from starmill.llm.warc_files import read_records
from tests.comparison import collect_rows
from tests.llm.corpus import collect_by_id, pages

NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)

# A synthetic payload that mimics WARC headers and record separators.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\r\n\r"


def record(
    record_type: str, record_id: str, block: bytes = b"", *concurrent_ids: str
) -> bytes:
    """Build a synthetic third-party WARC record with lowercase and folded headers."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
    ]
    lines += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    lines += [f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_round_trip_preserves_bytes_and_stores_large_duplicates_as_revisits(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    payloads = [
        None,
        "",
        WARC_LIKE_PAYLOAD,
        "\r\n",
        "\ufeff🌲\x00",
        "x" * 5_000_000,
        *["a" * 999] * 2,
    ]
    payloads += ["é" * 500] * 60
    urls = [None, "", "http://a.test/x y\r\nWARC-Type: evil", "https://b.test?q=1#top"]
    rows = [(i, urls[i % 4], html) for i, html in enumerate(payloads)]
    archive_dir = str(tmp_path / "archives")
    last_id = len(rows) - 1
    warc.write_archives(
        pages(spark, [*rows, rows[2], rows[last_id], (None, None, "x")]),
        archive_dir,
        NOON,
    )

    captures = warc.assemble_captures(read_records(spark, archive_dir))
    actual = warc.archived_pages(captures).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(rows)))
    for page_id, *columns, _, resolved_payload in actual:
        payload = (payloads[page_id] or "").encode()
        type_and_reference = (
            ["revisit", last_id] if 8 <= page_id < last_id else ["response", None]
        )
        assert columns == [
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ]
        assert resolved_payload == payload
    for _, response, (request_record,), (metadata,) in captures.collect():
        expected_payload = (payloads[int(metadata.fields["page-id"])] or "").encode()
        assert response.payload == (
            expected_payload if response.record_type == "response" else b""
        )
        assert request_record.concurrent_to == [
            response.record_id
        ] and request_record.http_head.startswith("GET /")
        assert response.date == "2025-04-01T12:00:00Z"
    for file in (tmp_path / "archives").glob("*.gz"):
        assert gzip.decompress(file.read_bytes())[:10] in (b"", b"WARC/1.1\r\n")


@pytest.mark.parametrize("compressed", [True, False])
def test_assembles_captures_across_files_regardless_of_link_direction(
    spark, tmp_path, compressed
):
    binary_payload = bytes(range(256)) + b"\r\n\r\n\r\n"
    files = [
        [
            record("warcinfo", "info"),
            record("request", "q1"),
            record("metadata", "m2", b"", "q1"),
        ],
        [
            record("response", "r1", binary_payload, "q1"),
            record("metadata", "m1", b"", "r1", "q1"),
        ],
        [
            record("request", "q2", b"", "lost"),
            record("resource", "r3"),
            record("request", "q1"),
        ],
    ]
    for i, records in enumerate(files):
        members = map(gzip.compress, records) if compressed else records
        (tmp_path / f"{i}.warc{'.gz' * compressed}").write_bytes(b"".join(members))

    captures = warc.assemble_captures(read_records(spark, str(tmp_path)))
    columns = ["response.payload", "requests.record_id", "metadata.record_id"]
    assert collect_by_id(captures.select("capture_id", *columns)) == {
        "<r1>": (binary_payload, ["<q1>"], ["<m1>", "<m2>"]),
        "<q2>": (None, ["<q2>"], []),
        "<r3>": (b"", [], []),
    }


@pytest.mark.parametrize(
    "content", [record("response", "r", b"x" * 50)[:-20], b"no archive"]
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(Exception, match="damaged.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(pages(spark, []), archive_dir, NOON)
    assert warc.archived_pages(
        warc.assemble_captures(read_records(spark, archive_dir))
    ).isEmpty()


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    payloads = ["small", "x" * (1 << 24), "last"]
    warc.write_archives(
        pages(spark, [(1, None, html) for html in payloads]), str(archive_dir), NOON
    )

    members = []
    for file in archive_dir.glob("part-*"):
        assert file.name.endswith(".warc.gz")
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    records = list(filter(None, members))
    assert len(records) == 3 * len(payloads)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in records
    )
    captures = warc.assemble_captures(
        read_records(spark, str(archive_dir)).drop("payload")
    )
    sizes = collect_rows(captures.select("response.payload_bytes"))
    assert sizes == {(len(html),): 1 for html in payloads}


def test_reads_uncompressed_file_across_splits_alongside_gzip_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "331")
    blocks = {
        f"r{i}": WARC_LIKE_PAYLOAD.encode() * i + bytes([255 - i]) for i in range(12)
    }
    uncompressed = b"".join(
        record("resource", record_id, block) for record_id, block in blocks.items()
    )
    (tmp_path / "plain.warc").write_bytes(uncompressed)
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(record("resource", "packed", b"x"))
    )
    actual = collect_rows(
        read_records(session, str(tmp_path)).select("record_id", "payload")
    )
    assert actual == {
        (f"<{record_id}>", block): 1
        for record_id, block in {**blocks, "packed": b"x"}.items()
    }


def test_records_without_id_form_separate_captures(spark, tmp_path):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 1\r\n\r\n"
    (tmp_path / "anonymous.warc").write_bytes(
        header + b"a\r\n\r\n" + header + b"b\r\n\r\n"
    )
    captures = warc.assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_rows(captures.select("response.payload")) == {(b"a",): 1, (b"b",): 1}
