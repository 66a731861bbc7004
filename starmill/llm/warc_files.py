"""Read and write WARC files.

I/O uses Spark's built-in text source and sink, so any file system works and a failed task
leaves no partial file. A task buffers only a few megabytes of records, regardless of file size.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.tasks import MAX_BATCH_BYTES, split_batches, ship_library
from starmill.sources.folders import Folder

LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")

_GZIP_LEVEL = 6
_MAX_CONCURRENT_RENAMES = 16

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_records(records_df: DataFrame, path: str) -> None:
    """Write each ``record`` (header and content block) to ``.warc.gz`` files in a new folder.

    Each record is a separate gzip member, so an index can address it by file offset.
    """
    ship_library(records_df.sparkSession)
    members_df = records_df.select(F.col("record").cast("binary")).mapInArrow(
        _compress, "member binary"
    )
    members_df.select(F.col("member").cast("string")).write.text(
        path, "none", lineSep="\0"
    )

    folder = Folder(records_df.sparkSession, path)
    part_files = [name for name in folder.names() if name.endswith(".txt")]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                folder.rename,
                part_files,
                [name.replace(".txt", ".warc.gz") for name in part_files],
            )
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the gzipped or uncompressed WARC files at ``path``, one row per record.

    Each row has the WARC headers, the ``http_head``, the named ``fields`` of a metadata block,
    and the ``payload`` with its ``payload_bytes`` and ``payload_sha1``. A missing record ID is
    derived from the content. A corrupt or truncated file raises an error that includes its path.
    """
    ship_library(spark)
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    gzip_chunks_df = _read_file_chunks(spark, path, is_gzip, _BLANK_LINE)
    # Reassemble uncompressed files, since Spark's input splits ignore record boundaries.
    plain_chunks_df = (
        _read_file_chunks(spark, path, ~is_gzip, b"\n")
        .repartition("file")
        .sortWithinPartitions("file", "split", "place")
    )
    gzip_records_df, plain_records_df = (
        chunks_df.select("file", "piece").mapInArrow(
            _parse_files, from_arrow_schema(_RECORD_SCHEMA)
        )
        for chunks_df in (gzip_chunks_df, plain_chunks_df)
    )
    return gzip_records_df.union(plain_records_df).withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "payload_sha1": F.sha1("payload"),
        }
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["record"]):
        yield pa.record_batch(
            {"member": list(map(_build_gzip_member, batch["record"].to_numpy(False)))}
        )


def _build_gzip_member(record: bytes) -> bytes:
    """Gzip a record, omitting the trailing zero byte that the text sink adds as its separator.

    That is the high byte of the uncompressed size. If it is nonzero, an empty member is appended.
    """
    member = gzip.compress(record + _BLANK_LINE, _GZIP_LEVEL, mtime=0)
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def _read_file_chunks(
    spark: SparkSession, path: str, file_filter: Column, separator: bytes
) -> DataFrame:
    """Read the files matching ``file_filter`` as chunks that each end with ``separator``."""
    return (
        spark.read.text(path, lineSep=separator.decode())
        .where(file_filter)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.concat(F.col("value").cast("binary"), F.lit(separator)).alias("piece"),
        )
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in split_batches(batches, ["piece"])
        for row in zip(
            batch["file"].to_numpy(False), batch["piece"].to_numpy(False), strict=True
        )
    )
    rows, batch_bytes = [], 0
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        for header, block in _split_records(map(itemgetter(1), file_chunks), file_path):
            rows.append(_parse_record(header, block))
            batch_bytes += len(header) + len(block)
            if batch_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _split_records(
    chunks: Iterable[bytes], file_path: str
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and content block from a file's line-aligned chunks.

    The end of a block is determined by ``Content-Length`` alone, regardless of its content.
    """
    header_pattern = re.compile(rb"[\r\n]*(WARC/\d.*?\r\n)\r\n", re.DOTALL)
    length_pattern = re.compile(rb"\nContent-Length:\s*(\d+)", re.IGNORECASE)
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if not buffer.endswith(_BLANK_LINE):
            continue
        while (header := header_pattern.match(buffer)) and (
            length := length_pattern.search(header[1])
        ):
            block_end = header.end() + int(length[1])
            if len(buffer) < block_end + len(_BLANK_LINE):
                break
            yield bytes(header[1]), bytes(buffer[header.end() : block_end])
            del buffer[:block_end]
        else:
            if buffer.strip(b"\r\n"):
                raise ValueError(
                    f"{file_path} holds no WARC record at {bytes(buffer[:40])!r}"
                )
    if buffer.strip(b"\r\n"):
        raise ValueError(f"{file_path} ends in the middle of a record")


def _parse_record(raw_header: bytes, block: bytes) -> dict:
    header_fields = _parse_named_fields(raw_header)
    headers = dict(header_fields)
    record_id = headers.get("warc-record-id") or _content_id(raw_header + block)
    content_type = headers.get("content-type", "")
    http_head = None
    if content_type.startswith("application/http"):
        raw_http_head, _, block = block.partition(_BLANK_LINE)
        http_head = raw_http_head.decode(errors="replace")
    has_fields = content_type.startswith("application/warc-fields")
    return {
        "record_id": record_id,
        "record_type": headers.get("warc-type"),
        "date": headers.get("warc-date"),
        "target_uri": headers.get("warc-target-uri"),
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head,
        "fields": dict(_parse_named_fields(block)) if has_fields else None,
        "payload": block,
    }


def _content_id(record: bytes) -> str:
    return f"<urn:sha1:{hashlib.sha1(record).hexdigest()}>"


def _parse_named_fields(raw_fields: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines, lowercasing names and unfolding continuation lines."""
    text = _FOLDED_LINE_PATTERN.sub(" ", raw_fields.decode(errors="replace"))
    parts = (line.partition(":") for line in text.split(LINE_END))
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]
