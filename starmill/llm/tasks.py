"""Utilities for operators that run Python inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from starmill.operators.staging import create_temp_folder
from starmill.sources.folders import Folder

MAX_BATCH_BYTES = 2 << 20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors so they can import it, once per application."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = Folder(spark, create_temp_folder(spark))
        zip_name = f"{package.name}-sources.zip"
        folder.touch(zip_name, zip_buffer.getvalue())
        context.addPyFile((folder / zip_name).qualified())
        _shipped_app_ids.add(context.applicationId)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    max_rows: int = 4_096,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_rows`` rows and ``MAX_BATCH_BYTES`` across ``columns``.

    An oversized row gets its own batch, so an operator's working arrays are bounded by the
    byte limit or by the longest text.
    """
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        offsets, start = lengths_to_offsets(row_bytes), 0
        while start < batch.num_rows:
            rows_in_limit = (
                int(np.searchsorted(offsets, offsets[start] + MAX_BATCH_BYTES, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_in_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a numeric array into a binary column, with the raw bytes of one segment per row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column created by ``pack`` into its values and segment offsets."""
    column = to_contiguous_array(column.cast(pa.large_binary()))
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
