"""Byte-pair encoding and decoding, with long texts encoded in chunks and merged pairwise.

A long text is recursively split at its midpoint, regardless of token boundaries, into short
leaf chunks. The chunks are encoded in parallel tasks and merged back up the same tree. Tokens
near a split are unreliable, so a window around each boundary is re-encoded, doubling in size
until its tokens exactly match those of the left and right chunks. BPE merges only affect
adjacent tokens, so everything beyond a match is identical to encoding the whole text.

Chunks of duplicate rows are aggregated map-side, so each is shuffled and encoded only once.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmill.llm.documents import select_texts
from starmill.llm.tasks import split_batches, pack, ship_library, unpack
from starmill.llm.words import TokenizedTexts
from starmill.operators.frames import repeat_rows

TOKEN_ID_DTYPE = "<u4"

# Initial window radius in characters, large enough to cover a special token split by the boundary.
_INITIAL_WINDOW_RADIUS = 64
# Number of consecutive matching tokens required to align a window with a chunk.
_MIN_MATCHING_TOKENS = 4

# Limits for the per-worker token cache: number of words, and characters per word.
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 1 << 15,
    decode: bool = False,
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian uint32).

    The ids match the ``tokenizers`` library's output for the whole text, with no added special
    tokens, truncation or padding, regardless of ``leaf_chars``. If ``decode`` is set, the same
    tasks also add the ``decoded`` column that ``decode_documents`` would produce.

    Null or empty texts have no tokens. Every input row produces an output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns an
    empty result.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_path)
    schema = (
        "doc_id long, n_tokens long, token_ids binary" + ", decoded string" * decode
    )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = _load_codec(definition.value)
        for batch in split_batches(batches):
            yield _build_encoded_batch(
                codec, batch["doc_id"], codec.encode_all(batch["text"]), decode
            )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _load_codec(definition.value)
        for batch in split_batches(batches):
            yield batch.append_column("token_ids", codec.encode_all(batch["text"]))

    def merge_document_chunks(group: pa.Table) -> pa.Table:
        codec = _load_codec(definition.value)
        chunks = [
            EncodedChunk(row["text"], np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE))
            for row in group.sort_by("leaf").to_pylist()
        ]
        token_ids = pa.array([merge_chunks(codec, chunks).ids.tobytes()])
        batch = _build_encoded_batch(
            codec, group["doc_id"][:1].combine_chunks(), token_ids, decode
        )
        return pa.table(batch).append_column("copies", group["copies"][:1])

    texts = select_texts(docs)
    is_long = F.octet_length("text") > leaf_chars
    chunk_schema = "doc_id long, text_digest binary, leaf long, text string"
    encoded_long = (
        texts.filter(is_long)
        .mapInArrow(lambda batches: _split_documents(batches, leaf_chars), chunk_schema)
        .groupBy("doc_id", "text_digest", "leaf", "text")
        .agg(F.count("*").alias("copies"))
        .mapInArrow(encode_chunks, f"{chunk_schema}, copies long, token_ids binary")
        .groupBy("doc_id", "text_digest")
        .applyInArrow(merge_document_chunks, f"{schema}, copies long")
    )
    encoded_short = texts.filter(~is_long).mapInArrow(encode_short_texts, schema)
    return encoded_short.unionByName(
        repeat_rows(encoded_long, F.col("copies")).drop("copies")
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    Null or empty token ids decode to an empty string. Every input row produces an output row,
    and other columns are ignored.
    """
    definition = _broadcast_tokenizer(encoded, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _load_codec(definition.value)
        for batch in split_batches(batches, ["token_ids"]):
            decoded = codec.decode_all(batch["token_ids"].fill_null(b""))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    df = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids")
    return df.mapInArrow(decode_batches, "doc_id long, decoded string")


class Codec:
    """Tokenizer wrapper that encodes and decodes Arrow columns of texts or packed token ids."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._packed)
        self._drops_white_space = self._packed(" a \n. ") == self._packed(
            "a"
        ) + self._packed(".")

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.frombuffer(self._packed(text), TOKEN_ID_DTYPE)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text.

        If the tokenizer treats whitespace only as a separator, each distinct word is encoded once.
        """
        if not self._drops_white_space:
            return pa.array(map(self._packed, texts.to_pylist()), pa.binary())
        words = TokenizedTexts.of(texts)
        encoded_words = [
            (
                self._remembered(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._packed(word)
            )
            for word in words.vocabulary.to_numpy(False)
        ]
        ids, word_bounds = unpack(
            pa.array(encoded_words, pa.large_binary()).take(words.codes), TOKEN_ID_DTYPE
        )
        return pack(ids, word_bounds[words.bounds])

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row of packed ids, joining tokens with spaces if there is no decoder."""
        ids, bounds = unpack(token_ids, TOKEN_ID_DTYPE)
        tokens = pa.ListArray.from_arrays(bounds, self._tokens.take(ids))
        if self._tokenizer.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            map(self._tokenizer.decoder.decode, tokens.to_pylist()), pa.string()
        )

    def _packed(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively split text into chunks, keeping combining marks with their base character."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == len(text):
        return [text]
    return split_text(text[:middle], leaf_chars) + split_text(text[middle:], leaf_chars)


def merge_chunks(codec: Codec, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
    """Merge consecutive chunks pairwise into a single encoded chunk."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(codec, chunks[:middle])
    right = merge_chunks(codec, chunks[middle:])
    radius = _INITIAL_WINDOW_RADIUS
    while (ids := _merge_at_boundary(codec, left, right, radius)) is None:
        radius *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    codec: Codec, left: EncodedChunk, right: EncodedChunk, radius: int
) -> np.ndarray | None:
    """Return the merged token ids if the boundary window aligns with both chunks, else None."""
    left_suffix = left.text[-radius:]
    right_prefix = right.text[:radius]
    window_ids = codec.encode(left_suffix + right_prefix)
    if radius >= max(len(left.text), len(right.text)):
        return window_ids
    left_alignment = _find_alignment(
        left.ids, codec.encode(left_suffix), window_ids, radius >= len(left.text)
    )
    right_alignment = _find_alignment(
        right.ids[::-1],
        codec.encode(right_prefix)[::-1],
        window_ids[::-1],
        radius >= len(right.text),
    )
    if left_alignment is None or right_alignment is None:
        return None
    (keep_left, skip_left), (keep_right, skip_right) = left_alignment, right_alignment
    if skip_left + skip_right > len(window_ids):
        return None
    boundary_ids = window_ids[skip_left : len(window_ids) - skip_right]
    return np.concatenate(
        [left.ids[:keep_left], boundary_ids, right.ids[len(right.ids) - keep_right :]]
    )


def _find_alignment(
    chunk_ids: np.ndarray,
    half_window_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_chunk: bool,
) -> tuple[int, int] | None:
    """Return the (chunk, window) token offsets at which the two align, or None if they do not.

    All three arrays are ordered towards the boundary. ``half_window_ids`` is the chunk's half of
    the window, encoded in isolation. It starts where the window starts and ends where the chunk
    ends, so it identifies which tokens cover the same text.
    """
    if covers_chunk:
        return 0, 0
    prefix_length = _common_prefix_length(half_window_ids, window_ids)
    num_changed = len(half_window_ids) - prefix_length
    if (
        _common_prefix_length(half_window_ids[::-1], chunk_ids[::-1])
        < num_changed + _MIN_MATCHING_TOKENS
    ):
        return None
    return len(chunk_ids) - num_changed, prefix_length


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] == right[:length], False).argmin())


def _split_documents(
    batches: Iterator[pa.RecordBatch], leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            chunks = split_text(text.as_py(), leaf_chars)
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(doc_id, len(chunks)),
                    "text_digest": pa.repeat(
                        xxhash.xxh3_128_digest(text.as_buffer()), len(chunks)
                    ),
                    "leaf": np.arange(len(chunks)),
                    "text": chunks,
                }
            )


def _build_encoded_batch(
    codec: Codec, doc_ids: pa.Array, token_ids: pa.Array, decode: bool
) -> pa.RecordBatch:
    token_counts = np.diff(unpack(token_ids, TOKEN_ID_DTYPE)[1])
    batch = pa.record_batch(
        {"doc_id": doc_ids, "n_tokens": token_counts, "token_ids": token_ids}
    )
    return (
        batch.append_column("decoded", codec.decode_all(token_ids)) if decode else batch
    )


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    """Broadcast the tokenizer file's contents. The size is independent of the corpus."""
    ship_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(definition)
