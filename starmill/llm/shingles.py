"""Build word shingle sets for a batch of texts.

Words are compared after ASCII lowercasing. A text shorter than the shingle size yields a
single shingle containing all its words, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.tasks import lengths_to_offsets
from starmill.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    positions_within_runs,
    mix64,
    is_run_start,
)

# Padding code for texts shorter than the shingle size.
_NO_WORD = -1


@dataclass(frozen=True)
class ShingleSets:
    """Sorted integer sets, where set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``."""

    elements: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.elements[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)


def build_hashed_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are stable across batches."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = np.append(words.vocabulary_hashes()[0], np.uint64(0))
    counts = _count_shingles(words, shingle_size)
    hashes = np.zeros(counts.sum(), np.uint64)
    for codes in _iter_shingle_words(words, shingle_size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[codes]
    return _deduplicate_shingles(mix64(hashes), counts)


def build_exact_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> ShingleSets:
    """Return each text's shingles as collision-free ids, comparable only within this batch."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_codes = np.column_stack(list(_iter_shingle_words(words, shingle_size)))
    packed_shingles = pa.Array.from_buffers(
        pa.binary(shingle_size * word_codes.itemsize),
        len(word_codes),
        [None, pa.py_buffer(word_codes.ravel())],
    )
    shingle_ids = packed_shingles.dictionary_encode().indices.to_numpy().copy()
    return _deduplicate_shingles(shingle_ids, _count_shingles(words, shingle_size))


def _count_shingles(words: TokenizedTexts, shingle_size: int) -> np.ndarray:
    return np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))


def _iter_shingle_words(
    words: TokenizedTexts, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield the word codes of all shingles, one array per position within a shingle."""
    counts = _count_shingles(words, shingle_size)
    starts = np.repeat(words.bounds[:-1], counts) + positions_within_runs(counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    for offset in range(shingle_size):
        positions = starts + offset
        yield np.where(
            positions < text_ends, words.codes.take(positions, mode="clip"), _NO_WORD
        )


def _deduplicate_shingles(shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return ShingleSets(shingles[is_first], lengths_to_offsets(is_first)[offsets])
