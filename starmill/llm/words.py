"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmill.llm.tasks import lengths_to_offsets, to_contiguous_array

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """All words in text order: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Split at spaces and at the characters from tab to carriage return. Null has no words."""
        pieces = pc.ascii_split_whitespace(to_contiguous_array(texts).fill_null(""))
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        words = pieces.values.filter(is_word).dictionary_encode()
        bounds = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Two rows of independent 64-bit hashes of the distinct words, the same in every task."""
        digests = map(
            xxhash.xxh3_128_digest, self.vocabulary.cast(pa.binary()).to_numpy(False)
        )
        return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T.copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one onto numbers whose bits all look independent."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """``0, 1, ..., length - 1`` for each of the lengths in turn."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
