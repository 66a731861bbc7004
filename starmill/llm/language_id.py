"""Language identification with hyperdimensional trigram profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each
letter maps to a random +1/-1 vector. A trigram vector is the element-wise product of its letter
vectors, each rotated by its position. A text's profile is the sum of its trigram vectors, and a
language's prototype is the sum of its text profiles. Each text is assigned to the prototype
with the highest cosine similarity.

Trigrams are weighted by the bit length of their count in the text, so heavily repeated words
do not dominate. All sums are integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import null_to_empty, select_texts
from starmill.llm.tasks import split_batches, ship_library
from starmill.llm.words import is_run_start

UNDETERMINED = "und"

_NGRAM_SIZE = 3

# Number of texts profiled and trigram vectors unpacked at a time. These bound task memory.
_TEXT_BATCH_SIZE = 256
_NGRAM_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and a ``prototypes`` matrix with one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_model(
    docs: DataFrame, dimensions: int = 2_048, max_languages: int = 2_000
) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the trigram profiles of ``text``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time.
    Input with no usable rows yields a model with no languages. Only the prototypes are
    collected to the driver. Raises ``ValueError`` if there are more than ``max_languages``.
    """
    if dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8")
    ship_library(docs.sparkSession)
    dimension_totals = F.sort_array(F.collect_list(F.struct("dimension", "total")))
    prototype_rows = (
        docs.select(
            F.col("lang").cast("string").alias("lang"),
            null_to_empty("text").alias("text"),
        )
        .filter(F.col("lang").isNotNull())
        .mapInArrow(
            lambda batches: _sum_language_vectors(batches, dimensions),
            "lang string, sums array<long>",
        )
        .select("lang", F.posexplode("sums").alias("dimension", "part"))
        .groupBy("lang", "dimension")
        .agg(F.sum("part").alias("total"))
        .groupBy("lang")
        .agg(dimension_totals["total"].alias("prototype"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(prototype_rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    prototypes = np.array([row.prototype for row in prototype_rows], np.int64).reshape(
        -1, dimensions
    )
    return LanguageModel(tuple(row.lang for row in prototype_rows), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity, with negatives set to 0).

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Long texts are not truncated, and ties go to the first language. Rows are
    scored independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input yields an empty result.
    """
    ship_library(docs.sparkSession)
    return select_texts(docs).mapInArrow(
        lambda batches: _predict(batches, model),
        "doc_id long, lang_pred string, score double",
    )


def generate_letter_vectors(letters: Sequence[str], dimensions: int) -> np.ndarray:
    """Return a deterministic pseudorandom sign vector per letter, bit-packed with 1 meaning -1."""
    digests = (
        hashlib.shake_128(letter.encode()).digest(dimensions // 8) for letter in letters
    )
    return np.frombuffer(b"".join(digests), np.uint8).reshape(len(letters), -1)


def build_trigram_profiles(
    texts: Sequence[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the weighted trigram vectors of the texts into one profile per zero-based group id."""
    alphabet, text_ids, codes, counts = _count_trigrams(texts)
    weights = np.frexp(counts)[1]
    profile_ids = group_ids[text_ids]
    is_first = is_run_start(codes)
    trigrams = codes[is_first]
    trigram_ids = np.cumsum(is_first) - 1
    letter_vectors = generate_letter_vectors(alphabet, dimensions)
    rotated = [
        np.roll(letter_vectors, position, axis=1) for position in range(_NGRAM_SIZE)
    ]

    profiles = np.zeros((group_ids.max() + 1, dimensions), np.int64)
    for start in range(0, len(trigrams), _NGRAM_BATCH_SIZE):
        batch = trigrams[start : start + _NGRAM_BATCH_SIZE]
        trigram_vectors = np.zeros((len(batch), dimensions // 8), np.uint8)
        for position, vectors in enumerate(rotated):
            trigram_vectors ^= vectors[
                batch // len(alphabet) ** position % len(alphabet)
            ]
        batch_slice = slice(*np.searchsorted(trigram_ids, [start, start + len(batch)]))
        flat_indices = (
            profile_ids[batch_slice] * len(batch) + trigram_ids[batch_slice] - start
        )
        matrix = np.bincount(
            flat_indices, weights[batch_slice], len(profiles) * len(batch)
        ).astype(np.float32)
        matrix = matrix.reshape(len(profiles), len(batch))
        negative_weights = matrix @ np.unpackbits(trigram_vectors, axis=1).astype(
            np.float32
        )
        profiles += (matrix.sum(axis=1, keepdims=True) - 2 * negative_weights).astype(
            np.int64
        )
    return profiles


def _count_trigrams(
    texts: Sequence[str],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel arrays of text index, trigram code and count.

    The arrays are sorted by trigram code. Text is lowercased, and each run of non-letters is
    collapsed to one space. A trigram is encoded as an integer whose digits are the alphabet
    indices of its letters.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    char_counts = np.bincount(code_points)
    alphabet = [" ", *filter(str.isalpha, map(chr, np.flatnonzero(char_counts)))]
    char_to_id = np.zeros(
        len(char_counts), np.min_scalar_type(len(alphabet) ** _NGRAM_SIZE * len(texts))
    )
    char_to_id[[ord(letter) for letter in alphabet]] = np.arange(len(alphabet))

    char_ids = char_to_id[code_points]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=char_ids.dtype), [len(text) for text in padded]
    )
    keep_mask = (char_ids != 0) | is_run_start(char_ids) | is_run_start(text_ids)
    char_ids = char_ids[keep_mask]
    text_ids = text_ids[keep_mask]
    n_windows = max(len(char_ids) - _NGRAM_SIZE + 1, 0)
    codes = np.zeros(n_windows, char_ids.dtype)
    for position in range(_NGRAM_SIZE):
        codes = codes * len(alphabet) + char_ids[position : position + n_windows]
    in_same_text = text_ids[:n_windows] == text_ids[_NGRAM_SIZE - 1 :]
    keys, counts = np.unique(
        (codes * len(texts) + text_ids[:n_windows])[in_same_text], return_counts=True
    )
    codes, text_ids = np.divmod(keys.astype(np.int64), len(texts))
    return alphabet, text_ids, codes, counts


def _sum_language_vectors(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in split_batches(batches, max_rows=_TEXT_BATCH_SIZE):
        languages = batch["lang"].dictionary_encode()
        profiles = build_trigram_profiles(
            batch["text"].to_pylist(), languages.indices.to_numpy(), dimensions
        )
        for language, profile in zip(
            languages.dictionary.to_pylist(), profiles, strict=True
        ):
            if profile.any():
                sums[language] = sums.get(language, 0) + profile
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*model.languages, UNDETERMINED])
    unit_prototypes = model.prototypes / np.linalg.norm(
        model.prototypes, axis=1, keepdims=True
    )
    for batch in split_batches(batches, max_rows=_TEXT_BATCH_SIZE):
        n_rows = batch.num_rows
        profiles = build_trigram_profiles(
            batch["text"].to_pylist(), np.arange(n_rows), unit_prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        similarities = profiles @ unit_prototypes.T / np.maximum(norms, 1)
        # Append an UNDETERMINED score: +inf for texts with no letters, -inf otherwise.
        label_scores = np.hstack([similarities, np.where(norms > 0, -np.inf, np.inf)])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(label_scores.argmax(axis=1)),
                "score": similarities.max(axis=1, initial=0).round(9),
            }
        )
