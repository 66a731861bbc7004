"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is its length and ``sum(byte[i] * BASE ** i)`` modulo a few primes. A
chunk at byte offset ``n`` contributes its own hash times ``BASE ** n``, so the chunks of a large
text can be hashed in separate tasks and then summed. Fingerprints only identify candidate
duplicates: each candidate is then verified, chunk by chunk, against the text being kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import (
    Corpus,
    let,
    null_to_empty,
    semi_join_ids,
    anti_join_ids,
)
from starmill.llm.tasks import split_batches, ship_library
from starmill.operators.frames import union_all
from starmill.operators.joins import lookup_join
from starmill.operators.staging import materialize

CHUNK_BYTES = 1 << 16

# The two largest primes below 2 ** 31, and the point at which the polynomial is evaluated.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003


def find_exact_duplicate_groups(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Group the documents whose texts are identical, byte for byte.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``n_rows``. Null texts are treated as empty. Neither ``chunk_bytes`` nor ``primes`` affects the
    result. Rows that share an id count as one document, using the maximum text, and are
    counted in ``n_rows``. Rows with a null id are dropped, other columns are ignored, and
    empty input returns an empty result.
    """
    corpus = Corpus(docs)
    doc_fingerprints = materialize(fingerprints(corpus.texts, chunk_bytes, primes))
    comparisons, pending = [], doc_fingerprints
    while not comparisons or not pending.isEmpty():
        comparisons.append(
            materialize(_verify_fingerprint_matches(pending, corpus.texts, chunk_bytes))
        )
        pending = comparisons[-1].filter(~F.col("is_copy"))

    duplicates = union_all(comparisons).filter("is_copy").select("doc_id", "keep_id")
    group_sizes = materialize(
        duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    groups = doc_fingerprints.join(
        lookup_join(duplicates, group_sizes, "keep_id"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )
    return corpus.with_row_counts(groups)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all columns, per document kept by ``find_exact_duplicate_groups``.

    Among rows that share an id, the one with the maximum text is kept; other columns break ties.
    """
    groups = find_exact_duplicate_groups(docs)
    duplicate_ids = materialize(groups.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    single_row_docs = anti_join_ids(docs, duplicate_ids)
    multi_row_ids = duplicate_ids.filter("kept")
    if multi_row_ids.isEmpty():
        return single_row_docs
    max_row = F.max_by(
        F.struct("*"), F.struct(null_to_empty("text"), F.to_json(F.struct("*")))
    )
    deduplicated = (
        semi_join_ids(docs, multi_row_ids).groupBy("doc_id").agg(max_row.alias("row"))
    )
    return single_row_docs.union(deduplicated.select("row.*"))


def fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for ``Corpus.texts``, independent of chunk size."""
    ship_library(texts.sparkSession)
    primes = tuple(primes)
    is_large = F.octet_length("text") > chunk_bytes
    small_doc_chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes)
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    chunk_hashes = small_doc_chunks.unionByName(large_doc_chunks).mapInArrow(
        lambda batches: _hash_chunks(batches, chunk_bytes, primes),
        "doc_id long, length long, hashes array<long>",
    )
    residues = [F.sum(F.col("hashes")[i]) % prime for i, prime in enumerate(primes)]
    fingerprint = F.concat_ws(":", F.sum("length"), *residues)
    return chunk_hashes.groupBy("doc_id").agg(fingerprint.alias("fingerprint"))


def _verify_fingerprint_matches(
    doc_fingerprints: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Compare documents sharing a fingerprint to the one with the largest id, setting ``is_copy``.

    Chunks stream through a join on document and offset, salted for heavily duplicated texts,
    so no task has to hold a whole group or even a pair of full texts.
    """
    canonical_ids = materialize(
        doc_fingerprints.groupBy("fingerprint")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    candidates = materialize(
        lookup_join(
            doc_fingerprints.select("doc_id", "fingerprint"),
            canonical_ids,
            "fingerprint",
        ).filter(F.col("keep_id").isNotNull())
    )
    chunks = materialize(
        _split_into_chunks(semi_join_ids(texts, candidates), chunk_bytes)
        .join(candidates, "doc_id")
        .withColumn("place", F.concat_ws(":", "keep_id", "offset"))
    )
    is_canonical = F.col("doc_id") == F.col("keep_id")
    canonical_chunks = chunks.filter(is_canonical).select(
        "place", F.col("chunk").alias("original")
    )
    mismatched_ids = (
        lookup_join(
            chunks.filter(~is_canonical),
            materialize(canonical_chunks.distinct()),
            "place",
        )
        .filter(~F.col("chunk").eqNullSafe(F.col("original")))
        .select("doc_id", F.lit(True).alias("differs"))
        .distinct()
    )
    return candidates.join(mismatched_ids, "doc_id", "left").select(
        "doc_id", "fingerprint", "keep_id", F.col("differs").isNull().alias("is_copy")
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each text's UTF-8 bytes into rows of ``doc_id``, ``offset`` and ``chunk``.

    An empty text produces one empty chunk.
    """
    chunks = let(
        F.col("text").cast("binary"),
        lambda content: F.transform(
            F.sequence(
                F.lit(0),
                F.greatest(F.length(content) - 1, F.lit(0)),
                F.lit(chunk_bytes),
            ),
            lambda offset: F.struct(
                offset.cast("long").alias("offset"),
                F.substring(content, offset + 1, F.lit(chunk_bytes)).alias("chunk"),
            ),
        ),
    )
    return texts.select("doc_id", F.inline(chunks))


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, primes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    def hash_chunk(chunk: bytes, offset: int) -> list[int]:
        sums = _modular_powers(chunk_bytes, primes)[:, : len(chunk)] @ np.frombuffer(
            chunk, np.uint8
        )
        return [
            total * pow(BASE, offset, prime) % prime
            for total, prime in zip(sums.tolist(), primes, strict=True)
        ]

    for batch in split_batches(batches, ["chunk"]):
        chunks = batch["chunk"].to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": [len(chunk) for chunk in chunks],
                "hashes": list(map(hash_chunk, chunks, batch["offset"].to_pylist())),
            }
        )


@cache
def _modular_powers(count: int, primes: tuple[int, ...]) -> np.ndarray:
    """Return the first ``count`` powers of ``BASE`` modulo each prime, one row per prime."""

    def compute_powers(prime: int) -> list[int]:
        return list(
            accumulate(
                range(1, count), lambda power, _: power * BASE % prime, initial=1
            )
        )

    return np.array([compute_powers(prime) for prime in primes], np.int64)
