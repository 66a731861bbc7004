"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half the minimum match length, rounded up,
so every match contains a full block regardless of its offset.

1. **Index and probe.** Index the blocks by hash and probe the index with every block-sized
   rolling window. A block matched by another window is an anchor.
2. **Select sources.** A common block can have a million hits, so extending every pair would
   be quadratic. Instead, anchors emit fingerprints of their context, and each context is
   mapped to the earliest document that contains it.
3. **Extend.** Group hits by source and diagonal, fetch the corresponding source words, and
   extend the hits word by word in both directions into maximal exact matches. Words are
   removed only after a direct comparison confirms that they are equal.

Documents are partitioned once into shards of bounded size, and all steps reuse that shuffle.
A shard emits each distinct hash once, packed with the other hashes for the same index bucket.
A hot passage therefore reaches its bucket once per shard and is fetched from its source once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmill.llm.anchors import Shard, build_shard_responses
from starmill.llm.documents import Corpus
from starmill.llm.tasks import ship_library, unpack
from starmill.operators.joins import get_shuffle_partitions

_PROBES_SCHEMA = "shard int, bucket int, blocks binary, probes binary"
_CONTEXTS_SCHEMA = (
    "shard int, bucket int, fingerprints binary, ids binary, places binary"
)
_HITS_SCHEMA = "shard int, bucket int, count long, bits binary"
_SOURCES_SCHEMA = f"{_HITS_SCHEMA}, ids binary, places binary"
_SPAN_SCHEMA = "source_id long, source_start long, length long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long, source_start: long>>, "
    "text string"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and ``text`` (the remaining words
    joined by single spaces). Each repeat records its zero-based word offsets in the document and
    in its earliest source, and ends at a mismatch or a change of source. Matching runs against
    the original input, and passages repeated only within one document are kept.

    Null or blank texts have no words, and long texts are never truncated. Rows with a duplicate
    id all get the result for their lexicographically greatest text. Rows with a null id are
    dropped, other columns are ignored, and empty input gives an empty result. ``shard_bytes``
    bounds memory per task and does not affect the result.
    """
    ship_library(docs.sparkSession)
    corpus = Corpus(docs)
    total_bytes = corpus.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        ceil(total_bytes / shard_bytes), get_shuffle_partitions(docs.sparkSession)
    )

    def get_shard_id(id_column: str) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(num_shards)).cast("int")

    def group_by_shard() -> GroupedData:
        return corpus.texts.withColumn("shard", get_shard_id("doc_id")).groupBy("shard")

    def apply_per_shard(step, messages: DataFrame, schema: str) -> DataFrame:
        cogrouped = group_by_shard().cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, shard_messages: step(
                Shard(rows, min_words, num_shards), shard_messages
            ),
            schema,
        )

    hits = (
        group_by_shard()
        .applyInArrow(
            lambda rows: Shard(rows, min_words, num_shards).blocks_and_probes(),
            _PROBES_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_probe_index, _HITS_SCHEMA)
    )
    sources = (
        apply_per_shard(Shard.contexts, hits, _CONTEXTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_earliest_sources, _SOURCES_SCHEMA)
    )
    responses = sources.unionByName(hits, allowMissingColumns=True)
    diagonals = apply_per_shard(
        Shard.diagonals, responses, f"shard int, {_SPAN_SCHEMA}, starts array<long>"
    )

    span_keys = ["source_id", "source_start", "length"]
    source_spans = (
        diagonals.select(*span_keys)
        .distinct()
        .withColumn("shard", get_shard_id("source_id"))
    )
    passages = apply_per_shard(
        Shard.passages, source_spans, f"{_SPAN_SCHEMA}, passage string"
    )
    with_passages = diagonals.join(passages.hint("merge"), span_keys)
    return corpus.per_row(
        apply_per_shard(Shard.without_repeats, with_passages, _RESULT_SCHEMA)
    )


def _probe_index(bucket: pa.Table) -> pa.Table:
    """Flag each shard's blocks that match another window, whether block-aligned or not."""
    blocks, offsets = unpack(bucket["blocks"], "<u4")
    index, inverse, counts = np.unique(blocks, return_inverse=True, return_counts=True)
    probes = np.sort(unpack(bucket["probes"], "<u4")[0])
    is_probed = np.searchsorted(probes, index, "right") > np.searchsorted(probes, index)
    return build_shard_responses(bucket, offsets, (is_probed | (counts > 1))[inverse])


def _find_earliest_sources(bucket: pa.Table) -> pa.Table:
    """Flag contexts with a smaller id in another shard and return their earliest id and position."""
    fingerprints, offsets = unpack(bucket["fingerprints"], "<u8")
    ids = unpack(bucket["ids"], "<i8")[0]
    positions = unpack(bucket["places"], "<u4")[0]
    id_order = np.argsort(ids, kind="stable")
    _, first_idx, inverse = np.unique(
        fingerprints[id_order], return_index=True, return_inverse=True
    )
    earliest_idx = np.empty_like(id_order)
    earliest_idx[id_order] = id_order[first_idx][inverse]
    has_earlier = ids[earliest_idx] < ids
    source_idx = earliest_idx[has_earlier]
    return build_shard_responses(
        bucket, offsets, has_earlier, ids=ids[source_idx], places=positions[source_idx]
    )
