"""Near-duplicate detection: SuperMinHash, LSH banding, verification and union-find.

1. Deduplicate identical shingle sets so that exact copies add no further work.
2. Bucket the sets whose signatures match on a full band. A bucket's centre is the member with
   the largest total size of shared buckets across its bands, making it the most representative.
   Buckets with the same centre form one candidate group.
3. Verify candidates against their full shingle sets; see ``verification``.
4. Merge the verified edges into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.documents import Corpus, anti_join_ids
from starmill.llm.shingles import build_hashed_shingles
from starmill.llm.superminhash import compute_signatures
from starmill.llm.tasks import split_batches, pack, ship_library
from starmill.llm.union_find import find_roots
from starmill.llm.verification import SimilarityConfig, verify_candidates
from starmill.operators.joins import lookup_join
from starmill.operators.staging import materialize

# A stored signature keeps the low 16 bits of each slot.
_SLOT_DTYPE = np.dtype("<u2")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by shingle set similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``
    (true for the document with that id). A null, empty or blank text has no shingles and forms
    a singleton group. Long texts are not truncated. Rows that share an id all get the result
    for the maximum of their texts. Rows with a null id are dropped, other columns are ignored,
    and empty input yields an empty result.
    """
    ship_library(docs.sparkSession)
    corpus = Corpus(docs)
    signatures = materialize(
        corpus.texts.mapInArrow(
            lambda batches: _compute_batch_signatures(batches, config),
            "doc_id long, n_shingles long, set_digest string, signature binary",
        )
    )
    distinct_sets = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    edges = verify_candidates(
        materialize(_find_candidate_groups(distinct_sets, config)), corpus.texts, config
    )
    set_components = materialize(
        distinct_sets.join(
            find_roots(edges).withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("set_digest", F.coalesce("root", "doc_id").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    groups = lookup_join(
        signatures.drop("signature"), set_components, "set_digest"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )
    return corpus.per_row(groups)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop the duplicates flagged by ``find_near_duplicate_groups``, preserving all columns."""
    duplicates = find_near_duplicate_groups(docs, config).filter(~F.col("kept"))
    return anti_join_ids(docs, materialize(duplicates.select("doc_id")))


def _find_candidate_groups(
    distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``centre``, ``doc_id`` and ``n_shingles`` for sets that share an LSH bucket."""
    band_bytes = config.band_slots * _SLOT_DTYPE.itemsize
    band_values = F.substring(
        "signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    banded = distinct_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    ).select(F.xxhash64("band", band_values).alias("bucket"), "doc_id", "n_shingles")
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(
        lookup_join(banded, shared_buckets, "bucket")
        .filter(F.col("count").isNotNull())
        .withColumn("company", F.sum("count").over(Window.partitionBy("doc_id")))
    )
    centre_id = F.max(F.struct("company", "doc_id"))["doc_id"]
    centres = materialize(members.groupBy("bucket").agg(centre_id.alias("centre")))
    return (
        lookup_join(members, centres, "bucket")
        .select("centre", "doc_id", "n_shingles")
        .distinct()
    )


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = build_hashed_shingles(batch["text"], config.shingle_words)
        signatures = compute_signatures(shingle_sets, config.slots).astype(_SLOT_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "set_digest": [
                    xxhash.xxh3_128_hexdigest(shingle_sets[i])
                    for i in range(len(shingle_sets))
                ],
                "signature": pack(
                    signatures.ravel(), np.arange(len(shingle_sets) + 1) * config.slots
                ),
            }
        )
