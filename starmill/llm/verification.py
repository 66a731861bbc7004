"""Verify near-duplicate candidates on their full shingle sets without materializing all pairs.

A small neighbourhood is processed by one task, which emits only edges that merge two groups.
An oversized one, such as thousands of edits of one page, is never collected into a single task.
Instead, each member is compared with the centre and linked to it if similar. Beyond that, two
members can be similar only if they share a prefix shingle that the centre lacks, or both overlap
enough with the centre (the prefix and positional filters of Xiao et al., 2008, with the centre's
shingles ordered last). These filters bucket the members into small cells, and any cell that is
still large is split into tiles of bounded size. Candidates are never capped, so every similar
pair in a neighbourhood ends up connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.documents import semi_join_ids
from starmill.llm.shingles import build_exact_shingles, build_hashed_shingles
from starmill.llm.tasks import split_batches
from starmill.operators.frames import union_all
from starmill.operators.joins import lookup_join, prevent_oversized_broadcast
from starmill.operators.staging import materialize

_EDGE_SCHEMA = "one long, other long"

# Minimum weight of a document in shingles, which bounds the number of documents per block.
_MIN_DOC_WEIGHT = 2_000

# Sentinel prefix entry for all shingles that a member shares with the centre.
_CENTRE_SHINGLES = np.uint64(0)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding settings for near-duplicate detection.

    With the defaults, LSH misses a pair exactly at the threshold with probability below one in
    a million. ``block_shingles`` bounds the work per task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 36
    band_slots: int = 5
    block_shingles: int = 500_000

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set similar to one of ``size``, given their ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) // numerator - size


def verify_candidates(
    neighbours: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return materialized edges (``one``, ``other``) connecting similar documents per neighbourhood.

    ``neighbours`` must be materialized, with columns ``centre``, ``doc_id`` and ``n_shingles``.
    """
    texts = materialize(
        semi_join_ids(texts, materialize(neighbours.select("doc_id").distinct()))
    )
    hot_centres = materialize(
        neighbours.groupBy("centre")
        .agg(_total_weight().alias("crowd"))
        .filter(F.col("crowd") > config.block_shingles)
    )
    members = lookup_join(neighbours, hot_centres, "centre").join(
        prevent_oversized_broadcast(texts), "doc_id"
    )
    small_neighbourhood_edges = materialize(
        members.filter(F.col("crowd").isNull())
        .select("centre", "doc_id", F.col("doc_id").alias("group"), "text")
        .groupBy("centre")
        .applyInArrow(lambda rows: _find_spanning_edges(rows, config), _EDGE_SCHEMA)
    )
    if hot_centres.isEmpty():
        return small_neighbourhood_edges

    centre_texts = texts.toDF("centre", "centre_text").join(
        hot_centres, "centre", "left_semi"
    )
    hot_members = members.filter(F.col("crowd").isNotNull())
    comparisons = materialize(
        lookup_join(
            hot_members, materialize(centre_texts), "centre", keys_like=neighbours
        ).mapInArrow(
            lambda batches: _compare_with_centre(batches, config),
            "centre long, doc_id long, n_shingles long, crowd long, is_linked boolean, "
            "prefix array<long>, largest_partner array<long>",
        )
    )
    cell_edges = materialize(
        _build_tiles(materialize(_cells(comparisons)), config)
        .join(prevent_oversized_broadcast(texts), "doc_id")
        .groupBy("cell", "low_block", "high_block")
        .applyInArrow(lambda rows: _find_spanning_edges(rows, config), _EDGE_SCHEMA)
    )
    centre_edges = (
        comparisons.filter("is_linked").select("doc_id", "centre").toDF("one", "other")
    )
    return union_all([small_neighbourhood_edges, centre_edges, cell_edges])


def _total_weight() -> Column:
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_DOC_WEIGHT)))


def _cells(comparisons: DataFrame) -> DataFrame:
    """Return one row per member and ``cell`` that may contain a match, with the member's ``group``."""
    largest_linked_neighbourhood = F.max(
        F.when(F.col("is_linked"), F.struct("crowd", "centre"))
    )
    linked_centre = largest_linked_neighbourhood.over(Window.partitionBy("doc_id"))[
        "centre"
    ]
    entries = materialize(
        comparisons.withColumn("group", F.coalesce(linked_centre, "doc_id"))
        .withColumn("entry", F.explode(F.arrays_zip("prefix", "largest_partner")))
        .select(
            F.xxhash64("centre", "entry.prefix").alias("cell"),
            "entry.largest_partner",
            "doc_id",
            "n_shingles",
            "group",
        )
    )
    multi_group_cells = materialize(
        entries.groupBy("cell")
        .agg(
            F.when(F.min("group") < F.max("group"), F.min("n_shingles")).alias(
                "smallest"
            )
        )
        .dropna()
    )
    return lookup_join(entries, multi_group_cells, "cell").filter(
        F.col("largest_partner") >= F.col("smallest")
    )


def _build_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition the members of multi-group cells into blocks and pair the blocks into tiles.

    In a large cell, the largest group gets dedicated ``pure`` blocks, numbered after the ``mixed``
    blocks that hold all other groups. Pure blocks are never paired with each other, so comparing
    a few outliers against a huge group takes linear work.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / config.block_shingles)

    pure_weight = F.when(
        F.col("total") > config.block_shingles, F.col("largest")
    ).otherwise(0)
    block_counts = materialize(
        members.groupBy("cell", "group")
        .agg(_total_weight().alias("weight"))
        .groupBy("cell")
        .agg(
            F.max_by("group", "weight").alias("main"),
            F.max("weight").alias("largest"),
            F.sum("weight").alias("total"),
        )
        .filter(F.col("total") > F.col("largest"))
        .select(
            "cell",
            "main",
            count_blocks(F.col("total") - pure_weight).alias("mixed"),
            count_blocks(pure_weight).alias("pure"),
        )
    )
    num_mixed = F.col("mixed")
    num_pure = F.col("pure")
    doc_hash = F.xxhash64("doc_id")
    in_pure_block = (num_pure > 0) & (F.col("group") == F.col("main"))
    block = F.when(in_pure_block, num_mixed + F.pmod(doc_hash, num_pure)).otherwise(
        F.pmod(doc_hash, num_mixed)
    )
    num_partners = F.when(in_pure_block, num_mixed).otherwise(num_mixed + num_pure)
    return (
        lookup_join(members, block_counts, "cell")
        .filter(F.col("main").isNotNull())
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            "cell",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            "doc_id",
            "group",
        )
    )


def _compare_with_centre(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Flag members similar to their centre (``is_linked``) and compute each shingle ``prefix``.

    Any similar set must share a prefix shingle. A later first match lowers the maximum possible
    overlap, so the ``largest_partner`` size bound decreases with the position in the prefix.
    """
    for batch in split_batches(batches, ["text", "centre_text"]):
        centres = batch["centre_text"].dictionary_encode()
        texts = pa.concat_arrays([batch["text"], centres.dictionary])
        exact_sets = build_exact_shingles(texts, config.shingle_words)
        hashed_sets = build_hashed_shingles(texts, config.shingle_words)
        is_linked = []
        prefixes = []
        max_partner_sizes = []
        for member, centre in enumerate(centres.indices.to_numpy() + batch.num_rows):
            size = len(exact_sets[member])
            overlap = len(
                np.intersect1d(
                    exact_sets[member], exact_sets[centre], assume_unique=True
                )
            )
            is_linked.append(
                len(exact_sets[centre]) <= config.largest_partner(size, overlap)
            )
            member_only_shingles = np.setdiff1d(
                hashed_sets[member], hashed_sets[centre], assume_unique=True
            )
            max_missing = size - ceil(config.threshold * size)
            prefix = np.append(member_only_shingles, _CENTRE_SHINGLES)[
                : max_missing + 1
            ]
            prefixes.append(prefix.view(np.int64))
            max_partner_sizes.append(
                config.largest_partner(size, size - np.arange(len(prefix)))
            )
        yield (
            batch.select(["centre", "doc_id", "n_shingles", "crowd"])
            .append_column("is_linked", pa.array(is_linked))
            .append_column("prefix", pa.array(prefixes))
            .append_column("largest_partner", pa.array(max_partner_sizes))
        )


def _find_spanning_edges(members: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return edges between similar members that merge two groups: at most n - 1 for n members."""
    sets = build_exact_shingles(members["text"], config.shingle_words)
    groups = members["group"].to_numpy().copy()
    sizes = sets.sizes
    edges = []
    for member in range(len(sets) - 1):
        remaining = slice(member + 1, None)
        if (groups[remaining] == groups[member]).all():
            continue
        starts = sets.bounds[remaining][:-1]
        is_shared = np.isin(sets.elements[starts[0] :], sets[member], kind="table")
        overlaps = np.add.reduceat(is_shared, starts - starts[0], dtype=np.int64)
        is_similar = sizes[remaining] <= config.largest_partner(sizes[member], overlaps)
        for other in (
            np.flatnonzero(is_similar & (groups[remaining] != groups[member]))
            + remaining.start
        ):
            if groups[other] != groups[member]:
                groups[groups == groups[other]] = groups[member]
                edges.append((member, other))
    ids = members["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"one": ids[:, 0], "other": ids[:, 1]})
