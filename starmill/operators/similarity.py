"""An edit-distance similarity self-join that avoids comparing all pairs of texts.

If a text is split into ``max_edits + num_intact`` segments, ``max_edits`` edits leave at least
``num_intact`` of them unchanged, each shifted by at most the number of preceding edits. Similar
texts therefore share a signature of intact segments, and only texts that share one are compared.
This extends the partition scheme of Li et al., "Pass-Join" (2011), from one intact segment to
several. It has no false negatives and does not truncate texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import int_div
from starmill.operators.frames import union_all
from starmill.operators.joins import lookup_join, get_shuffle_partitions
from starmill.operators.staging import materialize

# Maps a threshold (texts in a block sharing one signature at the previous tier) to the number of
# intact segments per signature. More segments mean more signatures per text but fewer collisions.
# With zero segments, texts are matched on length alone, which is cheapest for small blocks.
KEPT_SEGMENTS = {2: 0, 64: 2, 512: 4}


def find_similar_texts(
    texts: DataFrame,
    max_edits: int,
    segment_tiers: Mapping[int, int] = KEPT_SEGMENTS,
    tile_size: int = 128,
) -> DataFrame:
    """Return ``block``, ``text_a``, ``text_b`` and ``distance`` for pairs 1 to ``max_edits`` apart.

    ``texts`` is a materialized table of distinct, non-null ``block`` and ``text``; only texts
    in the same block are paired. Distance is the Levenshtein distance over code points.
    ``segment_tiers`` and ``tile_size`` affect performance only, not the result.
    """
    a, b = F.col("text_a"), F.col("text_b")
    return (
        generate_candidate_pairs(texts, max_edits, segment_tiers, tile_size)
        .select("block", a, b, F.levenshtein(a, b, max_edits).alias("distance"))
        .filter(F.col("distance") > 0)
        .distinct()
    )


def generate_candidate_pairs(
    texts: DataFrame, max_edits: int, segment_tiers: Mapping[int, int], tile_size: int
) -> DataFrame:
    """Return pairs that share a signature. Blocks with a hot signature use longer signatures."""
    tiers = sorted(segment_tiers.items())
    multi_text_blocks = materialize(
        texts.groupBy("block").count().filter(F.col("count") > 1)
    )
    pending = materialize(
        lookup_join(texts, multi_text_blocks, "block").dropna().select("block", "text")
    )
    pairs = []
    for (_, num_intact), (next_threshold, _) in pairwise(tiers):
        hot_blocks = materialize(
            _count_signatures(pending, max_edits, num_intact, next_threshold)
            .groupBy("block")
            .count()
        )
        if hot_blocks.isEmpty():
            return union_all(
                [*pairs, _match_signatures(pending, max_edits, num_intact)]
            )
        flagged = lookup_join(pending, hot_blocks, "block")
        pairs.append(
            _match_signatures(
                flagged.filter(F.col("count").isNull()), max_edits, num_intact
            )
        )
        pending = materialize(flagged.dropna().select("block", "text"))
    return union_all(
        [*pairs, _match_signatures_tiled(pending, max_edits, tiers[-1][1], tile_size)]
    )


def _count_signatures(
    texts: DataFrame, max_edits: int, num_intact: int, min_count: int
) -> DataFrame:
    counts = (
        _generate_signatures(texts, max_edits, num_intact, 0)
        .groupBy("block", "signature")
        .count()
    )
    return counts.filter(F.col("count") >= min_count)


def _match_signatures(texts: DataFrame, max_edits: int, num_intact: int) -> DataFrame:
    return _join_on_signature(
        *(
            _generate_signatures(texts, max_edits, num_intact, max_shift)
            for max_shift in (0, max_edits)
        ),
        [],
    )


def _match_signatures_tiled(
    texts: DataFrame, max_edits: int, num_intact: int, tile_size: int
) -> DataFrame:
    """Match as in ``_match_signatures``, salting any remaining hot signatures across tasks."""
    hot_signatures = materialize(
        _count_signatures(texts, max_edits, num_intact, tile_size + 1)
        .groupBy("signature")
        .agg(F.ceil(F.sum("count") / tile_size).alias("tiles"))
    )
    shorter, longer = (
        lookup_join(
            _generate_signatures(texts, max_edits, num_intact, max_shift),
            hot_signatures,
            "signature",
        ).fillna({"tiles": 1})
        for max_shift in (0, max_edits)
    )
    salted_sides = (
        shorter.withColumn("tile", F.pmod(F.xxhash64("text"), "tiles")),
        longer.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))),
    )
    # Fix the partition count, or Spark would coalesce these small inputs despite their large output.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    repartitioned = (
        side.repartition(num_partitions, "signature", "block", "tile")
        for side in salted_sides
    )
    return _join_on_signature(*repartitioned, ["tile"])


def _join_on_signature(
    shorter: DataFrame, longer: DataFrame, extra_join_keys: list[str]
) -> DataFrame:
    a, b = F.col("text_a"), F.col("text_b")
    longer = longer.withColumnRenamed("text", "text_b").hint("merge")
    return (
        shorter.withColumnRenamed("text", "text_a")
        .join(longer, ["signature", "block", *extra_join_keys])
        .filter((F.length(a) < F.length(b)) | (a < b))
        .select("block", a, b)
    )


def _generate_signatures(
    texts: DataFrame, max_edits: int, num_intact: int, max_shift: int
) -> DataFrame:
    """Generate each text's signatures or, with ``max_shift``, those of similar texts up to its length."""
    unique_layouts = sorted(
        set(_iter_segment_layouts(max_edits, num_intact, max_shift))
    )
    layouts_sql = ", ".join(
        f"array({', '.join(map(str, layout))})" for layout in unique_layouts
    )
    layouts = F.expr(f"array({layouts_sql})")
    layout = F.col("layout")
    num_segments = layout[0]
    length = F.col("length") - layout[1]

    def extract_run(run_index: int) -> list[Column]:
        first, end, shift = (layout[2 + 3 * run_index + part] for part in range(3))
        start, stop = (
            int_div(length * boundary, num_segments) for boundary in (first, end)
        )
        return [first, end, F.substr("text", start + shift + 1, stop - start)]

    parts = (
        part for run_index in range(max_edits + 1) for part in extract_run(run_index)
    )
    return texts.select(
        "block",
        "text",
        F.length("text").alias("length"),
        F.explode(layouts).alias("layout"),
    ).select("block", "text", F.xxhash64("block", length, *parts).alias("signature"))


def _iter_segment_layouts(
    max_edits: int, num_intact: int, max_shift: int
) -> Iterator[tuple[int, ...]]:
    """Yield every alignment of ``num_intact`` segments after up to ``max_shift`` inserts or deletes.

    A layout holds the segment count, the length difference between the texts, and then the
    first segment, end segment and shift of each run between the edited segments.
    """
    num_segments = max_edits + num_intact
    for edited_segments, length_diff in product(
        combinations(range(num_segments), max_edits), range(max_shift + 1)
    ):
        runs = [
            (prev + 1, curr)
            for prev, curr in pairwise((-1, *edited_segments, num_segments))
        ]
        for inner_shifts in product(
            range(-max_shift, max_shift + 1), repeat=max_edits - 1
        ):
            shifts = (0, *inner_shifts, length_diff)
            if sum(abs(curr - prev) for prev, curr in pairwise(shifts)) <= max_shift:
                shifted_runs = (
                    (first, end, shift if first < end else 0)
                    for (first, end), shift in zip(runs, shifts, strict=True)
                )
                yield (
                    num_segments,
                    length_diff,
                    *(value for run in shifted_runs for value in run),
                )
