"""Exact co-occurrence counts for frequent item pairs, with no limit on basket size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import sum_or_zero
from starmill.operators.frames import run_concurrently
from starmill.operators.joins import lookup_join, lookup_each, get_shuffle_partitions
from starmill.operators.ranking import top_n_per_group
from starmill.operators.staging import materialize

PAIR_COLUMNS = ["item_a", "item_b"]


def find_associated_pairs(
    lines: DataFrame, min_baskets: int, tile_size: int = 256
) -> DataFrame:
    """Find item pairs in at least ``min_baskets`` baskets, given ``basket`` and ``item`` columns.

    Returns ``item_a`` < ``item_b``, their co-occurrence count ``baskets``, the per-item counts
    ``baskets_a`` and ``baskets_b``, and ``lift``. Nulls and duplicate lines are ignored.
    """
    items_df = materialize(lines.select("basket", "item").dropna().distinct())
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    bulk_basket = F.when(F.col("size") > tile_size, F.col("basket")).alias("basket")
    support_df, size_counts_df = run_concurrently(
        lines.sparkSession,
        lambda: materialize(items_df.groupBy("item").count()),
        lambda: materialize(sizes_df.groupBy(bulk_basket, "size").count()),
    )
    total_baskets = size_counts_df.agg(sum_or_zero("count")).first()[0]
    bulk_sizes_df = size_counts_df.dropna().drop("count")

    infrequent_df = support_df.filter(F.col("count") < min_baskets)
    pairs_df = enriched_df = materialize(
        _count_frequent_pairs(
            items_df, infrequent_df, bulk_sizes_df, min_baskets, tile_size
        )
    )
    for side in "ab":
        lookup_df = support_df.toDF(f"item_{side}", f"baskets_{side}")
        enriched_df = lookup_join(
            enriched_df, lookup_df, f"item_{side}", keys_like=pairs_df
        )
    pair_support = F.col("baskets").cast("double")
    support_a = F.col("baskets_a").cast("double")
    lift = pair_support * total_baskets / (support_a * F.col("baskets_b"))
    return enriched_df.select(
        *PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_frequent_pairs(
    items_df: DataFrame,
    infrequent_df: DataFrame,
    bulk_sizes_df: DataFrame,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    """Count pairs that reach ``min_baskets`` without enumerating those in the largest baskets.

    Infrequent items are pruned first. Pairs are then generated only from lists of about
    ``tile_size`` items, counted map-side, and filtered by the threshold before being
    materialized. A bulk basket (over ``tile_size`` items) could generate far more pairs than
    the result contains, so each item's ``min_baskets - 1`` largest bulk baskets are withheld:
    a pair is not generated from a basket withheld for both items. A frequent pair still appears
    in at least one other basket, and the baskets withheld for both items are then added to its
    count, so the result is exact.
    """
    pruned_df = (
        lookup_join(items_df, infrequent_df, "item")
        .filter(F.col("count").isNull())
        .drop("count")
    )
    with_size_df = lookup_join(pruned_df, bulk_sizes_df, "basket", keys_like=items_df)

    regular_df = with_size_df.filter(F.col("size").isNull())
    pairs_df = _generate_pairs(
        regular_df.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )
    if bulk_sizes_df.isEmpty():
        return _count_pairs(pairs_df).filter(F.col("baskets") >= min_baskets)

    bulk_df = materialize(with_size_df.filter(F.col("size").isNotNull()))
    largest_first = [F.desc("size"), "basket"]
    withheld_df = materialize(
        top_n_per_group(bulk_df, ["item"], largest_first, min_baskets - 1, "rank")
        .groupBy("item")
        .agg(F.collect_list("basket").alias("withheld"))
    )
    is_withheld = F.coalesce(
        F.array_contains("withheld", F.col("basket")), F.lit(False)
    )
    flagged_df = materialize(
        lookup_join(bulk_df, withheld_df, "item").select(
            "basket", "item", is_withheld.alias("is_withheld")
        )
    )
    pair_counts_df = _count_pairs(
        pairs_df.unionByName(_generate_tiled_pairs(flagged_df, tile_size))
    )
    lookups = [
        (side, withheld_df.toDF(side, f"withheld_by_{side}")) for side in PAIR_COLUMNS
    ]
    withheld_count = F.array_size(
        F.array_intersect(*(f"withheld_by_{side}" for side in PAIR_COLUMNS))
    )
    return (
        lookup_each(
            pair_counts_df,
            lookups,
            keys_like=items_df.select("item", "item").toDF(*PAIR_COLUMNS),
        )
        .select(
            *PAIR_COLUMNS,
            (F.col("baskets") + F.zeroifnull(withheld_count)).alias("baskets"),
        )
        .filter(F.col("baskets") >= min_baskets)
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _canonical_pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("item_a"), F.greatest(one, other).alias("item_b")]


def _generate_pairs(item_lists_df: DataFrame) -> DataFrame:
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        item_lists_df.select("items", F.posexplode("items").alias("position", "one"))
        .select("one", F.explode(remaining_items).alias("other"))
        .select(*_canonical_pair("one", "other"))
    )


def _generate_tiled_pairs(bulk_df: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs from bulk baskets, splitting each into tiles to spread the work across tasks.

    Withheld items go in a basket's last tiles, which are paired only with the ``open`` tiles.
    """
    is_withheld = F.col("is_withheld")
    open_tiles = F.col("open")
    tile_counts_df = materialize(
        bulk_df.groupBy("basket").agg(
            F.ceil(F.count_if(~is_withheld) / tile_size).alias("open"),
            F.ceil(F.count_if(is_withheld) / tile_size).alias("closed"),
        )
    )
    assigned_tile = F.when(
        is_withheld, open_tiles + F.pmod(F.xxhash64("item"), "closed")
    ).otherwise(F.pmod(F.xxhash64("item"), open_tiles))
    tiles_df = (
        lookup_join(bulk_df, tile_counts_df, "basket")
        .filter(open_tiles > 0)
        .groupBy("basket", "open", "closed", assigned_tile.alias("tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    tile = F.col("tile")
    lower = F.col("lower")
    upper = F.col("upper")
    upper_df = tiles_df.select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.least(tile, open_tiles - 1))).alias("lower"),
        tile.alias("upper"),
        "items",
    )
    lower_df = tiles_df.filter(tile < open_tiles).select(
        "basket",
        tile.alias("lower"),
        F.explode(F.sequence(tile, open_tiles + F.col("closed") - 1)).alias("upper"),
        F.col("items").alias("others"),
    )
    # Pin the partition count, or Spark would coalesce these small inputs despite their large output.
    join_keys = ["basket", "lower", "upper"]
    num_partitions = get_shuffle_partitions(bulk_df.sparkSession)
    upper_df, lower_df = (
        df.filter(lower < upper).repartition(num_partitions, *join_keys)
        for df in (upper_df, lower_df)
    )
    cross_tile_pairs_df = (
        upper_df.join(lower_df, join_keys)
        .select(F.explode("items").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
        .select(*_canonical_pair("one", "other"))
    )
    return _generate_pairs(tiles_df.filter(tile < open_tiles)).unionByName(
        cross_tile_pairs_df
    )
