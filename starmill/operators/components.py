"""Connected components of an undirected graph.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is logarithmic in the length of the longest
path. The edge count never grows, and a node's neighbours are never collected in one place.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.operators.staging import materialize_with_cleanup


def find_connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration is materialized to truncate lineage, so losing an executor costs at most one
    iteration. An iteration's output is deleted as soon as the next is materialized.
    """
    links = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    links, cleanup = materialize_with_cleanup(links.distinct())
    steps = cycle([_large_star, _small_star])
    steps_without_change = 0
    while steps_without_change < 2:
        cleanup_previous = cleanup
        links, cleanup = materialize_with_cleanup(next(steps)(links))
        cleanup_previous()
        is_unchanged = links.filter("moved").isEmpty()
        steps_without_change = steps_without_change + 1 if is_unchanged else 0
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each edge's larger endpoint to the smallest neighbour of its smaller endpoint."""
    return lookup_join(links, _find_min_neighbours(links, "low"), "low").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them and deduplicate the edges."""
    is_not_min = F.col("low") != F.col("smallest")
    relinked_df = lookup_join(
        links, _find_min_neighbours(links, "high"), "high"
    ).select(
        F.when(is_not_min, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        is_not_min.alias("moved"),
    )
    return relinked_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def _find_min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )
