"""Cube aggregation with exact distinct counts that avoids copying each row per grouping set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.numbers import sum_or_zero


def aggregate_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
    level: str,
) -> DataFrame:
    """Compute ``sums`` and ``distinct`` counts, keyed by output name, for every dimension subset.

    ``level`` names the grouping ID column, which has a bit set for each rolled-up dimension.
    ``df`` is scanned once for the sums and once per distinct count.

    Spark's built-in cube shuffles a copy of each row per grouping set and distinct count. Here
    each counted value is instead reduced, map-side first, to the set of cells it appears in.
    That set is bounded by the number of cells at the finest grain, regardless of row count.
    Values with identical sets are counted together, and only those few sets are rolled up.
    """
    cell = F.struct(*dimensions)
    partials_df = df.groupBy(*dimensions).agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    partials_df = partials_df.select(F.array(cell).alias("_cells"), *sums)
    for name, distinct_col in distinct.items():
        cell_set_counts_df = (
            df.dropna(subset=distinct_col)
            .groupBy(distinct_col)
            .agg(F.sort_array(F.collect_set(cell)).alias("_cells"))
            .groupBy("_cells")
            .agg(F.count("*").alias(name))
        )
        partials_df = partials_df.unionByName(
            cell_set_counts_df, allowMissingColumns=True
        )

    def roll_up_cell(base_cell: Column) -> Column:
        bits = zip(reversed(range(len(dimensions))), dimensions, strict=True)
        fields = (
            F.when(F.getbit(level, F.lit(bit)) == 0, base_cell[dim]).alias(dim)
            for bit, dim in bits
        )
        return F.struct(*fields)

    measures = [*sums, *distinct]
    return (
        partials_df.withColumn(
            level, F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
        )
        .select(
            level,
            F.inline(F.array_distinct(F.transform("_cells", roll_up_cell))),
            *measures,
        )
        .groupBy(level, *dimensions)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
