"""Global row numbers and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.staging import materialize

# monotonically_increasing_id uses this many low bits for the row position, below the partition ID.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    row_number_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 in the given order, as ``row_number_col``.

    ``running_totals`` maps each additional output column to the integer column it
    sums cumulatively, up to and including the current row.

    The rows are range-partitioned, sorted and materialized, so their positions are stable
    across task retries. Per-partition totals then give each partition's starting offset.
    Rows that tie on ``order_by`` get consecutive numbers in arbitrary order; large groups
    of ties are split by input partition to avoid skew.
    """
    running_totals = running_totals or {}
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, F.monotonically_increasing_id().alias("_place")),
        compression="zstd",
    ).withColumn("_slice", F.shiftright("_place", _POSITION_BITS).cast("int"))

    weights = {
        row_number_col: F.lit(1),
        **{target: F.zeroifnull(source) for target, source in running_totals.items()},
    }
    offsets = _compute_partition_offsets(sorted_df, weights)
    partition_window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sorted_df.select(
        (offsets[row_number_col] + F.col("_place") % (1 << _POSITION_BITS) + 1).alias(
            row_number_col
        ),
        *df.columns,
        *(
            (offsets[name] + F.sum(weights[name]).over(partition_window)).alias(name)
            for name in running_totals
        ),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit inside every map task before the shuffle, so a large
    group shuffles at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _compute_partition_offsets(
    sorted_df: DataFrame, weights: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression for each weight's sum over all partitions preceding the current row's."""
    if len(sorted_df.inputFiles()) <= 1:
        return dict.fromkeys(weights, F.lit(0))
    sum_exprs = [F.sum(weight).alias(name) for name, weight in weights.items()]
    totals = {
        row["_slice"]: row
        for row in sorted_df.groupBy("_slice").agg(*sum_exprs).collect()
    }
    offsets = {}
    for name in weights:
        partition_sums = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(partition_sums, initial=0)
        )
        offsets[name] = F.get(F.expr(f"array({offsets_sql})"), "_slice")
    return offsets
