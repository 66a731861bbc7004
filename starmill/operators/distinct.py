"""Totals and multiple exact distinct counts per key, using a single shuffle of the input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import (
    ROWS_PER_TASK,
    isin_null_safe,
    key_profile,
    tasks_for,
)
from starmill.operators.packing import PACKED_COLUMN, pack_columns, unpack_columns

# Upper bound on rows per task when using fewer tasks avoids a shuffle spill.
_MAX_ROWS_PER_TASK = 4 * ROWS_PER_TASK


def partial_aggregate_with_distinct(
    df: DataFrame,
    key: str,
    totals: Sequence[Column],
    distinct: Mapping[str, str],
    keys_like: DataFrame | None = None,
    bit_widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one or more rows per key with additive partial ``totals`` and distinct counts.

    ``distinct`` maps each output name to the column whose distinct non-null values it counts.
    ``totals`` must ignore nulls and not read those columns. For ``keys_like``, see ``lookup_join``.
    ``bit_widths`` specifies non-key columns to pack with ``pack_columns`` for the shuffle.

    Spark's built-in distinct count shuffles all totals alongside each value and gains little from
    map-side aggregation at high cardinality. Here each key's rows go to one task instead. Rows
    of a hot key are replicated per counted column and salted by its value to keep the sets small.
    """
    distinct_cols = list(dict.fromkeys(distinct.values()))
    keys_df = df if keys_like is None else keys_like
    profile = key_profile(keys_df, [key], always_hot=ROWS_PER_TASK // 4)
    num_tasks = _task_count(df.sparkSession, profile.rows)
    is_hot = isin_null_safe(key, profile.hot[key])
    replica_ids = F.sequence(
        F.lit(0), F.when(is_hot, len(distinct_cols) - 1).otherwise(0)
    )
    salt = F.pmod(
        F.get(F.array(*map(F.xxhash64, distinct_cols)), "_turn"), F.lit(num_tasks)
    )

    def mask_by_replica(name: str) -> Column:
        replica_id = distinct_cols.index(name) if name in distinct_cols else 0
        return F.when(~is_hot | (F.col("_turn") == replica_id), F.col(name)).alias(name)

    value_cols = [name for name in df.columns if name != key]
    bit_widths = bit_widths or {}
    counts = [
        F.size(F.collect_set(column)).alias(name) for name, column in distinct.items()
    ]
    salted_df = df.withColumn("_turn", F.explode(replica_ids)).select(
        F.when(is_hot, salt).otherwise(0).alias("_share"),
        key,
        *map(mask_by_replica, value_cols),
    )
    packed_df = pack_columns(salted_df, bit_widths).select(
        "_share", *value_cols, PACKED_COLUMN, key
    )
    # Spark drops a constant salt from the grouping but not the partitioning, causing a second shuffle.
    group_cols = [key, "_share"] if profile.hot[key] else [key]
    return (
        unpack_columns(packed_df.repartition(num_tasks, *group_cols), bit_widths)
        .groupBy(*group_cols)
        .agg(*totals, *counts)
        .drop("_share")
    )


def _task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the ``tasks_for`` count, capped at the shuffle bypass threshold if memory allows.

    Up to that many partitions, rows are written directly to shuffle files. Above it, each map
    task buffers rows first, and a task that reads a full split spills most, writing them twice.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_tasks = tasks_for(spark, num_rows, _MAX_ROWS_PER_TASK)
    return max(min_tasks, min(tasks_for(spark, num_rows), bypass_threshold))
