"""Sketch-based aggregations that trade a bounded error for far less shuffling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_distinct(
    daily_df: DataFrame,
    group_col: str,
    date_col: str,
    sketch_col: str,
    window_days: int,
    output_col: str,
) -> DataFrame:
    """Replace each row's HyperLogLog sketch with a rolling distinct count over ``window_days`` days.

    ``daily_df`` has one row per group and day. Dates are bucketed into periods of ``window_days``
    days, so any window is the tail of one period plus the head of the next. Cumulative
    unions compute all heads and tails with two merges per row instead of ``window_days``, and no
    window partition holds more than two periods.
    """
    epoch_day = F.unix_date(date_col)
    exploded = daily_df.select(
        "*",
        F.pmod(epoch_day, F.lit(window_days)).alias("_position"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_lookahead"),
    ).withColumn("_period", F.floor(epoch_day / window_days) + F.col("_lookahead"))

    is_current_period = F.col("_lookahead") == 0
    period_window = Window.partitionBy(group_col, "_period")
    head_window = period_window.orderBy("_position").rangeBetween(
        Window.unboundedPreceding, 0
    )
    tail_window = period_window.orderBy(F.desc("_position")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    head = F.hll_union_agg(F.when(is_current_period, F.col(sketch_col))).over(
        head_window
    )
    tail = F.hll_union_agg(F.when(~is_current_period, F.col(sketch_col))).over(
        tail_window
    )
    # Skip empty tails: they have Spark's default precision, and a union would lower the head to it.
    has_tail = F.hll_sketch_estimate("_tail") > 0
    window_sketch = F.when(has_tail, F.hll_union("_head", "_tail")).otherwise(
        F.col("_head")
    )
    # Union the sketch with itself so the estimate depends only on its registers, not on
    # insertion order. This makes the result deterministic for a given set of values.
    normalized_sketch = F.hll_union(window_sketch, window_sketch)
    return (
        exploded.withColumns({"_head": head, "_tail": tail})
        .filter(is_current_period)
        .select(
            *(name for name in daily_df.columns if name != sketch_col),
            F.hll_sketch_estimate(normalized_sketch).alias(output_col),
        )
    )


def heavy_hitters(df: DataFrame, keys: Mapping[str, Column], share: float) -> DataFrame:
    """Return ``column_name``, ``key_value`` and ``lines`` for values in at least ``share`` of rows.

    The first pass builds a Misra-Gries summary per key, with at most ``2 / share`` entries
    and no false negatives. The second pass computes exact counts for those candidates
    only. Neither pass shuffles the long tail of rare values.
    """
    values = df.select(*(key.alias(name) for name, key in keys.items()))
    candidates = values.freqItems(list(keys), share / 2).first()
    candidate_cols = (
        F.when(F.col(name).isin(frequent_items), F.col(name)).cast("string").alias(name)
        for name, frequent_items in zip(keys, candidates, strict=True)
    )
    total_rows = F.sum("lines").over(Window.partitionBy("column_name"))
    return (
        values.select(*candidate_cols)
        .unpivot([], None, "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("lines"))
        .withColumn("_share", F.col("lines") / total_rows)
        .filter(F.col("key_value").isNotNull() & (F.col("_share") >= share))
        .drop("_share")
    )
