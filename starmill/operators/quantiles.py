"""Exact order statistics computed from value counts, so no task has to hold an entire group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import int_div
from starmill.operators.ranking import number_rows
from starmill.operators.staging import materialize

# Integers are bucketed into bands of 65,536 consecutive values.
_BAND_BITS = 16


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return an integer column's median per non-null key, averaging the middle two for even counts.

    Rows are counted per value, and those counts are rolled up into bands. Cumulative band
    counts locate the bands containing the median, and only those are searched. Regardless of
    a key's row count or cardinality, no window over values spans more than one band.
    """
    value_counts = materialize(
        df.dropna(subset=[key, value_col])
        .groupBy(key, value_col)
        .agg(F.count("*").alias("_rows"))
    ).withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    total = F.col("_total")
    median_ranks = [int_div(total + 1, 2), int_div(total + 2, 2)]
    contains_median = (F.col("_through") >= median_ranks[0]) & (
        F.col("_through") - F.col("_rows") < median_ranks[1]
    )
    key_window = Window.partitionBy(key)
    median_bands = (
        value_counts.groupBy(key, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(key_window.orderBy("_band")))
        .withColumn("_total", F.sum("_rows").over(key_window))
        .filter(contains_median)
        .select(
            key,
            "_band",
            "_total",
            (F.col("_through") - F.col("_rows")).alias("_before"),
        )
    )
    band_window = Window.partitionBy(key, "_band").orderBy(value_col)
    return (
        value_counts.join(median_bands, [key, "_band"])
        .withColumn("_through", F.col("_before") + F.sum("_rows").over(band_window))
        .filter(contains_median)
        .groupBy(key)
        .agg(F.avg(value_col).alias(output_col))
    )


def build_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> dict[str, Column]:
    """Build a quantile score expression, from 1 to ``levels``, for each non-null integer measure.

    The score is ``1 + floor(levels * p)``, where ``p`` is the fraction of rows with a
    strictly smaller value, so ties get the same score. All measures share one distributed
    cumulative count over their distinct values, and only each score's lower bound is
    collected. ``df`` is read more than once and should be materialized.
    """
    row_count = df.count()
    values = F.array(*(measure.cast("bigint") for measure in measures.values()))
    unpivoted = df.select(F.posexplode(values).alias("measure", "value"))
    value_counts = unpivoted.groupBy("measure", "value").count()
    cumulative_counts = number_rows(
        value_counts, ["measure", "value"], "number", {"through": "count"}
    )
    count_below = (
        F.col("through") - F.col("count") - F.col("measure").cast("bigint") * row_count
    )
    lower_bounds = (
        cumulative_counts.groupBy(
            "measure", (int_div(count_below * levels, row_count) + 1).alias("score")
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(measures, F.lit(1))
    names = list(measures)
    for measure, score, lower_bound in sorted(lower_bounds):
        name = names[measure]
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return scores
