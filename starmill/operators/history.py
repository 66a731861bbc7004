"""Operators for records versioned by effective date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import deterministic_salt

# Number of salt buckets for versions with the same key and start date.
_SAME_DAY_BUCKETS = 256


def get_latest_per_key(
    df: DataFrame, key: str, date_col: str, count_col: str | None = None
) -> DataFrame:
    """Return the latest row for each non-null key, ranking null dates last.

    Ties are broken by the remaining columns, left to right, ascending with nulls last, so the
    result is independent of input order. ``count_col`` names an optional per-key row count.
    Using an aggregate reduces hot keys before the shuffle and supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name != key]
    tiebreakers = (
        expr
        for name in value_cols
        if name != date_col
        for expr in (F.isnull(name), name)
    )
    sort_key = F.struct(
        F.isnull(date_col), -F.unix_date(date_col), *tiebreakers, date_col
    )
    extra_cols = [count_col] if count_col else []
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(sort_key).alias("_newest"),
            *(F.count("*").alias(name) for name in extra_cols),
        )
        .select(key, *(f"_newest.{name}" for name in value_cols), *extra_cols)
    )


def with_next_start(
    df: DataFrame, key: Column, start_col: str, next_start_col: str
) -> DataFrame:
    """Add the start date of the next version of the same key, or null for the last version.

    Versions are ordered by ``start_col``, then by the other columns left to right, nulls
    first. Null keys are treated as a single key.

    A single window per key would send a hot key to one task, so two windows are used. The
    first partitions by key, date and salt, where every row but the last has a same-day
    successor. The second groups only those last rows by key, so its partition size is
    bounded by the date range rather than the row count.
    """
    order_cols = [start_col, *(name for name in df.columns if name != start_col)]
    salted_window = Window.partitionBy("_key", "_day", "_share").orderBy(*order_cols)
    key_window = Window.partitionBy("_key", "_settled_in").orderBy(*order_cols)
    has_next_in_bucket = F.lead("_share").over(salted_window).isNotNull()
    next_date = F.when(F.col("_settled_in").isNull(), F.lead("_day").over(key_window))
    return (
        df.withColumns(
            {
                "_key": key,
                "_day": F.col(start_col).cast("date"),
                "_share": deterministic_salt(order_cols, _SAME_DAY_BUCKETS),
            }
        )
        .withColumn(
            "_settled_in", F.when(has_next_in_bucket, F.struct("_day", "_share"))
        )
        .select(*df.columns, next_date.otherwise(F.col("_day")).alias(next_start_col))
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each event from its key's latest version on or before the event date.

    Both sides must have at most one row per key and date, which bounds each window by the
    date range. Events and versions are sorted together and the value is forward-filled,
    which avoids joining each event to every version. Null keys and dates never match.
    """
    valid_versions_df = versions_df.filter(
        F.col(key).isNotNull() & F.col(date_col).isNotNull()
    )
    timeline_df = events_df.unionByName(
        valid_versions_df.select(key, date_col, F.struct(value_col).alias("_version")),
        allowMissingColumns=True,
    )
    is_event = F.col("_version").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_version = F.last("_version", ignorenulls=True).over(running_window)
    return (
        timeline_df.withColumn(value_col, effective_version[value_col])
        .filter(is_event)
        .drop("_version")
    )
