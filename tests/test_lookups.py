"""Tests for joining a DataFrame to multiple large lookup tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmill.operators import joins
from tests.comparison import collect_rows
from tests.volumes import count_shuffled_rows


@pytest.mark.parametrize("slice_bytes", [1 << 20, 3_000])
def test_rows_are_shuffled_once_for_two_large_tables(
    shuffling_spark, monkeypatch, slice_bytes
):
    monkeypatch.setattr(joins, "_SLICE_BYTES", slice_bytes, raising=False)
    df = shuffling_spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 701, 3)) AS buyer",
        "if(id % 3 = 0, NULL, string(id % 401)) AS item",
        "id % 50 AS line",
    )
    buyers = shuffling_spark.range(650).selectExpr(
        "nullif(id % 600, 9) AS buyer", "id AS name"
    )
    items = shuffling_spark.range(330).selectExpr(
        "string(nullif(id % 300, 4)) AS item", "-id cost"
    )
    joined = joins.lookup_each(df, [("item", items), ("buyer", buyers)])
    expected = df.join(items, "item", "left").join(buyers, "buyer", "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    assert joined.columns == expected.columns
    assert collect_rows(joined) == collect_rows(expected)
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.25 * sum(sizes)


@pytest.fixture
def look_up(monkeypatch):
    monkeypatch.setattr(joins, "_SLICE_BYTES", 6_000)
    monkeypatch.setattr(joins, "tasks_for", lambda *_: 8)
    cached_lookup = joins.CachedLookup()
    yield cached_lookup
    cached_lookup.release()


def make_lookup_tables(spark) -> dict:
    return {
        "item": spark.range(330).selectExpr(
            "string(nullif(id % 300, 4)) AS item", "-id cost"
        ),
        "buyer": spark.range(650).selectExpr(
            "nullif(id % 600, 9) buyer", "nullif(id, 607) name"
        ),
    }


def make_skewed_batch(spark, num_rows: int, hot_buyer: str, hot_item: str):
    return spark.range(num_rows).selectExpr(
        f"if(id % 2 = 0, {hot_buyer}, nullif(id % 701, 3)) AS buyer",
        f"if(id % 3 = 0, {hot_item}, string(id % 401)) AS item",
        "id AS line",
    )


def assert_matches_plain_join(joined, df, tables: dict) -> None:
    for join_key, lookup_df in tables.items():
        df = df.join(lookup_df, join_key, "left")
    assert sorted(joined.dtypes) == sorted(df.dtypes)
    assert collect_rows(joined.select(*df.columns)) == collect_rows(df)


def test_cached_lookup_handles_varying_batch_size_and_skew(shuffling_spark, look_up):
    tables = make_lookup_tables(shuffling_spark)
    # A small batch is shuffled once per table; the second shuffle includes the item join's fan-out.
    for num_rows, hot_buyer, hot_item, shuffled_batch_rows, hot_key_matches in [
        (0, "7", "NULL", 0, 0),
        (6_000, "7", "NULL", 6_000, 12),
        (5_000, "-1", "'5'", 5_000, 8),
        (60, "8", "'6'", 60 + 99, 28),
    ]:
        df = make_skewed_batch(shuffling_spark, num_rows, hot_buyer, hot_item)
        joined = look_up(df, tables.items())
        assert count_shuffled_rows(joined) == shuffled_batch_rows + hot_key_matches
        assert_matches_plain_join(joined, df, tables)
        if num_rows > 1_000:
            sizes = [
                row[1]
                for row in joined.groupBy(F.spark_partition_id()).count().collect()
            ]
            assert max(sizes) < 0.25 * sum(sizes)


def test_cached_lookup_refreshes_when_tables_change(shuffling_spark, look_up):
    df = make_skewed_batch(shuffling_spark, 900, "7", "NULL")
    tables = make_lookup_tables(shuffling_spark)
    for updated_tables in [
        {},
        {"buyer": tables["buyer"].withColumn("name", -F.col("name"))},
        {
            "item": shuffling_spark.range(330).selectExpr(
                "string(least(id, 200)) item", "id cost"
            )
        },
    ]:
        tables |= updated_tables
        assert_matches_plain_join(look_up(df, tables.items()), df, tables)
