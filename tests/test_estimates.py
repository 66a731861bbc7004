"""Tests comparing sketch-based queries with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.analytics import queries
from starmill.analytics.sales import (
    ORDER_VALUE_PERCENTILES,
    estimate_order_value_percentiles,
)
from starmill.operators.sketches import heavy_hitters, rolling_distinct
from tests.comparison import get_expected_rows, collect_rows


def assert_ranks_are_close(row, values: list[int]) -> None:
    values, tolerance = sorted(values), 0.001 * len(values) + 1
    assert row.order_count == len(values)
    for name, quantile in ORDER_VALUE_PERCENTILES.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_rolling_distinct_is_within_tolerance_at_high_cardinality(spark):
    first_day = date(2024, 1, 1)
    # 3,000 buyers a day, of whom 1,000 are new.
    visits = spark.range(200 * 3000).selectExpr(
        "int(id div 3000) AS offset", "id % 3000 AS seat"
    )
    sketches = visits.groupBy(
        F.lit("all").alias("group"), F.date_add(F.lit(first_day), "offset").alias("day")
    ).agg(F.hll_sketch_agg(F.col("offset") * 1000 + F.col("seat"), 13).alias("sketch"))
    estimates = rolling_distinct(
        sketches, "group", "day", "sketch", 90, "buyers"
    ).collect()
    assert {row.day for row in estimates} == {
        first_day + timedelta(i) for i in range(200)
    }
    for row in estimates:
        exact_count = 3000 + 1000 * min((row.day - first_day).days, 89)
        assert row.buyers == pytest.approx(exact_count, rel=0.05)


def test_rolling_distinct_ignores_row_order_and_duplicates(spark):
    def collect_estimates(visits):
        day = F.date_from_unix_date((F.col("id") % 120).cast("int")).alias("day")
        sketches = visits.groupBy(F.lit("all").alias("group"), day).agg(
            F.hll_sketch_agg("id", 13).alias("sketch")
        )
        return collect_rows(
            rolling_distinct(sketches, "group", "day", "sketch", 90, "buyers")
        )

    df = spark.range(30_000)
    assert collect_estimates(df) == collect_estimates(
        df.union(df).repartition(5, F.hash("id"))
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_order_value_percentiles(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    lines_by_order = defaultdict(list)
    for row in get_expected_rows("silver_crm_sales_details", data_dir):
        if None not in (row["sls_ord_num"], row["sls_order_dt"], row["sls_sales"]):
            lines_by_order[row["sls_ord_num"]].append(
                (row["sls_order_dt"], row["sls_sales"])
            )
    values_by_month = defaultdict(list)
    for lines in lines_by_order.values():
        values_by_month[min(lines)[0].replace(day=1)].append(
            sum(amount for _, amount in lines)
        )

    percentiles = queries.approx_order_value_percentiles(spark, data_dir).collect()
    assert sorted(row.order_month for row in percentiles) == sorted(values_by_month)
    for row in percentiles:
        assert_ranks_are_close(row, values_by_month[row.order_month])


def test_merged_percentile_sketches_stay_within_error_bound(spark):
    num_orders = 200_000
    sales = spark.range(num_orders, numPartitions=16).select(
        F.col("id").cast("string").alias("sls_ord_num"),
        F.lit(date(2024, 3, 9)).alias("sls_order_dt"),
        (F.col("id") * F.col("id")).alias("sls_sales"),
    )
    (row,) = estimate_order_value_percentiles(sales).collect()
    assert_ranks_are_close(row, [i**2 for i in range(num_orders)])


def test_heavy_hitters_are_exact_at_threshold(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 == 0, -1)
        .when((row_id % 100 == 1) & (row_id > 1), -2)
        .when(row_id % 3 > 0, row_id)
    )
    df = spark.range(100_000, numPartitions=7)
    actual = heavy_hitters(df, {"key": key}, share=0.01)
    assert collect_rows(actual) == {("key", "-1", 1000): 1}
