"""Tests for partial aggregation with distinct counts and the product report built on it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmill.defaults import AS_OF
from starmill.operators.distinct import partial_aggregate_with_distinct
from starmill.operators.joins import KeyProfile
from starmill.operators.staging import materialize
from starmill.plans.gold import build_fact
from starmill.plans.queries import build_star_from_extracts
from starmill.plans.reports import product_report
from starmill.plans.star import StoredStar
from tests.comparison import collect_rows
from tests.volumes import generate_synthetic_star, measure_max_shuffle_bytes


def test_partial_aggregates_sum_to_totals_and_split_hot_keys(shuffling_spark):
    df = shuffling_spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 7, if(id % 3 = 1, NULL, id % 100)) AS key",
        "nullif(id % 500, 1) AS buyer",
        "string(nullif(id % 7, 2)) AS shop",
        "id AS amount",
    )
    total = F.sum("amount").alias("total")
    distinct_cols = {"buyers": "buyer", "shops": "shop"}
    partial_df = partial_aggregate_with_distinct(df, "key", [total], distinct_cols)
    assert collect_rows(
        partial_df.groupBy("key").sum("total", *distinct_cols)
    ) == collect_rows(
        df.groupBy("key").agg(total, *map(F.count_distinct, distinct_cols.values()))
    )
    assert partial_df.agg(F.max("buyers")).first()[0] < 400


def test_product_report_scans_fact_once(spark, small_dir):
    star = build_star_from_extracts(spark, small_dir)
    gold_tables = {
        "fact_sales": materialize(star.sales()),
        "dim_products": star.products(),
    }
    report = product_report(StoredStar(gold_tables.get), AS_OF)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(gold_tables)


def test_product_report_shuffles_fewer_bytes_than_plain_repartition(
    spark, shuffling_spark
):
    sales, customers, products = generate_synthetic_star(shuffling_spark)
    fact = materialize(build_fact(sales, customers, products))
    cols = [
        "product_key",
        "quantity",
        "sales_amount",
        "order_date",
        "customer_key",
        "order_number",
    ]
    baseline = fact.select(*cols).repartition(
        spark.sparkContext.defaultParallelism, "product_key"
    )
    report = product_report(
        StoredStar({"fact_sales": fact, "dim_products": products}.get), AS_OF
    )
    assert measure_max_shuffle_bytes(report) < 0.9 * measure_max_shuffle_bytes(baseline)


@pytest.mark.parametrize(("millions", "tasks"), [(150, 150), (360, 200), (2_000, 500)])
def test_partition_count_scales_with_row_count_within_bounds(
    spark, monkeypatch, millions, tasks
):
    profile = KeyProfile(millions * 1_000_000, {"key": []})
    monkeypatch.setattr(
        "starmill.operators.distinct.key_profile", lambda *_, **__: profile
    )
    df = spark.range(10).selectExpr("id % 2 AS key", "id AS buyer")
    partial_df = partial_aggregate_with_distinct(df, "key", [], {"buyers": "buyer"})
    assert partial_df.rdd.getNumPartitions() == tasks
