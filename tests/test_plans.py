"""Regression tests for the physical plan properties that let jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starmill.operators.ranking import top_n_per_group
from starmill.registry import discover_queries

QUERIES = discover_queries()

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "silver_crm_sales_details",
        "bronze_rejected_lines",
        "fact_sales",
        "dq_sales_date_order",
    ],
)
def test_row_level_queries_have_no_shuffles_or_python_udfs(
    spark, small_dir, explain, name
):
    plan = explain(QUERIES[name](spark, small_dir))
    assert not re.search(r"\bExchange|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("eda_order_date_range", {"sls_order_dt"}),
        ("dq_sales_consistency", {"sls_sales", "sls_quantity", "sls_price"}),
        (
            "eda_revenue_by_category",
            {"sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price"},
        ),
    ],
)
@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_scan_prunes_unused_columns(
    request, small_dir, explain, session, name, columns
):
    plan = explain(QUERIES[name](request.getfixturevalue(session), small_dir))
    assert (
        set(re.findall(r"sls_\w+", " ".join(re.findall(r"ReadSchema: .*", plan))))
        == columns
    )


def test_feed_filter_is_pushed_down_to_scan(spark, small_dir, explain):
    plan = explain(QUERIES["bronze_rejected_lines"](spark, small_dir))
    assert re.search(r"PushedFilters: .*In\(feed", plan)


def test_broadcast_threshold_is_respected(shuffling_spark, small_dir, plans_of):
    assert "Broadcast" not in plans_of(
        QUERIES["report_products"], shuffling_spark, small_dir
    )


@pytest.mark.parametrize("name", ["report_customers", "product_revenue_pareto"])
def test_no_python_udfs_cross_joins_or_single_partition_sorts(
    spark, small_dir, plans_of, name
):
    plans = plans_of(QUERIES[name], spark, small_dir)
    assert not re.search(
        r"Python|Cartesian|NestedLoop|Sort .*\n.*Exchange SinglePartition", plans
    )


def test_gold_quality_checks_build_fact_once(shuffling_spark, small_dir, plans_of):
    plans = plans_of(QUERIES["quality_suite_gold"], shuffling_spark, small_dir)
    assert len(re.findall(r"FileScan parquet \[sls_", plans)) == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, explain):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert "row_number(), 3, Partial" in explain(
        top_n_per_group(df, ["group"], ["id"], 3, "rank")
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_rejected_lines",
        "fact_sales",
        "report_customers",
        "report_products",
        "dq_sales_date_order",
        "sales_repair_audit",
        "shipping_performance",
    ],
)
def test_codegen_methods_stay_within_jit_limit(spark, small_dir, explain, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    code = explain(QUERIES[name](session, small_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= JIT_METHOD_LIMIT
    )


@pytest.mark.parametrize("name", ["quality_suite_silver", "dq_customer_pk"])
def test_primary_key_counts_run_separately_from_other_checks(
    spark, small_dir, plans_of, name
):
    plans = re.split(r"\n(?=\w)", plans_of(QUERIES[name], spark, small_dir))
    count_plans = [
        plan for plan in plans if re.search(r"keys=\[cst_id\S+ functions=\[count", plan)
    ]
    assert count_plans and not any("Union" in plan for plan in count_plans)


def test_monthly_trend_avoids_expand_for_distinct_counts(spark, small_dir, plans_of):
    assert "Expand" not in plans_of(QUERIES["sales_trend_monthly"], spark, small_dir)
