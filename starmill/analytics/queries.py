"""Sales, customer and product analyses over a folder of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import customers, identity, products, sales
from starmill.defaults import AS_OF
from starmill.operators.staging import create_temp_folder
from starmill.plans.queries import (
    report_customers,
    build_silver_from_extracts,
    build_star_from_extracts,
)
from starmill.sources.extracts import read_raw_tables
from starmill.sources.tables import StoredTable, new_load_id


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, orders and customers, with running and prior-year sales."""
    return sales.compute_monthly_trend(build_star_from_extracts(spark, data_dir))


def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, orders and customers by year, country and category, with all subtotals."""
    return sales.dashboard_totals(build_star_from_extracts(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-ship lead times by customer country and month."""
    return sales.shipping_performance(build_star_from_extracts(spark, data_dir))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return sales.estimate_order_value_percentiles(
        build_silver_from_extracts(spark, data_dir)("crm_sales_details")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for an outsized share of order lines."""
    return sales.find_heavy_hitters(
        read_raw_tables(spark, data_dir)("crm_sales_details")
    )


def customer_segment_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate the customer report by value segment and age group."""
    return customers.summarize_segments(report_customers(spark, data_dir, as_of))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(build_star_from_extracts(spark, data_dir))


def customer_segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customers moving between or staying in the New, Regular and VIP segments by month."""
    return customers.compute_segment_migration(
        build_star_from_extracts(spark, data_dir, as_of), as_of
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(build_star_from_extracts(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 90-day distinct buyers per day and category."""
    return customers.active_customers(build_star_from_extracts(spark, data_dir))


def customer_duplicate_candidates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find pairs of accounts that likely belong to the same person."""
    return identity.find_duplicate_candidates(
        build_star_from_extracts(spark, data_dir, as_of)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by shared customer numbers."""
    return identity.build_identity_groups(
        read_raw_tables(spark, data_dir)("crm_cust_info")
    )


def customer_master_records(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build one master record per person and write the master id mapping to ``location``."""
    star = build_star_from_extracts(spark, data_dir, as_of)
    dim_customers = star.customers()
    raw_customers = read_raw_tables(spark, data_dir)("crm_cust_info")
    schema = {"customer_id": "bigint", "master_id": "bigint"}
    mapping_table = StoredTable(spark, location or create_temp_folder(spark), schema)
    mapping_table.replace(
        identity.resolve_master_ids(raw_customers, star), new_load_id()
    )
    lines = build_silver_from_extracts(spark, data_dir)("crm_sales_details")
    return identity.build_master_records(mapping_table.read(), dim_customers, lines)


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its average and the prior year."""
    return products.yearly_performance(build_star_from_extracts(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share."""
    return products.compute_revenue_pareto(build_star_from_extracts(spark, data_dir))


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin per product using the cost effective on each order date."""
    silver = build_silver_from_extracts(spark, data_dir)
    return products.compute_margin_at_order_date(
        silver("crm_sales_details"), silver("crm_prd_info")
    )


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each customer country."""
    return products.top_per_country(build_star_from_extracts(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently ordered together, with their lift."""
    return products.find_frequent_product_pairs(
        build_star_from_extracts(spark, data_dir)
    )
