"""Query silver tables, the star schema, reports and exploratory analyses from source extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF
from starmill.plans import exploration, reports
from starmill.plans.silver import build_silver_layer
from starmill.plans.star import DerivedStar, Star
from starmill.schemas import Layer
from starmill.sources.extracts import read_raw_tables


def build_silver_from_extracts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> Layer:
    """Build a lazily evaluated silver layer from the extracts in ``data_dir``."""
    return build_silver_layer(read_raw_tables(spark, data_dir), as_of)


def build_star_from_extracts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> Star:
    """Build a lazily evaluated star schema from the extracts in ``data_dir``."""
    return DerivedStar(spark, build_silver_from_extracts(spark, data_dir, as_of))


def silver_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per customer, with names trimmed and codes mapped to labels."""
    return build_silver_from_extracts(spark, data_dir)("crm_cust_info")


def silver_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with parsed keys, product line labels and recomputed end dates."""
    return build_silver_from_extracts(spark, data_dir)("crm_prd_info")


def silver_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with parsed dates and repaired amounts and prices."""
    return build_silver_from_extracts(spark, data_dir)("crm_sales_details")


def silver_erp_cust_az12(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return ERP demographics with normalized customer IDs and genders and validated birthdates."""
    return build_silver_from_extracts(spark, data_dir, as_of)("erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP customer locations with normalized customer IDs and country names."""
    return build_silver_from_extracts(spark, data_dir)("erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product category lookup table with trimmed labels."""
    return build_silver_from_extracts(spark, data_dir)("erp_px_cat_g1v2")


def dim_customers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the customer dimension, merged from CRM and ERP, with consecutive surrogate keys."""
    return build_star_from_extracts(spark, data_dir, as_of).customers()


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension of current products, with categories and consecutive surrogate keys."""
    return build_star_from_extracts(spark, data_dir).products()


def fact_sales(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return cleaned order lines with their customer and product surrogate keys."""
    return build_star_from_extracts(spark, data_dir, as_of).sales()


def report_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return age group, segment, recency, totals and average spend per customer with orders."""
    return reports.customer_report(
        build_star_from_extracts(spark, data_dir, as_of), as_of
    )


def report_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return performance segment, orders, customers, revenue and profit per product sold."""
    return reports.product_report(
        build_star_from_extracts(spark, data_dir, as_of), as_of
    )


def eda_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer countries."""
    return exploration.countries(build_star_from_extracts(spark, data_dir))


def eda_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories and subcategories of current products."""
    return exploration.categories(build_star_from_extracts(spark, data_dir))


def eda_order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates and the number of months between them."""
    lines = build_silver_from_extracts(spark, data_dir)("crm_sales_details")
    return exploration.order_date_range(lines, "sls_order_dt")


def eda_birthdate_range(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the earliest and latest customer birthdates."""
    return exploration.birthdate_range(build_star_from_extracts(spark, data_dir, as_of))


def eda_key_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, quantity, average price, and order, product and customer counts."""
    return exploration.key_measures(build_star_from_extracts(spark, data_dir))


def eda_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country."""
    return exploration.customers_by(
        build_star_from_extracts(spark, data_dir), "country"
    )


def eda_customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender."""
    return exploration.customers_by(build_star_from_extracts(spark, data_dir), "gender")


def eda_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products by category."""
    return exploration.products_by(
        build_star_from_extracts(spark, data_dir), "category"
    )


def eda_avg_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average unit cost of current products by category."""
    return exploration.average_cost_by(
        build_star_from_extracts(spark, data_dir), "category"
    )


def eda_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue by product category."""
    return exploration.revenue_by(build_star_from_extracts(spark, data_dir), "category")


def eda_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue."""
    return exploration.top_products(build_star_from_extracts(spark, data_dir))


def eda_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five product names ranked by revenue, excluding unsold products."""
    return exploration.worst_products(build_star_from_extracts(spark, data_dir))


def eda_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return exploration.top_customers(build_star_from_extracts(spark, data_dir))
