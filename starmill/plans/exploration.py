"""Exploratory queries on the star schema: distinct values, ranges, totals and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import months_crossed
from starmill.functions.numbers import truncated_avg
from starmill.operators.frames import union_all
from starmill.plans.revenue import customer_revenue, product_revenue
from starmill.plans.star import Star


def countries(star: Star) -> DataFrame:
    """Return the distinct customer countries."""
    return star.customers("country").distinct()


def categories(star: Star) -> DataFrame:
    """Return the distinct categories and subcategories of current products, sorted."""
    return (
        star.products("category", "subcategory")
        .distinct()
        .orderBy("category", "subcategory")
    )


def order_date_range(sales_df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Return the first and last order dates and their span in months, for fact or cleaned sales."""
    min_date = F.min(date_col)
    max_date = F.max(date_col)
    return sales_df.agg(
        min_date.alias("first_order_date"),
        max_date.alias("last_order_date"),
        months_crossed(min_date, max_date).alias("order_range_months"),
    )


def birthdate_range(star: Star) -> DataFrame:
    """Return the range of birthdates. Note that ``youngest_birthdate`` is the earliest date."""
    return star.customers("birthdate").agg(
        F.min("birthdate").alias("youngest_birthdate"),
        F.max("birthdate").alias("oldest_birthdate"),
    )


def key_measures(star: Star) -> DataFrame:
    """Compute the six key business measures in one pass over each table."""
    aggregates = [
        star.sales("order_number", "sales_amount", "quantity", "price").agg(
            F.sum("sales_amount").alias("Total Sales"),
            F.sum("quantity").alias("Total quantity"),
            truncated_avg("price").alias("Average Price"),
            F.count_distinct("order_number").alias("Total Nr. Orders"),
        ),
        star.products("product_name").agg(
            F.count("product_name").alias("Total Nr. Products")
        ),
        star.customers("customer_id").agg(F.count("*").alias("Total Nr. Customers")),
    ]
    return union_all(
        df.unpivot([], None, "measure_name", "measure_value") for df in aggregates
    )


def customers_by(star: Star, attribute: str) -> DataFrame:
    """Count customers by attribute, in descending order."""
    return _aggregate_and_sort_desc(
        star.customers(attribute), attribute, F.count("*"), "total_customers"
    )


def products_by(star: Star, attribute: str) -> DataFrame:
    """Count current products by attribute, in descending order."""
    return _aggregate_and_sort_desc(
        star.products(attribute), attribute, F.count("*"), "total_products"
    )


def average_cost_by(star: Star, attribute: str) -> DataFrame:
    """Return the truncated average unit cost by product attribute, in descending order."""
    return _aggregate_and_sort_desc(
        star.products(attribute, "cost"), attribute, truncated_avg("cost"), "avg_cost"
    )


def revenue_by(star: Star, attribute: str) -> DataFrame:
    """Return revenue by product attribute, in descending order."""
    return product_revenue(star, attribute).orderBy(F.desc("total_revenue"))


def top_products(star: Star, count: int = 5) -> DataFrame:
    """Return the product names with the highest revenue."""
    revenue = product_revenue(star, "product_name")
    return revenue.orderBy(F.desc("total_revenue"), "product_name").limit(count)


def worst_products(star: Star, count: int = 5) -> DataFrame:
    """Return the sold product names with the lowest revenue. Rows are ranked after the limit."""
    order_by = ["total_revenue", "product_name"]
    bottom_products = (
        product_revenue(star, "product_name").orderBy(*order_by).limit(count)
    )
    rank = F.row_number().over(Window.orderBy(*order_by))
    return bottom_products.withColumn("rank_products", rank.cast("bigint"))


def top_customers(star: Star, count: int = 10) -> DataFrame:
    """Return the customers with the highest revenue. Unknown customers are grouped as one."""
    revenue = customer_revenue(star, "customer_key", "first_name", "last_name")
    return revenue.orderBy(F.desc("total_revenue"), "customer_key").limit(count)


def _aggregate_and_sort_desc(
    df: DataFrame, attribute: str, measure: Column, output_col: str
) -> DataFrame:
    return (
        df.groupBy(attribute).agg(measure.alias(output_col)).orderBy(F.desc(output_col))
    )
