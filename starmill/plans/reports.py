"""Customer and product reports.

Both are driven by the fact table, so customers and products with no sales are excluded,
and all unmatched order lines are grouped into one row with a null key. Facts are
aggregated before the dimension join, which makes the join one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import months_crossed, years_crossed
from starmill.functions.numbers import (
    int_div,
    finalize_mean_in_tenths,
    ratio_partial_sums,
)
from starmill.functions.text import full_name
from starmill.operators.distinct import partial_aggregate_with_distinct
from starmill.plans.star import Star
from starmill.schemas import GOLD

# Age group labels with their exclusive upper bounds, and the fallback group.
AGE_GROUPS = {"under 20": 20, "20-29": 30, "30-39": 40, "40-49": 50}
OLDEST_AGE_GROUP = "above 50"

# Minimum lifespan of an established customer, and the spend above which one is a VIP.
ESTABLISHED_MONTHS = 12
VIP_SALES = 5000

# Sales threshold for high performers (exclusive) and range for mid performers (inclusive).
HIGH_PERFORMER_SALES = 50000
MID_PERFORMER_SALES = (10000, 49000)

# Number of low-order bits per column that typically vary between fact rows.
_FACT_BIT_WIDTHS = {
    "order_date": 16,
    "customer_key": 28,
    "quantity": 4,
    "sales_amount": 16,
}


def customer_report(star: Star, as_of: date) -> DataFrame:
    """Return age group, segment, recency, totals and average spend per customer with orders.

    Lines with a null order date are excluded. ``total_orders`` and ``total_products`` count
    order lines, not distinct values, so ``avg_order_value`` is an average per line.
    """
    attributes = ["customer_number", "first_name", "last_name", "birthdate"]
    age = years_crossed("birthdate", F.lit(as_of))
    sales = F.col("total_sales")
    lifespan = F.col("lifespan")
    return (
        customer_totals(star, as_of, attributes)
        .withColumns(
            {
                "customer_name": full_name("first_name", "last_name"),
                "age": age,
                "age_groups": age_group(age),
                "customer_segments": customer_segment(lifespan, sales),
                "avg_order_value": _sales_per_order(sales, F.col("total_orders")),
                "avg_monthly_spend": _sales_per_month(sales, lifespan),
            }
        )
        .select(*GOLD["report_customers"])
    )


def customer_totals(
    star: Star, as_of: date, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the report metrics by customer key, excluding fact rows with a null order date."""
    additive_aggs = {
        "total_orders": F.count("order_number"),
        "total_sales": F.sum("sales_amount"),
        "total_quantity": F.sum("quantity"),
        "total_products": F.count("product_key"),
    }

    def aggregate_by_customer(lines: DataFrame, group_col: str) -> DataFrame:
        return (
            lines.dropna(subset="order_date")
            .groupBy(group_col)
            .agg(
                *(expr.alias(name) for name, expr in additive_aggs.items()),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order"),
            )
        )

    group_cols = ["customer_key", *attributes]
    fact_cols = [
        "product_key",
        "order_number",
        "order_date",
        "sales_amount",
        "quantity",
    ]
    last_order = F.max("last_order")
    # Aggregate again to merge all unmatched customers into a single row.
    return (
        star.per_customer(group_cols, fact_cols, aggregate_by_customer)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in additive_aggs),
            last_order.alias("last_order_date"),
            months_crossed(F.min("first_order"), last_order).alias("lifespan"),
            months_crossed(last_order, F.lit(as_of)).alias("recency"),
        )
    )


def product_report(star: Star, as_of: date) -> DataFrame:
    """Return performance segment, orders, customers, revenue, profit and prices per product sold.

    Lines with a null order date are included. ``total_profit`` subtracts the current unit
    cost once per line, regardless of quantity; use ``compute_margin_at_order_date`` for
    the true margin.
    """
    price_aggs = ratio_partial_sums(F.col("sales_amount"), F.col("quantity"))
    additive_aggs = {
        "line_count": F.count("is_line"),
        "total_sales": F.sum("sales_amount"),
        "total_quantity": F.sum("quantity"),
    }
    distinct_cols = {"total_customers": "customer_key", "total_orders": "order_number"}
    date_aggs = {"first_order": F.min("order_date"), "last_order": F.max("order_date")}
    partial_aggs = [
        expr.alias(name)
        for name, expr in {**additive_aggs, **price_aggs, **date_aggs}.items()
    ]
    last_order = F.max("last_order")

    def aggregate_by_product(
        fact: DataFrame, lines: DataFrame, group_col: str
    ) -> DataFrame:
        flagged = fact.select(F.lit(True).alias("is_line"), "*")
        return (
            partial_aggregate_with_distinct(
                flagged, group_col, partial_aggs, distinct_cols, lines, _FACT_BIT_WIDTHS
            )
            .groupBy(group_col)
            .agg(
                *(F.sum(name).alias(name) for name in (*additive_aggs, *distinct_cols)),
                finalize_mean_in_tenths(
                    **{name: F.sum(name) for name in price_aggs}
                ).alias("price_tenths"),
                last_order.alias("last_order_date"),
                months_crossed(F.min("first_order"), last_order).alias(
                    "product_lifespan"
                ),
                months_crossed(last_order, F.lit(as_of)).alias("recency"),
            )
        )

    attributes = ["product_name", "category", "subcategory", "cost"]
    fact_cols = [
        "quantity",
        "sales_amount",
        "order_date",
        "customer_key",
        "order_number",
    ]
    sales = F.col("total_sales")
    return (
        star.per_product_key(attributes, fact_cols, aggregate_by_product)
        .withColumns(
            {
                "product_segments": product_segment(sales),
                "total_profit": sales - F.col("line_count") * F.col("cost"),
                "avg_selling_price": F.col("price_tenths") / 10,
                "avg_order_revenue": _sales_per_order(sales, F.col("total_orders")),
                "avg_monthly_revenue": _sales_per_month(
                    sales, F.col("product_lifespan")
                ),
            }
        )
        .select(*GOLD["report_products"])
    )


def age_group(age: Column) -> Column:
    """Bucket ages into groups. The oldest group also includes age 50 and null ages."""
    cases = (
        F.when(age < upper_bound, label) for label, upper_bound in AGE_GROUPS.items()
    )
    return F.coalesce(*cases, F.lit(OLDEST_AGE_GROUP))


def customer_segment(lifespan: Column, sales: Column) -> Column:
    """Classify established customers with non-null sales as VIP or Regular, and others as New."""
    is_established = (lifespan >= ESTABLISHED_MONTHS) & sales.isNotNull()
    spend_segment = F.when(sales > VIP_SALES, "VIP").otherwise("Regular")
    return F.when(is_established, spend_segment).otherwise("New")


def product_segment(sales: Column) -> Column:
    """Classify products by sales. Values in the gap between mid and high are classified as low."""
    return (
        F.when(sales > HIGH_PERFORMER_SALES, "High-Performer")
        .when(sales.between(*MID_PERFORMER_SALES), "Mid-Performer")
        .otherwise("Low-Performer")
    )


def _sales_per_order(sales: Column, order_count: Column) -> Column:
    return F.when(order_count > 0, int_div(sales, order_count)).otherwise(0)


def _sales_per_month(sales: Column, months: Column) -> Column:
    """Return average monthly sales, treating a lifespan within one calendar month as one month."""
    return int_div(sales, F.when(months == 0, 1).otherwise(months))
