"""Product analytics: yearly sales, ABC classes, margins, country rankings and basket analysis."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import sum_or_zero
from starmill.functions.text import match_key
from starmill.operators.cooccurrence import find_associated_pairs
from starmill.operators.history import as_of_join
from starmill.operators.ranking import number_rows, top_n_per_group
from starmill.plans.revenue import product_revenue
from starmill.plans.star import Star

# Cumulative revenue thresholds for ABC classification, in percent. The remainder is class C.
REVENUE_CLASSES = {"A": 80, "B": 95}


def yearly_performance(star: Star) -> DataFrame:
    """Compute yearly sales per product, with the product's average and year-over-year change."""
    product_window = Window.partitionBy("product_key")
    sales = F.col("total_sales")
    prior_year_sales = F.sum(sales).over(
        product_window.orderBy("order_year").rangeBetween(-1, -1)
    )
    return (
        product_revenue(
            star, "product_key", "product_name", order_year=F.year("order_date")
        )
        .dropna(subset=["product_key", "order_year"])
        .withColumn("total_sales", F.zeroifnull("total_revenue"))
        .select(
            "product_key",
            "order_year",
            "product_name",
            sales,
            F.avg(sales).over(product_window).alias("avg_yearly_sales"),
            (sales - prior_year_sales).alias("change_from_prior_year"),
        )
    )


def compute_revenue_pareto(star: Star) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative share.

    A product gets the first class whose threshold higher-ranked products have not yet reached.
    """
    sales = F.col("total_sales")
    running_sales = F.col("running_sales")
    totals = (
        product_revenue(star, "product_key")
        .withColumnRenamed("total_revenue", "total_sales")
        .filter(F.col("product_key").isNotNull() & (sales > 0))
    )
    ranked = number_rows(
        totals,
        [sales.desc(), "product_key"],
        "revenue_rank",
        {"running_sales": "total_sales"},
    )
    total_revenue = ranked.agg(sum_or_zero(sales)).first()[0]
    class_exprs = (
        F.when(
            running_sales - sales < ceil(total_revenue * Fraction(percent, 100)), label
        )
        for label, percent in REVENUE_CLASSES.items()
    )
    return ranked.select(
        "product_key",
        sales,
        "revenue_rank",
        F.try_divide(running_sales, F.lit(total_revenue)).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("revenue_class"),
    )


def compute_margin_at_order_date(
    sales: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Compute margin per product from quantities and the unit cost effective on each order date.

    Both inputs are silver tables. Lines are aggregated by product and day before the as-of
    join. Ties between versions with the same start date go to the largest id, then the largest
    cost. A line is costed only if it has a matching version, an amount and a quantity.
    """
    is_complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily_sales = (
        sales.filter(F.col("sls_prd_key").isNotNull())
        .groupBy(
            match_key("sls_prd_key").alias("product_number"),
            F.col("sls_order_dt").alias("day"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_complete).alias("complete_lines"),
            F.sum(F.when(is_complete, F.col("sls_sales"))).alias("amount"),
            F.sum(F.when(is_complete, F.col("sls_quantity"))).alias("units"),
        )
    )
    costs = product_versions.groupBy(
        match_key("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day")
    ).agg(F.max(F.struct("prd_id", "prd_cost"))["prd_cost"].alias("cost"))

    has_cost = F.col("cost").isNotNull()
    revenue = sum_or_zero(F.when(has_cost, F.col("amount")))
    cost_of_goods = sum_or_zero(F.col("units") * F.col("cost"))
    return (
        as_of_join(daily_sales, costs, "product_number", "day", "cost")
        .groupBy("product_number")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero(F.when(has_cost, F.col("complete_lines"))).alias(
                "costed_lines"
            ),
            revenue.alias("revenue"),
            cost_of_goods.alias("cost_of_goods"),
            (revenue - cost_of_goods).alias("margin"),
        )
    )


def top_per_country(star: Star, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by revenue in each customer country."""
    revenue = (
        star.sales("country", "product_key", "sales_amount")
        .filter(F.col("product_key").isNotNull())
        .groupBy("country", "product_key")
        .agg(sum_or_zero("sales_amount").alias("total_revenue"))
    )
    sort_order = [F.desc("total_revenue"), "product_key"]
    return (
        top_n_per_group(revenue, ["country"], sort_order, count, "revenue_rank")
        .join(star.products("product_key", "product_name"), "product_key")
        .select(
            "country", "revenue_rank", "product_key", "product_name", "total_revenue"
        )
    )


def find_frequent_product_pairs(star: Star, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with their lift.

    Lift is the ratio of observed to expected co-occurrence, assuming independence.
    """
    basket_items = star.sales("order_number", "product_key").toDF("basket", "item")
    return find_associated_pairs(basket_items, min_orders).toDF(
        "product_key_a", "product_key_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
