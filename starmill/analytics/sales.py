"""Sales analytics: trends, dashboard totals and shipping performance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import month_number, month_start
from starmill.functions.numbers import sum_or_zero
from starmill.functions.text import match_key
from starmill.operators.cubes import aggregate_cube
from starmill.operators.frames import run_concurrently, filter_without_pushdown
from starmill.operators.sketches import heavy_hitters
from starmill.operators.staging import materialize
from starmill.plans.star import Star

# Order value percentiles and sketch accuracy. Relative rank error is at most 1 / accuracy.
ORDER_VALUE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERCENTILE_ACCURACY = 5_000


def compute_monthly_trend(star: Star) -> DataFrame:
    """Compute monthly sales, orders and customers, with running and prior-period sales.

    The windows run over one row per month. They use range frames on the calendar month,
    so a prior period with no sales yields null instead of an earlier month's value.

    Lines are pre-aggregated by customer and month before the customer join, and orders are
    counted separately, so no task sorts the lines or computes two distinct counts at once.
    """
    month = month_start("order_date").alias("order_month")
    sum_cols = {"total_sales": "sales_amount", "total_quantity": "quantity"}

    def aggregate_monthly_sales(lines: DataFrame, customer_col: str) -> DataFrame:
        sum_exprs = (F.sum(column).alias(name) for name, column in sum_cols.items())
        return (
            lines.dropna(subset="order_date")
            .groupBy(customer_col, month)
            .agg(*sum_exprs)
        )

    order_counts = (
        star.lines("order_date", "order_number")
        .dropna(subset="order_date")
        .groupBy(month)
        .agg(F.count_distinct("order_number").alias("total_orders"))
    )
    customer_totals, order_counts = run_concurrently(
        order_counts.sparkSession,
        partial(
            star.per_customer,
            ["customer_key"],
            ["order_date", *sum_cols.values()],
            aggregate_monthly_sales,
        ),
        partial(materialize, order_counts),
    )
    monthly_totals = (
        customer_totals.groupBy("order_month")
        .agg(
            *(sum_or_zero(name).alias(name) for name in sum_cols),
            F.count("customer_key").alias("total_customers"),
        )
        .join(order_counts, "order_month", "left")
        .select("order_month", *sum_cols, "total_orders", "total_customers")
    )
    month_window = Window.orderBy(month_number("order_month"))
    sales = F.sum("total_sales")
    return monthly_totals.withColumns(
        {
            "running_sales": sales.over(month_window),
            "prior_month_sales": sales.over(month_window.rangeBetween(-1, -1)),
            "prior_year_sales": sales.over(month_window.rangeBetween(-12, -12)),
        }
    )


def dashboard_totals(star: Star) -> DataFrame:
    """Build a cube of lines, sales, orders and customers by year, country and category.

    ``total_level`` is a bitmask of the rolled-up dimensions (4 = year, 2 = country,
    1 = category) that distinguishes subtotals from null dimension values.
    """
    columns = [
        "order_date",
        "country",
        "category",
        "order_number",
        "customer_key",
        "sales_amount",
    ]
    return aggregate_cube(
        star.sales(*columns, reread=True).withColumn(
            "order_year", F.year("order_date")
        ),
        dimensions=("order_year", "country", "category"),
        sums={"line_count": F.lit(1), "total_sales": F.col("sales_amount")},
        distinct={"total_orders": "order_number", "total_customers": "customer_key"},
        level="total_level",
    )


def shipping_performance(star: Star) -> DataFrame:
    """Compute mean and p90 days to ship and overdue line counts by customer country and month.

    Excludes lines with no order or shipping date, or shipped before the order date. The exact
    percentile comes from a histogram of delays, so no task holds all of a country's lines.
    """
    shipments = star.sales("country", "order_date", "shipping_date", "due_date")
    delay_histogram = (
        filter_without_pushdown(
            shipments, F.col("shipping_date") >= F.col("order_date")
        )
        .withColumn("delay", F.datediff("shipping_date", "order_date"))
        .groupBy("country", month_start("order_date").alias("order_month"), "delay")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("overdue"),
        )
    )
    window = Window.partitionBy("country", "order_month")
    line_count = F.sum("lines")
    reaches_p90 = (
        line_count.over(window.orderBy("delay")) * 10 >= line_count.over(window) * 9
    )
    return (
        delay_histogram.withColumn("covers_90", reaches_p90)
        .groupBy("country", "order_month")
        .agg(
            line_count.alias("line_count"),
            (F.sum(F.col("delay") * F.col("lines")) / line_count).alias("avg_days"),
            F.min(F.when(F.col("covers_90"), F.col("delay"))).alias("p90_days"),
            F.sum("overdue").alias("shipped_after_due"),
        )
    )


def estimate_order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Compute exact order counts and approximate order value percentiles per month.

    Each order is assigned to the month of its earliest line. Percentiles use mergeable
    sketches to avoid sorting or collecting a month's orders.
    """
    orders = (
        sales.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            month_start(F.min("sls_order_dt")).alias("order_month"),
            F.sum("sls_sales").alias("value"),
        )
    )
    probabilities = list(ORDER_VALUE_PERCENTILES.values())
    estimates = F.percentile_approx("value", probabilities, PERCENTILE_ACCURACY)
    return orders.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        *(estimates[i].alias(name) for i, name in enumerate(ORDER_VALUE_PERCENTILES)),
    )


def find_heavy_hitters(raw_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products that each account for at least ``min_share`` of order lines."""
    keys = {
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_prd_key": match_key("sls_prd_key"),
    }
    return heavy_hitters(raw_sales, keys, min_share).withColumnRenamed(
        "lines", "estimated_lines"
    )
