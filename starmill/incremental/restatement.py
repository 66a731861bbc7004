"""Revenue restatement: the impact of merging a delivery on previously reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import month_start
from starmill.functions.numbers import sum_or_zero
from starmill.functions.text import match_key
from starmill.operators.joins import lookup_join, sparse_lookup_join
from starmill.operators.staging import materialize


def compute_revenue_restatement(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute revenue per order month before and after upserting the incoming orders.

    Both inputs are cleaned order lines, and each line is attributed to its own order month.
    Stored lines are pre-aggregated by month, keeping order grain only for redelivered orders.
    """

    def select_amounts(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            match_key("sls_ord_num").alias("order"),
            month_start("sls_order_dt").alias("order_month"),
            "sls_sales",
        )

    def aggregate_sales(lines_df: DataFrame, output_column: str) -> DataFrame:
        by_order = lines_df.groupBy("order", "order_month")
        return materialize(by_order.agg(sum_or_zero("sls_sales").alias(output_column)))

    def build_order_lookup(df: DataFrame) -> DataFrame:
        return materialize(
            df.select("order", F.lit(True).alias("is_match")).dropna().distinct()
        )

    order_key = F.col("order")
    is_match = F.isnotnull("is_match")
    incoming_totals_df = aggregate_sales(
        select_amounts(incoming_df).filter(order_key.isNotNull()), "delivered"
    )
    flagged_df = sparse_lookup_join(
        select_amounts(stored_df), build_order_lookup(incoming_totals_df), "order"
    )
    stored_totals_df = aggregate_sales(
        flagged_df.withColumn("order", F.when(is_match, order_key)), "held"
    )

    revenue_before = sum_or_zero("held")
    revenue_removed = sum_or_zero(F.when(order_key.isNotNull(), F.col("held")))
    revenue_after = revenue_before - revenue_removed + sum_or_zero("delivered")
    return (
        lookup_join(
            incoming_totals_df,
            build_order_lookup(stored_totals_df),
            "order",
            even_rows=True,
        )
        .unionByName(stored_totals_df, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            revenue_before.alias("revenue_before"),
            revenue_removed.alias("revenue_removed"),
            sum_or_zero(F.when(is_match, F.col("delivered"))).alias(
                "revenue_corrected"
            ),
            sum_or_zero(F.when(~is_match, F.col("delivered"))).alias("revenue_new"),
            revenue_after.alias("revenue_after"),
            ((F.count("held") > 0) & (revenue_after != revenue_before)).alias(
                "is_restated"
            ),
        )
    )
