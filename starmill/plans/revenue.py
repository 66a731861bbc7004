"""Revenue aggregations by customer or product attributes, shared across analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.plans.star import Star


def customer_revenue(star: Star, *attributes: str, **periods: Column) -> DataFrame:
    """Compute ``total_revenue`` by customer attributes and named ``order_date`` expressions."""
    return _aggregate_revenue(star.per_customer, attributes, periods)


def product_revenue(star: Star, *attributes: str, **periods: Column) -> DataFrame:
    """Compute ``total_revenue`` by product attributes and named ``order_date`` expressions."""
    return _aggregate_revenue(star.per_product, attributes, periods)


def _aggregate_revenue(
    aggregate_by_dimension: Callable[..., DataFrame],
    attributes: Sequence[str],
    periods: dict[str, Column],
) -> DataFrame:
    def sum_revenue(lines: DataFrame, group_col: str) -> DataFrame:
        grouped = lines.withColumns(periods).groupBy(group_col, *periods)
        return grouped.agg(F.sum("sales_amount").alias("revenue"))

    fact_cols = ["sales_amount", "order_date"] if periods else ["sales_amount"]
    grouped = aggregate_by_dimension(attributes, fact_cols, sum_revenue).groupBy(
        *attributes, *periods
    )
    return grouped.agg(F.sum("revenue").alias("total_revenue"))
