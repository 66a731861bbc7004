"""Scoring, clustering, forecasting and classification queries over a directory of extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import AS_OF, TRAINING_CUTOFF
from starmill.learning.categories import predict_categories
from starmill.learning.clusters import cluster_customers
from starmill.learning.forecast import forecast_category_revenue
from starmill.learning.repeat_purchase import predict_repeat_purchases
from starmill.plans.queries import build_star_from_extracts


def customer_repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within six months of the cutoff."""
    return predict_repeat_purchases(build_star_from_extracts(spark, data_dir), cutoff)


def customer_behavior_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Segment customers into five clusters by recency, order count, sales and lifespan."""
    return cluster_customers(build_star_from_extracts(spark, data_dir, as_of), as_of)


def category_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return six months of forecast and actual revenue per product category."""
    return forecast_category_revenue(build_star_from_extracts(spark, data_dir), cutoff)


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names for products with no match in the ERP lookup."""
    return predict_categories(build_star_from_extracts(spark, data_dir))
