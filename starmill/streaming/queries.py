"""Backfills that replay a folder's extracts through each streaming job in micro-batches.

Each returns the final contents of the job's table, stored in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.frames import run_concurrently
from starmill.operators.staging import materialize, create_temp_folder
from starmill.plans.queries import build_star_from_extracts
from starmill.schemas import BRONZE, DELIVERY_LINES
from starmill.sources.extracts import DELIVERY_TABLE, get_extract_path
from starmill.streaming import jobs
from starmill.streaming.sources import replay_as_stream

NUM_BATCHES = 3


def stream_sales_files(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Validate, clean and append each of the delivery's sales lines exactly once."""
    lines_stream = replay_as_stream(
        spark, get_extract_path(data_dir, DELIVERY_TABLE), DELIVERY_LINES, num_batches
    )
    return jobs.ingest_sales_lines(lines_stream, create_temp_folder(spark)).finish()


def stream_fact_sales(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Build the sales fact table incrementally from a stream of order lines."""
    star = build_star_from_extracts(spark, data_dir)
    sales_stream, customers_df, products_df = run_concurrently(
        spark,
        lambda: _replay_raw(spark, data_dir, jobs.SALES_FEED, num_batches),
        star.customers,
        star.products,
    )
    return jobs.maintain_fact(
        sales_stream, customers_df, products_df, create_temp_folder(spark)
    ).finish()


def stream_daily_category_revenue(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Incrementally aggregate daily revenue by product category, including late-arriving lines."""
    sales_stream, products_df = run_concurrently(
        spark,
        lambda: _replay_raw(spark, data_dir, jobs.SALES_FEED, num_batches),
        lambda: materialize(
            build_star_from_extracts(spark, data_dir).products(
                "product_number", "category"
            )
        ),
    )
    return jobs.maintain_daily_revenue(
        sales_stream, products_df, create_temp_folder(spark)
    ).finish()


def stream_latest_customers(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Deduplicate a stream of CRM records to the latest cleaned record for each customer."""
    customers_stream = _replay_raw(spark, data_dir, "crm_cust_info", num_batches)
    return jobs.maintain_latest_customers(
        customers_stream, create_temp_folder(spark)
    ).finish()


def stream_customer_segments(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Compute each customer's total sales, lifespan and value segment from streamed order lines."""
    sales_stream = _replay_raw(spark, data_dir, jobs.SALES_FEED, num_batches)
    return jobs.maintain_customer_segments(
        sales_stream, create_temp_folder(spark)
    ).finish()


def _replay_raw(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int
) -> DataFrame:
    return replay_as_stream(
        spark, get_extract_path(data_dir, table_name), BRONZE[table_name], num_batches
    )
