"""Queries that run the warehouse jobs over a folder of extracts.

Each query uses its own temporary warehouse in the shared checkpoint folder, so runs are
isolated from each other. ``starmill.jobs`` has the entry points that run the same
jobs from a folder of CSV files into a warehouse location of your choice.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import AS_OF, LOAD_TIME
from starmill.operators.frames import map_concurrently
from starmill.operators.staging import create_temp_folder
from starmill.schemas import BRONZE, LAYERS
from starmill.sources.delivery import feed_rows, rejected_lines
from starmill.sources.extracts import delivery_lines, get_extract_path, read_raw_tables
from starmill.sources.tables import StoredTable, new_load_id
from starmill.warehouse import loads, summaries
from starmill.warehouse.catalog import Warehouse
from starmill.warehouse.exploration import explore
from starmill.warehouse.trial import TemporaryWarehouse


def bronze_crm_cust_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw CRM customer records, typed but not cleaned."""
    return _load_feed(spark, data_dir, "crm_cust_info")


def bronze_crm_prd_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw CRM product versions, typed but not cleaned."""
    return _load_feed(spark, data_dir, "crm_prd_info")


def bronze_crm_sales_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw CRM order lines, typed but not cleaned."""
    return _load_feed(spark, data_dir, "crm_sales_details")


def bronze_erp_cust_az12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw ERP birthdates and genders, typed but not cleaned."""
    return _load_feed(spark, data_dir, "erp_cust_az12")


def bronze_erp_loc_a101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw ERP customer countries, typed but not cleaned."""
    return _load_feed(spark, data_dir, "erp_loc_a101")


def bronze_erp_px_cat_g1v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the raw ERP product categories, typed but not cleaned."""
    return _load_feed(spark, data_dir, "erp_px_cat_g1v2")


def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines with their file, line number and rejection reason."""
    return rejected_lines(delivery_lines(spark, data_dir))


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse loaded with the raw tables and return row counts before and after."""
    with build_bronze_warehouse(spark, data_dir, copy=True) as warehouse:
        before_df = summaries.row_counts(warehouse, ["bronze", "silver"], "rows_before")
        warehouse.reset(drop_managed=True)
        after_df = summaries.row_counts(warehouse, ["bronze", "silver"], "rows_after")
        return (
            warehouse.list_columns()
            .groupBy(F.col("table_schema").alias("layer"), "table_name")
            .agg(F.count("*").cast("int").alias("column_count"))
            .join(before_df, ["layer", "table_name"], "left")
            .join(after_df, ["layer", "table_name"], "left")
        )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into bronze and return loaded, rejected and skipped counts per feed."""
    with TemporaryWarehouse(spark) as warehouse:
        lines_df = delivery_lines(spark, data_dir)
        inventory = loads.load_bronze(
            warehouse, lines_df, new_load_id(), allow_missing=True
        )
        return summaries.bronze_summary(warehouse, inventory)


def load_silver(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load silver and return the number of rows read, written and timestamped per table."""
    with build_bronze_warehouse(spark, data_dir) as warehouse:
        loads.load_silver(warehouse, as_of, load_time, new_load_id())
        return summaries.silver_summary(warehouse, load_time)


def publish_gold(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Publish the star schema and both reports, and return their row counts and revenue."""
    with build_temp_warehouse(spark, data_dir, as_of) as warehouse:
        return summaries.object_summary(warehouse, ["gold"]).drop("layer")


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full refresh with quality checks and return the row count and revenue per table."""
    with _build_refreshed_warehouse(spark, data_dir, as_of) as warehouse:
        return summaries.object_summary(warehouse, LAYERS).drop("unkeyed_rows")


def warehouse_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    stop_after: str = "silver.crm_sales_details",
) -> DataFrame:
    """Simulate recovery: stop a refresh midway, resume it and return the customer report."""
    read_lines = partial(delivery_lines, spark, data_dir)
    load_id = new_load_id()
    with build_temp_warehouse(spark, data_dir, as_of, copy_bronze=True) as warehouse:
        loads.refresh(
            warehouse,
            read_lines,
            as_of,
            LOAD_TIME,
            load_id,
            allow_missing=True,
            stop_after=stop_after,
        )
        resumed_warehouse = Warehouse(spark, warehouse.location, warehouse.prefix)
        loads.refresh(
            resumed_warehouse, read_lines, as_of, LOAD_TIME, load_id, allow_missing=True
        )
        return resumed_warehouse.table("gold", "report_customers")


def eda_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table and view in a populated warehouse's catalog."""
    with build_temp_warehouse(spark, data_dir) as warehouse:
        return warehouse.list_tables()


def eda_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column in a populated warehouse's catalog, with its position and type."""
    with build_temp_warehouse(spark, data_dir) as warehouse:
        return warehouse.list_columns()


def explore_published_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full refresh and return all fifteen exploratory analyses, one row per cell."""
    with _build_refreshed_warehouse(spark, data_dir, as_of) as warehouse:
        return explore(Warehouse.existing(spark, warehouse.location, warehouse.prefix))


def build_temp_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, copy_bronze: bool = False
) -> TemporaryWarehouse:
    """Build silver and gold in a temporary warehouse, using the folder's raw tables as bronze."""
    with build_bronze_warehouse(spark, data_dir, copy_bronze).filling() as warehouse:
        load_id = new_load_id()
        loads.load_silver(warehouse, as_of, LOAD_TIME, load_id)
        loads.publish_gold(warehouse, as_of, load_id)
    return warehouse


def build_bronze_warehouse(
    spark: SparkSession, data_dir: str, copy: bool = False
) -> TemporaryWarehouse:
    """Build a temporary warehouse with the folder's raw tables mounted or copied as bronze."""
    with TemporaryWarehouse(spark).filling() as warehouse:
        if copy:
            loads.write_bronze(
                warehouse, read_raw_tables(spark, data_dir), new_load_id()
            )
        else:
            mount = warehouse.mount_bronze
            map_concurrently(
                spark,
                lambda name: mount(name, get_extract_path(data_dir, name)),
                BRONZE,
            )
    return warehouse


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, as_of: date
) -> TemporaryWarehouse:
    with TemporaryWarehouse(spark).filling() as warehouse:
        read_lines = partial(delivery_lines, spark, data_dir)
        loads.refresh(
            warehouse, read_lines, as_of, LOAD_TIME, new_load_id(), allow_missing=True
        )
    return warehouse


def _load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    table = StoredTable(
        spark, f"{create_temp_folder(spark)}/bronze/{feed}", BRONZE[feed]
    )
    table.replace(feed_rows(delivery_lines(spark, data_dir), feed), new_load_id())
    return table.read()
