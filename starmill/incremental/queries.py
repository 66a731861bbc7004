"""Queries that load tables from a directory's raw extracts, then merge its next delivery.

Tables are written to ``location``, by default a new folder in the shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import AS_OF, LOAD_TIME
from starmill.incremental import merges
from starmill.incremental.refresh import (
    get_latest_cleaned_state,
    refresh_incrementally,
    reload_feeds,
)
from starmill.incremental.restatement import compute_revenue_restatement
from starmill.operators.frames import map_concurrently
from starmill.operators.staging import create_temp_folder
from starmill.plans.silver import clean_sales
from starmill.sources.delivery import feed_rows
from starmill.sources.extracts import delivery_lines, read_raw_tables
from starmill.warehouse import loads, summaries
from starmill.warehouse.lineage import find_stale_gold_objects
from starmill.warehouse.queries import build_bronze_warehouse, build_temp_warehouse

_INITIAL_LOAD_ID = "extract"
_INCREMENTAL_LOAD_ID = "delivery"


def merge_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the delivery and return the cleaned customers with their change type."""
    return _merge(
        spark,
        data_dir,
        merges.CustomerTable(spark, location or create_temp_folder(spark)),
    )


def merge_product_versions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge new and corrected versions into the product history, closing validity periods."""
    return _merge(
        spark,
        data_dir,
        merges.ProductHistory(spark, location or create_temp_folder(spark)),
    )


def merge_sales_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected orders and return the cleaned sales."""
    return _merge(
        spark, data_dir, merges.SalesTable(spark, location or create_temp_folder(spark))
    )


def extend_customer_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the delivery's new customers and return the full key map."""
    key_map = merges.CustomerKeyMap(spark, location or create_temp_folder(spark))
    key_map.extend(read_raw_tables(spark, data_dir)("crm_cust_info"), _INITIAL_LOAD_ID)
    key_map.extend(
        feed_rows(delivery_lines(spark, data_dir), "crm_cust_info"),
        _INCREMENTAL_LOAD_ID,
    )
    return key_map.read(_INCREMENTAL_LOAD_ID)


def merge_erp_records(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Upsert the delivery by id into the three cleaned ERP tables and return their union."""

    def merge_table(table: merges.ErpTable) -> DataFrame:
        merged_df = _merge(spark, data_dir, table)
        id_column, *other_columns = merged_df.columns
        key_columns = [
            F.lit(table.name).alias("table_name"),
            F.col(id_column).alias("record_id"),
        ]
        return merged_df.select(*key_columns, *other_columns)

    tables = merges.get_erp_tables(spark, location or create_temp_folder(spark), as_of)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    records_df = reduce(
        union_by_name, map_concurrently(spark, merge_table, tables.values())
    )
    return records_df.select(*records_df.drop("is_delivered").columns, "is_delivered")


def delivery_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the delivery's corrected, late and new orders would change monthly revenue."""
    stored_df = read_raw_tables(spark, data_dir)("crm_sales_details")
    incoming_df = feed_rows(delivery_lines(spark, data_dir), "crm_sales_details")
    return compute_revenue_restatement(clean_sales(stored_df), clean_sales(incoming_df))


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge the delivery into all six tables and return the published customer report."""
    with build_bronze_warehouse(spark, data_dir) as warehouse:
        refresh_incrementally(
            warehouse, delivery_lines(spark, data_dir), as_of, _INCREMENTAL_LOAD_ID
        )
        return warehouse.table("gold", "report_customers")


def quality_check_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the quality check results for the initial load and the incremental merge."""
    with build_temp_warehouse(spark, data_dir, as_of) as warehouse:
        loads.check_layers(warehouse, as_of, get_latest_cleaned_state(warehouse, as_of))
        refresh_incrementally(
            warehouse, delivery_lines(spark, data_dir), as_of, _INCREMENTAL_LOAD_ID
        )
        return warehouse.stored("audit", "check_history").read().drop("check_id")


def refresh_outdated_gold(
    spark: SparkSession,
    data_dir: str,
    feeds: Collection[str] = ("crm_prd_info", "erp_px_cat_g1v2"),
    as_of: date = AS_OF,
) -> DataFrame:
    """Reload ``feeds``, rebuild stale gold objects and summarize gold before and after."""
    with build_temp_warehouse(spark, data_dir, as_of) as warehouse:
        before_df = summaries.object_summary(warehouse, ["gold"])
        lines_df = delivery_lines(spark, data_dir)
        reload_feeds(
            warehouse,
            lines_df,
            feeds,
            as_of,
            LOAD_TIME,
            _INCREMENTAL_LOAD_ID,
            allow_missing=True,
        )
        cleaned_state = get_latest_cleaned_state(warehouse, as_of)
        stale_objects = find_stale_gold_objects(warehouse, cleaned_state)
        loads.publish_gold(
            warehouse, as_of, _INCREMENTAL_LOAD_ID, cleaned_state, only_outdated=True
        )
        return before_df.select(
            "object_name",
            F.col("object_name").isin(stale_objects).alias("source_reloaded"),
            F.col("row_count").alias("rows_before"),
            F.col("total_sales").alias("sales_before"),
        ).join(
            summaries.object_summary(warehouse, ["gold"]).drop("layer"), "object_name"
        )


def _merge(spark: SparkSession, data_dir: str, table: merges.MergedTable) -> DataFrame:
    table.load(read_raw_tables(spark, data_dir)(table.name), _INITIAL_LOAD_ID)
    table.merge(
        feed_rows(delivery_lines(spark, data_dir), table.name), _INCREMENTAL_LOAD_ID
    )
    return table.read(_INCREMENTAL_LOAD_ID)
