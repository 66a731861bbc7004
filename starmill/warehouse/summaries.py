"""Summary metrics for each load job, computed from the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df, union_all
from starmill.schemas import LAYERS, LOAD_TIME_COLUMN, SILVER
from starmill.warehouse.catalog import Warehouse

_REVENUE_COLUMNS = ("sls_sales", "sales_amount", "total_sales")
_KEY_COLUMNS = ("customer_key", "product_key")


def row_counts(
    warehouse: Warehouse, layers: Iterable[str], count_column: str
) -> DataFrame:
    """Return each table's ``layer``, ``table_name`` and row count (in ``count_column``)."""
    return union_all(
        warehouse.table(layer, name).agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias(count_column),
        )
        for layer in layers
        for name in LAYERS[layer]
    )


def bronze_summary(warehouse: Warehouse, inventory: Mapping[str, Row]) -> DataFrame:
    """Count the files and the loaded, rejected and skipped lines for each feed."""
    inventory_df = create_literal_df(
        warehouse.spark,
        inventory.values(),
        "table_name string, file_count bigint, skipped_lines bigint",
    )
    rejected_counts_df = (
        warehouse.stored("audit", "rejected_lines")
        .read()
        .groupBy(F.col("feed").alias("table_name"))
        .agg(F.count("*").alias("rejected_lines"))
    )
    return (
        row_counts(warehouse, ["bronze"], "loaded_rows")
        .join(inventory_df, "table_name", "left")
        .join(rejected_counts_df, "table_name", "left")
        .select(
            "table_name", "file_count", "loaded_rows", "rejected_lines", "skipped_lines"
        )
        .fillna(0)
    )


def silver_summary(warehouse: Warehouse, load_time: datetime) -> DataFrame:
    """Count each table's nulls and its rows read, written and timestamped with ``load_time``."""
    load_timestamp = F.lit(load_time.isoformat()).cast("timestamp_ntz")

    def summarize_table(name: str) -> DataFrame:
        columns, row_count = SILVER[name], F.count("*")
        matches_load_time = (
            F.col(LOAD_TIME_COLUMN) == load_timestamp
            if LOAD_TIME_COLUMN in columns
            else False
        )
        return warehouse.table("silver", name).agg(
            F.lit(name).alias("table_name"),
            row_count.alias("silver_rows"),
            F.count_if(F.lit(matches_load_time)).alias("stamped_rows"),
            reduce(add, (row_count - F.count(column) for column in columns)).alias(
                "null_cells"
            ),
        )

    bronze_counts_df = row_counts(warehouse, ["bronze"], "bronze_rows").drop("layer")
    return bronze_counts_df.join(
        union_all(summarize_table(name) for name in SILVER), "table_name"
    )


def object_summary(warehouse: Warehouse, layers: Iterable[str]) -> DataFrame:
    """Return each table's row count, count of rows with a null surrogate key, and any revenue."""

    def summarize_table(layer: str, name: str) -> DataFrame:
        columns = LAYERS[layer][name]
        null_key_checks = (F.isnull(key) for key in _KEY_COLUMNS if key in columns)
        revenue = next(
            (F.sum(column) for column in _REVENUE_COLUMNS if column in columns),
            F.lit(None),
        )
        return warehouse.table(layer, name).agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            F.count_if(reduce(or_, null_key_checks, F.lit(False))).alias(
                "unkeyed_rows"
            ),
            revenue.cast("bigint").alias("total_sales"),
        )

    return union_all(
        summarize_table(layer, name) for layer in layers for name in LAYERS[layer]
    )
