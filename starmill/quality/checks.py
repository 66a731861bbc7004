"""Single-table data quality checks. Each returns its findings; an empty result is a pass."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import has_leading_space, match_key
from starmill.operators.frames import union_all, filter_without_pushdown
from starmill.operators.joins import lookup_each
from starmill.operators.staging import materialize
from starmill.plans.star import Star
from starmill.schemas import Layer

# String columns that must not have leading spaces, by table.
WHITESPACE_CHECK_COLUMNS = {
    "crm_cust_info": ("cst_key",),
    "crm_prd_info": ("prd_nm",),
    "erp_px_cat_g1v2": ("cat", "subcat", "maintenance"),
}

# Standardized columns whose values need manual review, mapped to their tables.
STANDARDIZED_COLUMNS = {
    "cst_marital_status": "crm_cust_info",
    "prd_line": "crm_prd_info",
    "gen": "erp_cust_az12",
    "cntry": "erp_loc_a101",
    "maintenance": "erp_px_cat_g1v2",
}

# Valid range for raw due dates (yyyymmdd) and the earliest valid birthdate.
DUE_DATE_RANGE = (19000101, 20500101)
MIN_BIRTHDATE = date(1924, 1, 1)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null key values with their counts."""
    return find_invalid_primary_keys(df.filter(F.col(key).isNotNull()), key)


def find_invalid_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate key values with their counts.

    The result is materialized in a separate job. Key-only rows compress so well that, in a
    union with larger shuffles, AQE would coalesce millions of them into a single task.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("duplicate_count"))
    return materialize(
        counts.filter(F.col(key).isNull() | (F.col("duplicate_count") > 1))
    )


def find_rows_with_leading_spaces(layer: Layer, table: str) -> DataFrame:
    """Return rows with a leading space in any checked column. Trailing spaces are harmless."""
    return layer(table).filter(
        reduce(or_, map(has_leading_space, WHITESPACE_CHECK_COLUMNS[table]))
    )


def padded_values(layer: Layer) -> DataFrame:
    """Count occurrences of each value with a leading space in the layer's checked columns."""
    values = union_all(
        layer(table).unpivot([], columns, "column_name", "found_value")
        for table, columns in WHITESPACE_CHECK_COLUMNS.items()
    )
    return _count_values(values.filter(has_leading_space("found_value")))


def get_distinct_values(silver: Layer, column: str) -> DataFrame:
    """Return the distinct values of a standardized column."""
    return silver(STANDARDIZED_COLUMNS[column]).select(column).distinct()


def count_standardized_values(silver: Layer) -> DataFrame:
    """Return value counts for all standardized columns."""
    return _count_values(
        union_all(
            silver(table).unpivot([], column, "column_name", "found_value")
            for column, table in STANDARDIZED_COLUMNS.items()
        )
    )


def find_invalid_costs(products: DataFrame) -> DataFrame:
    """Return product versions with a negative or null cost."""
    is_valid = F.coalesce(F.col("prd_cost") >= 0, F.lit(False))
    return products.filter(~is_valid).select("prd_id", "prd_cost")


def find_out_of_order_dates(df: DataFrame, start_col: str, *end_cols: str) -> DataFrame:
    """Return rows where any date in ``end_cols`` precedes ``start_col``. Nulls are ignored."""
    return filter_without_pushdown(
        df, reduce(or_, (F.col(name) < F.col(start_col) for name in end_cols))
    )


def find_invalid_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Return raw due dates outside the valid range, including 0 and wrong-length values.

    The source uses 0 as a sentinel for a missing date, so it is reported as null.
    """
    due_date = F.col("sls_due_dt")
    invalid = raw_sales.filter(~due_date.between(*DUE_DATE_RANGE))
    return invalid.select(F.nullifzero(due_date).alias("sls_due_dt"))


def find_inconsistent_amounts(sales: DataFrame) -> DataFrame:
    """Return distinct invalid combinations of amount, quantity and price.

    All three must be non-null and positive, and amount must equal quantity * price.
    """
    measures = amount, quantity, price = [
        F.col(name) for name in ("sls_sales", "sls_quantity", "sls_price")
    ]
    is_valid = reduce(
        and_, (measure > 0 for measure in measures), amount == quantity * price
    )
    return (
        sales.filter(~F.coalesce(is_valid, F.lit(False))).select(*measures).distinct()
    )


def find_out_of_range_birthdates(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return distinct birthdates before ``MIN_BIRTHDATE`` or after ``as_of``."""
    birthdates = demographics.select("bdate")
    return birthdates.filter(~F.col("bdate").between(MIN_BIRTHDATE, as_of)).distinct()


def find_duplicate_dimension_keys(star: Star) -> DataFrame:
    """Return duplicate surrogate and natural keys. The latter fan out sales in the fact table."""
    products = star.products("product_key", "product_number")
    dimension_keys = [
        star.customers("customer_key", "customer_id"),
        products.withColumn("product_number", match_key("product_number")),
    ]
    values = union_all(
        df.select(*(F.col(name).cast("string") for name in df.columns)).unpivot(
            [], None, "column_name", "key_value"
        )
        for df in dimension_keys
    )
    return (
        values.filter(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return fact rows whose customer or product key is null or has no matching dimension row.

    The customer or product number is included for whichever dimension does match.
    """
    return with_natural_keys(star.orphans()[0], star)


def with_natural_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Add customer and product numbers to fact rows by surrogate key lookup."""
    lookups = {
        "customer_key": star.customers("customer_key", "customer_number"),
        "product_key": star.products("product_key", "product_number"),
    }
    enriched = lookup_each(facts, lookups.items())
    return enriched.select(*facts.columns, "customer_number", "product_number")


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("column_name", "found_value").agg(
        F.count("*").alias("row_count")
    )
