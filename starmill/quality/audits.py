"""Audits that measure source data quality and the effect of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_from_int, month_start
from starmill.functions.numbers import sum_or_zero
from starmill.functions.text import match_key
from starmill.operators.frames import run_concurrently, union_all
from starmill.operators.joins import lookup_join
from starmill.operators.quantiles import exact_median
from starmill.operators.staging import materialize
from starmill.plans.gold import CUSTOMERS, PRODUCTS, Dimension
from starmill.plans.silver import clean_sales, repair_amount, repair_price
from starmill.plans.star import Star
from starmill.schemas import Layer

# Join keys between the source systems, as (CRM table, column) and (ERP table, column) pairs.
CRM_ERP_JOIN_KEYS = {
    "demographics": (("crm_cust_info", "cst_key"), ("erp_cust_az12", "cid")),
    "location": (("crm_cust_info", "cst_key"), ("erp_loc_a101", "cid")),
    "category": (("crm_prd_info", "cat_id"), ("erp_px_cat_g1v2", "id")),
}


def revenue_reconciliation(raw_sales: DataFrame, star: Star) -> DataFrame:
    """Reconcile line counts and revenue by order month across the raw, silver and fact tables.

    Raw vs. silver shows the effect of repairs, and silver vs. fact shows the fan-out from
    duplicate dimension keys. ``orphan_revenue`` covers lines missing a customer or product.
    """
    source_totals = (
        clean_sales(raw_sales.withColumn("raw_sales", F.col("sls_sales")))
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count("*").alias("source_lines"),
            F.sum("raw_sales").alias("raw_revenue"),
            F.sum("sls_sales").alias("silver_revenue"),
        )
    )
    is_orphan = F.col("customer_key").isNull() | F.col("product_key").isNull()
    fact_totals = (
        star.sales("order_date", "sales_amount", "customer_key", "product_key")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("fact_lines"),
            F.sum("sales_amount").alias("fact_revenue"),
            F.sum(F.when(is_orphan, F.col("sales_amount"))).alias("orphan_revenue"),
        )
    )
    combined = source_totals.unionByName(fact_totals, allowMissingColumns=True)
    agg_exprs = (sum_or_zero(name).alias(name) for name in combined.columns[1:])
    return combined.groupBy("order_month").agg(*agg_exprs)


def audit_repairs(raw_sales: DataFrame) -> DataFrame:
    """Count defective raw lines, and those repaired by cleaning, per column and defect type."""
    amount = F.col("sls_sales").cast("bigint")
    price = F.col("sls_price").cast("bigint")
    quantity = F.col("sls_quantity")
    date_cols = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    defects = {
        **{
            name: _classify_non_positive(F.col(name)).when(
                date_from_int(F.col(name)).isNull(), "invalid"
            )
            for name in date_cols
        },
        "sls_sales": _classify_non_positive(amount).when(
            amount != quantity * F.abs(price), "mismatch"
        ),
        "sls_quantity": _classify_non_positive(quantity),
        "sls_price": _classify_non_positive(price),
    }
    is_repaired = {
        "sls_sales": repair_amount(amount, quantity, price) > 0,
        "sls_price": repair_price(amount, quantity, price) > 0,
    }
    check_results = (
        F.struct(
            F.lit(name).alias("column_name"),
            defect.alias("defect"),
            is_repaired.get(name, F.lit(False)).alias("is_repaired"),
        )
        for name, defect in defects.items()
    )
    return (
        raw_sales.filter(F.coalesce(*defects.values()).isNotNull())
        .select(F.inline(F.array(*check_results)))
        .filter(F.col("defect").isNotNull())
        .groupBy("column_name", "defect")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_repaired").alias("repaired_lines"),
        )
    )


def audit_join_coverage(silver: Layer) -> DataFrame:
    """Return join keys that exist only in the CRM or the ERP, or are duplicated in the ERP."""
    join_keys = union_all(
        silver(table).select(
            F.lit(join_name).alias("link_name"),
            match_key(key).alias("match_key"),
            F.lit(in_crm).alias("in_crm"),
        )
        for join_name, join_sides in CRM_ERP_JOIN_KEYS.items()
        for in_crm, (table, key) in zip((True, False), join_sides, strict=True)
    )
    crm_count = F.count_if("in_crm")
    erp_count = F.count_if(~F.col("in_crm"))
    problem = (
        F.when(erp_count == 0, "crm_only")
        .when(crm_count == 0, "erp_only")
        .when(erp_count > 1, "erp_repeated")
    )
    return (
        join_keys.filter(F.col("match_key").isNotNull())
        .groupBy("link_name", "match_key")
        .agg(
            problem.alias("problem"),
            crm_count.alias("crm_rows"),
            erp_count.alias("erp_rows"),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_unmatched_keys(sales: DataFrame, star: Star) -> DataFrame:
    """Return customer IDs and product numbers in cleaned lines that match no dimension row.

    Each key is reported with its affected line count and revenue. ``is_only_padded`` flags
    keys that would match without their leading spaces, which is easy to fix at the source.
    Lines are aggregated by key before any join.
    """

    def find_unmatched(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
        key = F.col("key_value")
        natural_key = dimension.compared_as(dimension.natural_key)
        dimension_keys = materialize(
            dimension_df.select(natural_key.cast("string").alias("known")).distinct()
        )
        return (
            sales.groupBy(dimension.line_link().cast("string").alias("key_value"))
            .agg(
                F.count("*").alias("line_count"),
                sum_or_zero("sls_sales").alias("revenue"),
            )
            .join(dimension_keys, key == F.col("known"), "left_anti")
            .join(dimension_keys, F.ltrim(key) == F.col("known"), "left")
            .select(
                F.lit(dimension.line_column).alias("column_name"),
                key,
                "line_count",
                "revenue",
                F.isnotnull("known").alias("is_only_padded"),
            )
        )

    return union_all(
        run_concurrently(
            sales.sparkSession,
            lambda: find_unmatched(CUSTOMERS, star.customers(CUSTOMERS.natural_key)),
            lambda: find_unmatched(PRODUCTS, star.products(PRODUCTS.natural_key)),
        )
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in ``copies``."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return counts.filter(F.col("copies") > 1)


def price_outliers(star: Star, factor: int = 5) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor`` for their product.

    A price that is off by a digit is still consistent with the repaired amount, so it can
    only be detected by comparison with other lines for the same product.
    """
    price = F.col("price")
    median = F.col("median_price")
    lines = star.sales(
        "order_number", "product_key", "order_date", "price", reread=True
    ).filter(F.col("product_key").isNotNull() & (price > 0))
    medians = materialize(exact_median(lines, "product_key", "price", "median_price"))
    return (
        lookup_join(lines, medians, "product_key")
        .filter((price > median * factor) | (price * factor < median))
        .select(*lines.columns, median)
    )


def _classify_non_positive(value: Column) -> Column:
    return (
        F.when(value.isNull(), "missing")
        .when(value == 0, "zero")
        .when(value < 0, "negative")
    )
