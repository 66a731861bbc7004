"""Data quality suites that run after loading silver and publishing gold.

A suite runs its key checks first, then the remaining checks as one Spark job. Each finding
is stored as JSON with its check name, and the summary is aggregated from that table.
A failed check does not stop the pipeline or modify data.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df, run_concurrently, union_all
from starmill.plans.star import Star
from starmill.quality import checks
from starmill.schemas import Layer
from starmill.sources.tables import StoredTable


def find_silver_violations(
    raw_sales: DataFrame, silver: Layer, as_of: date
) -> dict[str, DataFrame]:
    """Return the violations of the eleven pass/fail checks, keyed by check name."""
    products = silver("crm_prd_info")
    sales = silver("crm_sales_details")
    return {
        "customer_pk": checks.find_invalid_primary_keys(
            silver("crm_cust_info"), "cst_id"
        ),
        "customer_key_spaces": checks.find_rows_with_leading_spaces(
            silver, "crm_cust_info"
        ),
        "product_pk": checks.find_invalid_primary_keys(products, "prd_id"),
        "product_name_spaces": checks.find_rows_with_leading_spaces(
            silver, "crm_prd_info"
        ),
        "product_cost": checks.find_invalid_costs(products),
        "product_date_order": checks.find_out_of_order_dates(
            products, "prd_start_dt", "prd_end_dt"
        ),
        "raw_due_date": checks.find_invalid_due_dates(raw_sales),
        "sales_date_order": checks.find_out_of_order_dates(
            sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt"
        ),
        "sales_consistency": checks.find_inconsistent_amounts(sales),
        "birthdate_range": checks.find_out_of_range_birthdates(
            silver("erp_cust_az12"), as_of
        ),
        "category_spaces": checks.find_rows_with_leading_spaces(
            silver, "erp_px_cat_g1v2"
        ),
    }


def run_silver_suite(
    raw_sales: DataFrame,
    silver: Layer,
    as_of: date,
    findings: StoredTable,
    load_id: str,
) -> DataFrame:
    """Run the sixteen silver checks. The five distinct-value checks get the status ``review``."""
    review_results = {
        f"{column}_values": checks.get_distinct_values(silver, column)
        for column in checks.STANDARDIZED_COLUMNS
    }
    results = {**find_silver_violations(raw_sales, silver, as_of), **review_results}
    status = F.when(F.col("check_name").isin(*review_results), "review").otherwise(
        _status_column()
    )
    return _save_and_count_findings(results, findings, load_id).withColumn(
        "status", status
    )


def run_gold_suite(star: Star, findings: StoredTable, load_id: str) -> DataFrame:
    """Check surrogate key uniqueness and the fact table's referential integrity."""
    orphans, fact_count = star.orphans()
    customers = star.customers("customer_key")
    products = star.products("product_key")
    results = {
        "fact_orphans": checks.with_natural_keys(orphans, star),
        "customer_key_unique": checks.find_duplicate_keys(customers, "customer_key"),
        "product_key_unique": checks.find_duplicate_keys(products, "product_key"),
    }
    row_counts = create_literal_df(
        findings.spark,
        zip(
            results,
            [
                fact_count,
                *run_concurrently(findings.spark, customers.count, products.count),
            ],
        ),
        "check_name string, rows_checked bigint",
    )
    finding_counts = _save_and_count_findings(results, findings, load_id)
    return row_counts.join(finding_counts, "check_name").withColumn(
        "status", _status_column()
    )


def _save_and_count_findings(
    results: Mapping[str, DataFrame], findings: StoredTable, load_id: str
) -> DataFrame:
    findings.replace(
        union_all(
            df.select(F.lit(name).alias("check_name"), _row_to_json().alias("finding"))
            for name, df in results.items()
        ),
        load_id,
    )
    finding_counts = (
        findings.read().groupBy("check_name").agg(F.count("*").alias("findings"))
    )
    check_names = create_literal_df(findings.spark, zip(results), "check_name string")
    return check_names.join(finding_counts, "check_name", "left").fillna(0)


def _row_to_json() -> Column:
    return F.to_json(F.struct("*"), {"ignoreNullFields": "false"})


def _status_column() -> Column:
    return F.when(F.col("findings") == 0, "pass").otherwise("fail")
