"""Data quality checks, suites and audits over a folder of extracts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import AS_OF
from starmill.operators.frames import union_all
from starmill.operators.staging import create_temp_folder
from starmill.plans.queries import build_silver_from_extracts, build_star_from_extracts
from starmill.plans.silver import build_silver_layer
from starmill.quality import audits, checks, profiles, suites
from starmill.schemas import AUDIT, Layer
from starmill.sources.extracts import delivery_lines, read_raw_tables
from starmill.sources.tables import StoredTable, new_load_id


def quality_suite_silver(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    findings_dir: str | None = None,
) -> DataFrame:
    """Run all sixteen silver checks, write findings to ``findings_dir`` and return a summary."""
    bronze = read_raw_tables(spark, data_dir)
    raw_sales = bronze("crm_sales_details")
    silver = build_silver_layer(bronze, as_of)
    findings = StoredTable(
        spark, findings_dir or create_temp_folder(spark), AUDIT["silver_findings"]
    )
    return suites.run_silver_suite(raw_sales, silver, as_of, findings, new_load_id())


def quality_suite_gold(
    spark: SparkSession, data_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Run the three gold checks, write findings to ``findings_dir`` and return a summary."""
    findings = StoredTable(
        spark, findings_dir or create_temp_folder(spark), AUDIT["gold_findings"]
    )
    return suites.run_gold_suite(
        build_star_from_extracts(spark, data_dir), findings, new_load_id()
    )


def dq_customer_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer IDs in bronze and silver."""
    return _check_bronze_and_silver(
        spark,
        data_dir,
        lambda layer: checks.find_invalid_primary_keys(
            layer("crm_cust_info"), "cst_id"
        ),
    )


def dq_product_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate product version IDs in silver."""
    return checks.find_invalid_primary_keys(
        build_silver_from_extracts(spark, data_dir)("crm_prd_info"), "prd_id"
    )


def dq_stray_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find padded customer numbers, product names and category labels in bronze and silver."""
    return _check_bronze_and_silver(spark, data_dir, checks.padded_values)


def dq_customer_key_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver customer numbers with a leading space, which breaks the join to ERP data."""
    return checks.find_rows_with_leading_spaces(
        build_silver_from_extracts(spark, data_dir), "crm_cust_info"
    ).select("cst_key")


def dq_product_name_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product names with a leading space, one row per product version."""
    return checks.find_rows_with_leading_spaces(
        build_silver_from_extracts(spark, data_dir), "crm_prd_info"
    ).select("prd_nm")


def dq_category_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver categories with a leading space in any label."""
    return checks.find_rows_with_leading_spaces(
        build_silver_from_extracts(spark, data_dir), "erp_px_cat_g1v2"
    )


def dq_coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts of the five standardized columns for manual review."""
    return checks.count_standardized_values(build_silver_from_extracts(spark, data_dir))


def dq_marital_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct marital statuses in silver."""
    return checks.get_distinct_values(
        build_silver_from_extracts(spark, data_dir), "cst_marital_status"
    )


def dq_product_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct product lines in silver."""
    return checks.get_distinct_values(
        build_silver_from_extracts(spark, data_dir), "prd_line"
    )


def dq_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct ERP genders in silver."""
    return checks.get_distinct_values(
        build_silver_from_extracts(spark, data_dir), "gen"
    )


def dq_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct countries in silver, sorted to make spelling variants easy to spot."""
    return checks.get_distinct_values(
        build_silver_from_extracts(spark, data_dir), "cntry"
    ).orderBy("cntry")


def dq_maintenance_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct maintenance flags in silver."""
    return checks.get_distinct_values(
        build_silver_from_extracts(spark, data_dir), "maintenance"
    )


def dq_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product versions with a negative or null cost."""
    return checks.find_invalid_costs(
        build_silver_from_extracts(spark, data_dir)("crm_prd_info")
    )


def dq_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product versions whose end date precedes their start date."""
    products = build_silver_from_extracts(spark, data_dir)("crm_prd_info")
    return checks.find_out_of_order_dates(products, "prd_start_dt", "prd_end_dt")


def dq_raw_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw due dates that are malformed or out of range."""
    return checks.find_invalid_due_dates(
        read_raw_tables(spark, data_dir)("crm_sales_details")
    )


def dq_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver order lines whose order date is after the ship date or due date."""
    sales = build_silver_from_extracts(spark, data_dir)("crm_sales_details")
    return checks.find_out_of_order_dates(
        sales, "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def dq_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted amount, quantity and price combinations that remain invalid in silver."""
    violations = checks.find_inconsistent_amounts(
        build_silver_from_extracts(spark, data_dir)("crm_sales_details")
    )
    return violations.orderBy(*violations.columns)


def dq_birthdate_range(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find implausibly old or future birthdates in bronze and silver."""

    def check_birthdates(layer: Layer) -> DataFrame:
        return checks.find_out_of_range_birthdates(layer("erp_cust_az12"), as_of)

    return _check_bronze_and_silver(spark, data_dir, check_birthdates, as_of)


def dq_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate and natural keys in the customer and product dimensions."""
    return checks.find_duplicate_dimension_keys(
        build_star_from_extracts(spark, data_dir)
    )


def dq_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales facts that lack a match in the customer or product dimension."""
    return checks.find_orphan_facts(build_star_from_extracts(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly line counts and revenue across bronze, silver and the fact table."""
    raw_sales = read_raw_tables(spark, data_dir)("crm_sales_details")
    return audits.revenue_reconciliation(
        raw_sales, build_star_from_extracts(spark, data_dir)
    )


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each defect type in raw order lines and how often cleaning repairs it."""
    return audits.audit_repairs(read_raw_tables(spark, data_dir)("crm_sales_details"))


def crm_erp_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key mismatches between CRM and ERP."""
    return audits.audit_join_coverage(build_silver_from_extracts(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, distinct, blank and padded counts and max length per raw column."""
    return profiles.profile_columns(read_raw_tables(spark, data_dir))


def delivery_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-column null rates between the next delivery and the raw tables."""
    return profiles.compute_null_drift(
        read_raw_tables(spark, data_dir), delivery_lines(spark, data_dir)
    )


def unmatched_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched customer IDs and product numbers in sales, with the affected revenue."""
    sales = build_silver_from_extracts(spark, data_dir)("crm_sales_details")
    return audits.find_unmatched_keys(sales, build_star_from_extracts(spark, data_dir))


def repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw order lines, which inflate revenue."""
    return audits.find_duplicate_rows(
        read_raw_tables(spark, data_dir)("crm_sales_details")
    )


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose price is an outlier for their product."""
    return audits.price_outliers(build_star_from_extracts(spark, data_dir))


def _check_bronze_and_silver(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[Layer], DataFrame],
    as_of: date = AS_OF,
) -> DataFrame:
    bronze = read_raw_tables(spark, data_dir)
    layers = {"bronze": bronze, "silver": build_silver_layer(bronze, as_of)}
    return union_all(
        check(layer).select(F.lit(name).alias("layer"), "*")
        for name, layer in layers.items()
    )
