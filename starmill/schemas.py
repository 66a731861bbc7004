"""Warehouse table schemas, as ordered mappings of column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

# A layer resolves a table name to a DataFrame, either stored or computed on demand.
Layer = Callable[[str], DataFrame]

# One row per line of a delivered CSV file. ``feed`` is the name of the target bronze table.
DELIVERY_LINES: Columns = {
    "file_name": "string",
    "line_no": "bigint",
    "feed": "string",
    "line_text": "string",
}

BRONZE: Mapping[str, Columns] = {
    "crm_cust_info": {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    "crm_prd_info": {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    "crm_sales_details": {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    "erp_cust_az12": {"cid": "string", "bdate": "date", "gen": "string"},
    "erp_loc_a101": {"cid": "string", "cntry": "string"},
    "erp_px_cat_g1v2": {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

# Schema of each raw table after cleaning.
CLEANED: Mapping[str, Columns] = {
    **BRONZE,
    "crm_prd_info": {
        "prd_id": "bigint",
        "cat_id": "string",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    "crm_sales_details": {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "date",
        "sls_ship_dt": "date",
        "sls_due_dt": "date",
        "sls_sales": "bigint",
        "sls_quantity": "int",
        "sls_price": "bigint",
    },
}

# Load timestamp added to every stored silver table except the product history.
LOAD_TIME_COLUMN = "dwh_create_date"

SILVER: Mapping[str, Columns] = {
    name: (
        columns
        if name == "crm_prd_info"
        else {**columns, LOAD_TIME_COLUMN: "timestamp_ntz"}
    )
    for name, columns in CLEANED.items()
}

GOLD: Mapping[str, Columns] = {
    "dim_customers": {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_number": "string",
        "first_name": "string",
        "last_name": "string",
        "country": "string",
        "marital_status": "string",
        "gender": "string",
        "birthdate": "date",
        "create_date": "date",
    },
    "dim_products": {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "category_id": "string",
        "category": "string",
        "subcategory": "string",
        "maintenance": "string",
        "cost": "int",
        "line": "string",
        "start_date": "date",
    },
    "fact_sales": {
        "order_number": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date": "date",
        "shipping_date": "date",
        "due_date": "date",
        "sales_amount": "bigint",
        "quantity": "int",
        "price": "bigint",
    },
    "report_customers": {
        "customer_key": "bigint",
        "customer_number": "string",
        "customer_name": "string",
        "age": "int",
        "age_groups": "string",
        "customer_segments": "string",
        "recency": "int",
        "total_orders": "bigint",
        "total_sales": "bigint",
        "total_quantity": "bigint",
        "total_products": "bigint",
        "last_order_date": "date",
        "lifespan": "int",
        "avg_order_value": "bigint",
        "avg_monthly_spend": "bigint",
    },
    "report_products": {
        "product_key": "bigint",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "product_segments": "string",
        "total_orders": "bigint",
        "total_sales": "bigint",
        "total_profit": "bigint",
        "total_quantity": "bigint",
        "total_customers": "bigint",
        "avg_selling_price": "double",
        "last_order_date": "date",
        "product_lifespan": "int",
        "recency": "int",
        "avg_order_revenue": "bigint",
        "avg_monthly_revenue": "bigint",
    },
}

LAYERS: Mapping[str, Mapping[str, Columns]] = {
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
}

# Loads and checks write audit tables for troubleshooting. A finding is the offending row as JSON.
_FINDINGS_COLUMNS = {"check_name": "string", "finding": "string"}

AUDIT: Mapping[str, Columns] = {
    "rejected_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "reason": "string",
        "line_text": "string",
    },
    "silver_findings": _FINDINGS_COLUMNS,
    "silver_checks": {"check_name": "string", "findings": "bigint", "status": "string"},
    "gold_findings": _FINDINGS_COLUMNS,
    "gold_checks": {
        "check_name": "string",
        "rows_checked": "bigint",
        "findings": "bigint",
        "status": "string",
    },
    "check_history": {
        "load_no": "int",
        "layer": "string",
        "check_name": "string",
        "findings": "bigint",
        "status": "string",
        "check_id": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a ``name type, ...`` DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
