"""Cleaning rules that transform each raw table into its silver table.

Each table is cleaned in a single projection, so every rule reads raw values and
never the output of another rule.
"""

from __future__ import annotations

from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_from_int
from starmill.functions.numbers import int_div
from starmill.functions.text import map_code_to_label, match_key
from starmill.operators.history import get_latest_per_key, with_next_start
from starmill.schemas import BRONZE, Layer

# Default label for missing or unmapped codes.
UNKNOWN = "unknown"

# Mappings from uppercase source system codes to labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
COUNTRIES = {
    "US": "United States",
    "USA": "United States",
    "DE": "Germany",
    "GERMANY": "Germany",
    "": UNKNOWN,
}

# Birthdates before this date are treated as placeholders.
EARLIEST_BIRTHDATE = date(1925, 1, 1)

# Customer numbers have ten characters; the ERP may add a three-character prefix.
CUSTOMER_NUMBER_LENGTH = 10
ERP_PREFIX_LENGTH = 3

# Raw product key format: <five-character category code>-<product number>.
CATEGORY_CODE_LENGTH = 5


def build_silver_layer(bronze: Layer, as_of: date) -> Layer:
    """Build a lazily evaluated silver layer from ``bronze``."""
    transforms = {
        "crm_cust_info": clean_customers,
        "crm_prd_info": clean_products,
        "crm_sales_details": clean_sales,
        "erp_cust_az12": partial(clean_demographics, as_of=as_of),
        "erp_loc_a101": clean_locations,
        "erp_px_cat_g1v2": clean_categories,
    }
    return cache(lambda name: transforms[name](bronze(name)))


def clean_customers(raw: DataFrame, seen: str | None = None) -> DataFrame:
    """Deduplicate to the latest record per customer, trim names and map codes to labels.

    Records with a null ID are dropped. If given, ``seen`` names an extra column holding
    each customer's record count before deduplication.
    """
    return get_latest_per_key(raw, "cst_id", "cst_create_date", seen).withColumns(
        {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_marital_status": map_code_to_label(
                "cst_marital_status", MARITAL_STATUSES, UNKNOWN
            ),
            "cst_gndr": map_code_to_label("cst_gndr", CRM_GENDERS, UNKNOWN),
        }
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean each product version, splitting its key and recomputing its validity period.

    Source end dates are unreliable, so each version ends the day before the next version
    with the same raw key starts. Columns outside the bronze schema are passed through.
    """
    raw_key = F.col("prd_key")
    return with_next_start(
        raw, match_key(raw_key), "prd_start_dt", "_next_start"
    ).select(
        "prd_id",
        F.translate(F.substring(raw_key, 1, CATEGORY_CODE_LENGTH), "-", "_").alias(
            "cat_id"
        ),
        F.substr(raw_key, F.lit(CATEGORY_CODE_LENGTH + 2)).alias("prd_key"),
        F.trim("prd_nm").alias("prd_nm"),
        F.zeroifnull("prd_cost").alias("prd_cost"),
        map_code_to_label("prd_line", PRODUCT_LINES, UNKNOWN).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub("_next_start", 1).alias("prd_end_dt"),
        *(name for name in raw.columns if name not in BRONZE["crm_prd_info"]),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the dates and repair the amount and price of each order line, without a shuffle."""
    amount = F.col("sls_sales").cast("bigint")
    quantity = F.col("sls_quantity")
    price = F.col("sls_price").cast("bigint")
    return raw.withColumns(
        {
            "sls_order_dt": date_from_int(F.col("sls_order_dt")),
            "sls_ship_dt": _force_codegen_split(date_from_int(F.col("sls_ship_dt"))),
            "sls_due_dt": _force_codegen_split(date_from_int(F.col("sls_due_dt"))),
            "sls_sales": repair_amount(amount, quantity, price),
            "sls_price": repair_price(amount, quantity, price),
        }
    )


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Replace a null, non-positive or inconsistent amount with ``quantity * price``.

    The replacement uses the signed price, so an invalid amount with a negative price
    yields a negative result, which the consistency check reports.
    """
    is_mismatch = F.coalesce(amount != quantity * F.abs(price), F.lit(False))
    return F.when((amount > 0) & ~is_mismatch, amount).otherwise(quantity * price)


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the absolute price, falling back to the amount per unit if the price is null or 0."""
    return F.coalesce(F.abs(F.nullifzero(price)), int_div(amount, quantity))


def clean_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Convert ERP customer IDs to CRM format, null out invalid birthdates and normalize genders."""
    has_prefix = F.length(F.rtrim("cid")) > CUSTOMER_NUMBER_LENGTH
    start_pos = F.when(has_prefix, ERP_PREFIX_LENGTH + 1).otherwise(1)
    birthdate = F.col("bdate")
    return raw.withColumns(
        {
            "cid": F.substr("cid", start_pos),
            "bdate": F.when(birthdate.between(EARLIEST_BIRTHDATE, as_of), birthdate),
            "gen": map_code_to_label("gen", ERP_GENDERS, UNKNOWN),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert ERP customer IDs to CRM format and normalize country names."""
    country = F.coalesce(F.trim("cntry"), F.lit(""))
    return raw.withColumns(
        {
            "cid": F.replace("cid", F.lit("-")),
            "cntry": map_code_to_label(country, COUNTRIES, country),
        }
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Trim the labels in the category lookup table."""
    return raw.withColumns(
        {name: F.trim(name) for name in ("cat", "subcat", "maintenance")}
    )


def _force_codegen_split(expr: Column) -> Column:
    """Reference ``expr`` twice in a no-op so that Spark generates a separate method for it.

    With all three dates inlined, the JIT takes seconds to compile the scan loop and
    recompiles it for each new kind of invalid value, halving fact table throughput. The
    order date stays inlined because filters on it would duplicate both references.
    """
    return F.greatest(expr, expr)
