"""Build the gold dimension tables and the sales fact table from the silver layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.joins import Lookup, lookup_join, lookup_each
from starmill.operators.packing import pack_columns, unpack_columns
from starmill.operators.ranking import number_rows
from starmill.plans.silver import UNKNOWN
from starmill.schemas import GOLD, Layer


def customer_rows(silver: Layer) -> DataFrame:
    """Enrich CRM customers with ERP country, birthdate and gender, without surrogate keys.

    The CRM gender takes precedence unless it is unknown. Duplicate ERP records produce
    one row per combination, which the dimension key check reports.
    """
    join_key = match_key("cid").alias("_link")
    customers = silver("crm_cust_info").withColumn("_link", match_key("cst_key"))
    demographics = silver("erp_cust_az12").select(join_key, "bdate", "gen")
    locations = silver("erp_loc_a101").select(join_key, "cntry")
    gender = F.coalesce(F.nullif("cst_gndr", F.lit(UNKNOWN)), "gen", F.lit(UNKNOWN))
    return lookup_each(
        customers, [("_link", demographics), ("_link", locations)]
    ).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_rows(silver: Layer) -> DataFrame:
    """Enrich current product versions with their ERP category, without surrogate keys."""
    current_products = (
        silver("crm_prd_info")
        .filter(F.col("prd_end_dt").isNull())
        .withColumn("_link", match_key("cat_id"))
    )
    categories = silver("erp_px_cat_g1v2").select(
        match_key("id").alias("_link"), "cat", "subcat", "maintenance"
    )
    return lookup_join(current_products, categories, "_link").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("line"),
        F.col("prd_start_dt").alias("start_date"),
    )


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table: its source rows, keys and join to the order lines."""

    table: str
    rows: Callable[[Layer], DataFrame]
    key: str
    key_order: tuple[str, ...]
    natural_key: str
    line_column: str
    compared_as: Callable[[str], Column]

    @property
    def columns(self) -> list[str]:
        """Names of the surrogate key and all attribute columns."""
        return list(GOLD[self.table])

    @property
    def link(self) -> str:
        """Name of the join key column shared by order lines and dimension rows."""
        return f"_{self.natural_key}"

    def build(self, silver: Layer) -> DataFrame:
        """Build the dimension table with consecutive surrogate keys starting at 1.

        ``key_order`` defines a total order over distinct rows, so key assignment is
        deterministic for a given silver layer.
        """
        return number_rows(self.rows(silver), self.key_order, self.key)

    def line_link(self) -> Column:
        """Return the join key expression for cleaned order lines."""
        return self.compared_as(self.line_column).alias(self.link)

    def linkable(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the join key and the given dimension columns for a join to order lines."""
        return df.select(self.compared_as(self.natural_key).alias(self.link), *columns)


CUSTOMERS = Dimension(
    table="dim_customers",
    rows=customer_rows,
    key="customer_key",
    key_order=("customer_id", "country", "gender", "birthdate"),
    natural_key="customer_id",
    line_column="sls_cust_id",
    compared_as=F.col,
)

PRODUCTS = Dimension(
    table="dim_products",
    rows=product_rows,
    key="product_key",
    key_order=(
        "start_date",
        "product_id",
        "product_number",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "line",
    ),
    natural_key="product_number",
    line_column="sls_prd_key",
    compared_as=match_key,
)

# Join order. Customers come last so that per-customer aggregations can reuse the partitioning.
DIMENSIONS = (PRODUCTS, CUSTOMERS)

# Number of low-order bits per column that typically vary between adjacent order lines.
_LINE_BIT_WIDTHS = {
    "order_date": 24,
    "shipping_date": 8,
    "due_date": 8,
    "quantity": 8,
    "price": 16,
}


def fact_lines(sales: DataFrame) -> DataFrame:
    """Rename cleaned order line columns to their gold names and add a join key per dimension."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *(dimension.line_link() for dimension in DIMENSIONS),
    )


def join_dimensions(
    lines: DataFrame,
    dimension_dfs: Mapping[Dimension, DataFrame],
    lookup_fn: Lookup = lookup_each,
) -> DataFrame:
    """Left join dimension columns to order lines.

    Unmatched lines get nulls, and lines with multiple matches produce one row per match.
    Lines always join to the current product version, regardless of order date.
    """
    lookups = {dimension.link: df for dimension, df in dimension_dfs.items()}
    return lookup_fn(lines, lookups.items()).drop(*lookups)


def build_fact(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    lookup_fn: Lookup = lookup_each,
) -> DataFrame:
    """Build the sales fact table by adding both dimensions' surrogate keys to cleaned lines."""
    key_lookups = {
        PRODUCTS: PRODUCTS.linkable(products, PRODUCTS.key),
        CUSTOMERS: CUSTOMERS.linkable(customers, CUSTOMERS.key),
    }
    # Put the columns that vary between rows together at the end to improve shuffle compression.
    lines = fact_lines(sales).select(
        *_LINE_BIT_WIDTHS,
        _toggle_amount_encoding(),
        PRODUCTS.link,
        "order_number",
        CUSTOMERS.link,
    )
    joined = unpack_columns(
        join_dimensions(pack_columns(lines, _LINE_BIT_WIDTHS), key_lookups, lookup_fn),
        _LINE_BIT_WIDTHS,
    )
    return joined.withColumn("sales_amount", _toggle_amount_encoding()).select(
        *GOLD["fact_sales"]
    )


def _toggle_amount_encoding() -> Column:
    """Encode or decode ``sales_amount`` by XORing it with ``quantity * price``.

    Most amounts equal that value and encode to 0. Applying this twice restores the amount.
    """
    expected_amount = F.coalesce(F.try_multiply("quantity", "price"), F.lit(0))
    return F.col("sales_amount").bitwiseXOR(expected_amount).alias("sales_amount")
