"""A combined report of all exploratory analyses for a published warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import map_concurrently, union_all
from starmill.operators.ranking import number_rows
from starmill.plans import exploration
from starmill.plans.star import Star
from starmill.warehouse.catalog import Warehouse

_CATALOG_ANALYSES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "eda_tables": lambda warehouse: warehouse.list_tables().drop("table_type"),
    "eda_columns": lambda warehouse: warehouse.list_columns().drop("is_nullable"),
}

_STAR_ANALYSES: dict[str, Callable[[Star], DataFrame]] = {
    "eda_countries": exploration.countries,
    "eda_categories": exploration.categories,
    "eda_order_date_range": lambda star: exploration.order_date_range(
        star.sales("order_date")
    ),
    "eda_birthdate_range": exploration.birthdate_range,
    "eda_key_measures": exploration.key_measures,
    "eda_customers_by_country": partial(exploration.customers_by, attribute="country"),
    "eda_customers_by_gender": partial(exploration.customers_by, attribute="gender"),
    "eda_products_by_category": partial(exploration.products_by, attribute="category"),
    "eda_avg_cost_by_category": partial(
        exploration.average_cost_by, attribute="category"
    ),
    "eda_revenue_by_category": partial(exploration.revenue_by, attribute="category"),
    "eda_top_products": exploration.top_products,
    "eda_worst_products": exploration.worst_products,
    "eda_top_customers": exploration.top_customers,
}

ANALYSES = (*_CATALOG_ANALYSES, *_STAR_ANALYSES)

# Results are sorted by these measures in descending order, unless they have a rank column.
_MEASURES = ("total_customers", "total_products", "avg_cost", "total_revenue")
_RANK_COLUMN = "rank_products"


def explore(warehouse: Warehouse, analyses: Iterable[str] = ANALYSES) -> DataFrame:
    """Run the analyses and unpivot their results to one row per cell.

    Each row holds ``analysis``, ``row_no``, the column name and the value as a string. The
    analyses are read-only and share one gold snapshot, even if a load finishes concurrently.
    Sort ties are broken by the result columns, from left to right.
    """
    star = warehouse.star()

    def run_and_unpivot(analysis: str) -> DataFrame:
        is_catalog_analysis = analysis in _CATALOG_ANALYSES
        result_df = (
            _CATALOG_ANALYSES[analysis](warehouse)
            if is_catalog_analysis
            else _STAR_ANALYSES[analysis](star)
        )
        string_cols = (F.col(name).cast("string") for name in result_df.columns)
        return (
            number_rows(result_df, _get_sort_order(result_df.columns), "row_no")
            .select(F.lit(analysis).alias("analysis"), "row_no", *string_cols)
            .unpivot(["analysis", "row_no"], None, "column_name", "cell_value")
        )

    return union_all(
        map_concurrently(warehouse.spark, run_and_unpivot, dict.fromkeys(analyses))
    )


def _get_sort_order(columns: list[str]) -> list[Column | str]:
    if _RANK_COLUMN in columns:
        return [_RANK_COLUMN]
    return [*(F.desc(name) for name in columns if name in _MEASURES), *columns]
