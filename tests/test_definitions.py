"""Test every query against its SQL definition on realistic, edge-case and empty extracts."""

from __future__ import annotations

import pyarrow as pa
import pytest

from starmill.definitions import list_definition_names
from starmill.registry import discover_queries
from tests.comparison import assert_same_table

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_names()]

# Run the edge-case extracts with broadcasts disabled to also cover the large-table code paths.
SCENARIO_FIXTURES = {
    "realistic": ("spark", "small_dir"),
    "awkward": ("shuffling_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}

# Queries that guarantee row order, mapped to the columns whose order is deterministic.
SORT_COLUMNS = {
    "eda_categories": ["category", "subcategory"],
    "eda_customers_by_country": ["total_customers"],
    "eda_customers_by_gender": ["total_customers"],
    "eda_products_by_category": ["total_products"],
    "eda_avg_cost_by_category": ["avg_cost"],
    "eda_revenue_by_category": ["total_revenue"],
    "eda_top_products": ["product_name"],
    "eda_worst_products": ["product_name"],
    "eda_top_customers": ["customer_key"],
    "dq_sales_consistency": ["sls_sales", "sls_quantity", "sls_price"],
    "dq_country_values": ["cntry"],
}


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 1, None], "share": [0.5, 0.5001, 0.25]},
        {"key": [1, None, None], "share": [0.5, 0.25, 0.25]},
        {"key": [1, None], "share": [0.5, 0.25]},
        {"key": pa.array([1, 1, None], pa.int32()), "share": [0.5, 0.5, 0.25]},
    ],
)
def test_comparison_detects_value_duplicate_count_and_type_mismatches(other):
    table = pa.table({"key": [1, 1, None], "share": [0.5, 0.5, 0.25]})
    with pytest.raises(AssertionError):
        assert_same_table(table, pa.table(other))
