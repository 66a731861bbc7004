"""Check hand-calculated query results for three fictional customers and seven order lines."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from starmill.registry import discover_queries
from tests.comparison import collect_rows
from tests.samples import write_extracts

JAN_23 = date(2023, 1, 1)
FEB_23 = date(2023, 2, 1)
JAN_24 = date(2024, 1, 1)
ANA_BORN = date(1990, 5, 5)
BO_BORN = date(1970, 1, 1)
LAUNCH_DATE = date(2020, 1, 1)

EXTRACTS = {
    "crm_cust_info": [
        (30, "KN00000030", "Cy", "Ng", "S", None, None),
        (10, "KN00000010", " Ana", "Lee", "M", "F", None),
        (20, "KN00000020", "Bo", "Li", "S", "?", None),
    ],
    "erp_cust_az12": [
        ("ERXKN00000010", ANA_BORN, "Male"),
        ("KN00000020", BO_BORN, " m"),
    ],
    "erp_loc_a101": [
        ("KN-000-00010", " usa "),
        ("KN-00000020", "US"),
        ("KN-00000030", "de"),
        ("KN-00000099", "  "),
    ],
    "crm_prd_info": [
        (8, "AA-BB-COT", "Cot", 30, "M", datetime(2020, 1, 1), None),
        (7, "AA-BB-TENT", "Tent", 101, "M", datetime(2020, 1, 1), None),
        (9, "ZZ-ZZ-MUG", "Mug", 2, "S", datetime(2019, 1, 1), None),
    ],
    "erp_px_cat_g1v2": [("AA_BB", "Shelter", "Tents", "No")],
    "crm_sales_details": [
        ("SO1", "TENT", 10, 20230110, 20230112, 20230120, 4000, 2, 2000),
        ("SO1", "COT", 10, 20230110, 20230130, 20230120, None, 1, 500),
        ("SO2", "MUG", 20, 20230205, 20230205, 0, 99, 3, 10),
        ("SO3", "TENT", 10, 20240131, 20240101, 20240210, 2000, 1, None),
        ("SO4", "COT", 30, 20230115, None, 20230125, 500, 1, -500),
        ("SO5", " MUG", 20, 20230230, None, 20230310, 20, 2, 10),
        ("SO6", "mug ", 404, 20240120, 20240121, 20240130, 10, 1, 10),
    ],
}

EXPECTED_RESULTS = {
    "silver_erp_loc_a101": [
        ("KN00000010", "United States"),
        ("KN00000020", "United States"),
        ("KN00000030", "Germany"),
        ("KN00000099", "unknown"),
    ],
    "dim_customers": [
        (
            1,
            10,
            "KN00000010",
            "Ana",
            "Lee",
            "United States",
            "Married",
            "Female",
            ANA_BORN,
            None,
        ),
        (
            2,
            20,
            "KN00000020",
            "Bo",
            "Li",
            "United States",
            "Single",
            "Male",
            BO_BORN,
            None,
        ),
        (3, 30, "KN00000030", "Cy", "Ng", "Germany", "Single", "unknown", None, None),
    ],
    "dim_products": [
        (
            1,
            9,
            "MUG",
            "Mug",
            "ZZ_ZZ",
            None,
            None,
            None,
            2,
            "Other sales",
            date(2019, 1, 1),
        ),
        (
            2,
            7,
            "TENT",
            "Tent",
            "AA_BB",
            "Shelter",
            "Tents",
            "No",
            101,
            "Mountain",
            LAUNCH_DATE,
        ),
        (
            3,
            8,
            "COT",
            "Cot",
            "AA_BB",
            "Shelter",
            "Tents",
            "No",
            30,
            "Mountain",
            LAUNCH_DATE,
        ),
    ],
    "eda_countries": [("Germany",), ("United States",)],
    "eda_categories": [(None, None), ("Shelter", "Tents")],
    "eda_order_date_range": [(date(2023, 1, 10), date(2024, 1, 31), 12)],
    "eda_birthdate_range": [(BO_BORN, ANA_BORN)],
    "eda_key_measures": [
        ("Total Sales", 7060),
        ("Total quantity", 11),
        ("Average Price", 718),
        ("Total Nr. Orders", 6),
        ("Total Nr. Products", 3),
        ("Total Nr. Customers", 3),
    ],
    "eda_customers_by_country": [("United States", 2), ("Germany", 1)],
    "eda_customers_by_gender": [("Female", 1), ("Male", 1), ("unknown", 1)],
    "eda_products_by_category": [("Shelter", 2), (None, 1)],
    "eda_avg_cost_by_category": [("Shelter", 65), (None, 2)],
    "eda_revenue_by_category": [("Shelter", 7000), (None, 60)],
    "eda_top_products": [("Tent", 6000), ("Cot", 1000), ("Mug", 40), (None, 20)],
    "eda_worst_products": [
        (None, 20, 1),
        ("Mug", 40, 2),
        ("Cot", 1000, 3),
        ("Tent", 6000, 4),
    ],
    "eda_top_customers": [
        (1, "Ana", "Lee", 6500),
        (3, "Cy", "Ng", 500),
        (2, "Bo", "Li", 50),
        (None, None, None, 10),
    ],
    "sales_trend_monthly": [
        (JAN_23, 5000, 4, 2, 2, 5000, None, None),
        (FEB_23, 30, 3, 1, 1, 5030, 5000, None),
        (JAN_24, 2010, 2, 2, 1, 7040, None, 5000),
    ],
    "customer_cohort_retention": [
        (JAN_23, 0, 2, 2, 1.0, 5000),
        (JAN_23, 12, 2, 1, 0.5, 2000),
        (FEB_23, 0, 1, 1, 1.0, 30),
    ],
    "customer_segment_summary": [
        ("VIP", "30-39", 1, 6500, 15.0, 6500 / 7030),
        ("New", "above 50", 2, 530, 26.5, 530 / 7030),
    ],
    "customer_segment_migration": [
        (JAN_23, None, "New", 2, 5000),
        (FEB_23, None, "New", 1, 30),
        (FEB_23, "New", "New", 2, 0),
        *((date(2023, month, 1), "New", "New", 3, 0) for month in range(3, 13)),
        (JAN_24, "New", "VIP", 1, 2000),
        *((date(2024 + i // 12, i % 12 + 1, 1), "New", "New", 2, 0) for i in range(15)),
        *(
            (date(2024 + i // 12, i % 12 + 1, 1), "VIP", "VIP", 1, 0)
            for i in range(1, 15)
        ),
    ],
    "product_revenue_pareto": [
        (2, 6000, 1, 6000 / 7040, "A"),
        (3, 1000, 2, 7000 / 7040, "B"),
        (1, 40, 3, 1.0, "C"),
    ],
    "shipping_performance": [
        ("United States", JAN_23, 2, 11.0, 20, 1),
        ("United States", FEB_23, 1, 0.0, 0, 0),
        (None, JAN_24, 1, 1.0, 1, 0),
    ],
    "sales_repair_audit": [
        ("sls_order_dt", "invalid", 1, 0),
        ("sls_ship_dt", "missing", 2, 0),
        ("sls_due_dt", "zero", 1, 0),
        ("sls_sales", "missing", 1, 1),
        ("sls_sales", "mismatch", 1, 1),
        ("sls_price", "missing", 1, 1),
        ("sls_price", "negative", 1, 1),
    ],
    "crm_erp_coverage": [
        ("demographics", "KN00000030", "crm_only", 1, 0),
        ("location", "KN00000099", "erp_only", 0, 1),
        ("category", "ZZ_ZZ", "crm_only", 1, 0),
    ],
    "revenue_reconciliation": [
        (JAN_23, 3, 4500, 5000, 3, 5000, 0),
        (FEB_23, 1, 99, 30, 1, 30, 0),
        (JAN_24, 2, 2010, 2010, 2, 2010, 10),
        (None, 1, 20, 20, 1, 20, 20),
    ],
    "unmatched_sales_keys": [
        ("sls_cust_id", "404", 1, 10, False),
        ("sls_prd_key", " MUG", 1, 20, True),
    ],
}

# Expected row subsets for queries whose results are too long to list in full.
EXPECTED_SUBSETS = {
    "source_column_profile": [
        ("erp_loc_a101", "cntry", 4, 0, 4, 1, 1, 5),
        ("crm_sales_details", "sls_prd_key", 7, 0, 5, 0, 2, 4),
        ("crm_sales_details", "sls_price", 7, 1, 4, None, None, None),
    ],
    "eda_columns": [
        ("bronze", "crm_sales_details", "sls_order_dt", 4, "int", "YES"),
        ("silver", "crm_sales_details", "sls_order_dt", 4, "date", "YES"),
        ("silver", "crm_prd_info", "cat_id", 2, "string", "YES"),
        ("silver", "erp_loc_a101", "dwh_create_date", 3, "timestamp_ntz", "YES"),
        ("gold", "report_products", "avg_selling_price", 11, "double", "YES"),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per query. Queries run concurrently as small jobs leave most cores idle."""
    data_dir = write_extracts(tmp_path_factory.mktemp("shop"), **EXTRACTS)

    def run_query(name: str) -> Counter:
        return collect_rows(discover_queries()[name](spark, data_dir))

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name)
        for name in [*EXPECTED_SUBSETS, *EXPECTED_RESULTS]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(results, name):
    assert results[name].result() == Counter(EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_query_result_contains_expected_rows(results, name):
    assert set(EXPECTED_SUBSETS[name]) <= set(results[name].result())
