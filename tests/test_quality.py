"""Data quality checks must pass on valid rows and detect injected faults."""

from __future__ import annotations

from datetime import date

import pytest

from starmill.defaults import AS_OF
from starmill.operators.frames import create_literal_df
from starmill.plans.star import StoredStar
from starmill.quality import checks, profiles, suites
from starmill.schemas import AUDIT, CLEANED, GOLD, to_ddl
from starmill.sources.tables import StoredTable
from tests.comparison import collect_rows
from tests.samples import make_raw_df, make_sales_row

DAY, EARLIER = date(2024, 5, 2), date(2024, 5, 1)

VALID_ROWS = {
    "crm_cust_info": (1, "K1 ", "Ana", "Lee", "Single", "Female", DAY),
    "crm_prd_info": (1, "AA_BB", "P1", "Mug", 0, "Road", DAY, DAY),
    "crm_sales_details": ("SO1", "P1", 1, DAY, DAY, None, 20, 2, 10),
    "erp_cust_az12": ("K1", date(1924, 1, 1), "Female"),
    "erp_px_cat_g1v2": ("AA_BB", "Kitchen", "  ", None),
}

VIOLATION_CASES = [
    ("customer_pk", "crm_cust_info", {"cst_id": 1}),
    ("customer_pk", "crm_cust_info", {"cst_id": None}),
    ("customer_key_spaces", "crm_cust_info", {"cst_key": " K2"}),
    ("product_pk", "crm_prd_info", {"prd_id": 1}),
    ("product_name_spaces", "crm_prd_info", {"prd_nm": " Mug"}),
    ("product_cost", "crm_prd_info", {"prd_cost": -1}),
    ("product_cost", "crm_prd_info", {"prd_cost": None}),
    ("product_date_order", "crm_prd_info", {"prd_end_dt": EARLIER}),
    ("sales_date_order", "crm_sales_details", {"sls_ship_dt": EARLIER}),
    (
        "sales_date_order",
        "crm_sales_details",
        {"sls_ship_dt": None, "sls_due_dt": EARLIER},
    ),
    ("sales_consistency", "crm_sales_details", {"sls_sales": 21}),
    ("sales_consistency", "crm_sales_details", {"sls_quantity": -2, "sls_price": -10}),
    ("birthdate_range", "erp_cust_az12", {"bdate": date(1923, 12, 31)}),
    ("birthdate_range", "erp_cust_az12", {"bdate": date(2025, 4, 2)}),
    ("category_spaces", "erp_px_cat_g1v2", {"cat": " Kitchen", "maintenance": " No"}),
]


def run_checks_with_fault(
    spark, table: str | None = None, fault: dict | None = None
) -> dict:
    def make_silver_df(name: str):
        valid_row = dict(zip(CLEANED[name], VALID_ROWS[name], strict=True))
        rows = [valid_row, valid_row | fault] if name == table else [valid_row]
        return create_literal_df(
            spark, (row.values() for row in rows), to_ddl(CLEANED[name])
        )

    return suites.find_silver_violations(
        make_raw_df(spark, "crm_sales_details", [make_sales_row()]),
        make_silver_df,
        AS_OF,
    )


def test_valid_rows_pass_all_checks(spark):
    assert [
        name
        for name, violations_df in run_checks_with_fault(spark).items()
        if violations_df.collect()
    ] == []


@pytest.mark.parametrize(("check", "table", "fault"), VIOLATION_CASES)
def test_check_detects_injected_fault(spark, check, table, fault):
    assert len(run_checks_with_fault(spark, table, fault)[check].collect()) == 1


def test_raw_due_dates_are_checked_by_range_only(spark):
    due_dates = [0, -1, 240101, 19000100, 19000101, 20230230, 20500101, 20500102, None]
    raw_df = make_raw_df(
        spark, "crm_sales_details", [make_sales_row(day=day) for day in due_dates]
    )
    invalid_dates = [
        row.sls_due_dt for row in checks.find_invalid_due_dates(raw_df).collect()
    ]
    assert invalid_dates == [None, -1, 240101, 19000100, 20500102]


def test_null_drift_flags_increased_nulls_rejected_lines_and_missing_feeds(spark):
    baseline_rows = {
        "erp_loc_a101": [("K1", "US")],
        "crm_sales_details": [make_sales_row()],
    }
    incoming_lines = [
        ("erp_loc_a101", "K2,DE"),
        ("erp_loc_a101", "K3,"),
        ("erp_px_cat_g1v2", "AA_BB,Shelter,Tents,No"),
        ("crm_sales_details", ",".join(map(str, make_sales_row()))),
        *[("crm_sales_details", ";".join(map(str, make_sales_row())))] * 2,
    ]
    csv_lines = [
        ("a.csv", line_number, *line)
        for line_number, line in enumerate(incoming_lines, start=2)
    ]
    drift_df = profiles.compute_null_drift(
        lambda name: make_raw_df(spark, name, baseline_rows.get(name, [])),
        make_raw_df(spark, "source_csv_lines", csv_lines),
    )
    drift_by_column = {row[:2]: row[2:] for row in drift_df.collect()}
    assert drift_by_column["erp_loc_a101", "cid"] == (0.0, 0.0, False, 2, 0)
    assert drift_by_column["erp_loc_a101", "cntry"] == (0.0, 0.5, True, 2, 0)
    assert drift_by_column["erp_px_cat_g1v2", "id"] == (None, 0.0, False, 1, 0)
    assert drift_by_column["crm_sales_details", "sls_sales"] == (0.0, 0.0, True, 1, 2)
    assert drift_by_column["crm_cust_info", "cst_id"] == (None, None, True, 0, 0)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_gold_suite_detects_duplicate_and_orphan_keys(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    keys_by_table = {
        "dim_customers": [{"customer_key": key} for key in (1, 2, 2)],
        "dim_products": [{"product_key": key} for key in (1, 3, 3, 4, 4)],
        "fact_sales": [
            {"customer_key": customer_key, "product_key": product_key}
            for customer_key, product_key in [(1, 1), (9, 1), (1, 9), (None, None)]
        ],
    }

    def make_gold_df(name: str):
        rows = (
            [row.get(column) for column in GOLD[name]] for row in keys_by_table[name]
        )
        return create_literal_df(spark, rows, to_ddl(GOLD[name]))

    findings_table = StoredTable(spark, str(tmp_path), AUDIT["gold_findings"])
    assert set(
        collect_rows(
            suites.run_gold_suite(StoredStar(make_gold_df), findings_table, "run")
        )
    ) == {
        ("customer_key_unique", 3, 1, "fail"),
        ("product_key_unique", 5, 2, "fail"),
        ("fact_orphans", 4, 3, "fail"),
    }
    assert findings_table.read().count() == 6
