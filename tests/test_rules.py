"""Test cleaning and reporting rules against hand-calculated results. All people are fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmill.defaults import AS_OF
from starmill.functions.dates import date_from_int, months_crossed, years_crossed
from starmill.functions.numbers import int_div, mean_ratio_in_tenths
from starmill.functions.text import full_name, has_leading_space, match_key
from starmill.operators.frames import create_literal_df
from starmill.plans import queries, reports, silver
from tests.comparison import collect_rows
from tests.samples import make_raw_df, make_sales_row, write_extracts

# Maps each rule to its argument types and its {arguments: expected value} test cases.
RULE_CASES = {
    int_div: (
        "bigint int",
        {(7, 2): 3, (-7, 2): -3, (7, -2): -3, (7, 0): None, (None, 2): None},
    ),
    match_key: (
        "string",
        {("ab ",): "AB", (" ab",): " AB", ("ab\t",): "AB\t", (None,): None},
    ),
    has_leading_space: (
        "string",
        {(" A",): True, ("A ",): False, ("  ",): False, ("\tA",): False},
    ),
    full_name: (
        "string string",
        {("A", "B"): "A B", (None, "B"): " B", (None, None): " "},
    ),
    months_crossed: (
        "date date",
        {
            (date(2024, 1, 31), date(2024, 2, 1)): 1,
            (date(2023, 1, 1), date(2023, 12, 31)): 11,
        },
    ),
    years_crossed: ("date date", {(date(2024, 12, 31), date(2025, 1, 1)): 1}),
    reports.age_group: (
        "int",
        {
            (19,): "under 20",
            (20,): "20-29",
            (49,): "40-49",
            (50,): "above 50",
            (None,): "above 50",
        },
    ),
    reports.customer_segment: (
        "int bigint",
        {
            (12, 5001): "VIP",
            (12, 5000): "Regular",
            (11, 9999): "New",
            (12, None): "New",
        },
    ),
    reports.product_segment: (
        "bigint",
        {
            (9999,): "Low-Performer",
            (10000,): "Mid-Performer",
            (49000,): "Mid-Performer",
            (49001,): "Low-Performer",
            (50000,): "Low-Performer",
            (50001,): "High-Performer",
            (None,): "Low-Performer",
        },
    ),
}

# Maps raw (amount, quantity, price) to the expected cleaned (amount, price).
REPAIR_CASES = {
    (50, 2, 25): (50, 25),
    (None, 2, 25): (50, 25),
    (0, 2, 25): (50, 25),
    (-50, 2, 25): (50, 25),
    (51, 2, 25): (50, 25),
    (50, 2, -25): (50, 25),
    (None, 2, -25): (-50, 25),
    (50, 2, 0): (0, 25),
    (51, 2, None): (51, 25),
    (-7, 2, None): (None, -3),
    (None, 2, None): (None, None),
    (50, None, 25): (50, 25),
    (50, 0, None): (50, None),
    (1, 4, -(2**31)): (-(2**33), 2**31),
    (-(2**31), -1, 0): (0, 2**31),
}


@pytest.mark.parametrize("rule", RULE_CASES)
def test_rule_returns_expected_values(spark, rule):
    arg_types, cases = RULE_CASES[rule]
    schema = ", ".join(
        f"argument_{i} {data_type}" for i, data_type in enumerate(arg_types.split())
    )
    input_df = create_literal_df(spark, cases, schema)
    results = input_df.select("*", rule(*map(F.col, input_df.columns))).collect()
    assert {row[:-1]: row[-1] for row in results} == cases


def test_integer_date_parsing_matches_python_dates(spark):
    def parse_expected_date(value: int) -> date | None:
        try:
            parsed_date = date(value // 10000, value // 100 % 100, value % 100)
        except ValueError:
            return None
        return parsed_date if parsed_date.year >= 1000 else None

    years = (-2024, 0, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000)
    raw_dates = [
        year * 10000 + month_day for year in years for month_day in range(1400)
    ]
    raw_dates += [2**31 - 1, -(2**31)]
    parsed_df = create_literal_df(spark, zip(raw_dates), "raw int").select(
        "raw", date_from_int(F.col("raw"))
    )
    assert dict(parsed_df.collect()) == {
        value: parse_expected_date(value) for value in raw_dates
    }


def test_amounts_and_prices_are_repaired_from_raw_values(spark):
    raw_df = make_raw_df(
        spark,
        "crm_sales_details",
        [make_sales_row()[:6] + measures for measures in REPAIR_CASES],
    )
    cleaned_rows = silver.clean_sales(raw_df).select("sls_sales", "sls_price").collect()
    assert [tuple(row) for row in cleaned_rows] == list(REPAIR_CASES.values())


def test_customer_deduplication_keeps_latest_record_and_breaks_ties(spark):
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    records = [
        (1, "K1", "Old", "Lee", "M", "M", january),
        (1, "K1", " Ana ", "Lee\t", " s", "Male", february),
        (1, "K1", "Undated", "Lee", "M", "M", None),
        (2, None, "Keyless", "Li", "M", "F", january),
        (2, "K2", "Bo", None, None, " f", january),
        (None, "K3", "Nobody", "Li", "M", "F", february),
    ]
    assert set(
        collect_rows(
            silver.clean_customers(make_raw_df(spark, "crm_cust_info", records))
        )
    ) == {
        (1, "K1", "Ana", "Lee\t", "Single", "unknown", february),
        (2, "K2", "Bo", None, "unknown", "Female", january),
    }


def test_product_version_ends_day_before_next_version_with_same_full_key(spark):
    versions = [
        (
            1,
            "AA-BB-X1",
            " Mug",
            None,
            "m ",
            datetime(2011, 7, 1, 9),
            datetime(2001, 1, 1),
        ),
        (2, "aa-bb-x1 ", "Mug", -1, "?", datetime(2012, 7, 1), datetime(2013, 1, 1)),
        (3, "CC-DD-X1", "Cup", 3, "S", datetime(2011, 9, 1), None),
    ]
    assert set(
        collect_rows(
            silver.clean_products(make_raw_df(spark, "crm_prd_info", versions))
        )
    ) == {
        (1, "AA_BB", "X1", "Mug", 0, "Mountain", date(2011, 7, 1), date(2012, 6, 30)),
        (2, "aa_bb", "x1 ", "Mug", -1, "unknown", date(2012, 7, 1), None),
        (3, "CC_DD", "X1", "Cup", 3, "Other sales", date(2011, 9, 1), None),
    }


def test_erp_demographics_are_standardized(spark):
    demographics = [
        ("XYZKN00011000", date(1924, 12, 31), " female "),
        ("KN00011000   ", date(1925, 1, 1), "m"),
        ("ERX123", AS_OF, " "),
        (None, date(2025, 4, 2), None),
    ]
    cleaned_df = silver.clean_demographics(
        make_raw_df(spark, "erp_cust_az12", demographics), AS_OF
    )
    assert set(collect_rows(cleaned_df)) == {
        ("KN00011000", None, "Female"),
        ("KN00011000   ", date(1925, 1, 1), "Male"),
        ("ERX123", AS_OF, "unknown"),
        (None, None, "unknown"),
    }


def test_reports_for_single_customer_and_product(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        crm_cust_info=[(1, "KN00000001", "Ana", "Lee", "M", "F", None)],
        erp_cust_az12=[("ERXKN00000001", date(1964, 12, 31), "F")],
        crm_prd_info=[(1, "AA-BB-P1", "Tent", 100, "M", datetime(2010, 1, 1), None)],
        erp_px_cat_g1v2=[("AA_BB", "Shelter", "Tents", "No")],
        crm_sales_details=[
            make_sales_row("SO1", day=20120131, quantity=3, price=1000),
            make_sales_row("SO1", day=20120131, price=1000),
            make_sales_row("SO2", day=20130101, price=1001),
        ],
    )
    as_of = date(2014, 2, 1)
    last_order_date = date(2013, 1, 1)
    (customer,) = queries.report_customers(spark, data_dir, as_of).collect()
    assert customer[:7] == (1, "KN00000001", "Ana Lee", 50, "above 50", "VIP", 13)
    assert customer[7:] == (3, 5001, 5, 3, last_order_date, 12, 1667, 416)
    (product,) = queries.report_products(spark, data_dir, as_of).collect()
    assert product[:5] == (1, "Tent", "Shelter", "Tents", "Low-Performer")
    assert product[5:] == (
        2,
        5001,
        4701,
        5,
        1,
        1000.3,
        last_order_date,
        12,
        13,
        2500,
        416,
    )


def test_mean_unit_price_is_rounded_once_half_away_from_zero(spark):
    cases = [
        (1, [(1, 20)]),
        (-1, [(1, -20)]),
        (0, [(100_000_000, 2_000_000_001)]),
        (3, [(1, 3)] * 3 + [(0, 1)]),
        (102, [(203, 20), (5, 0), (None, 1), (5, None)]),
        (10 * 2**55, [(2**55, 1)] * 2),
        (None, [(5, 0)]),
    ]
    rows = [
        (expected, *line) for expected, order_lines in cases for line in order_lines
    ]
    means_df = (
        create_literal_df(spark, rows, "expected bigint, amount bigint, quantity int")
        .groupBy("expected")
        .agg(mean_ratio_in_tenths(F.col("amount"), F.col("quantity")))
    )
    assert dict(means_df.collect()) == {expected: expected for expected, _ in cases}


def test_duplicate_customer_locations_multiply_revenue_through_join_fanout(
    spark, tmp_path
):
    data_dir = write_extracts(
        tmp_path,
        crm_cust_info=[(1, "K1", "Ana", "Lee", "M", "F", None)],
        erp_loc_a101=[("K-1", "US")] * 2345,
        crm_sales_details=[
            make_sales_row(customer=1, price=10),
            make_sales_row(customer=2, price=1),
        ],
    )
    assert collect_rows(queries.eda_revenue_by_category(spark, data_dir)) == {
        (None, 23451): 1
    }
