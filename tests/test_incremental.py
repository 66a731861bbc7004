"""Tests for incremental merges: idempotency and edge cases not covered by a first delivery."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starmill.incremental.merges import (
    CustomerKeyMap,
    CustomerTable,
    ProductHistory,
    SalesTable,
)
from starmill.operators.frames import create_literal_df
from starmill.sources.delivery import feed_rows
from starmill.sources.extracts import delivery_lines, read_raw_tables
from tests.comparison import collect_rows
from tests.samples import make_raw_df, make_sales_row


@pytest.mark.parametrize("kind", [CustomerTable, ProductHistory, SalesTable])
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    delivery = feed_rows(delivery_lines(spark, awkward_dir), table.name)
    table.load(read_raw_tables(spark, awkward_dir)(table.name), "extract")
    table.merge(delivery, "delivery")
    after_first_merge = collect_rows(table.cleaned())

    reopened = kind(spark, str(tmp_path))
    reopened.merge(delivery, "again")
    assert collect_rows(reopened.cleaned()) == after_first_merge


def test_customer_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    key_map = CustomerKeyMap(spark, str(tmp_path))
    loads = {"first": [30, 20, 20, None], "second": [40, 10, 30], "again": [40, 10, 30]}
    for load_id, customer_ids in loads.items():
        key_map.extend(
            create_literal_df(spark, zip(customer_ids), "cst_id bigint"), load_id
        )
    assert sorted(key_map.read("second").collect()) == [
        (10, 3, True),
        (20, 1, False),
        (30, 2, False),
        (40, 4, True),
    ]


def test_only_changed_customers_are_written(spark, tmp_path):
    def make_batch(*rows):
        raw_rows = [
            (cst_id, "K", name, "Lee", "M", "F", day) for cst_id, name, day in rows
        ]
        return make_raw_df(spark, "crm_cust_info", raw_rows)

    old, new = date(2020, 1, 1), date(2021, 1, 1)
    customers = CustomerTable(spark, str(tmp_path))
    customers.merge(
        make_batch(*((i, "Ana", new) for i in (1, 2, 3, 4)), (5, "Ana", None)), "first"
    )
    changes = [
        (1, " Ana", new),
        (2, None, new),
        (3, "Bo", old),
        (4, "Bo", None),
        (5, "Bo", None),
    ]
    customers.merge(make_batch(*changes, (6, "Bo", old)), "second")

    merged = customers.read("second").select("cst_id", "cst_firstname", "change_type")
    assert sorted(collect_rows(merged).elements()) == [
        (1, "Ana", "unchanged"),
        (2, None, "updated"),
        (3, "Ana", "unchanged"),
        (4, "Ana", "unchanged"),
        (5, "Bo", "updated"),
        (6, "Bo", "inserted"),
    ]
    assert spark.read.parquet(customers.table.current()[-1].path).count() == 3


def test_reassigning_versions_reopens_or_clears_previous_product_history(
    spark, tmp_path
):
    def make_batch(*rows):
        raw_rows = [
            (prd_id, f"AA-BB-{key}", "Mug", 1, "M", datetime(year, 1, 1), None)
            for prd_id, key, year in rows
        ]
        return make_raw_df(spark, "crm_prd_info", raw_rows)

    history = ProductHistory(spark, str(tmp_path))
    initial = [
        (1, "A", 2020),
        (2, "A", 2021),
        (3, "B", 2022),
        (None, "C", 2019),
        (5, "D", 2020),
    ]
    history.load(make_batch(*initial), "first")
    history.merge(
        make_batch((2, "C", 2021), (3, "C", 2022), (None, "D", 2023)), "second"
    )

    merged = history.read("second").select(
        "prd_id", "prd_key", "prd_end_dt", "is_delivered"
    )
    assert set(collect_rows(merged)) == {
        (1, "A", None, False),
        (None, "C", date(2020, 12, 31), False),
        (2, "C", date(2021, 12, 31), True),
        (3, "C", None, True),
        (5, "D", None, False),
    }
    assert (
        spark.read.parquet(history.table.current()[-1].path)
        .filter("prd_key = 'D'")
        .isEmpty()
    )


def test_merge_keeps_latest_order_correction(spark, tmp_path):
    def make_batch(*orders):
        raw_rows = [make_sales_row(order, price=price) for order, price in orders]
        return make_raw_df(spark, "crm_sales_details", raw_rows)

    sales = SalesTable(spark, str(tmp_path))
    sales.load(make_batch(("SO1", 1), ("SO1", 1), (" SO1", 1), (None, 1)), "first")
    sales.merge(make_batch(("so1 ", 2), ("SO2", 2), (None, 2)), "second")
    sales.merge(make_batch(("So1", 3), ("So1", 3)), "third")
    assert collect_rows(
        sales.read("third").select("sls_ord_num", "sls_price", "is_delivered")
    ) == {
        (" SO1", 1, False): 1,
        (None, 1, False): 1,
        ("SO2", 2, False): 1,
        ("So1", 3, True): 2,
    }
