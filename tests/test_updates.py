"""Test warehouse merges and partial reloads. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import json
from itertools import count
from pathlib import Path

import pytest

from starmill import jobs
from starmill.defaults import AS_OF
from starmill.incremental.merges import SalesTable
from starmill.schemas import GOLD
from starmill.sources.delivery import DeliveryError
from starmill.sources.tables import new_load_id
from starmill.warehouse.catalog import Warehouse, WarehouseError
from tests.comparison import collect_rows

FIRST_DELIVERY = {
    "cust_info": ["5,KN00000005,Ana,Lee,M,F,2020-01-01"],
    "prd_info": ["1,AA-BB-P1,Tent,100,M,2020-01-01,"],
    "sales_details": ["SO1,P1,5,20240105,20240106,20240110,30,3,10", "damaged"],
    "sales_details_2025-03": ["SO2,P1,5,20250305,20250306,20250310,50,1,50"],
    "CUST_AZ12": ["ERXKN00000005,1990-05-05,F"],
    "LOC_A101": ["KN-00000005,DE"],
    "PX_CAT_G1V2": ["AA_BB,Shelter,Tents,No"],
}


class WarehouseHarness:
    """Run jobs on a preloaded warehouse, using a new prefix each time to simulate a new session."""

    def __init__(self, spark, base_dir: Path):
        self._spark = spark
        self._folder = base_dir
        self._deliveries = count()
        self.load(jobs.run_full_refresh, FIRST_DELIVERY)

    def load(self, job, source: dict[str, list[str]] | str, *args, **kwargs):
        source_dir = source if isinstance(source, str) else self.deliver(source)
        return self.run(job, *args, AS_OF, before=[source_dir], **kwargs)

    def deliver(self, files: dict[str, list[str]]) -> str:
        delivery_dir = self._folder / f"delivery-{next(self._deliveries)}"
        delivery_dir.mkdir()
        for name, lines in files.items():
            (delivery_dir / f"{name}.csv").write_text("\n".join(["header", *lines]))
        return str(delivery_dir)

    def run(self, job, *args, before=(), **kwargs):
        location = str(self._folder / "warehouse")
        prefix = f"shop_{new_load_id()}_"
        return job(self._spark, *before, location, *args, prefix=prefix, **kwargs)

    def open(self) -> Warehouse:
        return self.run(Warehouse.existing)

    def files(self) -> set[Path]:
        return set((self._folder / "warehouse").rglob("*"))


@pytest.fixture
def shop(spark, tmp_path) -> WarehouseHarness:
    return WarehouseHarness(spark, tmp_path)


def get_failed_checks(results_df) -> dict[str, int]:
    return {
        row.check_name: row.findings
        for row in results_df.collect()
        if row.status == "fail"
    }


def test_failed_merge_blocks_other_loads_until_resumed(shop, monkeypatch):
    source_dir = shop.deliver(
        {
            "cust_info": ["2,KN00000002,Bo,Li,S,M,2025-01-01"],
            "sales_details": [
                "SO3,P1,2,20250105,20250106,20250110,7,1,7",
                "also damaged",
            ],
        }
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SalesTable, "merge", lambda *_: 1 / 0)
        shop.load(jobs.run_incremental_refresh, source_dir, load_id="night")

    files_before = shop.files()
    with pytest.raises(WarehouseError, match="night.* is unfinished"):
        shop.load(jobs.run_incremental_refresh, {"LOC_A101": ["KN-00000005,US"]})
    with pytest.raises(WarehouseError, match="unfinished"):
        shop.run(jobs.run_gold_publish, AS_OF)
    for job in (jobs.run_full_refresh, jobs.run_incremental_refresh):
        with pytest.raises(DeliveryError, match="late_sales_details.csv"):
            shop.load(job, {**FIRST_DELIVERY, "late_sales_details": []})
    assert shop.files() == files_before

    shop.load(jobs.run_incremental_refresh, source_dir, load_id="night")
    warehouse = shop.open()
    sales_df = warehouse.star().sales("customer_key", "customer_id", "sales_amount")
    assert set(collect_rows(sales_df)) == {(1, 2, 7), (2, 5, 30), (2, 5, 50)}
    rejected_df = warehouse.stored("audit", "rejected_lines").read()
    assert collect_rows(rejected_df.select("line_text")) == {
        ("damaged",): 1,
        ("also damaged",): 1,
    }


def test_merged_invalid_rows_fail_checks_and_results_are_retained_per_load(shop):
    invalid_files = {
        "prd_info": ["2,AA-BB-P2,Cot,-4,M,2021-01-01,"],
        "sales_details": ["SO3,P2,5,20250105,20250104,0,7,0,7"],
    }
    shop.load(jobs.run_incremental_refresh, invalid_files)
    expected_failures = {
        "product_cost": 1,
        "sales_date_order": 1,
        "raw_due_date": 1,
        "sales_consistency": 1,
    }
    assert get_failed_checks(shop.run(jobs.run_checks, AS_OF)) == expected_failures

    corrected_files = {"sales_details": ["SO3,P2,5,20250105,,20250109,7,1,7"]}
    shop.load(jobs.run_incremental_refresh, corrected_files)
    history_df = shop.run(jobs.list_check_history)
    assert history_df.count() == 3 * 19
    assert [
        get_failed_checks(history_df.filter(f"load_no = {load_no}"))
        for load_no in (1, 2, 3)
    ] == [
        {},
        expected_failures,
        {"product_cost": 1},
    ]
    warehouse = shop.open()
    check_id = history_df.filter("load_no = 2").first().check_id
    stored_findings = dict(
        warehouse.stored("audit", "silver_findings").read_load(check_id).collect()
    )
    assert (
        json.loads(stored_findings["sales_date_order"])["sls_ship_dt"] == "2025-01-04"
    )
    assert not [path for path in warehouse.superseded() if "findings" in path]
    assert len(list(warehouse.stored("gold", "dim_customers").writes())) == 2


def test_reload_invalidates_only_downstream_tables_and_preserves_reader_snapshots(shop):
    star_snapshot = shop.open().star()
    published_before = shop.open().published_gold()
    product_files = {
        "prd_info": [
            "7,AA-BB-P0,Cot,5,M,2019-01-01,",
            "1,AA-BB-P1,Dome,9,M,2020-01-01,",
        ]
    }
    status_df = shop.load(jobs.run_feed_reload, product_files, ["crm_prd_info"])
    assert dict(status_df.collect()) == {name: name != "dim_customers" for name in GOLD}
    assert get_failed_checks(shop.run(jobs.run_checks, AS_OF)) == {"gold_is_current": 4}

    shop.run(jobs.run_gold_publish, AS_OF, only_outdated=True)
    warehouse = shop.open()
    columns = ("product_key", "product_name")
    assert (
        warehouse.published_gold()["dim_customers"] == published_before["dim_customers"]
    )
    assert collect_rows(warehouse.star().sales(*columns)) == {(2, "Dome"): 2}
    assert collect_rows(star_snapshot.sales(*columns)) == {(1, "Tent"): 2}

    files_before = shop.files()
    shop.run(jobs.run_gold_publish, AS_OF, only_outdated=True)
    assert not any(row.is_outdated for row in shop.run(jobs.list_outdated).collect())
    assert shop.run(jobs.run_exploration, ["eda_top_products"]).collect() == [
        ("eda_top_products", 1, "product_name", "Dome"),
        ("eda_top_products", 1, "total_revenue", "80"),
    ]
    assert shop.files() == files_before
