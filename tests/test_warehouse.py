"""End-to-end tests of a warehouse loaded from CSV files: catalog, checks, restarts and reset."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starmill import jobs
from starmill.analytics import customers, products, sales
from starmill.defaults import AS_OF
from starmill.definitions import build_sql_definition
from starmill.plans import exploration
from starmill.quality import audits
from starmill.schemas import LAYERS
from starmill.sources.tables import new_load_id
from starmill.warehouse import loads, queries
from starmill.warehouse.catalog import Warehouse, WarehouseError
from tests.comparison import assert_same_table, collect_rows, run_sql
from tests.samples import make_edge_case_tables, write_csv_files

# Analyses over the published tables, keyed by the name of the expected result.
ANALYSES = {
    "eda_key_measures": exploration.key_measures,
    "eda_top_products": exploration.top_products,
    "eda_top_customers": exploration.top_customers,
    "sales_dashboard_totals": sales.dashboard_totals,
    "shipping_performance": sales.shipping_performance,
    "customer_cohort_retention": customers.cohort_retention,
    "product_yearly_performance": products.yearly_performance,
    "top_products_per_country": products.top_per_country,
    "sales_price_outliers": audits.price_outliers,
}


def new_prefix() -> str:
    return f"test_{new_load_id()}_"


def assert_matches_delivery_sql(df, name: str, data_dir: str) -> None:
    assert_same_table(
        df.toArrow(), run_sql(build_sql_definition(f"delivered_{name}"), data_dir)
    )


def list_warehouse_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*"))


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    """Build a shared warehouse from the edge-case CSV files. Tests must not modify it."""
    base_dir = tmp_path_factory.mktemp("refreshed")
    prefix = new_prefix()
    source_dir = write_csv_files(
        base_dir / "delivery", make_edge_case_tables()["source_csv_lines"]
    )
    location = str(base_dir / "the shop's warehouse")
    jobs.run_full_refresh(spark, source_dir, location, AS_OF, prefix=prefix)
    return Warehouse(spark, location, prefix)


def test_catalog_queries_list_only_their_own_warehouse(spark, refreshed, empty_dir):
    spark.range(1).createOrReplaceTempView("somebody_elses_view")
    assert collect_rows(queries.eda_tables(spark, empty_dir)) == {
        (layer, name, "BASE TABLE"): 1
        for layer, tables in LAYERS.items()
        for name in tables
    }
    assert collect_rows(queries.eda_columns(spark, empty_dir)) == {
        (layer, name, column, position, data_type, "YES"): 1
        for layer, tables in LAYERS.items()
        for name, columns in tables.items()
        for position, (column, data_type) in enumerate(columns.items(), start=1)
    }


def test_temporary_warehouse_queries_leave_catalog_unchanged(
    spark, empty_dir, tmp_path
):
    databases_before = spark.catalog.listDatabases()
    assert queries.load_silver(spark, empty_dir).count() == 6
    with pytest.raises(AnalysisException):
        queries.warehouse_full_refresh(spark, str(tmp_path))
    assert spark.catalog.listDatabases() == databases_before


def test_missing_feed_aborts_load_before_any_write(spark, refreshed, tmp_path):
    (tmp_path / "LOC_A101.csv").write_text("CID,CNTRY\nK1,US\n")
    files_before = list_warehouse_files(refreshed)
    with pytest.raises(loads.MissingFeedsError, match="crm_sales_details"):
        jobs.run_bronze_load(
            spark, str(tmp_path), refreshed.location, prefix=refreshed.prefix
        )
    assert list_warehouse_files(refreshed) == files_before


def test_reused_load_id_skips_only_unchanged_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    paths = [str(tmp_path / "in"), str(tmp_path / "warehouse")]
    options = {"prefix": new_prefix(), "load_id": "night", "allow_missing": True}

    def load_and_count_rows() -> int:
        summary_df = jobs.run_bronze_load(spark, *paths, **options)
        return sum(row.loaded_rows for row in summary_df.collect())

    (tmp_path / "in" / "LOC_A101.csv").write_text("CID,CNTRY\nK1,US\n")
    assert load_and_count_rows() == load_and_count_rows() == 1
    (tmp_path / "in" / "LOC_A101.csv").write_text("CID,CNTRY\nK1,US\nK2,DE\n")
    assert load_and_count_rows() == 2
    assert len(list(tmp_path.glob("warehouse/bronze/erp_loc_a101/*night*"))) == 2


def test_rejects_prefix_used_by_another_warehouse(spark, refreshed, tmp_path):
    with pytest.raises(WarehouseError, match="elsewhere"):
        Warehouse(spark, str(tmp_path), refreshed.prefix)


def test_reset_refuses_to_drop_managed_table_by_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), new_prefix())
    spark.range(3).write.saveAsTable(warehouse.sql_name("gold", "notes"))
    with pytest.raises(WarehouseError, match="notes"):
        warehouse.reset()
    assert warehouse.table("gold", "notes").count() == 3


@pytest.mark.parametrize("partitions", [[], ["topic", "id"]])
def test_reset_with_drop_managed_drops_table_and_retains_files(
    spark, tmp_path, partitions
):
    warehouse = Warehouse(spark, str(tmp_path), new_prefix())
    notes_df = spark.range(3).selectExpr(
        "'text' AS note", "if(id > 0, 'a/b=\"c', NULL) topic", "id"
    )
    notes_df.write.saveAsTable(
        warehouse.sql_name("gold", "notes"), partitionBy=partitions
    )
    warehouse.reset(drop_managed=True)
    assert warehouse.list_tables().count() == 12
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/databases/gold/notes")
    ) == collect_rows(notes_df)
