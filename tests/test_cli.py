"""Test the CLI end to end, from an empty directory to query results. The customer is synthetic."""

from __future__ import annotations

import pytest

from starmill import cli

DELIVERY = {
    "cust_info.csv": "1,KN00000001,Ana,Lee,M,F,2020-01-01",
    "prd_info.csv": "1,AA-BB-P1,Tent,100,M,2020-01-01,",
    "sales_details.csv": "SO1,P1,1,20240105,20240106,20240110,,3,1111",
    "CUST_AZ12.csv": "ERXKN00000001,1990-05-05,F",
    "LOC_A101.csv": "KN-00000001,DE",
    "PX_CAT_G1V2.csv": "AA_BB,Shelter,Tents,No",
}


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


def test_step_by_step_load(run, tmp_path):
    source_dir = tmp_path / "delivery"
    source_dir.mkdir()
    warehouse_args = [tmp_path / "warehouse", "--prefix", "cli_"]
    run("sql", *warehouse_args, "SELECT 1", status=1)
    run("refresh", tmp_path / "nowhere", *warehouse_args, status=1)
    assert not warehouse_args[0].exists()
    assert "crm_sales_details" in run("init", *warehouse_args)
    run("refresh", source_dir, *warehouse_args, status=1)
    run("check", *warehouse_args, status=1)

    for name, line in DELIVERY.items():
        (source_dir / name).write_text(f"header\n{line}\n")
    run("load-bronze", source_dir, *warehouse_args)
    run("load-silver", *warehouse_args, "--as-of", "2025-04-01")
    run("publish-gold", *warehouse_args, "--as-of", "2025-04-01")
    check_output = run("check", *warehouse_args)
    assert (check_output.count("pass"), check_output.count("review")) == (14, 5)
    report = run(
        "sql", *warehouse_args, "SELECT age, total_sales FROM cli_gold.report_customers"
    )
    assert "|35 |3333 " in report

    def query_total_sales() -> str:
        return run(
            "sql", *warehouse_args, "SELECT total_sales FROM cli_gold.report_customers"
        )

    def merge_and_query_total_sales(order: str, amount: int) -> str:
        batch_dir = tmp_path / f"{order}-{amount}"
        batch_dir.mkdir()
        (batch_dir / "sales_details.csv").write_text(
            f"header\n{order},P1,1,20240105,,,,1,{amount}\n"
        )
        run("merge", batch_dir, *warehouse_args)
        return query_total_sales()

    assert "|3340 " in merge_and_query_total_sales("SO2", 7)
    assert "|107 " in merge_and_query_total_sales("SO1", 100)
    run("publish-gold", *warehouse_args)
    assert "|107 " in query_total_sales()
    run("load-bronze", source_dir, *warehouse_args)
    assert "|3334 " in merge_and_query_total_sales("SO3", 1)

    superseded = run("superseded", *warehouse_args)
    assert (
        "bronze/crm_cust_info/000000001" in superseded
        and superseded.count("/merged/") == 1
    )
    assert "|sales_details.csv|1 " in run(
        "ingest-sales", source_dir, tmp_path / "ingest"
    )
    assert "gold" not in run("init", *warehouse_args, "--reset", "--drop-managed")


def test_lists_builtin_queries_and_writes_query_output(spark, run, small_dir, tmp_path):
    assert "product_category_prediction" in run("queries")
    run("query", "eda_order_date_range", small_dir, "--output", tmp_path / "range")
    assert spark.read.parquet(str(tmp_path / "range")).count() == 1
