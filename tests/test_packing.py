"""Tests that bit-packing order lines is lossless and reduces shuffle size."""

from __future__ import annotations

import pytest

from starmill.operators.packing import pack_columns, unpack_columns
from starmill.plans.gold import build_fact, fact_lines
from starmill.schemas import GOLD
from tests.comparison import collect_rows
from tests.volumes import generate_synthetic_star, measure_max_shuffle_bytes

BIT_WIDTHS = {"day": 24, "small": 8, "large": 32}


def make_combinations_df(spark, **values_by_column: str):
    df = spark.range(1)
    for name, sql_literals in values_by_column.items():
        df = df.selectExpr("*", f"explode(array({sql_literals}, NULL)) AS {name}")
    return df.drop("id")


def test_pack_unpack_round_trip_is_lossless(spark):
    df = make_combinations_df(
        spark,
        large=f"{-(2**63)}L, -1, 0, {2**31}, {2**32}, {2**63 - 1}L",
        small=f"{-(2**31)}, -1, 0, 255, 256, {2**31 - 1}",
        day="DATE '0001-01-01', DATE '1969-12-31', DATE '2024-02-29', DATE '9999-12-31'",
    )
    unpacked = unpack_columns(pack_columns(df, BIT_WIDTHS).repartition(2), BIT_WIDTHS)
    assert unpacked.dtypes == df.dtypes
    assert collect_rows(unpacked) == collect_rows(df)


def test_pack_columns_rejects_more_than_64_bits(spark):
    with pytest.raises(ValueError, match="64 bits"):
        pack_columns(
            spark.range(1).selectExpr("id", "id AS other"), {"id": 33, "other": 32}
        )


def test_fact_preserves_extreme_and_inconsistent_measures(shuffling_spark):
    sales, customers, products = generate_synthetic_star(shuffling_spark, 2)
    measures = make_combinations_df(
        shuffling_spark,
        sls_sales=f"{-(2**63)}L, -6, 0, 6, {2**63 - 1}L",
        sls_quantity=f"{-(2**31)}, -2, 0, 2, {2**31 - 1}",
        sls_price=f"{-(2**63)}L, 0, 3, 65536, {2**63 - 1}L",
    )
    sales = sales.drop(*measures.columns).crossJoin(measures)
    columns = [name for name in GOLD["fact_sales"] if not name.endswith("_key")]
    fact = build_fact(sales, customers, products)
    assert fact.dtypes == list(GOLD["fact_sales"].items())
    assert collect_rows(fact.select(*columns)) == collect_rows(
        fact_lines(sales).select(*columns)
    )


def test_packing_reduces_fact_shuffle_bytes(shuffling_spark):
    sales, customers, products = generate_synthetic_star(shuffling_spark)
    baseline_bytes = measure_max_shuffle_bytes(
        fact_lines(sales).repartition(8, "_customer_id")
    )
    assert (
        measure_max_shuffle_bytes(build_fact(sales, customers, products))
        < 0.85 * baseline_bytes
    )
