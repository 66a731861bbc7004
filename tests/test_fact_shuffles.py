"""Tests that jobs writing the sales fact shuffle order lines once, even without broadcast joins."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from starmill.registry import discover_queries
from starmill.schemas import GOLD

JOBS = [
    "warehouse_refresh_restart",
    "eda_columns",
    "eda_tables",
    "publish_gold",
    "stream_fact_sales",
]


@pytest.mark.parametrize("name", JOBS)
def test_fact_and_each_dimension_are_shuffled_once(
    shuffling_spark, small_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        # Skip the quality checks' intermediate table of orphan rows, which has the fact's columns.
        if writer._df.columns == list(GOLD["fact_sales"]) and not path.endswith(
            "/rows"
        ):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    discover_queries()[name](shuffling_spark, small_dir)
    assert {plan.count("Exchange") for plan in plans} == {3}
    assert not any("Sort" in plan for plan in plans)
