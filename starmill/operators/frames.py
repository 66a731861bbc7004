"""Utilities for composing DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without predicate pushdown, so they are evaluated only once.

    Spark pushes a regular filter below the projection, inlining a column's full expression
    at each reference. With several parsed dates, the generated method is too large for the
    JIT compiler and the scan runs ten times slower. A generator is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    temp_col = max(df.columns, key=len) + "_passes"
    return df.select("*", filter_generator.alias(temp_col)).drop(temp_col)


def repeat_rows(df: DataFrame, times: Column, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row a positive number of ``times``, in chunks to avoid one large array."""
    remaining = F.explode(F.sequence(times, F.lit(1), F.lit(-chunk_size)))
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_remaining", F.lit(chunk_size)))
    )
    return (
        df.withColumn("_remaining", remaining)
        .withColumn("_copy", copy_index)
        .select(*df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a catalog listing, that is read without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs can use idle cores.

    Results are returned in input order. If a job fails, the others run to completion
    before its error is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
