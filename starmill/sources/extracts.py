"""Readers for Parquet extracts, stored as one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import BRONZE, DELIVERY_LINES, Columns, Layer, to_ddl

DELIVERY_TABLE = "source_csv_lines"


def read_raw_tables(spark: SparkSession, data_dir: str) -> Layer:
    """Return the six typed, raw CRM and ERP tables in ``data_dir`` as a bronze layer."""
    return cache(lambda table: _read_extract(spark, data_dir, table, BRONZE[table]))


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next delivery from ``data_dir``, with one row per CSV line."""
    return _read_extract(spark, data_dir, DELIVERY_TABLE, DELIVERY_LINES)


def get_extract_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet extract."""
    return f"{data_dir}/{table}.parquet"


def _read_extract(
    spark: SparkSession, data_dir: str, table: str, columns: Columns
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(get_extract_path(data_dir, table))
