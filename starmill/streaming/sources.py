"""Streaming sources for Parquet landing folders."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.staging import create_temp_folder
from starmill.schemas import Columns, to_ddl


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    columns: Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def replay_as_stream(
    spark: SparkSession, path: str, columns: Columns, num_batches: int
) -> DataFrame:
    """Replay a Parquet table unchanged in about ``num_batches`` micro-batches for a backfill.

    A file source can split batches only at file boundaries, so a table with too few files is
    first copied, without a shuffle, into enough files for each batch to use all cores.
    """
    reader = spark.read.schema(to_ddl(columns))
    df = reader.parquet(path)
    if len(df.inputFiles()) <= num_batches:
        path = f"{create_temp_folder(spark)}/landing"
        target_file_count = num_batches * spark.sparkContext.defaultParallelism
        df.write.option(
            "maxRecordsPerFile", ceil(df.count() / target_file_count)
        ).parquet(path)
        df = reader.parquet(path)
    return read_landing_stream(
        spark, path, columns, ceil(len(df.inputFiles()) / num_batches)
    )
