"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmill.session import get_checkpoint_folder
from starmill.sources.folders import Folder

# A callable that materializes a DataFrame and returns a scan of the result.
Stage = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute the DataFrame once, write it as Parquet and return a scan of that table.

    This truncates the lineage. The table survives executor loss and its size is cheap to estimate.
    ``compression`` overrides the session's compression codec.
    """
    return _write_and_read_back(
        rows, create_temp_folder(rows.sparkSession), compression
    )


def materialize_with_cleanup(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Materialize ``rows`` and return the table with a callback to delete it after its last use."""
    folder, cleanup = _checkpoint_root(rows.sparkSession).create_temporary()
    return _write_and_read_back(rows, folder.path), cleanup


@contextmanager
def short_lived_tables() -> Iterator[Stage]:
    """Yield a ``materialize`` variant whose tables are deleted on exit, for long-running jobs."""
    with ExitStack() as stack:

        def stage(rows: DataFrame) -> DataFrame:
            staged_df, cleanup = materialize_with_cleanup(rows)
            stack.callback(cleanup)
            return staged_df

        yield stage


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder that is accessible to all executors and deleted when the application ends."""
    folder, _ = _checkpoint_root(spark).create_temporary()
    return folder.path


def _write_and_read_back(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    writer = (
        rows.write.option("compression", compression) if compression else rows.write
    )
    writer.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _checkpoint_root(spark: SparkSession) -> Folder:
    return Folder(spark, get_checkpoint_folder(spark))
