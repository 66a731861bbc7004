"""A temporary warehouse for running jobs in isolation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from starmill.operators.staging import create_temp_folder
from starmill.schemas import LAYERS
from starmill.sources.tables import new_load_id
from starmill.warehouse.catalog import Warehouse


class TemporaryWarehouse(Warehouse):
    """A new warehouse in the shared checkpoint folder, dropped from the catalog on context exit.

    Its files are kept until the application ends, so its DataFrames remain readable.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, create_temp_folder(spark), prefix=f"trial_{new_load_id()}_"
        )

    def __enter__(self) -> TemporaryWarehouse:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for layer in LAYERS:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.prefix}{layer} CASCADE")

    @contextmanager
    def filling(self) -> Iterator[TemporaryWarehouse]:
        """Yield the warehouse, dropping it from the catalog only if the block raises."""
        with ExitStack() as cleanup_stack:
            yield cleanup_stack.enter_context(self)
            cleanup_stack.pop_all()
