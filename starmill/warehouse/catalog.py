"""A file-based warehouse with its three layers registered in the Spark catalog."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table

from starmill.operators.frames import map_concurrently, create_literal_df
from starmill.operators.staging import create_temp_folder
from starmill.plans.star import Star, StoredStar
from starmill.schemas import AUDIT, GOLD, LAYERS, Layer, to_ddl
from starmill.sources.folders import Folder
from starmill.sources.journals import Journal
from starmill.sources.tables import StoredTable, new_load_id

log = logging.getLogger(__name__)

# Table schemas, keyed by the warehouse folder that holds the tables.
_SCHEMAS_BY_LAYER = {**LAYERS, "audit": AUDIT}

# Audit tables whose writes never expire, so that each load's findings can be reviewed.
_PER_LOAD_TABLES = ("silver_findings", "gold_findings")

# Separates the layer's full load ID from the reload ID when a table is reloaded on its own.
_RELOAD_SEPARATOR = "_then_"


class PublishedObject(NamedTuple):
    """The folder of a gold table version and the versions of its upstream silver tables."""

    folder: str
    sources: dict[str, str]


class WarehouseError(RuntimeError):
    """Raised when the warehouse's state does not allow the requested operation."""


class Warehouse:
    """Bronze, silver and gold tables under ``location``, queryable as ``<prefix><layer>.<table>``.

    All state is stored under ``location``, so any session can open the warehouse, with or
    without a metastore. Opening it creates any missing databases and bronze and silver
    tables, but never changes a registered table's location. A ``prefix`` lets several
    warehouses share one catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        if not re.fullmatch(r"([a-z][a-z0-9_]*)?", prefix):
            raise ValueError(f"A prefix must be a lower-case SQL name, not {prefix!r}.")
        self.spark = spark
        self.location = Folder(spark, location).qualified()
        self.prefix = prefix
        for layer in LAYERS:
            self._create_database(layer)
        self._create_tables()

    @classmethod
    def existing(
        cls, spark: SparkSession, location: str, prefix: str = ""
    ) -> Warehouse:
        """Open an existing warehouse, failing on a mistyped path instead of creating a new one."""
        if not Folder(spark, location).holds("bronze"):
            raise WarehouseError(f"There is no warehouse at {location}.")
        return cls(spark, location, prefix)

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.sql_name(layer, name))

    def layer(self, layer: str) -> Layer:
        """Return a function that reads a layer's catalog tables by name."""
        return partial(self.table, layer)

    def star(self) -> Star:
        """Return the published star schema for analysis; see ``pinned_gold``."""
        return StoredStar(self.pinned_gold())

    def pinned_gold(self) -> Layer:
        """Return a consistent snapshot of the five gold tables, unaffected by later publications.

        The catalog is updated one table at a time, so a query by table name during a
        publication could join a new fact table to an old dimension. The snapshot prevents this.
        """
        manifest = self.published_gold()
        if not manifest:
            raise WarehouseError("Gold has not been published yet.")
        return cache(lambda name: self.read_gold(name, manifest[name]))

    def published_gold(self) -> dict[str, PublishedObject]:
        """Return the five published gold table versions, if any. They share the same surrogate keys."""
        manifest = json.loads(self._publications().last_note() or "{}")
        return {name: PublishedObject(*fields) for name, fields in manifest.items()}

    def read_gold(self, name: str, version: PublishedObject) -> DataFrame:
        """Read a specific version of a gold table."""
        return self.spark.read.schema(to_ddl(GOLD[name])).parquet(
            self._gold_path(name, version)
        )

    def sql_name(self, layer: str, name: str) -> str:
        """Return a table's qualified SQL name."""
        return f"{self.prefix}{layer}.`{name}`"

    def stored(self, layer: str, name: str) -> StoredTable:
        """Return the underlying storage for a bronze, silver, gold or ``audit`` table."""
        return StoredTable(
            self.spark,
            f"{self.location}/{layer}/{name}",
            _SCHEMAS_BY_LAYER[layer][name],
        )

    def store(
        self, layer: str, name: str, build_df: Callable[[], DataFrame], load_id: str
    ) -> None:
        """Overwrite a stored table, unless its latest write is already from this load."""
        table = self.stored(layer, name)
        if table.last_load() != load_id:
            table.replace(build_df(), load_id)

    def publish(self, layer: str, names: Iterable[str] | None = None) -> None:
        """Point the catalog at the current data for a whole layer, or only the named tables."""
        paths = self._paths(layer, LAYERS[layer] if names is None else names)
        map_concurrently(
            self.spark, lambda name: self._point(layer, name, paths[name]), paths
        )

    def publish_gold(
        self, manifest: Mapping[str, PublishedObject], load_id: str
    ) -> None:
        """Atomically commit the manifest of five gold table versions, then update the catalog."""
        if manifest != self.published_gold():
            self._publications().record(load_id, json.dumps(manifest, sort_keys=True))
        self.publish("gold")

    def mount_bronze(self, name: str, path: str) -> None:
        """Point a bronze table at external, typed Parquet files without copying them.

        The mount lasts until the table is next loaded.
        """
        self._point("bronze", name, Folder(self.spark, path).qualified())

    def versions(self, layer: str) -> dict[str, str | None]:
        """Return the latest load ID for each table in a layer."""
        return {name: self.stored(layer, name).last_load() for name in LAYERS[layer]}

    def require_complete(self, layer: str) -> str:
        """Return the full load ID shared by a layer's tables; raise if it is partially loaded."""
        load_id, *other_load_ids = self._full_loads(layer)
        if other_load_ids or not load_id:
            raise WarehouseError(
                f"The {layer} layer is unfinished; finish loading it first."
            )
        return load_id

    def reload_id(self, layer: str, load_id: str) -> str:
        """Build an ID for a partial reload, prefixed so that the layer still counts as complete."""
        return f"{self.require_complete(layer)}{_RELOAD_SEPARATOR}{load_id}"

    def merge_folder(self) -> str:
        """Return the path where incremental deliveries are merged with the last full load."""
        return f"{self.location}/merged/{self.require_complete('bronze')}"

    def reset(self, drop_managed: bool = False) -> None:
        """Drop everything in the three layers and recreate empty bronze and silver tables.

        No files are deleted. A user-created managed table in any layer aborts the reset before
        anything changes. With ``drop_managed``, it is dropped too, but its files are preserved.
        """
        entries = {
            self.sql_name(layer, entry.name): entry for layer, entry in self._listed()
        }
        self._unregister(entries, drop_managed)
        load_id = new_load_id()
        self._publications().record(load_id, "{}")
        map_concurrently(self.spark, lambda table: table.drop(load_id), self._tables())
        self._create_tables()

    def list_tables(self) -> DataFrame:
        """List all catalog tables and views in the three layers."""
        rows = [
            (layer, entry.name, "VIEW" if entry.tableType == "VIEW" else "BASE TABLE")
            for layer, entry in self._listed()
        ]
        schema = "table_schema string, table_name string, table_type string"
        return create_literal_df(self.spark, rows, schema)

    def list_columns(self) -> DataFrame:
        """List the columns of every table and view, with position, data type and nullability."""
        rows = [
            (
                layer,
                entry.name,
                field.name.lower(),
                position,
                field.dataType.simpleString(),
                "YES" if field.nullable else "NO",
            )
            for layer, entry in self._listed()
            for position, field in enumerate(
                self.table(layer, entry.name).schema, start=1
            )
        ]
        schema = (
            "table_schema string, table_name string, column_name string, "
            "ordinal_position int, data_type string, is_nullable string"
        )
        return create_literal_df(self.spark, rows, schema)

    def superseded(self) -> list[str]:
        """List the unreferenced folders that a retention job may expire."""
        merge_root, paths = Folder(self.spark, self.location) / "merged", []
        tables = [
            table
            for table in self._tables()
            if not table.path.endswith(_PER_LOAD_TABLES)
        ]
        active_load_ids = self._full_loads("bronze")
        for full_load_id in merge_root.names():
            folder = merge_root / full_load_id
            if full_load_id in active_load_ids:
                subfolders = (folder / name for name in folder.names())
                tables += [
                    StoredTable(self.spark, subfolder.path, {})
                    for subfolder in subfolders
                ]
            else:
                paths.append(folder.path)
        paths += [path for table in tables for path in table.superseded()]
        published_paths = set(self._paths("gold", GOLD).values())
        return [path for path in paths if path not in published_paths]

    def _create_database(self, layer: str) -> None:
        """Create a layer's database, or validate its location if it already exists.

        Dropping a database deletes its folder, so table data is stored outside that folder.
        """
        database = f"{self.prefix}{layer}"
        path = f"{self.location}/databases/{layer}"
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE {database} LOCATION :path", args={"path": path}
            )
        elif unquote(self.spark.catalog.getDatabase(database).locationUri) != path:
            raise WarehouseError(
                f"Database {database} lies elsewhere; choose another prefix."
            )

    def _create_tables(self) -> None:
        load_id = new_load_id()
        tables = [
            self.stored(layer, name)
            for layer in ("bronze", "silver")
            for name in LAYERS[layer]
        ]
        missing_tables = [table for table in tables if not table.exists()]
        map_concurrently(self.spark, lambda table: table.clear(load_id), missing_tables)
        map_concurrently(self.spark, self._register_missing, LAYERS)

    def _register_missing(self, layer: str) -> None:
        table_exists = self.spark.catalog.tableExists
        missing_names = [
            name
            for name in LAYERS[layer]
            if not table_exists(self.sql_name(layer, name))
        ]
        self.publish(layer, missing_names)

    def _full_loads(self, layer: str) -> set[str]:
        return {
            (load_id or "").partition(_RELOAD_SEPARATOR)[0]
            for load_id in self.versions(layer).values()
        }

    def _publications(self) -> Journal:
        return Journal(Folder(self.spark, self.location) / "publications")

    def _paths(self, layer: str, names: Iterable[str]) -> dict[str, str]:
        if layer != "gold":
            return {
                name: next(self.stored(layer, name).writes()).path for name in names
            }
        manifest = self.published_gold()
        return {
            name: self._gold_path(name, manifest[name]) for name in names if manifest
        }

    def _gold_path(self, name: str, version: PublishedObject) -> str:
        return f"{self.stored('gold', name).path}/{version.folder}"

    def _point(self, layer: str, name: str, path: str) -> None:
        """Atomically set an external table's location; (re)create it if missing or incompatible."""
        qualified_name = self.sql_name(layer, name)
        columns = LAYERS[layer][name]
        statement = f"CREATE TABLE {qualified_name} ({to_ddl(columns)}) USING parquet"
        if self.spark.catalog.tableExists(qualified_name):
            entry = self.spark.catalog.getTable(qualified_name)
            is_external = entry.tableType == "EXTERNAL"
            if is_external and self.spark.table(qualified_name).dtypes == list(
                columns.items()
            ):
                statement = f"ALTER TABLE {qualified_name} SET"
            else:
                self._unregister({qualified_name: entry})
        self.spark.sql(f"{statement} LOCATION :path", args={"path": path})

    def _unregister(
        self, entries: dict[str, Table], drop_managed: bool = False
    ) -> None:
        managed_tables = [
            name for name, entry in entries.items() if entry.tableType == "MANAGED"
        ]
        if managed_tables and not drop_managed:
            raise WarehouseError(
                f"Drop or move these managed tables first: {', '.join(managed_tables)}"
            )
        for name in managed_tables:
            self._detach_files(name)
        for name, entry in entries.items():
            self.spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}"
            )

    def _detach_files(self, qualified_name: str) -> None:
        """Point a managed table at a new, empty folder so that dropping it preserves its data."""
        spark, partition_clauses = self.spark, [""]
        if any(
            column.isPartition for column in spark.catalog.listColumns(qualified_name)
        ):
            partitions = spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
            partition_clauses += [
                _partition_clause(row["partition"]) for row in partitions
            ]
        empty_dir = Folder(spark, create_temp_folder(spark)).qualified()
        for clause in partition_clauses:
            spark.sql(
                f"ALTER TABLE {qualified_name} {clause} SET LOCATION :path",
                args={"path": empty_dir},
            )
        if spark.table(qualified_name).inputFiles():
            raise WarehouseError(
                f"Dropping {qualified_name} would delete its files; drop it yourself."
            )
        log.warning(
            "The files of %s stay where they are, for its owner to remove.",
            qualified_name,
        )

    def _listed(self) -> list[tuple[str, Table]]:
        return [
            (layer, table)
            for layer in LAYERS
            for table in self.spark.catalog.listTables(f"{self.prefix}{layer}")
            if not table.isTemporary
        ]

    def _tables(self) -> list[StoredTable]:
        return [
            self.stored(layer, name)
            for layer, schemas in _SCHEMAS_BY_LAYER.items()
            for name in schemas
        ]


def _partition_clause(partition_name: str) -> str:
    """Build a SQL ``PARTITION`` clause from a partition name such as ``year=2024/country=DE``."""
    pairs = (map(unquote, segment.split("=")) for segment in partition_name.split("/"))
    conditions = (
        f"`{key}` = {json.dumps(value, ensure_ascii=False)}" for key, value in pairs
    )
    return f"PARTITION ({', '.join(conditions)})"
