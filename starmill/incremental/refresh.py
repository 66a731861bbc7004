"""Partial refreshes of an existing warehouse: incremental merges and per-feed reloads."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame

from starmill.incremental.merges import (
    CustomerTable,
    MergedTable,
    ProductHistory,
    SalesTable,
    get_erp_tables,
)
from starmill.operators.frames import map_concurrently, run_concurrently
from starmill.schemas import BRONZE
from starmill.sources.delivery import feed_inventory, feed_rows, rejected_lines
from starmill.sources.folders import Folder
from starmill.sources.journals import Journal
from starmill.sources.tables import StoredTable
from starmill.warehouse import loads
from starmill.warehouse.catalog import Warehouse, WarehouseError
from starmill.warehouse.lineage import SilverState, get_silver_state

_SALES_TABLE = "crm_sales_details"


def refresh_incrementally(
    warehouse: Warehouse, lines_df: DataFrame, as_of: date, load_id: str
) -> None:
    """Merge a delivery into the warehouse's ``merged`` tables, update gold and run quality checks.

    The merged tables are initialized from bronze, and reinitialized after a full load replaces
    it. Bronze and silver are not modified. Missing feeds are skipped, as are gold objects that
    depend on none of the delivered feeds. Rebuilt dimensions get new surrogate keys, as in a
    full load; use ``CustomerKeyMap`` for stable keys.

    After a failure, retry with the same ``load_id``. Until then, any other delivery is
    rejected before it writes anything.
    """
    spark = warehouse.spark
    journal = _open_merge_journal(warehouse, resuming=load_id)
    delivered_feeds = {row["feed"] for row in feed_inventory(lines_df).collect()}

    def merge_table(target: MergedTable) -> None:
        if not target.table.exists():
            target.load(warehouse.table("bronze", target.name), f"before-{load_id}")
        if target.name in delivered_feeds and target.table.last_load() != load_id:
            target.merge(feed_rows(lines_df, target.name), load_id)

    with journal.step(load_id):
        run_concurrently(
            spark,
            lambda: _append_rejected_lines(warehouse, lines_df, BRONZE, load_id),
            lambda: _get_delivered_sales_table(warehouse).replace(
                feed_rows(lines_df, _SALES_TABLE), load_id
            ),
            lambda: map_concurrently(
                spark, merge_table, get_merged_tables(warehouse, as_of).values()
            ),
        )
    cleaned_state = get_latest_cleaned_state(warehouse, as_of)
    loads.publish_gold(warehouse, as_of, load_id, cleaned_state, only_outdated=True)
    loads.check_layers(warehouse, as_of, cleaned_state)


def reload_feeds(
    warehouse: Warehouse,
    lines_df: DataFrame,
    feeds: Collection[str],
    as_of: date,
    load_time: datetime,
    load_id: str,
    allow_missing: bool = False,
) -> None:
    """Overwrite the bronze, silver and any merged tables for the given feeds.

    Other feeds and gold are not modified, so downstream gold objects become stale.
    """
    _open_merge_journal(warehouse)
    bronze_id, silver_id = (
        warehouse.reload_id(layer, load_id) for layer in ("bronze", "silver")
    )
    loads.check_delivered_feeds(lines_df, feeds, allow_missing)
    _append_rejected_lines(warehouse, lines_df, feeds, load_id)
    loads.write_bronze(warehouse, partial(feed_rows, lines_df), bronze_id, feeds)
    loads.load_silver(warehouse, as_of, load_time, silver_id, feeds)
    for name, target in get_merged_tables(warehouse, as_of).items():
        if name in feeds and target.table.last_load() not in (None, load_id):
            target.load(warehouse.table("bronze", name), load_id)


def get_latest_cleaned_state(warehouse: Warehouse, as_of: date) -> SilverState:
    """Return the merged state if a merge has run since the last full load, else the silver state."""
    if _open_merge_journal(warehouse).last_note() is None:
        return get_silver_state(warehouse)
    tables = get_merged_tables(warehouse, as_of)
    return SilverState(
        layer=cache(lambda name: tables[name].cleaned()),
        versions={name: merged.table.last_load() for name, merged in tables.items()},
        raw_sales=_get_delivered_sales_table(warehouse).read,
    )


def get_merged_tables(warehouse: Warehouse, as_of: date) -> dict[str, MergedTable]:
    """Return the warehouse's six merged tables, keyed by name."""
    spark = warehouse.spark
    merge_dir = warehouse.merge_folder()
    crm_classes = {
        "crm_cust_info": CustomerTable,
        "crm_prd_info": ProductHistory,
        _SALES_TABLE: SalesTable,
    }
    crm_tables = {
        name: table_cls(spark, f"{merge_dir}/{name}")
        for name, table_cls in crm_classes.items()
    }
    return {**crm_tables, **get_erp_tables(spark, merge_dir, as_of)}


def _open_merge_journal(warehouse: Warehouse, resuming: str | None = None) -> Journal:
    """Open the journal of merges since the last full load.

    Raises ``WarehouseError`` if a merge other than ``resuming`` is unfinished.
    """
    journal = Journal(Folder(warehouse.spark, warehouse.merge_folder()) / "journal")
    if (load_id := journal.unfinished()) not in (None, resuming):
        raise WarehouseError(
            f"Merge {load_id} is unfinished; resume it or run a full load."
        )
    return journal


def _get_delivered_sales_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of raw order lines from the last merged delivery."""
    path = f"{warehouse.merge_folder()}/delivered_sales"
    return StoredTable(warehouse.spark, path, BRONZE[_SALES_TABLE])


def _append_rejected_lines(
    warehouse: Warehouse, lines_df: DataFrame, feeds: Collection[str], load_id: str
) -> None:
    table = warehouse.stored("audit", "rejected_lines")
    if load_id not in (write.load_id for write in table.current()):
        table.append(rejected_lines(lines_df, feeds), load_id)
