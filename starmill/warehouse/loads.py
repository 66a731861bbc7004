"""Load jobs for each layer, and the full refresh that runs them in order.

Every job takes a ``load_id`` and records it with each table it writes. Rerunning a job
with the same id and the same input skips the completed tables and loads the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmill.operators.frames import (
    map_concurrently,
    create_literal_df,
    run_concurrently,
    union_all,
)
from starmill.plans.gold import CUSTOMERS, PRODUCTS, build_fact
from starmill.plans.reports import customer_report, product_report
from starmill.plans.silver import build_silver_layer
from starmill.plans.star import StoredStar
from starmill.quality import suites
from starmill.schemas import BRONZE, GOLD, LOAD_TIME_COLUMN, SILVER, Layer
from starmill.sources.delivery import feed_inventory, feed_rows, rejected_lines
from starmill.warehouse.catalog import PublishedObject, Warehouse, WarehouseError
from starmill.warehouse.lineage import (
    SilverState,
    digest,
    find_stale_gold_objects,
    get_silver_state,
)

log = logging.getLogger(__name__)

# Valid ``stop_after`` values for a refresh, in execution order.
REFRESH_STEPS = ("bronze", *(f"silver.{name}" for name in SILVER), "gold", "checks")


class MissingFeedsError(WarehouseError):
    """Raised when a delivery is missing the files for one or more feeds."""


def load_bronze(
    warehouse: Warehouse, lines_df: DataFrame, load_id: str, allow_missing: bool = False
) -> dict[str, Row]:
    """Overwrite the six bronze tables from a delivery and store the rejected lines.

    A missing feed would empty its table, so the load fails before anything is overwritten.
    With ``allow_missing``, it logs a warning instead. Returns each feed's inventory.
    """
    inventory = check_delivered_feeds(lines_df, BRONZE, allow_missing)
    run_concurrently(
        warehouse.spark,
        lambda: write_bronze(
            warehouse, lambda feed: feed_rows(lines_df, feed), load_id
        ),
        lambda: warehouse.store(
            "audit", "rejected_lines", lambda: rejected_lines(lines_df), load_id
        ),
    )
    return inventory


def check_delivered_feeds(
    lines_df: DataFrame, required_feeds: Iterable[str], allow_missing: bool
) -> dict[str, Row]:
    """Return each delivered feed's inventory, raising or warning if a required feed is missing."""
    inventory = {row["feed"]: row for row in feed_inventory(lines_df).collect()}
    missing = ", ".join(feed for feed in required_feeds if feed not in inventory)
    if missing and not allow_missing:
        raise MissingFeedsError(f"The delivery has no lines for: {missing}")
    if missing:
        log.warning(
            "The delivery has no lines for %s, which will be left empty.", missing
        )
    return inventory


def write_bronze(
    warehouse: Warehouse,
    raw_layer: Layer,
    load_id: str,
    tables: Iterable[str] = tuple(BRONZE),
) -> None:
    """Overwrite bronze tables with rows that are already typed."""
    _replace_tables(warehouse, "bronze", raw_layer, tables, load_id)


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    load_time: datetime,
    load_id: str,
    tables: Iterable[str] = tuple(SILVER),
) -> None:
    """Overwrite silver with cleaned bronze rows, adding the load time where the schema has it."""
    silver = build_silver_layer(warehouse.layer("bronze"), as_of)
    load_timestamp = F.lit(load_time.isoformat()).cast("timestamp_ntz")

    def build_table(name: str) -> DataFrame:
        return (
            silver(name)
            .withColumn(LOAD_TIME_COLUMN, load_timestamp)
            .select(*SILVER[name])
        )

    _replace_tables(warehouse, "silver", build_table, tables, load_id)


def publish_gold(
    warehouse: Warehouse,
    as_of: date,
    load_id: str,
    silver_state: SilverState | None = None,
    only_outdated: bool = False,
) -> None:
    """Write the star schema and both reports, then publish all five objects together.

    Each object is built from its stored upstream objects, so surrogate keys stay consistent.
    Readers see the previous five objects until the last one is written. ``silver_state``
    overrides the warehouse's own silver layer. With ``only_outdated``, an object is skipped
    if its silver inputs have not been written since it was built.
    """
    silver_state = silver_state or get_silver_state(warehouse)
    silver = silver_state.layer
    objects = warehouse.published_gold()
    to_rebuild = (
        find_stale_gold_objects(warehouse, silver_state) if only_outdated else GOLD
    )
    gold = cache(lambda name: warehouse.read_gold(name, objects[name]))
    builders = {
        "dim_customers": lambda: CUSTOMERS.build(silver),
        "dim_products": lambda: PRODUCTS.build(silver),
        "fact_sales": lambda: build_fact(
            silver("crm_sales_details"), gold("dim_customers"), gold("dim_products")
        ),
        "report_customers": lambda: customer_report(StoredStar(gold), as_of),
        "report_products": lambda: product_report(StoredStar(gold), as_of),
    }

    def write_object(name: str) -> None:
        if name in to_rebuild:
            warehouse.store("gold", name, builders[name], load_id)
            folder = next(warehouse.stored("gold", name).writes()).path.rpartition("/")[
                2
            ]
            objects[name] = PublishedObject(folder, silver_state.versions_for(name))

    map_concurrently(warehouse.spark, write_object, ["dim_customers", "dim_products"])
    write_object("fact_sales")
    map_concurrently(
        warehouse.spark, write_object, ["report_customers", "report_products"]
    )
    warehouse.publish_gold(objects, load_id)


def check_layers(
    warehouse: Warehouse, as_of: date, silver_state: SilverState
) -> DataFrame:
    """Run the silver and gold data quality checks on the latest load and return the results.

    The first run for a load appends the results to ``check_history``, with the ``check_id``
    that links them to the findings tables. While gold is stale relative to silver, a failed
    ``gold_is_current`` check counts the stale objects and the history is not updated.
    """
    spark = warehouse.spark
    state_id = digest(silver_state.versions)
    check_id = digest(state_id, warehouse.published_gold(), as_of)
    suites_by_layer = {
        "silver": partial(
            suites.run_silver_suite, silver_state.raw_sales(), silver_state.layer, as_of
        ),
        "gold": partial(suites.run_gold_suite, warehouse.star()),
    }

    def check_layer(layer: str) -> DataFrame:
        findings = warehouse.stored("audit", f"{layer}_findings")
        results_table = f"{layer}_checks"
        warehouse.store(
            "audit",
            results_table,
            lambda: suites_by_layer[layer](findings, check_id),
            check_id,
        )
        df = warehouse.stored("audit", results_table).read()
        return df.select(
            F.lit(layer).alias("layer"), "check_name", "findings", "status"
        )

    results_df = union_all(map_concurrently(spark, check_layer, suites_by_layer))
    if stale_objects := find_stale_gold_objects(warehouse, silver_state):
        freshness_rows = [("gold", "gold_is_current", len(stale_objects), "fail")]
        return results_df.union(
            create_literal_df(spark, freshness_rows, results_df.schema.toDDL())
        )
    history = warehouse.stored("audit", "check_history")
    checked_state_ids = [write.load_id for write in history.current()]
    if state_id not in checked_state_ids:
        audit_columns = {
            "load_no": F.lit(len(checked_state_ids) + 1),
            "check_id": F.lit(check_id),
        }
        history.append(results_df.withColumns(audit_columns), state_id)
    return results_df


def refresh(
    warehouse: Warehouse,
    read_lines: Callable[[], DataFrame],
    as_of: date,
    load_time: datetime,
    load_id: str,
    allow_missing: bool = False,
    stop_after: str = REFRESH_STEPS[-1],
) -> None:
    """Rebuild the whole warehouse from one delivery and run the data quality checks.

    A resumed run reads the delivery only if the bronze load is incomplete. Failed
    checks are recorded in the audit tables and do not roll back the refresh.
    ``stop_after`` ends the run early, at one of ``REFRESH_STEPS``.
    """
    steps = REFRESH_STEPS[: REFRESH_STEPS.index(stop_after) + 1]
    ingestion_tables = [
        ("audit", "rejected_lines"),
        *(("bronze", name) for name in BRONZE),
    ]
    if any(
        warehouse.stored(*table).last_load() != load_id for table in ingestion_tables
    ):
        load_bronze(warehouse, read_lines(), load_id, allow_missing)
    else:
        warehouse.publish("bronze")
    silver_tables = [name for name in SILVER if f"silver.{name}" in steps]
    load_silver(warehouse, as_of, load_time, load_id, silver_tables)
    if "gold" in steps:
        publish_gold(warehouse, as_of, load_id)
    if "checks" in steps:
        check_layers(warehouse, as_of, get_silver_state(warehouse))


def _replace_tables(
    warehouse: Warehouse, layer: str, source: Layer, tables: Iterable[str], load_id: str
) -> None:
    def replace_table(name: str) -> None:
        warehouse.store(layer, name, lambda: source(name), load_id)
        warehouse.publish(layer, [name])
        log.info("Load %s has finished %s.%s.", load_id, layer, name)

    map_concurrently(warehouse.spark, replace_table, tables)
