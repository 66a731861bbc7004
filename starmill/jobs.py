"""Job entry points that take a directory of CSV files and a warehouse location.

Pass the ``load_id`` of an interrupted run to resume it. If the input files or the
as-of date have changed since that run, the job restarts from the beginning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.incremental.refresh import (
    get_latest_cleaned_state,
    refresh_incrementally,
    reload_feeds,
)
from starmill.operators.frames import create_literal_df
from starmill.schemas import GOLD, LAYERS
from starmill.sources.delivery import delivery_fingerprint, read_delivery
from starmill.sources.tables import new_load_id
from starmill.warehouse import loads, summaries
from starmill.warehouse.catalog import Warehouse
from starmill.warehouse.exploration import ANALYSES, explore
from starmill.warehouse.lineage import digest, find_stale_gold_objects


def run_full_refresh(
    spark: SparkSession,
    source_dir: str,
    location: str,
    as_of: date,
    load_time: datetime | None = None,
    *,
    prefix: str = "",
    load_id: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Load CSV files, build the star schema and reports, and run quality checks."""
    load_id = _qualify_load_id(load_id, delivery_fingerprint(spark, source_dir), as_of)
    warehouse = Warehouse(spark, location, prefix)
    read_lines = partial(read_delivery, spark, source_dir)
    loads.refresh(
        warehouse,
        read_lines,
        as_of,
        load_time or datetime.now(),
        load_id,
        allow_missing,
    )
    return summaries.object_summary(warehouse, LAYERS)


def run_bronze_load(
    spark: SparkSession,
    source_dir: str,
    location: str,
    *,
    prefix: str = "",
    load_id: str | None = None,
    allow_missing: bool = False,
) -> DataFrame:
    """Load a directory of CSV files into bronze and reconcile line counts for each feed."""
    load_id = _qualify_load_id(load_id, delivery_fingerprint(spark, source_dir))
    warehouse = Warehouse(spark, location, prefix)
    lines_df = read_delivery(spark, source_dir)
    inventory = loads.load_bronze(warehouse, lines_df, load_id, allow_missing)
    return summaries.bronze_summary(warehouse, inventory)


def run_silver_load(
    spark: SparkSession,
    location: str,
    as_of: date,
    load_time: datetime | None = None,
    *,
    prefix: str = "",
    load_id: str | None = None,
) -> DataFrame:
    """Clean the stored bronze layer into silver, adding a load timestamp that defaults to now."""
    warehouse = Warehouse.existing(spark, location, prefix)
    warehouse.require_complete("bronze")
    load_id = _qualify_load_id(load_id, warehouse.versions("bronze"), as_of)
    load_time = load_time or datetime.now()
    loads.load_silver(warehouse, as_of, load_time, load_id)
    return summaries.silver_summary(warehouse, load_time)


def run_gold_publish(
    spark: SparkSession,
    location: str,
    as_of: date,
    *,
    prefix: str = "",
    load_id: str | None = None,
    only_outdated: bool = False,
) -> DataFrame:
    """Publish the star schema and both reports from silver and any deliveries merged since."""
    warehouse = Warehouse.existing(spark, location, prefix)
    cleaned_state = get_latest_cleaned_state(warehouse, as_of)
    load_id = _qualify_load_id(load_id, cleaned_state.versions, as_of)
    loads.publish_gold(warehouse, as_of, load_id, cleaned_state, only_outdated)
    return summaries.object_summary(warehouse, ["gold"])


def run_checks(
    spark: SparkSession, location: str, as_of: date, *, prefix: str = ""
) -> DataFrame:
    """Run quality checks on the output of the latest load or merge and persist the results."""
    warehouse = Warehouse.existing(spark, location, prefix)
    return loads.check_layers(
        warehouse, as_of, get_latest_cleaned_state(warehouse, as_of)
    )


def run_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    location: str,
    as_of: date,
    *,
    prefix: str = "",
    load_id: str | None = None,
) -> DataFrame:
    """Merge new and corrected CSV rows into the warehouse, update gold and run quality checks."""
    load_id = _qualify_load_id(load_id, delivery_fingerprint(spark, source_dir), as_of)
    warehouse = Warehouse.existing(spark, location, prefix)
    refresh_incrementally(warehouse, read_delivery(spark, source_dir), as_of, load_id)
    return summaries.object_summary(warehouse, ["gold"])


def run_feed_reload(
    spark: SparkSession,
    source_dir: str,
    location: str,
    feeds: Sequence[str],
    as_of: date,
    *,
    prefix: str = "",
    load_id: str | None = None,
) -> DataFrame:
    """Overwrite bronze and silver for the given feeds and report which gold objects are stale."""
    load_id = _qualify_load_id(
        load_id, delivery_fingerprint(spark, source_dir), sorted(feeds), as_of
    )
    warehouse = Warehouse.existing(spark, location, prefix)
    lines_df = read_delivery(spark, source_dir)
    reload_feeds(warehouse, lines_df, set(feeds), as_of, datetime.now(), load_id)
    return list_outdated(spark, location, prefix=prefix)


def list_outdated(spark: SparkSession, location: str, *, prefix: str = "") -> DataFrame:
    """List each gold object and whether an upstream table has been written since it was built."""
    warehouse = Warehouse.existing(spark, location, prefix)
    stale_objects = find_stale_gold_objects(
        warehouse, get_latest_cleaned_state(warehouse, date.today())
    )
    rows = ((name, name in stale_objects) for name in GOLD)
    return create_literal_df(spark, rows, "object_name string, is_outdated boolean")


def list_check_history(
    spark: SparkSession, location: str, *, prefix: str = ""
) -> DataFrame:
    """List the quality check results for every load."""
    history = Warehouse.existing(spark, location, prefix).stored(
        "audit", "check_history"
    )
    return history.read().orderBy("load_no", F.desc("layer"), "check_name")


def run_exploration(
    spark: SparkSession,
    location: str,
    analyses: Sequence[str] = ANALYSES,
    *,
    prefix: str = "",
) -> DataFrame:
    """Run read-only exploratory analyses on the published warehouse."""
    report_df = explore(Warehouse.existing(spark, location, prefix), analyses)
    return report_df.orderBy("analysis", "row_no", "column_name")


def _qualify_load_id(load_id: str | None, *inputs: object) -> str:
    """Append an input hash to the load id, so it matches only the same run on the same inputs."""
    return f"{load_id or new_load_id()}.{digest(*inputs)}"
