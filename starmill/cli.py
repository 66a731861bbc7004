"""Command-line interface to build, check and query a warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmill import jobs
from starmill.operators.frames import create_literal_df
from starmill.registry import discover_queries
from starmill.schemas import BRONZE
from starmill.session import build_session
from starmill.sources.delivery import DeliveryError
from starmill.sources.tables import new_load_id
from starmill.streaming.jobs import ingest_sales_files
from starmill.warehouse.catalog import Warehouse, WarehouseError
from starmill.warehouse.exploration import ANALYSES

log = logging.getLogger("starmill")


def init(
    spark: SparkSession, location: str, *, prefix: str, reset: bool, drop_managed: bool
) -> DataFrame:
    """Create the warehouse layers with empty tables, and list the tables."""
    warehouse = Warehouse(spark, location, prefix)
    if reset:
        warehouse.reset(drop_managed)
    return warehouse.list_tables()


def ingest_sales(
    spark: SparkSession, source_dir: str, job_dir: str, *, interval: str | None
) -> DataFrame:
    """Validate, clean and append each sales CSV file that lands in a folder, exactly once."""
    lines = ingest_sales_files(spark, source_dir, job_dir, interval).finish()
    return lines.groupBy("file_name").count()


def sql(
    spark: SparkSession, location: str, statement: str, *, prefix: str
) -> DataFrame:
    """Run SQL on the warehouse's tables, such as gold.report_customers.

    Gold tables named without their layer come from one publication, even during the next.
    """
    warehouse = Warehouse.existing(spark, location, prefix)
    for name, version in warehouse.published_gold().items():
        warehouse.read_gold(name, version).createOrReplaceTempView(name)
    return spark.sql(statement)


def superseded(spark: SparkSession, location: str, *, prefix: str) -> DataFrame:
    """List folders that are no longer referenced by any table."""
    paths = Warehouse.existing(spark, location, prefix).superseded()
    return create_literal_df(spark, zip(paths), "path string")


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a folder of Parquet extracts."""
    return discover_queries()[name](spark, data_dir)


def queries(spark: SparkSession) -> DataFrame:
    """List the built-in queries."""
    rows = (
        (name, query_fn.__doc__.splitlines()[0])
        for name, query_fn in discover_queries().items()
    )
    return create_literal_df(spark, rows, "name string, returns string")


# Maps each command to its handler and the arguments it takes after the SparkSession.
COMMANDS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "init": (init, "location --prefix --reset --drop-managed"),
    "load-bronze": (
        jobs.run_bronze_load,
        "source_dir location --prefix --load-id --allow-missing",
    ),
    "load-silver": (jobs.run_silver_load, "location --prefix --load-id --as-of"),
    "publish-gold": (
        jobs.run_gold_publish,
        "location --prefix --load-id --as-of --only-outdated",
    ),
    "check": (jobs.run_checks, "location --prefix --as-of"),
    "refresh": (
        jobs.run_full_refresh,
        "source_dir location --prefix --load-id --as-of --allow-missing",
    ),
    "merge": (
        jobs.run_incremental_refresh,
        "source_dir location --prefix --load-id --as-of",
    ),
    "reload": (
        jobs.run_feed_reload,
        "source_dir location feeds --prefix --load-id --as-of",
    ),
    "outdated": (jobs.list_outdated, "location --prefix"),
    "history": (jobs.list_check_history, "location --prefix"),
    "explore": (jobs.run_exploration, "location --prefix --analyses"),
    "ingest-sales": (ingest_sales, "source_dir job_dir --interval"),
    "sql": (sql, "location statement --prefix"),
    "superseded": (superseded, "location --prefix"),
    "query": (query, "name data_dir"),
    "queries": (queries, ""),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    argument_specs = {
        "source_dir": {"help": "folder with the delivery's CSV files"},
        "location": {"help": "folder of the warehouse"},
        "data_dir": {"help": "folder with one <table>.parquet per source table"},
        "job_dir": {"help": "folder for the job's tables and progress"},
        "statement": {"help": "a Spark SQL statement"},
        "name": {
            "choices": list(discover_queries()),
            "metavar": "name",
            "help": "see: queries",
        },
        "feeds": {
            "nargs": "+",
            "choices": list(BRONZE),
            "help": "the tables to replace",
        },
        "--analyses": {
            "nargs": "+",
            "choices": ANALYSES,
            "default": ANALYSES,
            "metavar": "NAME",
        },
        "--only-outdated": {
            "action": "store_true",
            "help": "leave objects that are up to date",
        },
        "--prefix": {
            "default": "",
            "help": "put before bronze, silver and gold in the catalog",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "default: today",
        },
        "--load-id": {
            "default": new_load_id(),
            "help": "give that of a stopped run to resume it",
        },
        "--allow-missing": {
            "action": "store_true",
            "help": "empty the tables of absent feeds",
        },
        "--reset": {
            "action": "store_true",
            "help": "first drop everything in the warehouse",
        },
        "--drop-managed": {
            "action": "store_true",
            "help": "let a reset drop managed tables too",
        },
        "--interval": {"help": "keep running and look this often, such as '1 minute'"},
        "--master": {"help": "Spark master, if spark-submit does not set one"},
        "--output": {"help": "write the result as Parquet to this new folder"},
        "--rows": {"type": int, "default": 200, "help": "how many rows to show"},
    }
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, command_args) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__.splitlines()[0])
        subparser.set_defaults(run=handler)
        for argument in [*command_args.split(), "--master", "--output", "--rows"]:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    handler, master, output, max_rows = (
        options.pop(name) for name in ("run", "master", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if "load_id" in options:
        log.info("To resume this run, give --load-id %s", options["load_id"])
    try:
        result = handler(build_session(master=master), **options)
    except (WarehouseError, DeliveryError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(max_rows, truncate=False)
    return 0
