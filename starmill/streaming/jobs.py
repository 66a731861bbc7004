"""Streaming jobs. Each stores its tables and checkpoint under a single ``location``.

Restarting a job with the same location resumes it from its checkpoint. Spark replays the
in-flight micro-batch, and every sink is idempotent: it either skips a committed batch or
upserts the same rows again, so no data is lost or duplicated.

There are no watermarks, because an order counts toward its order date however late it
arrives. By default a job processes the available data and stops; pass a trigger
``interval`` such as ``"1 minute"`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.dates import months_crossed
from starmill.functions.numbers import sum_or_zero
from starmill.operators.frames import run_concurrently
from starmill.operators.joins import CachedLookup, lookup_join
from starmill.operators.staging import short_lived_tables
from starmill.plans.gold import PRODUCTS, build_fact
from starmill.plans.reports import customer_segment
from starmill.plans.silver import clean_customers, clean_sales
from starmill.schemas import AUDIT, CLEANED, GOLD
from starmill.sources.delivery import (
    read_delivery_text,
    feed_rows,
    add_line_numbers,
    rejected_lines,
    log_unrecognized_files,
)
from starmill.sources.tables import KeyedTable, StoredTable

SALES_FEED = "crm_sales_details"

LINE_SOURCE_COLUMNS = {"file_name": "string", "line_no": "bigint"}

DAILY_REVENUE_COLUMNS = {
    "order_date": "date",
    "category": "string",
    "line_count": "bigint",
    "total_revenue": "bigint",
    "total_quantity": "bigint",
}

# Writes one micro-batch to a table under the given load ID.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable
    release: Callable[[], None] | None = None

    def finish(self) -> DataFrame:
        """Await termination and read the target table. Raise the query's error if it fails."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the query and release any data it cached on the executors."""
        self.query.stop()
        if self.release:
            self.release()


def ingest_sales_files(
    spark: SparkSession, source_dir: str, location: str, interval: str | None = None
) -> RunningJob:
    """Ingest sales CSV files from anywhere under ``source_dir``; see ``ingest_sales_lines``.

    Files must land atomically. Files that match no feed are logged and do not fail the job.
    """
    text_stream = read_delivery_text(spark, source_dir, spark.readStream)
    table, write_lines = _create_sales_sink(spark, location)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        log_unrecognized_files(
            batch_df.filter(F.col("feed").isNull()).select("file_name")
        )
        with short_lived_tables() as stage:
            write_lines(
                add_line_numbers(batch_df.filter(F.col("feed") == SALES_FEED), stage),
                load_id,
            )

    return RunningJob(_start(text_stream, write_batch, location, interval), table)


def ingest_sales_lines(
    lines: DataFrame, location: str, interval: str | None = None
) -> RunningJob:
    """Validate and clean delivered sales lines, appending each to ``table`` or ``rejected``."""
    table, write_batch = _create_sales_sink(lines.sparkSession, location)
    sales_stream = lines.filter(F.col("feed") == SALES_FEED)
    return RunningJob(_start(sales_stream, write_batch, location, interval), table)


def maintain_fact(
    raw_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    location: str,
    interval: str | None = None,
) -> RunningJob:
    """Clean incoming order lines, look up their dimension keys and append them to the fact table.

    The keys of large dimensions are shuffled once and cached on the executors across
    micro-batches until ``finish`` or ``stop`` is called.
    """
    table = StoredTable(raw_sales.sparkSession, f"{location}/table", GOLD["fact_sales"])
    cached_lookup = CachedLookup()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(
            build_fact(clean_sales(batch_df), customers, products, cached_lookup),
            load_id,
        )

    query = _start(raw_sales, _make_idempotent(table, write_batch), location, interval)
    return RunningJob(query, table, cached_lookup.release)


def maintain_daily_revenue(
    raw_sales: DataFrame,
    products: DataFrame,
    location: str,
    interval: str | None = None,
) -> RunningJob:
    """Maintain line count, revenue and quantity by order date and category from ``products``.

    The table has only one row per date and category, so it doubles as the job's state: each
    micro-batch is aggregated into the existing totals.
    """
    table = StoredTable(
        raw_sales.sparkSession, f"{location}/table", DAILY_REVENUE_COLUMNS
    )
    categories_df = PRODUCTS.linkable(products, "category")
    date_col, category_col, *measure_cols = DAILY_REVENUE_COLUMNS

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        sales_df = clean_sales(batch_df).select(
            PRODUCTS.line_link(),
            F.col("sls_order_dt").alias(date_col),
            F.lit(1).alias("line_count"),
            F.col("sls_sales").alias("total_revenue"),
            F.col("sls_quantity").alias("total_quantity"),
        )
        totals_df = (
            lookup_join(sales_df.dropna(subset=date_col), categories_df, PRODUCTS.link)
            .select(*DAILY_REVENUE_COLUMNS)
            .unionByName(table.read())
            .groupBy(date_col, category_col)
            .agg(*(sum_or_zero(name).alias(name) for name in measure_cols))
        )
        table.replace(totals_df, load_id)

    return RunningJob(
        _start(raw_sales, _make_idempotent(table, write_batch), location, interval),
        table,
    )


def maintain_latest_customers(
    raw_customers: DataFrame, location: str, interval: str | None = None
) -> RunningJob:
    """Maintain each customer's latest cleaned record and record count, regardless of arrival order."""
    return _start_upsert_job(
        clean_customers(raw_customers, "records_seen"), "cst_id", location, interval
    )


def maintain_customer_segments(
    raw_sales: DataFrame, location: str, interval: str | None = None
) -> RunningJob:
    """Maintain total sales, lifespan and value segment per customer ID, ignoring undated lines."""
    first_date = F.min("sls_order_dt")
    last_date = F.max("sls_order_dt")
    total_sales = F.sum("sls_sales")
    lifespan = months_crossed(first_date, last_date)
    segments_stream = (
        clean_sales(raw_sales)
        .dropna(subset=["sls_cust_id", "sls_order_dt"])
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.count("*").alias("line_count"),
            total_sales.alias("total_sales"),
            first_date.alias("first_order_date"),
            last_date.alias("last_order_date"),
            lifespan.alias("lifespan"),
            customer_segment(lifespan, total_sales).alias("customer_segments"),
        )
    )
    return _start_upsert_job(segments_stream, "customer_id", location, interval)


def _create_sales_sink(
    spark: SparkSession, location: str
) -> tuple[StoredTable, BatchWriter]:
    table = StoredTable(
        spark, f"{location}/table", {**LINE_SOURCE_COLUMNS, **CLEANED[SALES_FEED]}
    )
    rejected_table = StoredTable(spark, f"{location}/rejected", AUDIT["rejected_lines"])
    append_cleaned, append_rejected = (
        _make_idempotent(sink, sink.append) for sink in (table, rejected_table)
    )

    def write_batch(lines: DataFrame, load_id: str) -> None:
        run_concurrently(
            spark,
            lambda: append_cleaned(
                clean_sales(feed_rows(lines, SALES_FEED, LINE_SOURCE_COLUMNS)), load_id
            ),
            lambda: append_rejected(rejected_lines(lines, [SALES_FEED]), load_id),
        )

    return table, write_batch


def _start_upsert_job(
    agg_stream: DataFrame, key_col: str, location: str, interval: str | None
) -> RunningJob:
    """Start a job that upserts the changed keys of a streaming aggregation on each micro-batch.

    Spark's state store holds one small row per key. A replayed batch must run again to
    rebuild its state; it then upserts the same rows.
    """
    columns = dict(agg_stream.dtypes)
    table = KeyedTable(
        agg_stream.sparkSession, f"{location}/table", columns, F.col(key_col)
    )
    table.become_sole_writer()
    return RunningJob(
        _start(agg_stream, table.upsert, location, interval, "update"), table
    )


def _make_idempotent(table: StoredTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to skip a replayed batch that is already committed to the table."""
    table.become_sole_writer()

    def write_if_new(batch_df: DataFrame, load_id: str) -> None:
        if table.last_load() != load_id:
            write_batch(batch_df, load_id)

    return write_if_new


def _start(
    stream: DataFrame,
    write_batch: BatchWriter,
    location: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{location}/progress")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .start()
    )
