"""Streaming jobs must match batch results regardless of batching, arrival order or restarts."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starmill.definitions import build_sql_definition
from starmill.plans.queries import build_star_from_extracts
from starmill.streaming import jobs
from starmill.streaming.sources import read_landing_stream
from tests.comparison import assert_same_table, run_sql
from tests.samples import EXTRACT_COLUMNS, make_edge_case_tables, write_csv_files

# Maps the name of each expected result to (job, source table, required dimensions).
JOBS = {
    "stream_sales_files": (jobs.ingest_sales_lines, "source_csv_lines", []),
    "stream_fact_sales": (
        jobs.maintain_fact,
        "crm_sales_details",
        ["customers", "products"],
    ),
    "stream_daily_category_revenue": (
        jobs.maintain_daily_revenue,
        "crm_sales_details",
        ["products"],
    ),
    "stream_latest_customers": (jobs.maintain_latest_customers, "crm_cust_info", []),
    "stream_customer_segments": (
        jobs.maintain_customer_segments,
        "crm_sales_details",
        [],
    ),
}


@pytest.fixture(scope="module")
def dimensions(spark, awkward_dir):
    star = build_star_from_extracts(spark, awkward_dir)
    return {"customers": star.customers(), "products": star.products()}


def split_randomly(data_dir: str, table_name: str) -> list:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = Random(1).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[offset::3]) for offset in range(3)]


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_csv_files_are_ingested_incrementally(spark, awkward_dir, tmp_path, caplog):
    lines = make_edge_case_tables()["source_csv_lines"]
    for suffix in ("1.csv", ("2.csv", "notes.csv")):
        batch_lines = [line for line in lines if line[0].endswith(suffix)]
        source_dir = write_csv_files(tmp_path / "landing", batch_lines)
        result_df = jobs.ingest_sales_files(
            spark, source_dir, str(tmp_path / "job")
        ).finish()
    assert_same_table(
        result_df.toArrow(),
        run_sql(build_sql_definition("stream_sales_files"), awkward_dir),
    )
    assert "source/notes.csv" in caplog.text


def test_running_job_updates_table_as_files_arrive(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = read_landing_stream(
        spark, str(landing_dir), EXTRACT_COLUMNS["crm_cust_info"]
    )
    job = jobs.maintain_latest_customers(
        stream_df, str(tmp_path / "job"), "100 milliseconds"
    )
    try:
        expected_count = 0
        for batch_index, batch in enumerate(
            split_randomly(awkward_dir, "crm_cust_info")[:2]
        ):
            pq.write_table(batch, tmp_path / "next.parquet")
            (tmp_path / "next.parquet").rename(landing_dir / f"{batch_index}.parquet")
            expected_count += len(batch) - batch["cst_id"].null_count
            # The first call may return after a trigger that listed files before this one arrived.
            job.query.processAllAvailable()
            job.query.processAllAvailable()
            assert (
                sum(row.records_seen for row in job.table.read().collect())
                == expected_count
            )
    finally:
        job.query.stop()
