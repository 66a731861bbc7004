"""Test shuffle volume per streaming micro-batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.plans.gold import build_fact, fact_lines
from starmill.schemas import BRONZE
from starmill.sources.tables import StoredTable
from starmill.streaming.jobs import SALES_FEED, maintain_fact
from starmill.streaming.sources import read_landing_stream
from tests.comparison import collect_rows
from tests.volumes import (
    get_cached_rdd_ids,
    generate_synthetic_star,
    measure_max_shuffle_bytes,
    count_shuffled_rows,
)


def test_fact_batches_shuffle_fewer_bytes_than_plain_repartition(
    shuffling_spark, tmp_path, monkeypatch
):
    sales_df, customers_df, products_df = generate_synthetic_star(shuffling_spark)
    schema = BRONZE[SALES_FEED]
    landing_dir = str(tmp_path / "landing")
    date_columns = {
        name: F.date_format(name, "yyyyMMdd") for name in schema if name.endswith("_dt")
    }
    raw_df = sales_df.withColumns(date_columns).select(
        *(F.col(name).cast(schema[name]) for name in schema)
    )
    raw_df.write.parquet(landing_dir)
    shuffle_bytes = []
    original_append = StoredTable.append

    def append_with_metrics(table, rows, load_id):
        shuffle_bytes.append(measure_max_shuffle_bytes(rows))
        original_append(table, rows, load_id)

    monkeypatch.setattr(StoredTable, "append", append_with_metrics)
    stream_df = read_landing_stream(
        shuffling_spark, landing_dir, schema, files_per_batch=1
    )
    fact_df = maintain_fact(
        stream_df, customers_df, products_df, str(tmp_path / "fact")
    ).finish()
    assert (len(shuffle_bytes), fact_df.count()) == (2, sales_df.count())
    assert sum(shuffle_bytes) < 0.85 * measure_max_shuffle_bytes(
        fact_lines(sales_df).repartition(8, "_customer_id")
    )


def test_fact_batches_reuse_cached_dimensions_without_reshuffling(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_SLICE_BYTES", 50_000)
    monkeypatch.setattr(joins, "tasks_for", lambda *_: 4)
    sales_df, customers_df, products_df = generate_synthetic_star(
        shuffling_spark, 8_000
    )
    schema = BRONZE[SALES_FEED]
    landing_dir = str(tmp_path / "landing")
    date_columns = {
        name: F.date_format(name, "yyyyMMdd") for name in schema if name.endswith("_dt")
    }
    raw_df = sales_df.withColumns(date_columns).select(
        *(F.col(name).cast(schema[name]) for name in schema)
    )
    raw_df.write.parquet(landing_dir)
    shuffled_row_counts = []
    cached_ids_by_batch = []
    original_append = StoredTable.append
    cached_ids_before = get_cached_rdd_ids(shuffling_spark)

    def append_with_metrics(table, rows, load_id):
        shuffled_row_counts.append(count_shuffled_rows(rows))
        cached_ids_by_batch.append(
            get_cached_rdd_ids(shuffling_spark) - cached_ids_before
        )
        original_append(table, rows, load_id)

    monkeypatch.setattr(StoredTable, "append", append_with_metrics)
    stream_df = read_landing_stream(
        shuffling_spark, landing_dir, schema, files_per_batch=1
    )
    fact_df = maintain_fact(
        stream_df, customers_df, products_df, str(tmp_path / "fact")
    ).finish()
    assert shuffled_row_counts == [4_000, 4_000]
    assert (
        len(cached_ids_by_batch[0]) == 2
        and cached_ids_by_batch[1] == cached_ids_by_batch[0]
    )
    assert get_cached_rdd_ids(shuffling_spark) <= cached_ids_before
    assert collect_rows(fact_df) == collect_rows(
        build_fact(sales_df, customers_df, products_df)
    )
