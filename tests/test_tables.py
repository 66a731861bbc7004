"""Test stored tables: atomic writes, upserts and retention of all data files."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df
from starmill.schemas import to_ddl
from starmill.sources.folders import Folder
from starmill.sources.tables import KeyedTable, StoredTable
from tests.comparison import collect_rows

COLUMNS = {"key": "int", "value": "bigint"}


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, to_ddl(COLUMNS))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), COLUMNS)


def test_replace_append_clear_and_drop(table, frame):
    assert not table.exists() and not collect_rows(table.read())
    table.replace(frame((1, 1)), "first")
    table.append(frame((1, 1), (2, 2)), "second")
    snapshot_df = table.read()
    table.replace(frame((3, 3)), "third")
    assert collect_rows(table.read()) == {(3, 3): 1} and table.last_load() == "third"
    table.clear("fourth")
    assert table.exists() and not collect_rows(table.read())
    table.drop("fifth")
    assert not table.exists()
    assert collect_rows(snapshot_df) == {(1, 1): 2, (2, 2): 1}


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.replace(frame((1, 1)), "good")
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id < 7, id, raise_error('no')) value"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, "bad")
    assert collect_rows(table.read()) == {(1, 1): 1} and table.last_load() == "good"


def test_read_ignores_writes_without_success_marker(table, frame, tmp_path):
    table.replace(frame((1, 1)), "good")
    no_marker_writer = frame((2, 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "000000002-full-cut-short"))
    assert collect_rows(table.read()) == {(1, 1): 1}
    table.replace(frame((3, 3)), "cut-short")
    assert collect_rows(table.read()) == {(3, 3): 1}
    assert [Path(path).name for path in table.superseded()] == [
        "000000001-full-good",
        "000000002-full-cut-short",
    ]


def test_rejects_path_traversal_in_load_id(table, frame):
    with pytest.raises(ValueError, match="load id"):
        table.replace(frame(), "../elsewhere")


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    spark, tmp_path, frame
):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, F.col("key"), fold_after=3)
    rng, expected = Random(1), []
    for load_number in range(7):
        rows = [(rng.choice([None, *range(6)]), load_number) for _ in range(5)]
        upserted_keys = {key for key, _ in rows} - {None}
        expected = [row for row in expected if row[0] not in upserted_keys] + rows
        table.upsert(frame(*rows), f"load-{load_number}")
        assert collect_rows(table.read()) == Counter(expected)
        assert len(table.current()) <= 3


def test_small_changes_are_compacted_without_rewriting_base_data(
    shuffling_spark, tmp_path
):
    table = KeyedTable(
        shuffling_spark, str(tmp_path), COLUMNS, F.col("key"), fold_after=2
    )
    table.replace(
        shuffling_spark.range(100).selectExpr("id AS key", "0 AS value"), "extract"
    )
    for load_number, key in enumerate([1, 2, 1], start=1):
        table.upsert(
            create_literal_df(shuffling_spark, [(key, load_number)], to_ddl(COLUMNS)),
            f"load-{load_number}",
        )
    assert [write[:2] for write in table.current()] == [
        ("full", "extract"),
        ("changes", "load-3"),
    ]
    assert dict(table.read().collect()) == {**dict.fromkeys(range(100), 0), 1: 3, 2: 2}
    assert len(table.superseded()) == 4


def test_sole_writer_caches_directory_listing(spark, table, frame, monkeypatch):
    table.append(frame((0, 0)), "earlier")
    table.become_sole_writer()
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder, "names", lambda folder: pytest.fail("The folder was listed again.")
        )
        for load_id in ("first", "second"):
            table.append(frame((1, 1)), load_id)
            assert table.last_load() == load_id
    assert StoredTable(spark, table.path, COLUMNS).read().count() == 3


def test_stored_table_compresses_better_than_default_codec(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "int(id) AS key", "id * 3 AS value"
    )
    df.write.parquet(str(tmp_path / "plain"))
    StoredTable(spark, str(tmp_path / "stored"), COLUMNS).replace(df, "first")
    stored_bytes, baseline_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("stored", "plain")
    )
    assert stored_bytes < 0.75 * baseline_bytes
