"""Test reading and validating CSV deliveries. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df
from starmill.sources.delivery import (
    DeliveryError,
    feed_rows,
    read_delivery,
    rejected_lines,
)
from starmill.sources.formats import line_pattern
from tests.comparison import collect_rows
from tests.samples import make_edge_case_tables, make_raw_df, write_csv_files


def get_valid_fields(spark, data_type: str, fields: list[str]) -> set[str]:
    fields_df = create_literal_df(spark, zip(fields), "field string")
    valid_df = fields_df.filter(
        F.col("field").rlike(line_pattern({"field": data_type}))
    )
    return {row.field for row in valid_df.collect()}


@pytest.mark.parametrize(("data_type", "bits"), [("int", 32), ("bigint", 64)])
def test_integers_must_be_well_formed_and_in_range(spark, data_type, bits):
    limit = 2 ** (bits - 1)
    offsets = [sign * 10**power for sign in (-1, 0, 1) for power in range(20)]
    numbers = [
        boundary + offset for boundary in (-limit, 0, limit) for offset in offsets
    ]
    numbers_by_text = {
        text: number for number in numbers for text in (str(number), f"{number:025d}")
    }
    malformed = ["+1", " 1", "1 ", "1.0", "1e3", "--1", "-", "٣", "1\n", "1\r\r"]
    assert get_valid_fields(spark, data_type, [*numbers_by_text, *malformed]) == {
        text for text, number in numbers_by_text.items() if -limit <= number < limit
    }


def test_accepts_only_valid_calendar_dates(spark):
    def is_valid_date(text: str) -> bool:
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    dates = [f"2023-{month:02d}-{day:02d}" for month in range(14) for day in range(33)]
    dates += [f"{year:04d}-02-{day}" for year in range(10000) for day in (28, 29)]
    malformed = [
        "2024-1-01",
        "20240101",
        " 2024-01-01",
        "2024-01-01 00:00:00",
        "12024-01-01",
    ]
    assert get_valid_fields(spark, "date", dates + malformed) == set(
        filter(is_valid_date, dates)
    )


def test_timestamps_accept_optional_valid_time(spark):
    valid = ["2024-02-29", "2024-02-29 00:00:00", "2024-02-29 23:59:59"]
    invalid_times = [
        " 24:00:00",
        " 10:60:00",
        " 10:00:60",
        " 10:00",
        "T10:00:00",
        " 10:00:00.5",
        " ",
    ]
    invalid = ["2024-02-29" + time for time in invalid_times]
    assert get_valid_fields(spark, "timestamp_ntz", valid + invalid) == set(valid)


def test_every_line_is_loaded_rejected_or_skipped(spark):
    csv_lines = [
        "a header, of any shape",
        '1, A ,"NULL",,M ,2020-01-02,2020-01-02 03:04:05\r',
        "\r",
        " ",
        '2,B,"Mug, large",3,M,,',
        "3,C,Cup,three,M,,\r",
    ]
    rows = [
        ("p.csv", line_no, "crm_prd_info", text)
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    lines_df = make_raw_df(spark, "source_csv_lines", rows)
    assert collect_rows(feed_rows(lines_df, "crm_prd_info")) == {
        (
            1,
            " A ",
            '"NULL"',
            None,
            "M ",
            datetime(2020, 1, 2),
            datetime(2020, 1, 2, 3, 4, 5),
        ): 1
    }
    reasons = dict(rejected_lines(lines_df).select("line_no", "reason").collect())
    assert reasons == {4: "field_count", 5: "field_count", 6: "bad_value"}


@pytest.mark.parametrize("split_bytes", ["128m", "1500"])
def test_round_trip_preserves_lines_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = make_edge_case_tables()["source_csv_lines"]
    source_dir = write_csv_files(tmp_path / "first quarter+", lines)
    assert collect_rows(read_delivery(session, source_dir + "/")) == Counter(
        (file_name, line_no, feed, text.removeprefix("\ufeff"))
        for file_name, line_no, feed, text in lines
        if feed != "notes"
    )


def test_matches_feeds_by_file_name_and_logs_unmatched_files(spark, tmp_path, caplog):
    (tmp_path / "erp a+b").mkdir()
    (tmp_path / "erp a+b" / "loc_a101.CSV").write_text("CID,CNTRY\nK1,US")
    (tmp_path / "LOC_A101_2.csv.gz").write_bytes(gzip.compress(b"CID,CNTRY\n"))
    (tmp_path / "LOC_A101-part 3.csv").write_text("CID,CNTRY\n")
    (tmp_path / "notes.txt").write_text("nothing to load")
    assert set(collect_rows(read_delivery(spark, str(tmp_path)))) == {
        ("erp a+b/loc_a101.CSV", 1, "erp_loc_a101", "CID,CNTRY"),
        ("erp a+b/loc_a101.CSV", 2, "erp_loc_a101", "K1,US"),
        ("LOC_A101_2.csv.gz", 1, "erp_loc_a101", "CID,CNTRY"),
        ("LOC_A101-part 3.csv", 1, "erp_loc_a101", "CID,CNTRY"),
    }
    assert "notes.txt" in caplog.text


@pytest.mark.parametrize(
    "name", ["old_LOC_A101.csv", "sales_details.txt", "cust_info.csv.zip"]
)
def test_raises_when_file_name_only_partially_matches_feed(spark, tmp_path, name):
    (tmp_path / name).write_text("header\n")
    with pytest.raises(DeliveryError, match=name):
        read_delivery(spark, str(tmp_path))
