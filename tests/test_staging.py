"""Test the compression codecs used for staging tables."""

from __future__ import annotations

from starmill.operators.ranking import number_rows
from starmill.operators.staging import materialize


def get_compression_codecs(df) -> set[str]:
    return {path.split(".")[-2] for path in df.inputFiles()}


def test_number_rows_uses_zstd_and_materialize_uses_session_codec(spark):
    df = spark.range(100)
    assert get_compression_codecs(number_rows(df, ["id"], "number")) == {"zstd"}
    assert get_compression_codecs(materialize(df)) == {"snappy"}
