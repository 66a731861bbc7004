"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import create_literal_df

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    bucket chunk component component_id content count domain epoch fingerprint first host keep_id
    kept leaf n_tokens n_words original path rank root rule score shard signature template verdict
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\xa0b\u2003c\x1cd\x85e",
    "🌲 é É\x00",
]
EDGE_CASE_TEXTS += ["x" * 70_000]


def random_words(rng: Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental shared passages."""
    letters = "abdeghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_paragraph(rng: Random, word_count: int = 40) -> str:
    return " ".join(random_words(rng, word_count)).capitalize() + "."


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("theirs")))


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    extra_rows: Iterable[tuple] = (),
) -> DataFrame:
    """Build a multi-partition DataFrame of the texts and extra rows, with clashing columns."""
    df = create_literal_df(
        spark, [*texts.items(), *extra_rows], "doc_id bigint, text string"
    )
    return with_clashing_columns(df.coalesce(3))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return with_clashing_columns(df.coalesce(3))


def collect_by_id(df: DataFrame) -> dict[int, tuple]:
    """Map the first column to the remaining values, asserting that rows sharing an id are equal."""
    rows_by_id = {}
    for row_id, *values in df.collect():
        assert rows_by_id.setdefault(row_id, tuple(values)) == tuple(values)
    return rows_by_id
