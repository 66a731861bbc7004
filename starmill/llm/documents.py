"""DataFrame helpers shared by the operators on tables of ``doc_id`` and ``text``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import repeat_rows
from starmill.operators.staging import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of ids (16 MB of longs) to broadcast to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2_000_000


class Corpus:
    """Input ``texts`` deduplicated by ``doc_id``, for operators that refer to documents by id.

    Rows that share an id count as one document, using the maximum text in byte order. They are
    aggregated map-side, so a skewed id cannot overload a task. Rows with a null id are dropped.
    """

    def __init__(self, docs: DataFrame):
        self.texts = select_texts_with_id(docs)
        row_counts = self.texts.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
        self._repeats = materialize(row_counts.filter(F.col("n_rows") > 1))
        self._has_repeats = not self._repeats.isEmpty()
        if self._has_repeats:
            duplicate_groups = semi_join_ids(self.texts, self._repeats).groupBy(
                "doc_id"
            )
            deduplicated = materialize(
                duplicate_groups.agg(F.max("text").alias("text"))
            )
            self.texts = anti_join_ids(self.texts, self._repeats).union(deduplicated)

    def with_row_counts(self, results: DataFrame) -> DataFrame:
        """Add ``n_rows``, the input row count for each ``doc_id``, to per-document results."""
        if not self._has_repeats:
            return results.withColumn("n_rows", F.lit(1).cast("long"))
        return results.join(self._repeats.hint("merge"), "doc_id", "left").fillna(
            1, "n_rows"
        )

    def per_row(self, results: DataFrame) -> DataFrame:
        """Repeat each document's result once per input row with that ``doc_id``."""
        if not self._has_repeats:
            return results
        return repeat_rows(self.with_row_counts(results), F.col("n_rows")).drop(
            "n_rows"
        )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def null_to_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized DataFrame ``ids``."""
    return docs.join(_with_join_hint(ids), "doc_id", "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in the materialized DataFrame ``ids``."""
    return docs.filter(F.col("doc_id").isNotNull()).join(
        _with_join_hint(ids), "doc_id", "left_anti"
    )


def _with_join_hint(ids: DataFrame) -> DataFrame:
    """Hint a broadcast join up to ``MAX_BROADCAST_IDS``, else a sort-merge join on the unique id."""
    ids = ids.select("doc_id")
    return ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "merge")
