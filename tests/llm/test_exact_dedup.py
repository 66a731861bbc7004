"""Test exact deduplication, including fingerprint collisions and multi-chunk texts."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from starmill.llm.exact_dedup import (
    BASE,
    PRIMES,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    fingerprints,
)
from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents


def expected_duplicate_groups(texts: dict[int, str | None]) -> dict[int, tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text or ""].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    }


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_only_identical_texts_are_duplicates(request, session):
    long_text = "é🌲" * 100_000
    variants = [
        "Text",
        "text",
        "text ",
        "e\u0301",
        "é",
        long_text,
        long_text + "a",
        long_text + "b",
        long_text + "a",
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *variants, *EDGE_CASE_TEXTS, *["hot"] * 200], start=-5
        )
    )
    docs_df = documents(
        request.getfixturevalue(session), texts, [(7, long_text), (None, "hot")]
    )
    groups_df = find_exact_duplicate_groups(docs_df)
    assert collect_by_id(groups_df.drop("n_rows")) == expected_duplicate_groups(texts)
    assert collect_rows(groups_df.filter("n_rows > 1").select("doc_id", "n_rows")) == {
        (7, 2): 1
    }


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rng = Random(1)
    texts = {
        doc_id: "same start " + rng.choice("abcde") + " same end"
        for doc_id in range(40)
    }
    docs_df = documents(spark, texts)
    assert fingerprints(docs_df, 4, [2]).select("fingerprint").distinct().count() == 2
    assert collect_by_id(
        find_exact_duplicate_groups(docs_df, 4, [2]).drop("n_rows")
    ) == expected_duplicate_groups(texts)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1_000])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    text = "Größe 🌲 " * 9
    full_hash = sum(byte * BASE**i for i, byte in enumerate(text.encode()))
    expected = ":".join(
        map(str, [len(text.encode()), *(full_hash % prime for prime in PRIMES)])
    )
    assert (
        fingerprints(documents(spark, {1: text}), chunk_bytes).first().fingerprint
        == expected
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs_df = documents(
        spark, {1: "a", 2: "a", 3: None, 4: "", 5: "b"}, [(1, "a"), (5, "b")]
    )
    expected_df = documents(spark, {2: "a", 4: "", 5: "b"})
    assert collect_rows(drop_exact_duplicates(docs_df)) == collect_rows(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, {})).collect() == []
