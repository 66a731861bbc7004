"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

from random import Random

import pytest

from starmill.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_words


def make_overlapping_texts() -> dict[int, str | None]:
    """Build texts that overlap at varied lengths and offsets, plus some with a two-word vocabulary."""
    rng = Random(1)
    common_passage, texts = random_words(rng, 60), [random_words(Random(2), 80)]
    for _ in range(150):
        words = []
        for _ in range(3):
            source_words = rng.choice([common_passage, rng.choice(texts)])
            start = rng.randrange(len(source_words))
            words += (
                random_words(rng, rng.randrange(8))
                + source_words[start:][: rng.randint(5, 70)]
            )
        texts.append(words)
    texts += [rng.choices("ab", k=120) for _ in range(20)] + [common_passage] * 30
    texts += [["same"] * count for count in (12, 13, 14, 200)] + [
        random_words(rng, 30) * 3
    ]
    joined = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    return dict(
        zip(rng.sample(range(-(2**40), 2**40), len(joined)), joined, strict=True)
    )


@pytest.mark.parametrize(
    ("min_words", "shard_bytes"),
    [(13, 1 << 20), (13, 5_000), (50, 1 << 20), (8, 1 << 20), (1, 9_000)],
)
def test_removed_spans_match_brute_force(spark, min_words, shard_bytes):
    texts = make_overlapping_texts()
    duplicate_row = next(iter(texts.items()))
    docs = documents(spark, texts, [duplicate_row, (None, duplicate_row[1])])
    actual = collect_by_id(remove_repeated_passages(docs, min_words, shard_bytes))

    assert actual.keys() == texts.keys()
    for doc_id, duplicate_positions in brute_force.duplicate_word_positions(
        texts, min_words
    ).items():
        words = brute_force.words(texts[doc_id])
        n_words, n_removed, spans, text = actual[doc_id]
        assert (n_words, n_removed) == (len(words), len(duplicate_positions))
        assert text == " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        assert {
            span.start + i for span in spans for i in range(span.length)
        } == duplicate_positions
        for start, length, source_id, source_start in spans:
            source_words = brute_force.words(texts[source_id])
            assert (
                source_id < doc_id
                and words[start:][:length] == source_words[source_start:][:length]
            )


def test_detects_passage_at_end_of_long_text(spark):
    words = random_words(Random(3), 300_000)
    docs = documents(
        spark, {1: " ".join(words), 2: " ".join(["Own", *words[-55:], "end."])}
    )
    actual = collect_by_id(remove_repeated_passages(docs))
    assert actual[2] == (57, 55, [(1, 55, 1, 299_945)], "Own end.")
    assert actual[1][:3] == (300_000, 0, [])


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_input_without_words(spark, texts):
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert actual == dict.fromkeys(texts, (0, 0, [], ""))
