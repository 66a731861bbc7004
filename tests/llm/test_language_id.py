"""Test language profiles against a reference implementation, and predictions on unseen texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from starmill.llm.language_id import (
    fit_language_model,
    identify_languages,
    generate_letter_vectors,
    build_trigram_profiles,
)
from starmill.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
)

TRAINING_EXAMPLES = [
    (
        "en",
        "The weather in the mountains changes quickly, so bring a warm jacket with you.",
    ),
    (
        "de",
        "Das Wetter in den Bergen ändert sich schnell, also nimm eine warme Jacke mit.",
    ),
    ("ru", "Погода в горах меняется быстро, поэтому возьмите с собой тёплую куртку."),
    ("en", None),
    ("xx", "12 345 !"),
    (None, "Nobody knows what this is."),
]


def train_model(spark, examples, **options):
    training_df = create_literal_df(spark, examples, "lang string, text string")
    return fit_language_model(with_clashing_columns(training_df), **options)


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded_text = f" {' '.join(words)} "
    profile = np.zeros(dimensions, int)
    for trigram, count in Counter(
        zip(padded_text, padded_text[1:], padded_text[2:])
    ).items():
        signs = 1 - 2 * np.unpackbits(
            generate_letter_vectors(trigram, dimensions), axis=1
        ).astype(int)
        profile += (
            count.bit_length() * np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]
        )
    return profile


def test_trigram_profiles_match_reference_implementation():
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 2_000)))
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            *(text for _, text in TRAINING_EXAMPLES),
            cjk_text,
        ]
    ]
    expected = np.array([reference_profile(text, 64) for text in texts])
    assert np.array_equal(
        build_trigram_profiles(texts, np.arange(len(texts)), 64), expected
    )
    assert np.array_equal(
        build_trigram_profiles(texts, np.zeros(len(texts), int), 64)[0],
        expected.sum(axis=0),
    )


def test_classifies_unseen_texts_and_marks_texts_without_letters_undetermined(spark):
    expected = {
        "What will you bring to the mountain?": "en",
        "SIE ÄNDERT DEN WEG SCHNELL": "de",
        "Какая погода в городе?": "ru",
        "1 " * 500_000 + "eine schnelle Jacke": "de",
        "42 + 7 🌲": "und",
        "": "und",
        None: "und",
    }
    model = train_model(spark, TRAINING_EXAMPLES)
    assert model.languages == ("de", "en", "ru")
    docs_df = documents(
        spark, dict(enumerate(expected)), [(5, ""), (None, "the weather")]
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert [predictions[doc_id][0] for doc_id in range(len(expected))] == list(
        expected.values()
    )
    assert all(
        (0 < score <= 1) != (lang == "und") for lang, score in predictions.values()
    )


def test_ties_are_broken_alphabetically(spark):
    model = train_model(spark, [("b", "same words"), ("a", "same words")])
    assert collect_by_id(
        identify_languages(documents(spark, {1: "same words"}), model)
    ) == {1: ("a", 1.0)}


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_model(spark, [])
    assert collect_by_id(identify_languages(documents(spark, {1: "words"}), model)) == {
        1: ("und", 0.0)
    }
    assert identify_languages(documents(spark, {}), model).collect() == []


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_model(spark, TRAINING_EXAMPLES, max_languages=2)
