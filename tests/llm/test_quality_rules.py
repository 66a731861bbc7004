"""Test line rules on synthetic lines and base quality metrics against a Python reference."""

from __future__ import annotations

import re
from random import Random

import pytest

from starmill.llm.quality_rules import LINE_RULES, assess_documents, clean_documents
from tests.comparison import collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_paragraph,
    random_words,
)

BODY = random_paragraph(Random(1), 80)

# Synthetic lines mapped to the rule that removes them, or None if they are kept.
LINES = {
    "Home | Shop | About us | Contact.": "navigation",
    "Start › Tents › Two people": "navigation",
    "no sentence ever ends here": "punctuation",
    "Win$$$ big### now*** today.": "punctuation",
    "BUY!! THIS!! NOW!! OK.": "punctuation",
    "This site uses cookies.": "boilerplate",
    "All Rights Reserved.": "boilerplate",
    "Yes.": None,
    "Really? It costs 5% more, or $2 a night, than the old one did!": None,
    "Write a | b or b | a to say that either of the two may come first in a pattern.": None,
    "The sentence ends. A phone number follows 555 0100": None,
    "彼は山へ行った。": None,
    "The court read the privacy policy closely. "
    + random_paragraph(Random(2), 30): None,
}


def test_each_line_matches_only_its_expected_rule(spark):
    result_df = assess_documents(
        documents(spark, dict(enumerate(f"{BODY}\n{line}" for line in LINES)))
    )
    for row, (line, rule) in zip(
        sorted(result_df.collect()), LINES.items(), strict=True
    ):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == [rule] * bool(
            rule
        ), line
        assert row.clean_text == (BODY if rule else f"{BODY}\n{line}") and row.kept


def test_removes_duplicate_lines_and_keeps_blank_lines(spark):
    row = assess_documents(
        documents(spark, {1: f"Hello.\n\n \n{BODY}\n\nHello.\n \n"})
    ).first()
    assert (row.n_dup_lines, row.clean_text) == (1, f"Hello.\n\n \n{BODY}\n\n \n")


def test_drops_document_when_over_40_percent_is_removed(spark):
    clean_text = BODY[:299] + "."
    texts = {
        1: f"{clean_text}\n{'x' * 199}",
        2: f"{clean_text}\n{'x' * 200}",
        3: "Too short.",
        4: None,
    }
    docs = documents(spark, texts, [(1, texts[1]), (None, clean_text)])
    assert collect_rows(clean_documents(docs)) == collect_rows(
        documents(spark, {1: clean_text}, [(1, clean_text), (None, clean_text)])
    )


def test_base_metrics_match_python_reference(spark):
    rng = Random(3)
    texts = [*EDGE_CASE_TEXTS, "<a> & *b* #1 $2 3% |", "a\r\na\r\na\n\n\n"]
    texts += [" ".join(random_words(rng, 200_000) * 2)]
    texts += ["go " * count for count in (7, 8, 9, 19, 20)]
    texts += [" ".join(random_words(rng, count)) for count in (8, 9, 19, 20)]
    for filler_count in (41, 42, 43):
        passage = random_words(rng, 9)
        texts.append(" ".join(passage + random_words(rng, filler_count) + passage))
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(10, 90, 2)
    ]
    actual = collect_by_id(assess_documents(documents(spark, dict(enumerate(texts)))))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][:6] == brute_force.base_quality_metrics(text)
        assert not (actual[doc_id][5] and actual[doc_id][6])


@pytest.mark.parametrize("operator", [assess_documents, clean_documents])
def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(
    spark, small_dir, capsys, operator
):
    assert operator(documents(spark, {})).collect() == []
    operator(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
