"""Test token budgets against hand-computed values, and sampling against a sequential reference."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.llm.mixing import MixConfig, compute_leaf_budgets, mix_documents
from starmill.operators.frames import create_literal_df
from tests.comparison import collect_rows
from tests.llm.corpus import with_clashing_columns

TOKENS = {
    ("en", "tiny"): 10,
    ("en", "big"): 500,
    ("de", "big"): 1_000,
    ("en", "shelf"): 2_000,
}
RECIPE = MixConfig(
    domains={"shelf": "books"}, weights={"domain": {"web": 3}, "lang": {"en": 2}}
)


def make_corpus(spark, rows):
    df = create_literal_df(
        spark, rows, "doc_id bigint, lang string, source string, text string"
    )
    return with_clashing_columns(df)


@pytest.mark.parametrize(
    ("changes", "budgets"),
    [
        ({"total_tokens": 40}, [10, 10, 10, 10]),
        ({"total_tokens": 39}, [9, 10, 10, 10]),
        ({"total_tokens": 400}, [10, 190, 100, 100]),
        ({"total_tokens": 1_600}, [10, 500, 690, 400]),
        ({"total_tokens": 3_000}, [10, 500, 1_000, 1_490]),
        ({"total_tokens": 9_000}, [10, 500, 1_000, 2_000]),
        ({"total_tokens": 1_600, "max_epochs": 3}, [30, 770, 400, 400]),
        ({"corpus_share": 0.1, "weights": {"lang": {"en": 0}}}, [0, 0, 351, 0]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, changes, budgets
):
    rows = [
        (doc_id, *leaf, "word " * tokens)
        for doc_id, (leaf, tokens) in enumerate(TOKENS.items())
    ]
    budget_rows = compute_leaf_budgets(
        make_corpus(spark, rows), replace(RECIPE, **changes)
    ).collect()
    assert {(row.lang, row.source): row.budget for row in budget_rows} == dict(
        zip(TOKENS, budgets)
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_each_leaf_samples_epochs_in_seeded_order_up_to_budget(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(1)
    leaves = [("en", "big")] * 6 + [
        ("de", "big"),
        ("en", "shelf"),
        (None, "big"),
        ("en", None),
    ]
    rows = [
        (doc_id, *rng.choice(leaves), "w " * rng.randrange(30)) for doc_id in range(400)
    ]
    rows += [(400, "en", "big", None), (401, "fr", "big", "w " * 50_000)]
    docs_df = make_corpus(spark, [*rows, rows[0], (None, "en", "big", "no id")])
    config = replace(RECIPE, total_tokens=5_000, max_epochs=3, seed=5)

    rank_exprs = (
        F.expr(f"shiftrightunsigned(xxhash64(5, {epoch}L, id), 2)")
        for epoch in range(3)
    )
    ranks_by_id = dict(spark.range(402).select("id", F.array(*rank_exprs)).collect())
    expected = Counter()
    for leaf in compute_leaf_budgets(docs_df, config).collect():
        remaining = leaf.budget
        token_counts = {
            doc_id: len(text.split())
            for doc_id, lang, source, text in rows
            if text
            and (lang or "unknown", source or "unknown") == (leaf.lang, leaf.source)
        }
        for epoch in range(3):
            for _, doc_id in sorted(
                (ranks_by_id[doc_id][epoch], doc_id) for doc_id in token_counts
            ):
                if remaining > 0:
                    expected[
                        (
                            doc_id,
                            *leaf[:3],
                            epoch,
                            token_counts[doc_id],
                            min(token_counts[doc_id], remaining),
                        )
                    ] += 1
                remaining -= token_counts[doc_id]
    assert collect_rows(mix_documents(docs_df, config)) == expected
    assert sum(row[-1] for row in expected) == 5_000 and {
        row[4] for row in expected
    } > {0}


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(make_corpus(spark, []), MixConfig()).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {"topic": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)
