"""Test tables with a skewed document ID or conflicting texts for the same ID."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmill.llm.bpe import encode_documents, resolve_tokenizer_path
from starmill.llm.documents import Corpus
from starmill.llm.exact_dedup import drop_exact_duplicates
from starmill.llm.near_dedup import find_near_duplicate_groups
from starmill.llm.substring_dedup import remove_repeated_passages
from tests.comparison import collect_rows
from tests.llm.corpus import documents, random_words

LESSER, GREATER = (
    " ".join([first_word, *random_words(Random(first_word), 59)]) for first_word in "az"
)
HOT_ROWS = 500


@pytest.fixture(scope="module")
def docs(spark):
    """Document 2 duplicates document 1, though most of its rows have the text of document 3."""
    extra_rows = [(2, None), *[(2, LESSER)] * HOT_ROWS]
    return documents(spark, {1: GREATER, 2: GREATER, 3: LESSER}, extra_rows)


def test_shared_id_resolves_to_max_text(docs):
    assert collect_rows(Corpus(docs).texts) == {
        (1, GREATER): 1,
        (2, GREATER): 1,
        (3, LESSER): 1,
    }


def test_exact_dedup_keeps_one_intact_row_for_shared_id(spark, docs):
    expected_df = documents(spark, {2: GREATER, 3: LESSER})
    assert collect_rows(drop_exact_duplicates(docs)) == collect_rows(expected_df)


def test_rows_with_shared_id_get_same_near_duplicate_group(docs):
    expected = {
        (1, 56, 1, True): 1,
        (2, 56, 1, False): HOT_ROWS + 2,
        (3, 56, 3, True): 1,
    }
    assert collect_rows(find_near_duplicate_groups(docs)) == expected


def test_removes_same_passages_from_rows_with_shared_id(docs):
    result_df = remove_repeated_passages(docs).select("doc_id", "text")
    assert collect_rows(result_df) == {
        (1, GREATER): 1,
        (2, ""): HOT_ROWS + 2,
        (3, LESSER): 1,
    }


def test_every_row_is_encoded_from_its_own_text(docs):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)

    def encode_to_bytes(text: str | None) -> bytes:
        return np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
        ).tobytes()

    rows = collect_rows(docs.select("doc_id", "text"))
    result_df = encode_documents(docs, path, leaf_chars=100).select(
        "doc_id", "token_ids"
    )
    assert collect_rows(result_df) == {
        (doc_id, encode_to_bytes(text)): count for (doc_id, text), count in rows.items()
    }
