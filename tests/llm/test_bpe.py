"""Test chunked BPE encoding and tree merging against the tokenizers library on full texts."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmill.llm import bpe
from starmill.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

# Text fragments whose tokenization depends on the surrounding context.
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|END",
        "'s",
        "'ll",
        "'",
        "!!",
        "...",
        "12",
        " ",
        "   ",
    ),
    *("\n", "\xa0", "\x1c", "e\u0301", "\u0316\u0301", "\u1100", "\u1161", "\u11a8"),
    *("İ", "ΟΣ", "🌲", "the", "ing", "a", "aaaaaaa", "tion", "山", "-" * 40),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return bpe.resolve_tokenizer_path(request.param)


def make_edge_case_texts() -> list[str]:
    rng = Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 400)))
        for _ in range(60)
    ]
    texts += ["a" * 3_001, "ab" * 1_500 + "c", "!" * 2_050, " " * 999 + "x", "'s" * 700]
    texts += ["a" + "\u0316" * 900 + "\u0301" + "b" * 900, "<|endoftext|>" * 90]
    texts += ["x" + " " * 999 + "y"]
    return [
        *texts,
        "".join(random_words(rng, 1_500)),
        " ".join(random_words(rng, 1_500)),
    ]


@pytest.mark.parametrize("leaf_chars", [37, 150, 700])
def test_merged_chunks_match_full_text_encoding(path, leaf_chars):
    tokenizer = Tokenizer.from_file(path)
    codec = bpe.Codec(tokenizer.to_str())
    for text in make_edge_case_texts():
        chunks = bpe.split_text(text, leaf_chars)
        packed_ids = codec.encode_all(pa.array(chunks)).to_pylist()
        ids = (np.frombuffer(buffer, bpe.TOKEN_ID_DTYPE) for buffer in packed_ids)
        merged = bpe.merge_chunks(codec, list(map(bpe.EncodedChunk, chunks, ids)))
        assert merged.text == text
        assert (
            merged.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encode_and_decode_match_reference_tokenizer(spark, path):
    tokenizer = Tokenizer.from_file(path)
    texts = {
        **dict(enumerate([*make_edge_case_texts(), *EDGE_CASE_TEXTS])),
        None: "no id " * 200,
    }
    duplicate_rows = [(doc_id, texts[doc_id]) for doc_id in (60, 73)]
    docs_df = documents(spark, texts, duplicate_rows)
    rows = bpe.encode_documents(docs_df, path, leaf_chars=500, decode=True).collect()
    assert len(rows) == len(texts) + len(duplicate_rows)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(
            row.token_ids, "<u4"
        ).tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)

    encoded_rows = [(row.doc_id, row.token_ids) for row in rows] + [(-1, None)]
    encoded_df = create_literal_df(spark, encoded_rows, "doc_id long, token_ids binary")
    decoded_df = bpe.decode_documents(encoded_df, path)
    assert collect_by_id(decoded_df) == {
        -1: ("",),
        **{row.doc_id: (row.decoded,) for row in rows},
    }


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_empty_or_null_input_produces_no_tokens(spark, path, texts):
    encoded_df = bpe.encode_documents(documents(spark, texts), path, decode=True)
    assert collect_by_id(encoded_df) == dict.fromkeys(texts, (0, b"", ""))
