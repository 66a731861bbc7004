"""Test the built-in corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmill.definitions import build_sql_definition
from starmill.llm import queries
from starmill.llm.bpe import resolve_tokenizer_path
from starmill.operators.frames import create_literal_df
from starmill.operators.staging import materialize
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.corpus import with_clashing_columns

QUERIES_WITH_SQL = [
    "near_duplicates",
    "repeated_passages",
    "archived_pages",
    "exact_duplicates",
]
QUERIES_WITHOUT_SQL = [
    "page_texts",
    "document_languages",
    "document_quality",
    "document_tokens",
]
QUERIES_WITHOUT_SQL += ["training_mix", "url_verdicts"]


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    def run_query(name: str):
        return getattr(queries, name)(spark, medium_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return dict(
            zip(
                QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL,
                pool.map(run_query, QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL),
                strict=True,
            )
        )


def index_by_id(table) -> dict[int, dict]:
    return {next(iter(row.values())): row for row in table.to_pylist()}


def sample(data_dir: str, table_name: str) -> dict[int, dict]:
    return index_by_id(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def assert_tokens(actual: dict[int, dict], texts: dict[int, str]) -> None:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, False).encode(),
        )
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        assert list(actual[doc_id].values())[1:4] == [len(token_ids), *digests]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        assert_same_table(
            results[name], connection.sql(build_sql_definition(name)).to_arrow_table()
        )


def test_page_texts_match_article_content(results, medium_dir):
    actual = index_by_id(results["page_texts"])
    for page_id, page in sample(medium_dir, "pages").items():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert actual[page_id]["text"] == " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_predicts_language_of_held_out_documents(results, medium_dir):
    docs = sample(medium_dir, "documents")
    actual = index_by_id(results["document_languages"])
    held_out_ids = [doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 3 == 1]
    assert held_out_ids == [doc_id for doc_id in docs if actual[doc_id]["held_out"]]
    assert (
        np.mean(
            [
                actual[doc_id]["lang_pred"] == docs[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.98
    )


def test_quality_filter_matches_labels(results, medium_dir):
    actual = index_by_id(results["document_quality"])
    matches = [
        actual[doc_id]["kept"] == bool(label["quality"])
        for doc_id, label in sample(medium_dir, "labels").items()
        if actual[doc_id]["n_words"] >= 20
    ]
    assert np.mean(matches) >= 0.99


def test_tokens_match_reference_tokenizer(results, medium_dir):
    texts = {
        doc_id: row["text"] for doc_id, row in sample(medium_dir, "documents").items()
    }
    assert_tokens(index_by_id(results["document_tokens"]), texts)


def test_training_mix_matches_corpus_size_and_domain_weights(results, medium_dir):
    total_tokens = sum(
        len(row["text"].split()) for row in sample(medium_dir, "documents").values()
    )
    tokens_by_domain = (
        results["training_mix"].to_pandas().groupby("domain").budgeted_tokens.sum()
    )
    assert tokens_by_domain.sum() == total_tokens
    for domain, percent in queries.TRAINING_MIX.weights["domain"].items():
        assert tokens_by_domain[domain] == pytest.approx(
            total_tokens * percent / 100, abs=1
        )


def test_url_model_predictions_match_rule_labels(results):
    labeled_pdf = results["url_verdicts"].to_pandas().dropna(subset="rule")
    assert (
        (labeled_pdf.block_probability > 0.5) == (labeled_pdf.verdict == "block")
    ).mean() > 0.8


def test_each_pipeline_stage_processes_full_upstream_output(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    long_text = " ".join(f"word{i}" for i in range(20_000)) + "."
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, long_text),
        (-3, long_text),
        (-4, f"New {long_text}"),
        (None, long_text),
    ]
    docs = docs.unionByName(
        create_literal_df(spark, edge_cases, "doc_id long, text string"), True
    )
    docs = with_clashing_columns(docs)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, small_dir))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        stage_outputs.append(dict(docs.select("doc_id", "text").dropna().collect()))
    cleaned, exact_deduped, near_deduped, mixed = stage_outputs

    assert {-3, -4} <= cleaned.keys() and not {-1, -2} & cleaned.keys()
    max_id_by_text = {text: doc_id for doc_id, text in sorted(cleaned.items())}
    assert (
        exact_deduped
        == {doc_id: text for text, doc_id in max_id_by_text.items()}
        != cleaned
    )
    groups = brute_force.near_duplicates(exact_deduped, 5)
    assert (
        near_deduped
        == {doc_id: text for doc_id, text in exact_deduped.items() if groups[doc_id][2]}
        != exact_deduped
    )
    assert mixed.items() < near_deduped.items() and docs.count() == len(mixed)
    assert_tokens(
        index_by_id(corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).toArrow()),
        mixed,
    )


def test_pipeline_handles_empty_input(spark, small_dir, tmp_path):
    empty_table = pq.read_table(f"{small_dir}/documents.parquet").slice(0, 0)
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", ["training_mix", "url_verdicts"])
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, plans_of, name):
    plans = plans_of(getattr(queries, name), spark, small_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
