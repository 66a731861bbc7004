"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns. The first stage drops documents with null
or empty text, and the second drops null ids and duplicate rows. Mixing treats a null language or
source as ``unknown``. Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.bpe import encode_documents, resolve_tokenizer_path
from starmill.llm.documents import semi_join_ids
from starmill.llm.exact_dedup import drop_exact_duplicates
from starmill.llm.mixing import mix_documents
from starmill.llm.near_dedup import drop_near_duplicates
from starmill.llm.quality_rules import clean_documents
from starmill.llm.queries import TOKENIZER_FILE, TRAINING_MIX
from starmill.operators.staging import materialize
from starmill.sources.extracts import get_extract_path

# Sample 80% of the tokens. Limit to one epoch so mixing does not reintroduce duplicates.
MIX = replace(TRAINING_MIX, max_epochs=1, corpus_share=0.8)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that fail a quality rule, and documents that are junk or lose too much text."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts by 80% five-word shingle overlap and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents that ``MIX`` samples in full, so no source exceeds its token budget."""
    sampled_docs = mix_documents(docs, MIX).filter(
        F.col("budgeted_tokens") == F.col("n_tokens")
    )
    return semi_join_ids(docs, materialize(sampled_docs.select("doc_id")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed ``token_ids`` per document, with SHA-256 hashes of the ids and decoded text."""
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` extract, materializing each result as Parquet."""
    docs = spark.read.parquet(get_extract_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
