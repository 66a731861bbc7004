"""Predefined queries over the ``documents`` and ``pages`` tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import warc
from starmill.llm.bpe import encode_documents, resolve_tokenizer_path
from starmill.llm.documents import select_texts_with_id
from starmill.llm.exact_dedup import find_exact_duplicate_groups
from starmill.llm.language_id import fit_language_model, identify_languages
from starmill.llm.mixing import MixConfig, mix_documents
from starmill.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from starmill.llm.quality_rules import assess_documents
from starmill.llm.site_templates import extract_main_text
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from starmill.llm.warc_files import read_records
from starmill.operators.staging import create_temp_folder
from starmill.sources.extracts import get_extract_path

TOKENIZER_FILE = "word_bpe_49k.json"

# A mix the same size as the corpus, upsampling small sources for up to three epochs.
TRAINING_MIX = MixConfig(
    domains={
        **dict.fromkeys(["src1", "src2"], "reference"),
        **dict.fromkeys(["src3", "src4", "src5"], "books"),
        **dict.fromkeys(["src6", "src7", "src8", "src9"], "news"),
    },
    weights={
        "domain": {"web": 45, "books": 20, "news": 15, "reference": 20},
        "lang": {"en": 55, "de": 15, "es": 15, "fr": 15},
        "source": {"src0": 4},
    },
    max_epochs=3,
    seed=2025,
)

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a text hash."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=13
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(_read_pages(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and flagging the rest ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and pass/fail flags."""
    return assess_documents(_read_documents(spark, data_dir)).drop("clean_text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and read them back."""
    archive_dir = f"{create_temp_folder(spark)}/archives"
    warc.write_archives(
        _read_pages(spark, data_dir), archive_dir, datetime.now(timezone.utc)
    )
    records = read_records(spark, archive_dir).drop("payload")
    return warc.archived_pages(warc.assemble_captures(records))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    docs = _read_documents(spark, data_dir)
    digests = select_texts_with_id(docs).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicate_groups(docs).drop("n_rows").join(digests, "doc_id")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and epochs sampled for ``TRAINING_MIX``."""
    return mix_documents(_read_documents(spark, data_dir), TRAINING_MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by ``URL_RULES`` or by similarity to the URLs they match."""
    return filter_urls(_read_pages(spark, data_dir), URL_RULES)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_extract_path(data_dir, "documents"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(get_extract_path(data_dir, "pages"))
