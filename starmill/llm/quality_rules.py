"""Quality filtering: remove lines that fail the rules, then reject documents that lost too much.

All rules are row-level expressions, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import WORD_PATTERN, let, null_to_empty, split_words
from starmill.operators.frames import filter_without_pushdown

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Characters that end a sentence in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_END_PATTERN = "[.!?…。！？؟।]"
# Characters that separate the entries of menus and breadcrumb trails.
_MENU_SEPARATOR_PATTERN = "[|•·›→]"
# A symbol, or an exclamation or question mark that follows another.
_NOISE_PATTERN = r"[#*$%&|<>!?](?<![^!?][!?])"

# Lowercase phrases found in legal notices and page controls.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

LINE_RULES = ("navigation", "punctuation", "boilerplate")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A non-blank line is removed if it duplicates an earlier line or fails one of these rules,
    checked in order:

    - ``navigation``: two or more separators, with at most ``menu_entry_chars`` per separator;
    - ``punctuation``: no sentence-ending punctuation, or more than ``max_noise_percent`` of the
      line is symbols and repeated exclamation or question marks;
    - ``boilerplate``: at most ``notice_chars`` long and contains one of ``boilerplate_phrases``.

    A document fails the base rules if it has fewer than ``min_words``, or if more than
    ``max_repeat_percent`` of its words are in duplicate n-grams of ``repeat_window`` words.
    Otherwise it is kept, unless cleaning removes more than ``max_loss_percent`` of its characters.
    """

    menu_entry_chars: int = 24
    max_noise_percent: int = 8
    notice_chars: int = 160
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss_percent: int = 40


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, cleaned text and pass/fail flags for each document.

    Returns ``doc_id``; the input text metrics ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` and ``kept``; the number of distinct
    lines failing each line rule; ``removed_chars``; and ``clean_text``, which retains blank lines.

    Null text is treated as empty and so fails the base rules. Long texts are not truncated.
    Rows are assessed independently, including duplicates and rows with a null id. Other columns
    are ignored, and empty input yields an empty result.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_assess_quality(null_to_empty("text"), rules)))
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_documents``, with all columns and cleaned ``text``."""
    clean_text = let(
        _assess_quality(null_to_empty("text"), rules),
        lambda result: F.when(result.kept, result.clean_text),
    )
    return filter_without_pushdown(
        docs.withColumn("text", clean_text), F.col("text").isNotNull()
    )


def _assess_quality(text: Column, rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        word_metrics = metrics.words
        line_metrics = metrics.lines
        base_failed = (word_metrics.n_words < rules.min_words) | (
            100 * word_metrics.n_repeat_words
            > rules.max_repeat_percent * word_metrics.n_words
        )
        removed_chars = metrics.n_chars - line_metrics.clean_chars
        within_loss_limit = (
            100 * removed_chars <= rules.max_loss_percent * metrics.n_chars
        )
        return _struct(
            n_words=word_metrics.n_words,
            word_chars=word_metrics.word_chars,
            n_symbols=_count_matches(text, SYMBOL_PATTERN),
            n_dup_lines=line_metrics.n_dup_lines,
            n_repeat_words=word_metrics.n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & within_loss_limit,
            **{f"n_{rule}_lines": line_metrics[rule] for rule in LINE_RULES},
            removed_chars=removed_chars,
            clean_text=line_metrics.clean_text,
        )

    text_metrics = _struct(
        n_chars=F.length(text).cast("long"),
        words=let(
            split_words(text), lambda words: _word_metrics(words, rules.repeat_window)
        ),
        lines=let(F.split(text, "\n"), lambda lines: _line_metrics(lines, rules)),
    )
    return let(text_metrics, apply_thresholds)


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def compute_metrics(checked_lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return F.size(F.filter(checked_lines, lambda x: x.fault == rule)).cast(
                "long"
            )

        valid_lines = F.filter(checked_lines, lambda x: x.fault.isNull())
        return let(
            F.array_join(valid_lines.line, "\n"),
            lambda clean_text: _struct(
                n_dup_lines=(F.size(lines) - F.size(checked_lines)).cast("long"),
                clean_text=clean_text,
                clean_chars=F.length(clean_text),
                **{rule: count_failures(rule) for rule in LINE_RULES},
            ),
        )

    # Append a newline and the line index to blank lines so they are not deduplicated.
    tagged_lines = F.transform(
        lines,
        lambda line, i: F.when(line.rlike(WORD_PATTERN), line).otherwise(
            F.concat_ws("\n", line, i)
        ),
    )
    deduped_lines = F.transform(
        F.array_distinct(tagged_lines), lambda line: F.substring_index(line, "\n", 1)
    )
    return let(
        F.transform(
            deduped_lines,
            lambda line: _struct(line=line, fault=_first_failed_line_rule(line, rules)),
        ),
        compute_metrics,
    )


def _first_failed_line_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"

    def check_rules(n_chars: Column) -> Column:
        min_separators = F.greatest(F.lit(2), n_chars / rules.menu_entry_chars)
        is_noisy = (
            100 * _count_matches(line, _NOISE_PATTERN)
            > rules.max_noise_percent * n_chars
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(
                _count_matches(line, _MENU_SEPARATOR_PATTERN) >= min_separators,
                "navigation",
            )
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
            .when(
                (n_chars <= rules.notice_chars)
                & line.rlike(f"(?i){boilerplate_pattern}"),
                "boilerplate",
            )
        )

    return let(F.length(line).cast("long"), check_rules)


def _word_metrics(words: Column, ngram_size: int) -> Column:
    """Count words, word characters and words in duplicate n-grams.

    N-gram strings are built and sorted only for texts that have a duplicate n-gram hash.
    """

    def get_ngram(items: Column, start: Column) -> list[Column]:
        """Index each element, since ``slice`` in a lambda would copy the whole array per n-gram."""
        return [items[start + offset] for offset in range(ngram_size)]

    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
    ngram_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(starts, lambda i: F.xxhash64(*get_ngram(hashes, i))),
    )
    ngrams = F.transform(
        starts, lambda i: _struct(words=F.concat_ws(" ", *get_ngram(words, i)), start=i)
    )
    n_repeat_words = (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) > F.size(words) - ngram_size, 0)
        .otherwise(
            let(
                F.sort_array(ngrams),
                lambda sorted_ngrams: _count_words_in_duplicate_ngrams(
                    sorted_ngrams, ngram_size
                ),
            )
        )
    )
    return _struct(
        n_words=F.size(words).cast("long"),
        word_chars=F.length(F.concat_ws("", words)).cast("long"),
        n_repeat_words=n_repeat_words.cast("long"),
    )


def _count_words_in_duplicate_ngrams(sorted_ngrams: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams, which are adjacent in the sorted input."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = F.get(sorted_ngrams, i - 1)
        next_ngram = F.get(sorted_ngrams, i + 1)
        return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.lit(ngram_size), start - F.get(starts, i - 1)),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    return let(
        F.sort_array(F.filter(sorted_ngrams, is_duplicate).start), count_covered_words
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
