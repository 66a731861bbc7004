"""Brute-force reference implementations of the corpus operators, over a dict of texts by id."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items: list[str], length: int) -> list[tuple[str, ...]]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(tokens, min(length, len(tokens)))) if tokens else set()


def near_duplicates(texts: Texts, length: int) -> dict[int, tuple[int, int, bool]]:
    """Compare all pairs and map each id to (shingle count, group's minimum id, is minimum)."""
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        is_similar = overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        if is_similar and roots[left] != roots[right]:
            low, high = sorted((roots[left], roots[right]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    }


def duplicate_word_positions(texts: Texts, length: int) -> dict[int, set[int]]:
    """Return the word positions covered by n-grams that occur in a text with a smaller id."""
    seen, positions = set(), {}
    for doc_id in sorted(texts):
        doc_ngrams = ngrams(words(texts[doc_id]), length)
        positions[doc_id] = _covered(
            [i for i, ngram in enumerate(doc_ngrams) if ngram in seen], length
        )
        seen.update(doc_ngrams)
    return positions


def base_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, repeated lines and repeated words; flag low quality."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 8))
    repeated_words = len(
        _covered(
            [i for i, ngram in enumerate(ngrams(tokens, 8)) if counts[ngram] > 1], 8
        )
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_words,
        len(tokens) < 20 or 100 * repeated_words > 30 * len(tokens),
    )


def _covered(starts: list[int], length: int) -> set[int]:
    return {position for start in starts for position in range(start, start + length)}
