"""Test URL rule matching, scores against a Python reference, and accuracy on unseen URLs.

All URLs are synthetic.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.llm.queries import URL_RULES
from starmill.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, score_urls
from starmill.operators.frames import create_literal_df
from tests.llm.corpus import collect_by_id, pages

TOPICS = {
    BLOCK: "casino jackpot pills betting xxx bonus viagra loan".split(),
    ALLOW: "library garden history science museum recipe school travel".split(),
}

URLS_MATCHING_RULES = {
    "https://Shop.COM/Tents?x=/en/#y": ("shop.com", "/Tents", "com/", ALLOW),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/", BLOCK),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://É.net/fr/a://b.com/\n": ("É.net", "/fr/a://b.com/\n", "net/fr/", BLOCK),
    "http://a.net/es/"
    + "x" * 200_000: ("a.net", "/es/" + "x" * 200_000, "net/es/", BLOCK),
}
URLS_WITHOUT_RULES = {
    "http://example.com": ("example.com", ""),
    "http://example.com?/en/": ("example.com", ""),
    "http://example.com:80/en/": ("example.com:80", "/en/"),
    "http://a.net/es": ("a.net", "/es"),
    "example.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def address(rng: Random, label: str, tld: str) -> str:
    first, second, third = rng.choices(TOPICS[label], k=3)
    return f"https://{first}-{second}.{tld}/{third}/{rng.randrange(1_000)}"


def log_likelihood(url: str, training_urls: list[str]) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = "\x02" * 3 + text + "\x03"
        return [padded[i : i + 4] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url)
    ):
        for start in range(4):
            counts_by_context[ngram[start:3]][ngram[3]] += 1
    total_log_prob = 0.0
    for ngram in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None, (counts_by_context[ngram[start:3]] for start in (3, 2, 1, 0))
        ):
            prob = (counts[ngram[3]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total_log_prob += log(prob)
    return total_log_prob / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        (i, url, None)
        for i, url in enumerate([*URLS_MATCHING_RULES, *URLS_WITHOUT_RULES])
    ]
    result_df = filter_urls(
        pages(spark, [*rows, rows[0], (None, None, None)]), URL_RULES
    )
    actual = collect_by_id(result_df)
    assert result_df.count() == len(rows) + 2
    for page_id, url, _ in rows:
        expected = (
            URLS_MATCHING_RULES[url]
            if url in URLS_MATCHING_RULES
            else (*URLS_WITHOUT_RULES[url], None)
        )
        assert actual[page_id][: len(expected)] == expected
        assert actual[page_id][3] in (ALLOW, BLOCK)


def test_scores_are_witten_bell_log_ratios_per_character(spark):
    rng = Random(1)
    rows = [(address(rng, label, "test"), label) for label in TOPICS for _ in range(25)]
    rows += [("ftp://ünseen🌲/", None), ("", None)]
    examples_df = create_literal_df(spark, rows, "url string, verdict string")
    training_rows = examples_df.filter(
        F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    ).collect()
    blocked, allowed = (
        [url for url, verdict in training_rows if verdict == label]
        for label in (BLOCK, ALLOW)
    )
    scores = collect_by_id(score_urls(examples_df))
    for url, _ in rows:
        expected = log_likelihood(url, blocked) - log_likelihood(url, allowed)
        assert scores[url][0] == pytest.approx(expected, abs=1e-8)


def test_model_classifies_urls_without_matching_rule(shuffling_spark):
    rng = Random(2)
    tld_by_label = {BLOCK: "invalid", ALLOW: "test"}
    true_labels = [rng.choice([BLOCK, ALLOW]) for _ in range(200)]
    urls = [address(rng, label, "example") for label in true_labels]
    urls += [
        address(rng, label, tld_by_label[label])
        for label in [BLOCK] * 100 + [ALLOW] * 400
    ]
    rules = [UrlRule(label, tld) for label, tld in tld_by_label.items()]
    rows = [(i, url, None) for i, url in enumerate(urls)]
    actual = collect_by_id(filter_urls(pages(shuffling_spark, rows), rules))
    assert (
        sum(actual[i][2:4] == (None, label) for i, label in enumerate(true_labels))
        >= 195
    )


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test/", None)]])
def test_allows_all_urls_without_training_examples(spark, rows):
    actual = filter_urls(pages(spark, rows), []).collect()
    assert [(row.verdict, row.block_probability) for row in actual] == [
        (ALLOW, None)
    ] * len(rows)
