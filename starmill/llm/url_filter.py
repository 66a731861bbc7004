"""Rule-based URL filtering with a character n-gram classifier as the fallback.

Two character-level Markov models are trained, one on allowed URLs and one on blocked URLs.
Each interpolates all context lengths up to a maximum order with Witten-Bell smoothing, so
longer contexts gain weight as they are observed more often. A URL's score is its log-likelihood
ratio per character. Scores are calibrated into probabilities using held-out examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.documents import null_to_empty
from starmill.operators.joins import lookup_join
from starmill.operators.staging import materialize

ALLOW, BLOCK = "allow", "block"

# Padding characters that mark the start and end of a URL.
_START, _END = "\x02", "\x03"
# Uniform prior probability of a character.
_UNIFORM_PROBABILITY = 1 / 256
# Log ratios are summed as integer multiples of this value, so row order cannot affect the sum.
_RESOLUTION = 1e-9
# Variance floor for held-out scores during calibration.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModelConfig:
    """Training and decision settings for the URL classifier.

    Each character is conditioned on up to ``order`` preceding characters. One in
    ``calibration_fold`` distinct examples is held out. A URL is blocked if its block
    probability, assuming equal class priors, exceeds ``block_above``.
    """

    order: int = 3
    calibration_fold: int = 5
    block_above: float = 0.5


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: UrlModelConfig = UrlModelConfig(),
) -> DataFrame:
    """Classify each URL by its longest matching rule, or by models trained on rule-labelled URLs.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the matched host and path, or null),
    ``verdict``, and the ``score`` and ``block_probability`` from ``score_urls``. Ties between
    rules of equal length are broken by list order.

    A URL that is null or lacks ``://`` has an empty host and path and falls back to the models.
    Long URLs are never truncated. All rows are returned, including duplicates and those with a
    null id. Other columns are ignored, and empty input gives an empty result.
    """
    parsed = pages.select(
        "page_id",
        null_to_empty("url").alias("url"),
        extract_host(F.col("url")).alias("host"),
        extract_url_path(F.col("url")).alias("path"),
    )
    with_rules = materialize(parsed.withColumn("fitting", _match_longest_rule(rules)))
    scores = materialize(
        score_urls(with_rules.select("url", "fitting.verdict"), config)
    )
    model_verdict = F.when(
        F.col("block_probability") > config.block_above, BLOCK
    ).otherwise(ALLOW)
    return lookup_join(with_rules, scores, "url").select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "score",
        "block_probability",
    )


def score_urls(
    examples: DataFrame, config: UrlModelConfig = UrlModelConfig()
) -> DataFrame:
    """Train on ``verdict`` and return ``score`` and ``block_probability`` per distinct ``url``.

    URLs with a null verdict are scored but not trained on; URLs with both verdicts count as
    blocked. A positive score favours blocking. The probability is null unless both classes occur.
    """
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(config.calibration_fold)) == 0
    urls = materialize(
        examples.groupBy(null_to_empty("url").alias("url"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumns(
            {"held_out": is_held_out, "url_id": F.monotonically_increasing_id()}
        )
    )
    padded = F.concat(F.lit(_START * config.order), F.lower("url"), F.lit(_END))
    ngram_array = F.regexp_extract_all(
        padded, F.lit(f"(?s)(?=(.{{{config.order + 1}}}))."), 1
    )
    ngrams = urls.select(
        "url_id", "verdict", "held_out", F.explode(ngram_array).alias("gram")
    )

    ratios = materialize(_compute_log_likelihood_ratios(ngrams, config.order))
    mean_ratio = F.sum("log_ratio") / F.count("*") * _RESOLUTION
    ratios_by_url = lookup_join(
        ngrams.select("url_id", "gram"), ratios, "gram"
    ).groupBy("url_id")
    scored = materialize(
        urls.join(ratios_by_url.agg(mean_ratio.alias("score")), "url_id")
    )
    return scored.select(
        "url", "score", _fit_calibration(scored).alias("block_probability")
    )


def _compute_log_likelihood_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last character.

    N-grams from unlabelled URLs are included with zero counts, so every ``gram`` has a ratio.
    """
    verdicts = (BLOCK, ALLOW)
    train_filters = {
        label: (F.col("verdict") == label) & ~F.col("held_out") for label in verdicts
    }
    ngram_counts = materialize(
        ngrams.groupBy("gram").agg(
            *(F.count_if(train_filters[label]).alias(label) for label in verdicts)
        )
    )
    suffixes = ngram_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    ).withColumn("ending", F.right("gram", "length"))

    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def build_context_stats(verdict: str) -> Column:
        return F.struct(
            F.col(verdict).alias("count"),
            F.sum(verdict).over(context_window).alias("total"),
            F.count_if(F.col(verdict) > 0).over(context_window).alias("followers"),
        ).alias(verdict)

    suffix_stats = materialize(
        suffixes.groupBy("ending")
        .agg(*(F.sum(label).alias(label) for label in verdicts))
        .select("ending", *map(build_context_stats, verdicts))
    )
    stats_by_length = F.sort_array(F.collect_list(F.struct("length", *verdicts)))
    p_blocked, p_allowed = (
        _witten_bell_probability(F.col("orders")[label]) for label in verdicts
    )
    log_ratio = F.round(F.ln(p_blocked / p_allowed) / _RESOLUTION).cast("long")
    return (
        lookup_join(suffixes.drop(*verdicts), suffix_stats, "ending")
        .groupBy("gram")
        .agg(stats_by_length.alias("orders"))
        .select("gram", log_ratio.alias("log_ratio"))
    )


def _witten_bell_probability(order_stats: Column) -> Column:
    """Apply Witten-Bell smoothing, weighting lower orders by the number of distinct successors."""

    def interpolate(backoff: Column, stats: Column) -> Column:
        numerator = stats["count"] + stats["followers"] * backoff
        return F.coalesce(
            F.try_divide(numerator, stats["total"] + stats["followers"]), backoff
        )

    return F.aggregate(order_stats, F.lit(_UNIFORM_PROBABILITY), interpolate)


def _fit_calibration(scored: DataFrame) -> Column:
    """Fit a logistic calibration curve, assuming Gaussian scores with equal class variances.

    A class with no held-out examples falls back to its training examples.
    """

    def aggregate_scores(agg_func) -> Column:
        held_out_score = F.when(F.col("held_out"), F.col("score"))
        return F.round(F.coalesce(agg_func(held_out_score), agg_func("score")), 9)

    by_verdict = scored.filter(F.col("verdict").isin(BLOCK, ALLOW)).groupBy("verdict")
    moments = {
        verdict: (mean, variance)
        for verdict, mean, variance in by_verdict.agg(
            aggregate_scores(F.avg), aggregate_scores(F.var_pop)
        ).collect()
    }
    if len(moments) < 2:
        return F.lit(None).cast("double")
    (blocked_mean, blocked_variance), (allowed_mean, allowed_variance) = (
        moments[BLOCK],
        moments[ALLOW],
    )
    variance = max((blocked_variance + allowed_variance) / 2, _MIN_VARIANCE)
    slope = max(blocked_mean - allowed_mean, 0) / variance
    return 1 / (
        1 + F.exp(-slope * (F.col("score") - (blocked_mean + allowed_mean) / 2))
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def add_rule_branch(case_expr: Column, rule: UrlRule) -> Column:
        host = rule.host.lower()
        matches_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_name = F.lit(host + rule.path).alias("rule")
        matched_rule = F.struct(rule_name, F.lit(rule.verdict).alias("verdict"))
        return case_expr.when(
            matches_host & F.col("path").startswith(rule.path), matched_rule
        )

    no_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return reduce(
        add_rule_branch,
        sorted(rules, key=lambda rule: -len(rule.host + rule.path)),
        no_match,
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
