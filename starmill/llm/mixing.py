"""Mix sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. A node's
capacity is the token count of its leaves times the allowed epochs. Budget above that capacity
is redistributed to its siblings by weight, and only what exceeds their combined capacity is
redistributed higher up the tree. Each leaf then samples its documents epoch by epoch, with a
separate seeded order per epoch, until it reaches its budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.documents import null_to_empty, split_words
from starmill.operators.joins import lookup_join, get_shuffle_partitions
from starmill.operators.staging import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

# Each leaf is split into rank buckets of about this many documents, each summed by one task.
_DOCS_PER_BUCKET = 200_000
_MAX_RANK = (1 << 62) - 1


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    ``weights`` maps each of ``LEVELS`` to the weight of each name relative to its siblings.
    Unlisted names default to 1, and a weight of 0 excludes the whole subtree. ``domains`` maps
    sources to domains. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all
    tokens.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"Weights can be given for {', '.join(LEVELS)} only.")
        all_weights = chain(
            *(level_weights.values() for level_weights in self.weights.values())
        )
        if (
            min(
                self.total_tokens or 0,
                self.corpus_share,
                self.max_epochs - 1,
                *all_weights,
            )
            < 0
        ):
            raise ValueError(
                "Weights and budgets must not be negative, nor epochs below 1."
            )


def mix_documents(
    docs: DataFrame, config: MixConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample documents into the mix, returning one row per sampled document and epoch.

    Returns ``doc_id``, ``domain``, ``lang``, ``source``, ``epoch`` (zero-based), ``n_tokens`` and
    ``budgeted_tokens``. The last two differ only for a leaf's final document, so that
    ``budgeted_tokens`` sums exactly to the leaf's budget. ``token_count`` gives the tokens per
    row and defaults to the word count. The result depends on the seed and ids, not on
    partitioning.

    A null language or source becomes ``unknown``. Null or blank texts have no tokens and are
    never sampled, and long texts are not truncated. Rank ties go to the smaller id, then the
    shorter text. Rows are deduplicated by id, leaf and token count, rows with a null id are
    dropped, and other columns are ignored. Empty input yields an empty mix, and a budget larger
    than the corpus is capped at what ``max_epochs`` allows.
    """
    doc_tokens = materialize(_select_token_counts(docs, config, token_count))
    n_buckets = F.greatest(
        F.ceil(F.col("documents") / _DOCS_PER_BUCKET),
        F.lit(get_shuffle_partitions(docs.sparkSession)),
    )
    leaf_plans = materialize(
        _allocate_budgets(doc_tokens, config).select(
            _leaf_key(),
            F.expr("budget div tokens").alias("full_epochs"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
            n_buckets.alias("slices"),
        )
    )
    docs_with_plan = lookup_join(
        doc_tokens.select("*", _leaf_key()), leaf_plans, "leaf"
    )
    docs_with_offset = _with_last_epoch_offset(docs_with_plan, config.seed)
    remaining_budget = F.col("rest") - F.col("tokens_before")
    n_epochs = F.col("full_epochs") + (remaining_budget > 0).cast("long")
    is_full_epoch = F.col("epoch") < F.col("full_epochs")
    budgeted_tokens = F.when(is_full_epoch, F.col("n_tokens")).otherwise(
        F.least("n_tokens", remaining_budget)
    )
    return (
        docs_with_offset.filter(n_epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .select(
            "doc_id",
            *LEVELS,
            "epoch",
            "n_tokens",
            budgeted_tokens.alias("budgeted_tokens"),
        )
    )


def compute_leaf_budgets(
    docs: DataFrame, config: MixConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the ``documents``, ``tokens`` and ``budget`` per leaf used by ``mix_documents``."""
    return _allocate_budgets(_select_token_counts(docs, config, token_count), config)


def _select_token_counts(
    docs: DataFrame, config: MixConfig, token_count: Column | None
) -> DataFrame:
    lang, source = (
        F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN)) for name in LEVELS[1:]
    )
    token_count = (
        F.size(split_words(null_to_empty("text")))
        if token_count is None
        else token_count
    )
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            _map_with_default(source, config.domains, config.default_domain).alias(
                "domain"
            ),
            lang.alias("lang"),
            source.alias("source"),
            F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
        )
        .distinct()
    )


def _allocate_budgets(doc_tokens: DataFrame, config: MixConfig) -> DataFrame:
    weights = {
        level: _map_with_default(F.col(level), config.weights.get(level, {}), 1).cast(
            "double"
        )
        for level in LEVELS
    }
    is_included = F.least(*weights.values()) > 0
    leaves = materialize(
        doc_tokens.groupBy(*LEVELS)
        .agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
        .filter(F.col("tokens") > 0)
        .withColumn(
            "capacity",
            F.when(is_included, F.col("tokens") * config.max_epochs).otherwise(0),
        )
    )
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = int(
            config.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )

    included_leaves = leaves.filter(F.col("capacity") > 0)
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        nodes = included_leaves.groupBy(*parent_keys, level).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = (
            nodes.join(budgets, parent_keys)
            if parent_keys
            else nodes.withColumn("budget", F.lit(total_budget))
        )
        budgets = _allocate_to_children(
            nodes.withColumn("weight", weights[level]), parent_keys, level
        )
    return leaves.join(budgets, list(LEVELS), "left").select(
        *LEVELS, "documents", "tokens", F.zeroifnull("budget").alias("budget")
    )


def _allocate_to_children(
    nodes: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, capped at their capacity.

    Uses water-filling: children saturate in order of capacity per unit weight. Assuming all
    earlier siblings are saturated gives a candidate rate (tokens per unit weight) for the rest,
    and the actual rate is the maximum candidate. Tokens lost to rounding down are assigned by
    the largest remainder method.
    """
    siblings = Window.partitionBy(*parent_keys)
    saturation_order = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    reverse_order = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(level)
    )
    remaining_budget = F.col("budget") - F.zeroifnull(F.sum("capacity").over(preceding))
    exact_allocation = F.least(
        "capacity", F.max("rate").over(siblings) * F.col("weight")
    )
    remainder_rank = F.row_number().over(
        siblings.orderBy(F.col("whole") - F.col("exact"), level)
    )
    rounds_up = remainder_rank <= F.col("budget") - F.sum("whole").over(siblings)
    allocation = F.least("capacity", F.col("whole") + rounds_up.cast("long"))
    return (
        nodes.withColumn("rate", remaining_budget / F.sum("weight").over(reverse_order))
        .withColumn("exact", exact_allocation)
        .withColumn("whole", F.floor("exact"))
        .select(*parent_keys, level, allocation.alias("budget"))
    )


def _with_last_epoch_offset(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``tokens_before``, the tokens preceding each document in its leaf's partial epoch.

    Seeded ranks are uniformly distributed, so equal rank ranges split even the largest leaf
    into balanced buckets. The prefix sum combines a running total within each bucket with a
    running total across buckets.
    """
    rank = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full_epochs", "doc_id"), 2)
    ranked = materialize(
        docs.filter(F.col("n_tokens") > 0)
        .withColumn("rank", rank)
        .withColumn("slice", F.expr(f"rank div ({_MAX_RANK} div slices + 1)"))
        .withColumn("leaf_slice", F.concat("leaf", "slice"))
    )

    def sum_preceding(column: str, partition_col: str, *order_cols: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(*order_cols)
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_offsets = (
        ranked.groupBy("leaf", "slice", "leaf_slice")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("leaf_slice", sum_preceding("tokens", "leaf", "slice").alias("offset"))
    )
    offset_in_bucket = sum_preceding(
        "n_tokens", "leaf_slice", "rank", "doc_id", "n_tokens"
    )
    return ranked.join(bucket_offsets, "leaf_slice").withColumn(
        "tokens_before", F.col("offset") + offset_in_bucket
    )


def _leaf_key() -> Column:
    return F.to_json(F.array(*LEVELS)).alias("leaf")


def _map_with_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(lookup[key], F.lit(default))
