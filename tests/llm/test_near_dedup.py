"""Test near-duplicate groups and SuperMinHash signatures against brute-force references."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from starmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmill.llm.shingles import ShingleSets
from starmill.llm.superminhash import draw_swap_and_hash, compute_signatures
from starmill.llm.tasks import lengths_to_offsets
from starmill.llm.union_find import find_roots
from starmill.llm.words import GOLDEN_GAMMA
from starmill.operators.frames import create_literal_df
from tests.comparison import collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_words


def as_sets(*arrays: np.ndarray) -> ShingleSets:
    return ShingleSets(
        np.concatenate(arrays),
        lengths_to_offsets(np.array([len(array) for array in arrays])),
    )


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Generate incrementally edited texts, duplicates, near-threshold pairs and edge cases."""
    rng, texts = Random(1), []
    for variant_count, length in [(120, 60), (25, 45), (8, 200)]:
        variants = [random_words(rng, length)]
        for _ in range(variant_count):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(1, 2)):
                edited[rng.randrange(length)] = random_words(rng, 1)[0]
            variants.append(edited)
        texts += map(" ".join, variants)
    for prefix_length, length in [(11, 13), (82, 103), (83, 103)]:
        words = random_words(rng, length)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += [texts[3]] * 80 + [
        texts[5].upper().replace(" ", "\n\t"),
        "ONE",
        "🌲 É É\x00",
    ]
    texts += [
        "a b c",
        "A  b c",
        "a b c d",
        "go go go go",
        "go " * 500,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilarityConfig()),
        ("shuffling_spark", SimilarityConfig(4, block_shingles=30_000)),
    ],
)
def test_groups_match_all_pairs_comparison(request, session, similarity):
    texts = make_near_duplicate_texts()
    duplicate_row = next(iter(texts.items()))
    docs_df = documents(
        request.getfixturevalue(session),
        texts,
        [duplicate_row, (None, duplicate_row[1])],
    )
    expected = brute_force.near_duplicates(texts, similarity.shingle_words)
    assert collect_by_id(find_near_duplicate_groups(docs_df, similarity)) == expected


def test_deduplication_keeps_lowest_id_per_group_with_all_columns(spark):
    words = random_words(Random(2), 200_000)
    texts = {
        7: " ".join(words),
        3: " ".join(words[20_000:]),
        9: " ".join(words[:100_000]),
        8: None,
    }
    docs_df = documents(spark, texts)
    assert collect_rows(drop_near_duplicates(docs_df)) == collect_rows(
        docs_df.filter("doc_id != 7")
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, {})).collect() == []


@pytest.mark.parametrize("size", [1, 5, 300])
def test_early_termination_matches_full_permutation_signature(size):
    slots = 24
    elements = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    permutations = [list(range(slots)) for _ in elements]
    expected, states = [2**64] * slots, elements
    for rank in range(slots):
        states = states + GOLDEN_GAMMA
        for perm, swap_index, hash_value in zip(
            permutations, *draw_swap_and_hash(states, rank, slots), strict=True
        ):
            perm[rank], perm[swap_index] = perm[swap_index], perm[rank]
            expected[perm[rank]] = min(expected[perm[rank]], int(hash_value))
    assert (
        compute_signatures(as_sets(elements[:0], elements, elements[:1]), slots)[
            1
        ].tolist()
        == expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    slots, trials = 128, 1_500
    elements = np.random.default_rng(3).integers(
        2**64, size=(trials, 60), dtype=np.uint64
    )
    left = as_sets(*elements[:, :45])
    right = as_sets(*elements[:, 15:])
    estimates = (
        compute_signatures(left, slots) == compute_signatures(right, slots)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / slots


@pytest.mark.parametrize("links_per_task", [1_000, 150])
def test_union_find_within_and_across_tasks(spark, links_per_task):
    nodes = Random(4).sample(range(-(2**62), 2**62, 2**50), 300)
    chain_nodes, star_nodes = nodes[:100], nodes[100:]
    edges = [*pairwise(chain_nodes), *((star_nodes[0], node) for node in star_nodes)]
    roots_df = find_roots(
        create_literal_df(spark, edges, "one bigint, other bigint"), links_per_task
    )
    assert collect_rows(roots_df) == Counter(
        (node, min(component))
        for component in (chain_nodes, star_nodes)
        for node in component
        if node != min(component)
    )
