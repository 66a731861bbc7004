"""SuperMinHash signatures (Ertl, "SuperMinHash - A New Minwise Hashing Algorithm", 2017).

Each element generates its own permutation of the signature slots and assigns the hash value
``rank + fraction`` to the slot at each rank. Each slot keeps its minimum value. As in MinHash,
two sets match in a slot with probability equal to their Jaccard similarity. Because an element
ranks only one slot first, the slots are negatively correlated, which reduces the variance of
the estimate by up to half. Lower ranks always produce smaller values, so a set can stop early
once all of its slots are filled. For a large set, this takes a single rank.
"""

from __future__ import annotations

import numpy as np

from starmill.llm.shingles import ShingleSets
from starmill.llm.words import GOLDEN_GAMMA, mix64

# Number of low bits of a hash value that store the fraction; the high bits store the rank.
FRACTION_BITS = np.uint64(40)
_SWAP_BITS = np.uint64(24)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Return one signature row per set of 64-bit hashes, with the minimum value for each slot."""
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT, np.uint64)
    active_sets = np.flatnonzero(sets.sizes)
    states = sets.elements
    swaps = np.empty((0, len(states)), np.uint16)
    for rank in range(num_slots):
        if not len(active_sets):
            break
        states = states + GOLDEN_GAMMA
        swap, hash_values = draw_swap_and_hash(states, rank, num_slots)
        sizes = sets.sizes[active_sets]
        flat_indices = np.repeat(active_sets * num_slots, sizes) + _slot_at(swap, swaps)
        np.minimum.at(signatures.ravel(), flat_indices, hash_values)

        is_active = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        element_mask = np.repeat(is_active, sizes)
        active_sets = active_sets[is_active]
        states = states[element_mask]
        swaps = np.vstack([swaps, swap]).compress(element_mask, axis=1)
    return signatures


def draw_swap_and_hash(
    states: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position to swap into ``rank`` and the hash value for each generator state."""
    bits = mix64(states)
    swap = np.uint64(rank) + (
        (bits >> FRACTION_BITS) * np.uint64(num_slots - rank) >> _SWAP_BITS
    )
    fraction = bits << _SWAP_BITS >> _SWAP_BITS
    return swap.astype(np.uint16), np.uint64(rank) << FRACTION_BITS | fraction


def _slot_at(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the slot at each position by undoing the swaps of its Fisher-Yates shuffle."""
    slots = positions.copy()
    for rank in reversed(range(len(swaps))):
        slots[slots == swaps[rank]] = rank
    return slots
