"""Per-shard computations for each stage of ``substring_dedup``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.tasks import lengths_to_offsets, to_contiguous_array, pack, unpack
from starmill.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    positions_within_runs,
    mix64,
    is_run_start,
)

# Number of low hash bits in an index key; the high bits hold the bucket. False positives
# from hash collisions are harmless because they match no source document.
_KEY_BITS = np.uint64(32)


@dataclass(frozen=True)
class _Contexts:
    """Context start positions, with ``which`` mapping each one to its distinct context.

    Distinct contexts are sorted by ``buckets``; ``firsts`` holds their first positions.
    """

    starts: np.ndarray
    which: np.ndarray
    buckets: np.ndarray
    fingerprints: np.ndarray
    firsts: np.ndarray


class Shard:
    """The words of a subset of documents, concatenated in ``doc_id`` order.

    A *position* is a word index into the whole shard. ``places`` are word offsets within a document.
    """

    def __init__(self, rows: pa.Table, min_words: int, num_buckets: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["shard"][0]
        self._buckets = np.uint64(num_buckets)
        self._min_words = min_words
        self._block_words = (min_words + 1) // 2
        self._ids = rows["doc_id"].to_numpy()
        self._words = TokenizedTexts.of(rows["text"])

    def blocks_and_probes(self) -> pa.Table:
        """Return the distinct index keys of the blocks and all other sliding windows, by bucket."""
        block_starts = self._block_starts()
        block_keys, first_indices = np.unique(
            self._index_keys(block_starts), return_index=True
        )
        is_probe = self._words_left >= self._block_words
        is_probe[block_starts[first_indices]] = False
        probe_keys = np.sort(self._index_keys(np.flatnonzero(is_probe)))
        probe_keys = probe_keys[is_run_start(probe_keys)]
        return self._by_bucket(
            blocks=(block_keys >> _KEY_BITS, block_keys.astype("<u4")),
            probes=(probe_keys >> _KEY_BITS, probe_keys.astype("<u4")),
        )

    def contexts(self, hits: pa.Table) -> pa.Table:
        """Return each distinct anchor context and its first occurrence in this shard, by bucket."""
        contexts = self._contexts(hits)
        return self._by_bucket(
            fingerprints=(contexts.buckets, contexts.fingerprints.astype("<u8")),
            ids=(contexts.buckets, self._id_at(contexts.firsts).astype("<i8")),
            places=(contexts.buckets, self._places[contexts.firsts].astype("<u4")),
        )

    def diagonals(self, responses: pa.Table) -> pa.Table:
        """Merge consecutive hits into spans of earlier documents, with their local ``starts``."""
        is_source_response = pc.is_valid(responses["ids"])
        contexts = self._contexts(responses.filter(pc.invert(is_source_response)))
        source_ids = self._id_at(contexts.firsts)
        offsets = self._places[contexts.firsts]
        if len(sources := responses.filter(is_source_response).sort_by("bucket")):
            is_remote = _unpack_flags(sources)
            source_ids[is_remote] = unpack(sources["ids"], "<i8")[0]
            offsets[is_remote] = unpack(sources["places"], "<u4")[0]

        has_source = source_ids[contexts.which] < self._id_at(contexts.starts)
        starts = contexts.starts[has_source]
        context_indices = contexts.which[has_source]
        source_ids = source_ids[context_indices]
        offsets = offsets[context_indices]
        hit_indices = np.arange(len(starts))
        is_span_start = (
            is_run_start(source_ids)
            | is_run_start(offsets - hit_indices)
            | is_run_start(starts - hit_indices)
        )
        first_hits = np.flatnonzero(is_span_start | (self._places[starts] == 0))
        spans = {
            "shard": pa.repeat(self._number, len(first_hits)),
            "source_id": source_ids[first_hits],
            "source_start": offsets[first_hits],
            "length": np.diff(first_hits, append=len(starts)) + self._min_words - 1,
        }
        grouped = pa.table({**spans, "starts": starts[first_hits]}).group_by(
            list(spans), False
        )
        return grouped.aggregate([("starts", "list")]).rename_columns(
            {"starts_list": "starts"}
        )

    def passages(self, requests: pa.Table) -> pa.Table:
        """Look up each requested span in this shard and add its text as ``passage``."""
        doc_ids, offsets, lengths = (
            requests[name].to_numpy() for name in requests.column_names[:3]
        )
        starts = self._words.bounds[np.searchsorted(self._ids, doc_ids)] + offsets
        positions = np.repeat(starts, lengths) + positions_within_runs(lengths)
        passages = self._joined(positions, lengths_to_offsets(lengths))
        return requests.drop_columns("shard").append_column("passage", passages)

    def without_repeats(self, diagonals: pa.Table) -> pa.Table:
        """Extend the hits against their source passages and remove the duplicate spans."""
        words, (starts, duplicates) = self._words, self._extend(diagonals)
        keep_mask = ~self._covered(
            starts, starts + duplicates.field("length").to_numpy()
        )
        kept_bounds = lengths_to_offsets(keep_mask)[words.bounds]
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_bounds),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.bounds), duplicates
                ),
                "text": self._joined(np.flatnonzero(keep_mask), kept_bounds),
            }
        )

    def _extend(self, diagonals: pa.Table) -> tuple[np.ndarray, pa.StructArray]:
        """Return the sorted positions and details of maximal matches of at least ``min_words``."""
        passages = TokenizedTexts.of(diagonals["passage"])
        starts = to_contiguous_array(diagonals["starts"])
        local_codes = pc.index_in(
            passages.vocabulary, self._words.vocabulary
        ).fill_null(-1)
        rows = pc.list_parent_indices(starts).to_numpy()
        lengths = passages.counts[rows]
        offsets = positions_within_runs(lengths)
        rows = np.repeat(rows, lengths)
        positions = np.repeat(starts.flatten().to_numpy(), lengths) + offsets
        source_codes = local_codes.to_numpy()[
            passages.codes[passages.bounds[rows] + offsets]
        ]
        is_match = self._words.codes[positions] == source_codes

        run_starts = np.flatnonzero(is_run_start(is_match) | (offsets == 0))
        run_lengths = np.diff(run_starts, append=len(offsets))
        matched_runs = np.flatnonzero(
            is_match[run_starts] & (run_lengths >= self._min_words)
        )
        matched_runs = matched_runs[np.argsort(positions[run_starts[matched_runs]])]
        run_starts = run_starts[matched_runs]
        fields = {
            "start": self._places[positions[run_starts]],
            "length": run_lengths[matched_runs],
            "source_id": diagonals["source_id"].to_numpy()[rows[run_starts]],
            "source_start": diagonals["source_start"].to_numpy()[rows[run_starts]]
            + offsets[run_starts],
        }
        return positions[run_starts], pa.record_batch(fields).to_struct_array()

    def _contexts(self, hits: pa.Table) -> _Contexts:
        """Find every window of ``min_words`` words that contains an anchor."""
        block_starts = self._block_starts()
        _, key_indices = np.unique(self._index_keys(block_starts), return_inverse=True)
        anchors = block_starts[_unpack_flags(hits.sort_by("bucket"))[key_indices]]
        min_starts = np.maximum(anchors + self._block_words - self._min_words, 0)
        contains_anchor = self._covered(min_starts, anchors + 1)
        starts = np.flatnonzero(contains_anchor & (self._words_left >= self._min_words))

        fingerprints, first_indices, inverse = np.unique(
            self._hashes(starts, self._min_words),
            return_index=True,
            return_inverse=True,
        )
        # Bucket by an independent hash so that fingerprints can only collide within a bucket.
        buckets = (
            self._hashes(starts[first_indices], self._min_words, family=1)
            % self._buckets
        )
        order = np.argsort(buckets, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        first_positions = starts[first_indices[order]]
        return _Contexts(
            starts, rank[inverse], buckets[order], fingerprints[order], first_positions
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return positions_within_runs(self._words.counts)

    @cached_property
    def _words_left(self) -> np.ndarray:
        return np.repeat(self._words.counts, self._words.counts) - self._places

    @cached_property
    def _vocabulary_hashes(self) -> np.ndarray:
        return self._words.vocabulary_hashes()

    def _block_starts(self) -> np.ndarray:
        is_aligned = self._places % self._block_words == 0
        return np.flatnonzero(is_aligned & (self._words_left >= self._block_words))

    def _index_keys(self, starts: np.ndarray) -> np.ndarray:
        return self._hashes(starts, self._block_words) % (self._buckets << _KEY_BITS)

    def _hashes(self, starts: np.ndarray, length: int, family: int = 0) -> np.ndarray:
        word_hashes = self._vocabulary_hashes[family][self._words.codes]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset:][starts]
        return mix64(hashes)

    def _id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self._words.bounds, positions, "right") - 1]

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions covered by any of the given spans."""
        num_words = len(self._words.codes)
        start_counts, end_counts = (
            np.bincount(bounds, minlength=num_words + 1) for bounds in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:num_words] > 0

    def _joined(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` into one string per segment of ``bounds``."""
        words = self._words.vocabulary.take(
            self._words.codes.take(positions, mode="clip")
        )
        return pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ")

    def _by_bucket(self, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        """Pack columns, each given as (sorted bucket ids, values), into one row per bucket."""
        distinct_buckets = np.unique(
            np.concatenate(
                [buckets[is_run_start(buckets)] for buckets, _ in columns.values()]
            )
        )
        packed_columns = {
            name: pack(
                values,
                np.append(np.searchsorted(buckets, distinct_buckets), len(buckets)),
            )
            for name, (buckets, values) in columns.items()
        }
        shard_ids = pa.repeat(self._number, len(distinct_buckets))
        return pa.table(
            {
                "shard": shard_ids,
                "bucket": distinct_buckets.astype(np.int32),
                **packed_columns,
            }
        )


def build_shard_responses(
    bucket: pa.Table,
    bounds: np.ndarray,
    flags: np.ndarray,
    **flagged_columns: np.ndarray,
) -> pa.Table:
    """Build a row per shard: a bitmap over the values it sent, plus columns for flagged values."""
    counts = np.diff(bounds)
    flagged_bounds = lengths_to_offsets(flags)[bounds]
    bit_indices, byte_bounds = _bit_offsets(counts)
    padded_flags = np.zeros(byte_bounds[-1] * 8, bool)
    padded_flags[bit_indices] = flags
    return pa.table(
        {
            "shard": bucket["shard"],
            "bucket": bucket["bucket"],
            "count": counts,
            "bits": pack(np.packbits(padded_flags), byte_bounds),
            **{
                name: pack(values, flagged_bounds)
                for name, values in flagged_columns.items()
            },
        }
    )


def _unpack_flags(responses: pa.Table) -> np.ndarray:
    if not responses.num_rows:
        return np.zeros(0, bool)
    bit_indices, _ = _bit_offsets(responses["count"].to_numpy())
    return np.unpackbits(unpack(responses["bits"], "u1")[0]).view(bool)[bit_indices]


def _bit_offsets(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit indices and byte bounds for byte-aligned bitmaps of ``counts`` bits."""
    byte_bounds = lengths_to_offsets((counts + 7) // 8)
    return (
        np.repeat(byte_bounds[:-1] * 8, counts) + positions_within_runs(counts),
        byte_bounds,
    )
