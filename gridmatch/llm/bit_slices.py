"""Arithmetic on bit-sliced indexes (Rinfret, O'Neil and O'Neil, 2001).

An integer column is stored as slices: one bitmap over the rows per bit, least significant first.
Each word operation then adds or compares 64 rows at once, and values can have any bit width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_INT64_INFO = np.iinfo(np.int64)
# Queries are batched so that their bitmaps total about this many words and stay in the CPU cache.
_WORDS_PER_STEP = 1024


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into a bitmap of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    words[..., : packed.shape[-1]] = packed
    return words.view(np.uint64)


@dataclass(frozen=True)
class BitSlicedBlock:
    """Bit-sliced integer vectors sorted by id, with each dimension offset by its minimum.

    :param slices: bitmaps indexed by bit position and dimension.
    """

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        """Build an index from one or more vectors."""
        order = np.argsort(ids, kind="stable")
        mins = vectors.min(axis=0)
        deltas = (vectors[order] - mins).T
        bit_positions = range(int(deltas.max(initial=1)).bit_length())
        return cls(
            ids[order],
            mins,
            np.array([pack_bits(deltas >> bit & 1) for bit in bit_positions]),
        )

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return query ids, row ids and scores of each query's top ``k``, excluding self-matches."""
        num_dims = min(len(self.lows), queries.shape[1])
        slices = self.slices[:, :num_dims]
        mins = self.lows[:num_dims].astype(object)
        # Negative weights use the bitwise complement, which is the offset from the upper bound.
        upper_bounds = mins + (2 ** len(slices) - 1)
        zero_padding = np.zeros((len(slices), 1, slices.shape[2]), np.uint64)
        addends = np.concatenate([slices, ~slices, zero_padding], axis=1)

        results = []
        batch_size = max(_WORDS_PER_STEP // slices.shape[2], 1)
        for start in range(0, len(queries), batch_size):
            ids = query_ids[start : start + batch_size]
            weights = queries[start : start + batch_size, :num_dims]
            sums = _weighted_sum(addends, weights)
            query_idx, row_idx = _select_top_k(
                sums, pack_bits(self.ids != ids[:, None]), k
            )
            bits = (
                sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
                & 1
            )
            values = (bits.T.astype(object) << np.arange(len(sums), dtype=object)).sum(
                axis=1
            )
            base_scores = (weights * np.where(weights < 0, upper_bounds, mins)).sum(
                axis=1
            )
            scores = np.clip(
                values + base_scores[query_idx], _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64)
            results.append((ids[query_idx], self.ids[row_idx], scores))
        return [np.concatenate(column) for column in zip(*results)]


def _weighted_sum(addends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's weighted sum as bit slices, using shift-and-add multiplication."""
    num_dims = weights.shape[1]
    magnitude = np.abs(weights)
    addend_idx = np.arange(num_dims) + num_dims * (weights < 0)
    indices_by_shift = []
    for shift in range(int(magnitude.max(initial=0)).bit_length()):
        is_set = magnitude >> shift & 1
        indices = np.sort(np.where(is_set, addend_idx, 2 * num_dims))
        indices_by_shift.append(indices[:, : is_set.sum(axis=1).max()].T)

    zero = np.zeros((1, len(weights), addends.shape[2]), np.uint64)
    sums, carries = [], []
    while carries or len(sums) < len(indices_by_shift) + len(addends):
        partial_products = [
            addends[len(sums) - shift].take(indices, axis=0)
            for shift, indices in enumerate(indices_by_shift)
            if 0 <= len(sums) - shift < len(addends) and len(indices)
        ]
        sum_slice, carries = _carry_save_add(
            np.concatenate(partial_products + carries or [zero])
        )
        sums.append(sum_slice)
    return np.array(sums)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with carry-save adders; return the sum and carries."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        a ^= b
        b ^= c
        carries.append(c ^ (b & ~a))
        c ^= a
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:]]
    return bitmaps[0], carries


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` highest sums.

    Slices are scanned from the most significant down. Ties at the cutoff are broken by row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | tied & bit_slice
        all_fit = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(all_fit, tentative, selected)
        tied = tied & np.where(all_fit, ~bit_slice, bit_slice)
    free_slots = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    (query_idx, row_idx), (tied_query_idx, tied_row_idx) = _find_set_bits(
        selected
    ), _find_set_bits(tied)
    fits = (
        np.arange(len(tied_query_idx)) - np.searchsorted(tied_query_idx, tied_query_idx)
        < free_slots[tied_query_idx]
    )
    return np.append(query_idx, tied_query_idx[fits]), np.append(
        row_idx, tied_row_idx[fits]
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    flags = np.unpackbits(bitmaps.view(np.uint8), bitorder="little").view(bool)
    return np.divmod(np.flatnonzero(flags), 64 * bitmaps.shape[1])
