"""Speculative BPE encoding for batches of words.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (van Antwerpen and Neubeck, 2024). Any cheap candidate tokenization can therefore be verified
pair by pair, with a fallback to exact BPE for words that fail.
"""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from gridmatch.llm.arrays import (
    unflatten_lists,
    lengths_to_offsets,
    flatten_strings,
    parent_indices,
    places,
)
from gridmatch.llm.bpe_vocabulary import Vocabulary

_NO_MERGE_RANK = 2**31 - 1
# Words are processed in lockstep, so the longest determines the iteration count. Words above this
# length are split into chunks for speculation and merged individually.
_LOCKSTEP_BYTES = 128
_WINDOW_BYTES = 2048


class MergeRules:
    """A vocabulary's merge rules, indexed by token pair and by merged token."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self._merged = vocabulary.merges.T
        self._size = len(vocabulary.tokens)
        self._pairs = pd.Index(left * self._size + right)
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        ranks = np.arange(len(left))
        self._rank[self._merged] = ranks
        self._left[self._merged], self._right[self._merged] = left, right
        in_order = np.maximum(self._rank[left], self._rank[right]) < ranks
        is_unique = self._rank[self._merged] == ranks
        if not (in_order & is_unique & self.compatible(left, right, ranks)).all():
            raise ValueError("Each token must be what the merges make of its own bytes")

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        The merges that built the two tokens are undone in reverse order. A pair is incompatible
        if the subtokens adjacent to the boundary would have merged earlier.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses = self._rank_of(left, right) < rank_limit
            is_compatible[pair_idx[crosses]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Merges of equal rank are applied left to right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~crosses & (right >= 0))
            pair_idx, left, right, rank_limit = (
                a[active] for a in (pair_idx, left, right, rank_limit)
            )
        return is_compatible

    def merge_in_lockstep(self, ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Run exact BPE on many short words; each step applies each word's leftmost best merge."""
        ids = ids.copy()
        is_live = np.ones(len(ids), bool)
        offsets = lengths_to_offsets(lengths)
        pos = np.arange(len(ids))
        rank = self._rank_of(ids, np.roll(ids, -1))
        rank[offsets[1:] - 1] = _NO_MERGE_RANK
        while len(pos):
            starts = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                rank[pos] << 32 | np.arange(len(pos)), starts[:-1]
            )
            has_merge = best >> 32 < _NO_MERGE_RANK
            merge_idx = best[has_merge] & 0xFFFFFFFF
            ids[pos[merge_idx]] = self._merged[rank[pos[merge_idx]]]
            rank[pos[merge_idx]], is_live[pos[merge_idx + 1]] = _NO_MERGE_RANK, False
            inner_idx = merge_idx[merge_idx > starts[:-1][has_merge]]
            rank[pos[inner_idx - 1]] = self._rank_of(
                ids[pos[inner_idx - 1]], ids[pos[inner_idx]]
            )
            inner_idx = merge_idx[merge_idx + 2 < starts[1:][has_merge]]
            rank[pos[inner_idx]] = self._rank_of(
                ids[pos[inner_idx]], ids[pos[inner_idx + 2]]
            )
            pos = pos[np.repeat(has_merge, lengths) & is_live[pos]]
            lengths = lengths[has_merge] - 1
        return unflatten_lists(
            ids[is_live].astype(np.int32), lengths_to_offsets(is_live)[offsets]
        )

    def merge_alone(self, word: np.ndarray) -> list[int]:
        """Run exact BPE on a single word in O(n log n) time."""
        ids = [*word.tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def rank_at(pos: int) -> int:
            if ids[pos] is None or ids[next_pos[pos]] is None:
                return _NO_MERGE_RANK
            return self._rank_by_pair.get(
                ids[pos] * self._size + ids[next_pos[pos]], _NO_MERGE_RANK
            )

        heap = sorted(rank_at(pos) << 32 | pos for pos in range(len(word)))
        while heap and heap[0] >> 32 < _NO_MERGE_RANK:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if rank == rank_at(pos):
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (max(prev_pos[pos], 0), pos):
                    heapq.heappush(heap, rank_at(changed_pos) << 32 | changed_pos)
        return [token for token in ids if token is not None]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank < 0, _NO_MERGE_RANK, rank)


class TokenTrie:
    """Trie of vocabulary tokens with vectorized lookup across many words."""

    def __init__(self, vocabulary: Vocabulary):
        # The root is node 0, and the edge at index n leads to node n + 1.
        edges, token_by_node = {}, {}
        for token_id, token in enumerate(vocabulary.tokens.to_pylist()):
            node = 0
            for byte in token:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            token_by_node[node] = token_id
        self._edges = pd.Index(list(edges))
        self._token = np.array(
            [-1, *(token_by_node.get(node, -1) for node in edges.values())]
        )
        self.byte_ids = self._token[self._edges.get_indexer(np.arange(256)) + 1]
        if (self.byte_ids < 0).any():
            raise ValueError("Each byte must be a token")

    def longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match; return the ids and their offsets in ``data``."""
        chunk_counts = -(-np.diff(offsets) // _LOCKSTEP_BYTES)
        start = (
            np.repeat(offsets[:-1], chunk_counts)
            + places(chunk_counts) * _LOCKSTEP_BYTES
        )
        end = np.append(start[1:], offsets[-1])
        token_at = np.full(len(data), -1)
        while len(start):
            token, match_end = self._longest(data, start, end)
            token_at[start] = token
            start = match_end[match_end < end]
            end = end[match_end < end]
        starts = np.flatnonzero(token_at >= 0)
        return token_at[starts], starts

    def _longest(
        self, data: np.ndarray, pos: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        token, match_end, node = np.zeros((3, len(pos)), np.int64)
        chunk_idx = np.arange(len(pos))
        while len(chunk_idx):
            node = self._edges.get_indexer(node << 8 | data[pos]) + 1
            pos = pos + 1
            matched = np.flatnonzero(self._token[node] >= 0)
            token[chunk_idx[matched]], match_end[chunk_idx[matched]] = (
                self._token[node[matched]],
                pos[matched],
            )
            active = np.flatnonzero((node > 0) & (pos < end[chunk_idx]))
            chunk_idx = chunk_idx[active]
            node = node[active]
            pos = pos[active]
        return token, match_end


class SpeculativeMerger:
    """Encodes non-empty words by longest match, falling back to exact BPE if verification fails."""

    def __init__(self, vocabulary: Vocabulary):
        self._rules = MergeRules(vocabulary)
        self._trie = TokenTrie(vocabulary)
        self._token_bytes = np.diff(flatten_strings(vocabulary.tokens)[1])

    def speculate(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's candidate token ids and whether they passed verification."""
        data, offsets = flatten_strings(words)
        ids, starts = self._trie.longest_matches(data, offsets)
        id_offsets = np.searchsorted(starts, offsets)
        word_idx = parent_indices(np.diff(id_offsets))
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_valid = np.ones(len(words), bool)
        is_valid[
            word_idx[
                pair_idx[~self._rules.compatible(ids[pair_idx], ids[pair_idx + 1])]
            ]
        ] = False
        return unflatten_lists(ids.astype(np.int32), id_offsets), is_valid

    def __call__(self, words: pa.Array) -> pa.ListArray:
        candidates, is_valid = self.speculate(words)
        is_long = np.diff(flatten_strings(words)[1]) > _LOCKSTEP_BYTES
        short_idx = np.flatnonzero(~is_valid & ~is_long)
        long_idx = np.flatnonzero(~is_valid & is_long)
        data, offsets = flatten_strings(words.take(short_idx))
        merged_short = self._rules.merge_in_lockstep(
            self._trie.byte_ids[data], np.diff(offsets)
        )
        merged_long = [
            self._merge_in_windows(
                flatten_strings(words[i : i + 1])[0], candidates[i].values.to_numpy()
            )
            for i in long_idx
        ]
        result_idx = np.arange(len(words))
        result_idx[np.append(short_idx, long_idx)] = len(words) + np.arange(
            len(short_idx) + len(long_idx)
        )
        results = [candidates, merged_short, pa.array(merged_long, candidates.type)]
        return pa.concat_arrays(results).take(result_idx)

    def _merge_in_windows(self, word: np.ndarray, candidate: np.ndarray) -> list[int]:
        """Re-encode from the candidate's first incompatible pair, in windows to limit memory use.

        If a window's first token is incompatible with the preceding token, backtrack further.
        """
        candidate = candidate.astype(np.int64)
        ids = candidate[
            : self._rules.compatible(candidate[:-1], candidate[1:]).argmin()
        ].tolist()
        end = self._token_bytes[ids].sum()
        while end < len(word):
            start, end, lookback = end, end + _WINDOW_BYTES, 4
            while True:
                start -= self._token_bytes[ids[-lookback:]].sum()
                del ids[-lookback:]
                merged = self._rules.merge_alone(self._trie.byte_ids[word[start:end]])
                if (
                    not ids
                    or self._rules.compatible(np.array(ids[-1:]), np.array(merged[:1]))[
                        0
                    ]
                ):
                    break
                lookback *= 2
            ids += merged
        return ids
