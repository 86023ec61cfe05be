"""Byte-level BPE pre-tokenization: split texts into words so each distinct word is encoded once.

Splitting is vectorized over a whole batch and is equivalent to the standard GPT-2 regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from gridmatch.llm.arrays import (
    unflatten_lists,
    unflatten_strings,
    flatten_strings,
    flatten_lists,
)

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _BLANK = range(5)
_CHAR_CLASS_SAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!", _BLANK: "\t"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NUM_CODE_POINTS = 0x110000
_CACHE_BYTES = 4 * 2**20


class WordSplitter:
    """Splits texts into words. Each occurrence of a special token is a separate word."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = None

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all word boundaries in a batch, including text boundaries."""
        raw = data.tobytes()
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(raw, text_offsets)
        )
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[
            special_spans
        ] = True
        is_word_start = _find_word_starts(
            code_points, self._kinds_of(code_points), is_boundary
        )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_word_start)]

    def _special_spans(self, raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = pairwise(text_offsets) if self._special.search(raw) else ()
        spans = [
            m.span() for span in text_spans for m in self._special.finditer(raw, *span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points via the tokenizers library, as classes vary by Unicode version."""
        if self._kinds is None:
            self._kinds = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.uint8)
        char_classes = self._kinds.take(code_points)
        misses = np.flatnonzero(char_classes == _UNKNOWN)
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[misses]):
            matches = (
                char_class
                for char_class, sample in _CHAR_CLASS_SAMPLES.items()
                if len(split(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches)
        char_classes[misses] = self._kinds[code_points[misses]]
        return char_classes


def _find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word start positions. Words never span an ``is_boundary`` entry."""
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


class CachingWordEncoder:
    """Encodes batches of texts as lists of token ids, given a function that encodes distinct words.

    Each task caches the first words it sees, up to a fixed size. In practice these include the most
    frequent words.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        special_tokens: Sequence[bytes],
    ):
        self._encode_words = encode_words
        self._splitter = WordSplitter(special_tokens)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_strings(texts)
        word_offsets = self._splitter.word_bounds(data, text_offsets)
        words = unflatten_strings(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return unflatten_lists(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if not len(misses):
            return self._known_ids.take(cache_indices)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + new_words.nbytes <= _CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)
