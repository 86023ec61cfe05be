"""Split a batch of texts into passages and extract a fixed-length feature vector for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from gridmatch.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    parent_indices,
    places,
)

PASSAGE_WORDS = 40

# Character classes. The first two are word separators; unlisted bytes fall into a final class.
_CHAR_CLASS_BYTES = (
    b" \t",
    b"\n\v\f\r",
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".?!",
    b",;:'\"()-",
)
_LINE_END = 1
_CLASSES = len(_CHAR_CLASS_BYTES) + 1
_BYTE_TO_CHAR_CLASS = np.select(
    [np.isin(np.arange(256), list(members)) for members in _CHAR_CLASS_BYTES],
    range(_CLASSES - 1),
    _CLASSES - 1,
).astype(np.uint8)
_LENGTH_BIN_EDGES = (1, 2, 3, 4, 6, 9, 14)
_WORD_BUCKETS = 32

NUM_FEATURES = _CLASSES**2 + len(_LENGTH_BIN_EDGES) + 1 + _WORD_BUCKETS + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``NUM_FEATURES`` features per passage and the number of passages per text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words
    yields one passage. The features are the square roots of the relative frequencies of character
    class bigrams, word lengths, hashed words and three types of repetition, and of the passage
    length as a fraction of the maximum.
    """
    data, offsets = flatten_strings(texts)
    char_class = _BYTE_TO_CHAR_CLASS[data]
    prev_class = np.roll(char_class, 1)
    prev_class[offsets[offsets < len(data)]] = _LINE_END
    starts, lengths, hashes = _words(
        data, char_class > _LINE_END, prev_class > _LINE_END
    )

    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_idx = parent_indices(n_passages)
    passage_idx = places(n_passages)
    first_word = (
        word_offsets[text_idx] + passage_idx * n_words[text_idx] // n_passages[text_idx]
    )
    first_byte = np.where(
        passage_idx, np.append(starts, 0)[first_word], offsets[text_idx]
    )
    words_per_passage = np.diff(first_word, append=len(starts))
    bytes_per_passage = np.diff(first_byte, append=len(data))

    features = [
        _category_fractions(
            bytes_per_passage, prev_class * _CLASSES + char_class, _CLASSES**2
        ),
        _category_fractions(
            words_per_passage,
            np.searchsorted(_LENGTH_BIN_EDGES, lengths),
            len(_LENGTH_BIN_EDGES) + 1,
        ),
        _category_fractions(words_per_passage, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        *(
            _category_fractions(words_per_passage, flags, 2)[:, 1:]
            for flags in _flag_repeats(hashes, words_per_passage, n_words)
        ),
        words_per_passage[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), n_passages


def _words(
    data: np.ndarray, in_word: np.ndarray, prev_in_word: np.ndarray
) -> list[np.ndarray]:
    """Return each word's start offset, length and 32-bit hash (a sum of byte bigram hashes)."""
    starts = np.flatnonzero(in_word & ~prev_in_word)
    bigrams = (np.roll(data, 1) * prev_in_word).astype(np.uint32) << 8 | data
    sums = (
        np.add.reduceat(v, starts, dtype=np.uint32)
        for v in (in_word, _mix_hash(bigrams) * in_word)
    )
    return [starts, *sums]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ values >> 15


def _flag_repeats(
    hashes: np.ndarray, words_per_passage: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Flag consecutive repeats, repeats within a passage and repeated trigrams within a text."""
    positions = places(n_words)
    lag1, lag2 = (np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2))
    trigrams = _mix_hash(_mix_hash(lag2) + lag1) + hashes
    return [
        hashes == lag1,
        _flag_duplicates(hashes, words_per_passage),
        _flag_duplicates(trigrams, n_words),
    ]


def _flag_duplicates(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    # Dictionary codes are assigned in order, so a first occurrence exceeds all earlier codes.
    codes = (
        pa.array(parent_indices(group_sizes) << 32 | hashes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _category_fractions(
    group_sizes: np.ndarray, categories: np.ndarray, n_categories: int
) -> np.ndarray:
    """Return a normalized histogram of ``categories`` for each consecutive group of elements."""
    offsets = lengths_to_offsets(np.full(len(group_sizes), n_categories))
    counts = np.bincount(
        np.repeat(offsets[:-1], group_sizes) + categories, minlength=offsets[-1]
    )
    return counts.reshape(-1, n_categories) / np.maximum(group_sizes, 1)[:, None]
