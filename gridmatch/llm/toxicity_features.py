"""Dense feature extraction for toxicity classification, over batches of full texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridmatch.llm.arrays import unflatten_lists, lengths_to_offsets, flatten_strings

# Abusive English words by category. Non-English and corpus-specific terms are learned.
_INSULTS = """asshole bastard bitch coward creep cretin dumb fool freak idiot idiots imbecile jerk
    loser losers moron morons pathetic scum stupid ugly worthless""".split()
_PROFANITY = "bullshit crap damn fuck fucked fucking piss shit shitty".split()
_THREATS = "beat choke destroy hate hurt kill murder punch shoot stab strangle".split()
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    """you your yours yourself youre u ur du dich dir dein deine euch tu toi ton
    vous votre tú tus usted ustedes""".split()
)

# Characters substituted for letters to evade word filters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_PUNCTUATION_TO_STRIP = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’¡¿…"
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$!*._'-]+\pL|^[0-9]\pL\pL|\pL\pL[0-9]$|aaa|eee|iii|ooo|uuu"
)

STEM_LENGTHS = (4, 5, 6)
_VOTES_PER_STEM = 4
# Minimum increase in the log-odds of toxicity for a learned term to count as weak or strong.
WEAK, STRONG = 2.0, 3.0
_NEARBY_WORDS, _WINDOW_WORDS = 5, 50


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems with their log-odds weights. Stems end in ``*``."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Return the weight of each term, or 0 if it is not in the lexicon."""
        indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return np.append(self.weights, 0)[indices]


class _TokenizedBatch:
    """The dictionary-encoded words of a batch of texts.

    For each word, ``text`` is the index of its text and ``form`` is its index in the vocabulary.
    The other arrays have one element per vocabulary entry.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        words = word_lists.flatten().dictionary_encode()
        self.text = word_lists.value_parent_indices().to_numpy()
        self.form = words.indices.to_numpy()
        self.is_shouted = _to_numpy_mask(pc.utf8_is_upper(words.dictionary))
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.dictionary), _PUNCTUATION_TO_STRIP
        )
        is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, normalized.filter(is_obfuscated).to_pylist()), pa.string()
        )
        self.is_disguised = _to_numpy_mask(is_obfuscated)
        self.plain = pc.replace_with_mask(normalized, is_obfuscated, deobfuscated)

    def are_in(self, word_list: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(self.plain, pa.array(word_list)))

    def stems(self) -> list[pa.Array]:
        prefixes = (
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in STEM_LENGTHS
        )
        return [pc.binary_join_element_wise(prefix, "*", "") for prefix in prefixes]


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1{2,}+|[*._'-]", r"\1", word.translate(_LEETSPEAK_TABLE))


def count_terms(
    groups: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the counts per ``group`` of every word and stem in each batch.

    A text counts once for each of its distinct words, and at most ``_VOTES_PER_STEM`` times for
    any one stem.
    """
    for batch in batches:
        words = _TokenizedBatch(batch["text"])
        group_ids = batch["group"].to_numpy()
        form_text_keys = pc.unique(
            words.form * np.int64(len(batch)) + words.text
        ).to_numpy()
        form_ids, form_text_ids = np.divmod(form_text_keys, len(batch))
        for form_terms in (words.plain, *words.stems()):
            terms = form_terms.dictionary_encode()
            term_text_keys = (
                terms.indices.to_numpy()[form_ids] * np.int64(len(batch))
                + form_text_ids
            )
            term_text_keys, term_freqs = np.unique(term_text_keys, return_counts=True)
            term_freqs = np.minimum(
                term_freqs, 1 if form_terms is words.plain else _VOTES_PER_STEM
            )
            term_ids, text_ids = np.divmod(term_text_keys, len(batch))
            n_bins = len(terms.dictionary) * groups
            counts = np.bincount(
                term_ids * groups + group_ids[text_ids], term_freqs, n_bins
            ).astype(np.int32)
            count_lists = unflatten_lists(counts, np.arange(0, n_bins + 1, groups))
            yield pa.record_batch([terms.dictionary, count_lists], ["term", "counts"])


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text. A text without words is treated as one empty word."""
    words = _TokenizedBatch(texts)
    n_words = np.bincount(words.text, minlength=len(texts))

    def compute_density(vocab_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(words.text[vocab_mask[words.form]], minlength=len(texts))
            / n_words
        )

    word_weights = lexicon.weigh(words.plain)
    stem_weights = np.max([lexicon.weigh(stems) for stems in words.stems()], axis=0)
    builtin_masks = [
        words.are_in(word_list) for word_list in (_INSULTS, _PROFANITY, _THREATS)
    ]
    learned_masks = [
        weights >= threshold
        for threshold in (STRONG, WEAK)
        for weights in (word_weights, stem_weights)
    ]
    is_strong_match = np.any(builtin_masks + learned_masks[:2], axis=0)
    is_match = np.any(builtin_masks + learned_masks, axis=0)
    is_second_person = words.are_in(_SECOND_PERSON)
    style_masks = [
        is_second_person,
        words.is_shouted,
        words.is_disguised,
        words.is_disguised & is_match,
    ]

    matches = np.flatnonzero(is_match[words.form])
    match_text_ids = words.text[matches]
    n_matches = np.bincount(match_text_ids, minlength=len(texts))
    # Pad the word positions between texts so that no window crosses a text boundary.
    positions = np.arange(len(words.text)) + _WINDOW_WORDS * words.text
    is_targeted = (
        _count_in_window(
            positions[is_second_person[words.form]], positions[matches], _NEARBY_WORDS
        )
        > 0
    )
    max_window_matches = np.zeros(len(texts))
    np.maximum.at(
        max_window_matches,
        match_text_ids,
        _count_in_window(positions[matches], positions[matches], _WINDOW_WORDS),
    )
    return np.column_stack(
        [
            *map(
                compute_density,
                [
                    is_strong_match,
                    is_match,
                    *builtin_masks,
                    *learned_masks,
                    *style_masks,
                ],
            ),
            n_matches,
            n_matches / (n_words + _WINDOW_WORDS),
            max_window_matches,
            np.bincount(match_text_ids[is_targeted], minlength=len(texts))
            / np.maximum(n_matches, 1),
            *_character_rates(texts),
        ]
    )


def _count_in_window(
    positions: np.ndarray, centres: np.ndarray, radius: int
) -> np.ndarray:
    return np.searchsorted(positions, centres + radius + 1) - np.searchsorted(
        positions, centres - radius
    )


def _character_rates(texts: pa.Array) -> list[np.ndarray]:
    """Return the per-byte rates of uppercase letters, ! and ?, plain punctuation and symbols."""
    data, offsets = flatten_strings(texts)
    rates = []
    for char_class in (bytes(range(ord("A"), ord("Z") + 1)), b"!?", b".,;:", b"#$%&*@"):
        is_in_class = np.isin(np.arange(256), list(char_class))
        counts = np.diff(np.searchsorted(np.flatnonzero(is_in_class[data]), offsets))
        rates.append(counts / np.maximum(np.diff(offsets), 1))
    return rates


def extract_arrow_features(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    """Return the result of :func:`extract_dense_features` as one Arrow list per text."""
    features = extract_dense_features(texts, lexicon)
    return unflatten_lists(
        features.ravel(), lengths_to_offsets(np.full(len(features), features.shape[1]))
    )
