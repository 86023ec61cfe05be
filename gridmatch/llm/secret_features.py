"""Candidate detection and feature extraction for the secret scanner."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 48

# Each pattern's only capture group is the candidate. The patterns favour recall over precision.
# When candidates start at the same offset, the earlier pattern takes precedence.
_CANDIDATE_PATTERNS = {
    "private_key": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s*"
        r"((?:[\w-]{1,20}: [^\n]{0,80}\n\s*){0,4}[\w+/\\][\w+/=\\\s]{30,}[\w+/=])"
    ),
    "url_password": r"://[^\s:/@]*:([^\s/@]{4,})@",
    "assignment": r"""(?:=>|[=:])[ \t]*["']?([^\s"'`,;/=:][^\s"'`,;]{5,})""",
    "mention": r"""(?i)(?:passw(?:or)?d|secret|token)(?:>| is | )["']?(\w[^\s"'`,;<=:]{7,})""",
    "token": r"([\w+/-]{16,}(?:\.[\w-]{8,}\.[\w-]{8,})?={0,2})",
}

# Public keys and certificates are not secrets, although their contents look like a private key's.
_PUBLIC_BLOCK = re.compile(
    r"-----BEGIN [A-Z ]{0,20}(PUBLIC KEY|CERTIFICATE)[A-Z ]{0,8}-----[A-Za-z0-9+/=\\\s]*-----END"
)

# Credential prefixes used by well-known services.
_ISSUER_PREFIX = re.compile(
    r"(AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ"
    r"|(hf|npm)_[A-Za-z0-9]{30}"
)
_PLACEHOLDER = re.compile(
    r"(?i)example|xxxx|your|changeme|dummy|redacted|^[<$%{*\[]|\([^()]*\)"
)
# Matches function calls, indexing, constants, member access and underscore-prefixed identifiers.
_SOURCE_CODE = re.compile(
    r"[()\[\]]|^\W*[A-Z\d]+_[A-Z\d_]+\b|^[a-z_]+\.[A-Za-z_]|^_\w+$"
)
_SECRET_WORDS = frozenset(
    "apikey auth bearer credential credentials key pass passwd password pwd secret token".split()
)
_BENIGN_WORDS = frozenset(
    "checksum commit digest etag example hash id md5 revision sha sha1 sha256 uuid version".split()
)
_SAMPLE_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/|\.md$")
_CONFIG_PATH = re.compile(
    r"(?i)\.env|config|settings|credential|secret|deploy|\.(pem|ya?ml)$"
)

# Character classes: lowercase ("a"), uppercase ("A"), digit ("0") and other ("-").
_CHAR_CLASSES = "aA0-"
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)


class Candidate(NamedTuple):
    """A potential secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str


class Span(NamedTuple):
    """A candidate's location in its text, as zero-based code point offsets (end exclusive)."""

    start: int
    end: int
    kind: str

    def candidate(self, text: str, path: str) -> Candidate:
        """Extract the candidate at this span of ``text``."""
        before = text[max(self.start - CONTEXT_CHARS, 0) : self.start]
        after = text[self.end : self.end + CONTEXT_CHARS]
        return Candidate(text[self.start : self.end], before, after, path)


def find_candidate_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield ``(row index, text, spans)`` for each text with candidates. Spans may overlap."""
    has_match = {
        kind: pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for kind, pattern in _CANDIDATE_PATTERNS.items()
    }
    for row_index in np.flatnonzero(np.any(list(has_match.values()), axis=0)):
        text, spans = texts[row_index].as_py(), {}
        masked_text = _PUBLIC_BLOCK.sub(lambda block: "\n" * len(block[0]), text)
        for kind in (
            kind for kind in _CANDIDATE_PATTERNS if has_match[kind][row_index]
        ):
            for match in re.finditer(_CANDIDATE_PATTERNS[kind], masked_text, re.ASCII):
                spans.setdefault(match.start(1), Span(*match.span(1), kind))
        yield row_index, text, sorted(spans.values())


class FeatureExtractor:
    """Converts candidates to feature vectors using a dictionary of common corpus words."""

    def __init__(self, dictionary: Sequence[str]):
        self._dictionary = {*dictionary, *_SECRET_WORDS}

    def features(self, candidates: Iterable[Candidate]) -> np.ndarray:
        """Return a feature matrix with one row per candidate."""
        # Prepend a dummy row so the matrix has the right width even when there are no candidates.
        return np.array(
            [self._row(c) for c in (Candidate("", "", "", ""), *candidates)], float
        )[1:]

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        lowercased = value.lower()
        covered = bytearray(len(lowercased))
        for end_index, length in self._automaton.iter(lowercased):
            covered[end_index + 1 - length : end_index + 1] = b"\1" * length
        return covered.count(1) / max(len(covered), 1)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in self._dictionary:
            automaton.add_word(word)
        automaton.make_automaton()
        return automaton

    def _row(self, candidate: Candidate) -> list[float]:
        return [
            *_extract_value_features(candidate.value),
            self.coverage(candidate.value),
            *_extract_context_features(candidate.before, candidate.after),
            bool(_SAMPLE_PATH.search(candidate.path)),
            bool(_CONFIG_PATH.search(candidate.path)),
        ]


def _extract_value_features(value: str) -> list[float]:
    """Compute length, entropy, character class and transition frequencies, and pattern flags."""
    length = max(len(value), 1)
    classes = re.sub("[^aA0]", "-", value.translate(_CHAR_CLASS_TABLE))
    transitions = Counter(pairwise(classes))
    return [
        len(value),
        -sum(count * math.log2(count / length) for count in Counter(value).values())
        / length,
        *(classes.count(char_class) / length for char_class in _CHAR_CLASSES),
        *(transitions[pair] / length for pair in product(_CHAR_CLASSES, repeat=2)),
        sum(count for (a, b), count in transitions.items() if a != b) / length,
        bool(re.fullmatch("[0-9a-fA-F-]+", value)),
        bool(_ISSUER_PREFIX.match(value)),
        bool(_PLACEHOLDER.search(value)),
        bool(_SOURCE_CODE.search(value)),
    ]


def _extract_context_features(before: str, after: str) -> list[float]:
    """Compute keyword proximity and flags for whether the candidate is in a value position."""
    camel_split = re.sub("(?<=[a-z])(?=[A-Z])", " ", before).lower()
    words_before = re.findall("[a-z0-9]+", camel_split)[::-1][:3]
    words_after = re.findall("[a-z0-9]+", after.lower())[:3]

    def keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(words, 1)
                if word in keywords
            ),
            0,
        )

    return [
        *(
            keyword_proximity(*pair)
            for pair in product(
                (words_before, words_after), (_SECRET_WORDS, _BENIGN_WORDS)
            )
        ),
        bool(re.search(r"""(?i)([=:>]|bearer|-----|--[\w-]+)\s*["']?$""", before)),
        before.endswith(":") and after.startswith("@"),
    ]
