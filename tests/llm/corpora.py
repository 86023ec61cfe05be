"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

from tests.support.frames import frame

DOCUMENT_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = "ba de fi go ku la me ni po ra se ti vo wa zu än ét ño".split()
_chance = random.Random(0)
VOCABULARY = list(
    dict.fromkeys(
        "".join(_chance.choices(_SYLLABLES, k=_chance.randint(1, 4)))
        for _ in range(6000)
    )
)
_WORD_WEIGHTS = [1 / rank**0.8 for rank in range(1, len(VOCABULARY) + 1)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "it's  they'll\n\n we've '' 'S <|endoftext|> <|endoftext|",
    "ÄÖ ß 漢字 😀 no-break \x1c\x85 12,5 ½ \x00",
    "a" * 3000,
    "".join(_chance.choices(string.ascii_letters, k=3000)),
]


def prose(seed, words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words from the given seed."""
    rng = random.Random(seed)
    sampled_words = rng.choices(VOCABULARY, _WORD_WEIGHTS, k=words)
    sentences = (
        " ".join(sampled_words[start : start + 9]) for start in range(0, words, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def insert_words(text: str, words: list[str], seed=0) -> str:
    """Return the text with the given words inserted at random positions."""
    rng, parts = random.Random(seed), text.split(" ")
    for word in words:
        parts.insert(rng.randint(0, len(parts)), word)
    return " ".join(parts)


def documents(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame with multiple partitions."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "xx", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return frame(spark, DOCUMENT_DDL, rows).coalesce(3)


def add_conflicting_columns(docs, *names):
    """Add string columns whose names collide with output and internal column names."""
    internal_names = "_row", "_key", "_text", "count", "group", "key", "size", "`a.b`"
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in dict.fromkeys(names + internal_names))
    )
