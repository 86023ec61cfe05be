"""Tests for SimHash fingerprints and groups against per-bit and all-pairs reference implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from gridmatch.llm.popcount_grid import embedding, find_spanning_edges
from gridmatch.llm.simhash import SimHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    insert_words,
)
from tests.support.frames import frame


def _to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def _reference_simhash(text) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return _to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def _find_close_pairs(fingerprints, max_distance):
    values = np.array(fingerprints).view(np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [(fingerprints[a], fingerprints[b]) for a, b in index_pairs]


def _find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_embedding_encodes_popcount_per_segment(spark):
    (embedded,) = (
        spark.range(1).select(embedding(lit(0b11_10_01_00).cast("bigint"))).first()
    )
    assert embedded == 0b11_01_01_00


@pytest.mark.parametrize(
    ("distance", "capacity"), [(3, 512), (3, 40), (6, 512), (0, 1), (1, 1)]
)
def test_grid_subdivision_preserves_connected_components(
    either_spark, distance, capacity
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    # These all have one set bit per segment, so no popcount grid can separate them.
    fingerprints += [
        sum(rng.choice([1, 2]) << 2 * s for s in range(32)) for _ in range(8)
    ]
    fingerprints = sorted(set(map(_to_signed_int64, fingerprints)))

    df = frame(either_spark, "fingerprint bigint", zip(fingerprints)).coalesce(2)
    edges = find_spanning_edges(df, distance, capacity).collect()
    assert _find_connected_components(
        fingerprints, edges
    ) == _find_connected_components(
        fingerprints, _find_close_pairs(fingerprints, distance)
    )


def test_groups_match_reference_on_edge_case_rows(either_spark):
    base_text = prose(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(1, 20)),
        prose(1, 70_000),
        base_text.upper(),
        *[base_text] * 30,
    ]
    texts += [insert_words(base_text, ["edit"] * (n % 4), n) for n in range(30)] + [
        "alone",
        base_text,
        base_text,
    ]
    ids = [*range(len(texts) - 3, 0, -1), None, None, 1]
    docs = add_conflicting_columns(
        documents(either_spark, texts, ids), "fingerprint", "component_id"
    )

    fingerprint_by_text = {text: _reference_simhash(text) for text in set(texts)}
    rows = [(doc_id, fingerprint_by_text[text]) for doc_id, text in zip(ids, texts)]
    fingerprints = list(set(fingerprint_by_text.values()))
    components = _find_connected_components(
        fingerprints, _find_close_pairs(fingerprints, 3)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (i for i, fp in rows if fp in components[fingerprint] and i is not None),
            default=None,
        )

    expected = [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    actual = map(tuple, SimHash().groups(docs).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        len(components[fingerprint_by_text[base_text]]) > 3
        and fingerprint_by_text[None] == 0
    )


def test_deduplicate_keeps_exactly_one_row_per_group(either_spark):
    a, b, c, d, e = (prose(seed, 2000) for seed in range(5))
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (7, b),
        (7, b),
        (5, c),
        (None, d),
        (None, d),
    ]
    rows += [(None, e), (8, None), (9, "")]
    ids, texts = zip(*rows)
    docs = add_conflicting_columns(
        documents(either_spark, texts, ids), "identity", "stays"
    )
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, a + " more"), (7, b), (5, c), (None, d), (None, e), (8, None)]
    actual = map(tuple, deduplicated_df.select("doc_id", "text").collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
