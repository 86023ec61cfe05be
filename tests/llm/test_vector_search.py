"""Test bit-sliced vector search against brute-force dot products over all pairs."""

import math
import random

import numpy as np
import pytest

from gridmatch.llm.bit_slices import BitSlicedBlock
from gridmatch.llm.vector_search import build_index, search
from tests.llm.corpora import add_conflicting_columns
from tests.support.frames import frame

EMBEDDING_DDL = "vec_id bigint, embedding array<double>"


def _brute_force_top_k(queries, rows, k):
    """Return (query id, rank, id, score) for each query's top k, given (id, integer vector) pairs."""
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, i, -score) for rank, (score, i) in ranked]
    return sorted(results)


def _quantize_valid_vectors(rows):
    def is_finite(vector):
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    valid_rows = [
        (i, vector) for i, vector in rows if i is not None and is_finite(vector)
    ]
    return [(i, tuple(math.floor(256 * x) for x in vector)) for i, vector in valid_rows]


@pytest.mark.parametrize("spread", [0, 1, 200, 2**28])
@pytest.mark.parametrize(("count", "k"), [(1, 5), (4, 5), (64, 1), (333, 7)])
def test_block_returns_top_k_and_breaks_ties_by_id(spread, count, k):
    rng = np.random.default_rng(0)
    ids = rng.permutation(count)
    vectors = rng.integers(-spread, spread + 1, (count, 9))
    rows = list(zip(ids.tolist(), vectors.tolist()))
    actual = BitSlicedBlock.of(ids, vectors).top(ids[:40], vectors[:40], k)
    expected = [
        (query, row, score)
        for query, _, row, score in _brute_force_top_k(rows[:40], rows, k)
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_score_saturates_on_int64_overflow():
    ids = np.arange(3)
    vectors = np.array([[2**40], [2**40], [-3]])
    _, rows, scores = BitSlicedBlock.of(ids, vectors).top(ids[:1], vectors[:1], 2)
    assert dict(zip(rows, scores)) == {1: 2**63 - 1, 2: -3 * 2**40}


def test_multi_block_search_matches_brute_force_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 600)] + rows[:11]
    rows += [(600, None), (610, [math.nan] * 12), (620, [1.0, None]), (630, [math.inf])]
    rows += [(None, [9.0] * 12), (640, []), (650, [1e6, -1e-9]), (660, [0.0] * 20)]
    vectors = add_conflicting_columns(
        frame(spark, EMBEDDING_DDL, rows), "rank", "score", "ids"
    )
    build_index(vectors.repartition(4)).write.parquet(str(tmp_path / "index"))

    index = spark.read.parquet(str(tmp_path / "index"))
    actual = search(index, vectors.where("vec_id % 10 = 0"), k=5)
    queries = {row for row in _quantize_valid_vectors(rows) if row[0] % 10 == 0}
    assert sorted(actual.collect()) == _brute_force_top_k(
        queries, _quantize_valid_vectors(rows), 5
    )
    assert search(index, vectors.limit(0), k=5).isEmpty()
