"""Tests for I-Match, using term sets computed in plain Python as the reference."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from gridmatch.llm.imatch import IMatch, format_signatures, build_lexicon
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support.frames import collect_by_key, frame

TEXTS = [prose(seed, 300) for seed in range(150)]


def _terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def _get_lexicon_terms(texts, corpus):
    doc_freqs = Counter(term for text in corpus for term in _terms(text))
    lexicon = {
        term
        for term, n in doc_freqs.items()
        if n >= 2 and 2 <= math.log(len(corpus) / n) <= 10
    }
    return [_terms(text) & lexicon for text in texts]


def test_signatures_match_iff_lexicon_terms_match(either_spark):
    reordered = " ".join(reversed(TEXTS[0].upper().split())) + " unheardof"
    texts = [*TEXTS, reordered, TEXTS[1], prose(0, 200_000), *EDGE_CASE_TEXTS]
    docs = add_conflicting_columns(
        documents(either_spark, texts), "signatures", "_term"
    )
    signatures_df = IMatch().fingerprints(docs, build_lexicon(docs))
    actual = collect_by_key(signatures_df, "doc_id", "n_terms", "signatures")
    term_sets = _get_lexicon_terms(texts, texts)
    assert [actual[i][0] for i in range(len(texts))] == list(map(len, term_sets))
    dedup_keys = [terms or text or "" for terms, text in zip(term_sets, texts)]
    for a, b in combinations(range(len(texts)), 2):
        assert (actual[a] == actual[b]) == (dedup_keys[a] == dedup_keys[b])
    assert actual[0] == actual[len(TEXTS)]


def test_similarity_estimates_jaccard_index(spark):
    imatch = IMatch()
    lexicon = build_lexicon(documents(spark, TEXTS))
    edited = [text[:1500] + other[:500] for text, other in zip(TEXTS, TEXTS[::-1])]

    def compute_similarity(other_texts):
        a, b = (
            imatch.fingerprints(documents(spark, texts), lexicon)
            for texts in (TEXTS, other_texts)
        )
        pairs_df = a.toDF("doc_id", "n", "a").join(b.toDF("doc_id", "m", "b"), "doc_id")
        return np.array(pairs_df.select(imatch.likeness(col("a"), col("b"))).collect())

    term_set_pairs = zip(
        _get_lexicon_terms(TEXTS, TEXTS), _get_lexicon_terms(edited, TEXTS)
    )
    mean_jaccard = np.mean([len(a & b) / len(a | b) for a, b in term_set_pairs])
    assert (compute_similarity(TEXTS) == 1).all()
    assert compute_similarity(edited).mean() == pytest.approx(mean_jaccard, abs=0.1)
    assert compute_similarity(TEXTS[::-1]).mean() < 0.1


def test_deduplicates_rows_and_keeps_distinct_texts_with_null_ids(spark):
    docs = documents(spark, ["a", "a", "a", "b"], ids=[1, 1, None, None])
    rows = IMatch().fingerprints(docs, build_lexicon(docs)).collect()
    assert Counter(row.doc_id for row in rows) == {1: 1, None: 2}


def test_aggregation_input_has_far_fewer_rows_than_terms(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = documents(session, TEXTS)
    signatures_df = IMatch().fingerprints(docs, build_lexicon(docs))
    total_terms = sum(row.n_terms for row in signatures_df.collect())
    plan_node = signatures_df._jdf.queryExecution().executedPlan()
    while "Aggregate" in plan_node.nodeName() or not plan_node.metrics().contains(
        "numOutputRows"
    ):
        plan_node = plan_node.children().head()
    assert (
        len(TEXTS)
        < plan_node.metrics().apply("numOutputRows").value()
        < 0.6 * total_terms
    )


def test_edge_case_signatures_match_with_and_without_broadcast(spark, shuffling_spark):
    texts = [*TEXTS, TEXTS[0], TEXTS[2], TEXTS[3], None, "", "?!", *EDGE_CASE_TEXTS]
    ids = [
        *range(len(TEXTS)),
        0,
        1,
        None,
        None,
        None,
        *range(-1 - len(EDGE_CASE_TEXTS), 0),
    ]

    def collect_signatures(session):
        docs = documents(session, texts, ids)
        rows = IMatch().fingerprints(docs, build_lexicon(docs)).collect()
        return Counter((row.doc_id, row.n_terms, *row.signatures) for row in rows)

    actual = collect_signatures(spark)
    assert actual == collect_signatures(shuffling_spark)
    assert actual.total() == len(
        {(doc_id, text or "") for doc_id, text in zip(ids, texts)}
    )


def test_empty_input_plan_has_no_python_udfs(spark, capsys):
    docs = documents(spark, [])
    signatures_df = IMatch().fingerprints(docs, build_lexicon(docs))
    assert signatures_df.isEmpty()
    signatures_df.explain(extended=True)
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_formats_signatures_as_hex(spark):
    df = frame(spark, "signatures array<bigint>", [([255, None, -1],)])
    assert (
        df.select(format_signatures(col("signatures"))).first()[0]
        == f"{255:016x}::{'f' * 16}"
    )
