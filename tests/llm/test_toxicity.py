"""Test toxicity classifier accuracy on held-out texts. All toxic examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from gridmatch.llm.labels import sample_labelled_texts
from gridmatch.llm.toxicity import score_toxicity, train_toxicity
from gridmatch.llm.toxicity_features import extract_dense_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    insert_words,
)
from tests.support.frames import collect_by_key, frame

LABEL_DDL = "doc_id bigint, toxic int"
TOXIC_WORDS = ["idiot", "moron!", "blorgax", "blorgum", "skrunt"]


def _text(n: int) -> str:
    toxic_words = (
        [TOXIC_WORDS[(n + k) % 5] for k in range(2 + n % 3)] if n % 4 == 0 else []
    )
    return insert_words(prose(n, 60 + n % 100), toxic_words, n)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, list(map(_text, range(2400))))


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Train a model on noisy labels: one in eleven clean texts is mislabelled as toxic."""
    rows = [(n, int(n % 4 == 0 or n % 11 == 0)) for n in range(2000)]
    return train_toxicity(
        add_conflicting_columns(corpus, "fold"), frame(spark, LABEL_DDL, rows)
    )


def test_holdout_scores_are_accurate_and_calibrated(corpus, model):
    scores = collect_by_key(
        score_toxicity(corpus.where("doc_id >= 2000"), model), "doc_id", "toxicity"
    )
    assert (
        np.mean([(score >= 0.5) == (n % 4 == 0) for n, score in scores.items()]) > 0.99
    )
    assert np.mean([score for n, score in scores.items() if n % 4]) == pytest.approx(
        0.09, abs=0.03
    )
    assert {"blorgax", "skrunt", "blorg*"} <= set(model.lexicon.terms.to_pylist())


def test_detects_obfuscated_words(model):
    texts = [
        insert_words(prose(0), [word] * 3)
        for word in ("1d10t", "m.o.r.o.n", "SKRUUUUNT!")
    ]
    assert (model.predict(pa.array(texts)) > 0.5).all()


def test_second_person_proximity_does_not_cross_text_boundaries(model):
    texts = ["you a b c d e f idiot", "a b c d e f you idiot", "you", ""]
    batch_features = extract_dense_features(pa.array(texts), model.lexicon)
    assert np.flatnonzero(batch_features[0] != batch_features[1]).size == 1
    per_text_features = [
        extract_dense_features(pa.array([text]), model.lexicon) for text in texts
    ]
    assert (batch_features == np.vstack(per_text_features)).all()


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = prose(0, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " you skrunt" * 8000,
        _text(0),
        _text(0),
    ]
    docs = documents(spark, texts, ids=[None] * (len(texts) - 2) + [1, 1])
    rows = score_toxicity(add_conflicting_columns(docs, "toxicity"), model).collect()
    assert [row.toxicity >= 0.5 for row in rows] == [False] * (len(texts) - 3) + [
        True
    ] * 3


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, corpus, rows, score):
    model = train_toxicity(corpus, frame(spark, LABEL_DDL, rows))
    assert set(model.predict(pa.array(["", _text(0), _text(1)]))) == {score}


def test_sample_respects_max_rows_and_handles_conflicting_or_invalid_labels(
    spark, corpus
):
    docs = documents(spark, ["a", "a", "b", "c", None, "d"], ids=[1, 2, 3, 4, 5, None])
    rows = [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (5, 1),
        (None, 1),
        (9, 1),
    ]
    sample = sample_labelled_texts(
        docs, frame(spark, LABEL_DDL, rows), "toxic", max_rows=10
    )
    assert collect_by_key(sample, "text", "label") == {"a": False, "b": True, "": True}
    labels = corpus.selectExpr("doc_id", "true AS toxic")
    assert sample_labelled_texts(corpus, labels, "toxic", max_rows=25).count() == 25
