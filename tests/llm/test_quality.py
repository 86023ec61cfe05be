"""Tests for the quality classifier, including its accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from gridmatch.llm.passages import extract_passage_features
from gridmatch.llm.quality import score_quality, train_quality
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support.frames import collect_by_key, frame

LABEL_DDL = "doc_id bigint, quality int"


def _text(n: int) -> str:
    """Generate the nth synthetic text. Every third text ends with a corrupted passage."""
    words = prose(-n, 50).split()
    noise = [" | ".join(words), "### ".join(words), " ".join(sorted(words[:5] * 10))][
        n // 3 % 3
    ]
    return prose(n, 60 + n % 200) + ("" if n % 3 else f" {noise}")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, list(map(_text, range(900))))


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows = [(n, int(n % 3 > 0)) for n in range(600)] + [
        (1, 1),
        (None, 0),
        (700, None),
        (5000, 1),
    ]
    return train_quality(
        add_conflicting_columns(corpus, "label"), frame(spark, LABEL_DDL, rows)
    )


def test_classifies_held_out_texts_and_attends_to_corrupted_passages(corpus, model):
    rows = score_quality(corpus.where("doc_id >= 600"), model).collect()
    assert (
        np.mean([(row.quality >= 0.7) == (row.doc_id % 3 > 0) for row in rows]) > 0.97
    )
    corrupted_attention = [row.attention for row in rows if row.doc_id % 3 == 0]
    assert (
        np.mean(
            [np.argmax(weights) >= len(weights) - 2 for weights in corrupted_attention]
        )
        > 0.9
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), prose(1), prose(1)]
    docs = documents(spark, texts, ids=[None] * (len(texts) - 2) + [1, 1])
    rows = score_quality(add_conflicting_columns(docs, "quality"), model).collect()
    assert all(
        0 <= row.quality <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    assert [len(row.attention) for row in rows] == [1] * len(EDGE_CASE_TEXTS) + [
        10_000,
        3,
        3,
    ]
    assert rows[0].quality == pytest.approx(rows[1].quality)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in [_text(0), *EDGE_CASE_TEXTS, _text(1), ""]]
    unbatched_features = np.vstack(
        [extract_passage_features(pa.array([text]))[0] for text in texts]
    )
    assert (extract_passage_features(pa.array(texts))[0] == unbatched_features).all()


def test_scores_default_to_one_half_without_labels(spark, corpus):
    model = train_quality(corpus, frame(spark, LABEL_DDL, []))
    assert set(
        collect_by_key(score_quality(corpus, model), "doc_id", "quality").values()
    ) == {0.5}
