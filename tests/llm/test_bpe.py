"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmatch.llm import bpe
from gridmatch.llm.bpe_merges import SpeculativeMerger
from gridmatch.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support.frames import frame

_TEXT_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    " ",
    "é",
    "7",
    "!",
    "=",
    "a",
    "<|endoftext|>",
]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=[bpe.speculative_encoder, bpe.library_encoder])
def encoder(request, vocabulary):
    return request.param(vocabulary)


def test_batch_encoding_matches_tokenizers_library(encoder, vocabulary, ids_of):
    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(st.lists(_TEXT_STRATEGY, min_size=1, max_size=6))
    def check_batch(texts):
        ids = encoder(pa.array(texts))
        assert ids.to_pylist() == list(map(ids_of, texts))
        assert vocabulary.decode(ids).to_pylist() == texts

    check_batch()


def test_encodes_very_long_words(encoder, ids_of):
    texts = [
        "ab" * 20_000,
        "=" * 5001,
        " " * 3000 + "x",
        "漢字" * 3000,
        "b" + "a" * 9001,
    ]
    texts += [
        "".join(random.Random(0).choices(alphabet, k=30_000))
        for alphabet in ("ab", VOCABULARY)
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_verification_accepts_exactly_the_correct_candidates(vocabulary, ids_of):
    words = [f" {word}" for word in VOCABULARY]
    candidates, is_correct = SpeculativeMerger(vocabulary).speculate(pa.array(words))
    assert list(is_correct) == [
        ids == ids_of(word) for ids, word in zip(candidates.to_pylist(), words)
    ]
    assert 0 < is_correct.mean() < 1


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, ids_of):
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), "twice", "twice"]
    docs = documents(spark, texts, ids=[None, *range(len(texts) - 3), 77, 77])
    docs = add_conflicting_columns(docs, "token_ids", "Decoded")
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).toArrow().to_pylist()
    assert [row["token_ids"] for row in rows] == list(map(ids_of, texts))
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert {row["a.b"] for row in rows} == {"mine"}
    assert bpe.round_trip(docs, vocabulary).toArrow().to_pylist() == rows


def test_round_trip_returns_decoder_output(spark, vocabulary):
    class UppercaseVocabulary(Vocabulary):
        def decode(self, ids):
            return pc.utf8_upper(Vocabulary.decode(self, ids))

    result_df = bpe.round_trip(
        documents(spark, ["quiet", "LOUD"]), UppercaseVocabulary(**vars(vocabulary))
    )
    assert [row.decoded for row in result_df.collect()] == ["QUIET", "LOUD"]


def test_invalid_utf8_is_replaced(spark, vocabulary):
    # Synthetic string whose second byte is invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).first().decoded == "a�b"


def test_decoding_arbitrary_ids_matches_tokenizers_library(
    spark, vocabulary, tokenizer
):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(300), 50256, 60000], k=8) for _ in range(200)]
    df = frame(spark, "token_ids array<int>", zip([*id_lists, None, [None, -1, 0]]))
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        *expected,
        "",
        "!",
    ]


def test_truncation_setting_in_tokenizer_file_is_ignored(vocabulary, ids_of, tmp_path):
    truncation = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    config = json.loads(vocabulary.definition) | {"truncation": truncation}
    (tmp_path / "short.json").write_text(json.dumps(config))
    encode = bpe.library_encoder(Vocabulary.load("short.json", str(tmp_path)))
    assert encode(pa.array([prose(0)])).to_pylist() == [ids_of(prose(0))]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
