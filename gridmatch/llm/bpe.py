"""Byte-level BPE encoding and decoding of whole texts, in one pass and without a shuffle.

Token ids match the tokenizers library with ``add_special_tokens=False``; a special token's string
in the text is encoded as that token. Rows are processed independently, so duplicates are preserved
and an empty input gives an empty output. All other columns pass through, including nulls, unless
they have the same name as an output column.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from tokenizers import Tokenizer

from gridmatch.llm.arrays import unflatten_lists, lengths_to_offsets, flatten_strings
from gridmatch.llm.bpe_merges import SpeculativeMerger
from gridmatch.llm.bpe_vocabulary import Vocabulary
from gridmatch.llm.bpe_words import CachingWordEncoder
from gridmatch.llm.frames import with_arrow_columns, sanitized_text

_WORDS_PER_CALL = 256


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for ``text``, without truncation. Null or empty text gives an empty list."""
    return _encoded(docs, vocabulary, and_decoded=False)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single Python worker pass.

    Use this instead of chaining the two, which needs two Python workers per task and can stall
    when their socket buffers fill up.
    """
    encoded_df = _encoded(docs, vocabulary, and_decoded=True)
    return encoded_df.withColumn("decoded", coalesce("decoded", sanitized_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text for ``token_ids``. A null or empty list gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    ids = col("token_ids")
    return with_arrow_columns(
        df, lambda batch: [vocabulary.decode(batch)], "decoded string", ids
    )


def speculative_encoder(vocabulary: Vocabulary) -> CachingWordEncoder:
    """Return an encoder from Arrow strings to ids that uses speculative BPE; see ``bpe_merges``."""
    return CachingWordEncoder(SpeculativeMerger(vocabulary), vocabulary.special_tokens)


def library_encoder(vocabulary: Vocabulary) -> CachingWordEncoder:
    """Return an encoder from Arrow strings to ids that uses ``tokenizers`` with per-word caching."""
    return CachingWordEncoder(_LibraryMerger(vocabulary), vocabulary.special_tokens)


def _encoded(
    docs: DataFrame, vocabulary: Vocabulary, *, and_decoded: bool
) -> DataFrame:
    """Add ``token_ids`` and, optionally, ``decoded``.

    To keep the Python worker's output smaller than its input, ids are sent as 16-bit integers when
    they fit, and ``decoded`` is null when it equals the input text.
    """
    encoder = speculative_encoder(vocabulary)
    fits_16_bits = len(vocabulary.tokens) <= 2**16

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        columns = [ids.cast(pa.list_(pa.int16()), safe=False) if fits_16_bits else ids]
        if and_decoded:
            decoded = vocabulary.decode(ids)
            changed_idx = pc.if_else(
                pc.equal(decoded, texts), None, np.arange(len(texts))
            )
            columns.append(decoded.take(changed_idx))
        return columns

    ids_field = "token_ids array<smallint>" if fits_16_bits else "token_ids array<int>"
    encoded_df = with_arrow_columns(
        docs,
        encode_batch,
        ids_field + ", decoded string" * and_decoded,
        sanitized_text(),
    )
    widened_ids = expr("transform(token_ids, id -> int(id) & 65535)")
    return (
        encoded_df.withColumn("token_ids", widened_ids) if fits_16_bits else encoded_df
    )


class _LibraryMerger:
    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._token_bytes = np.diff(flatten_strings(vocabulary.tokens)[1])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.pre_tokenizer.use_regex = False
        return tokenizer

    def __call__(self, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        all_ids = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            all_ids += encoding.ids
        ids = np.array(all_ids, np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return unflatten_lists(
            ids, np.searchsorted(token_offsets, flatten_strings(words)[1])
        )
