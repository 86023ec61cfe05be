"""A byte-level BPE vocabulary loaded from a Hugging Face tokenizers JSON file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from gridmatch.llm.arrays import unflatten_strings, lengths_to_offsets, flatten_strings

# Printable bytes map to the same code point in the file. The rest map to U+0100 onwards, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))

# Options that affect token ids and are not supported by the encoders in this package.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules. Fixed in size and serialized with each task.

    :param tokens: token bytes, indexed by token id.
    :param merges: rows of (left id, right id, merged id), ordered by rank.
    :param definition: the raw tokenizer JSON.
    """

    tokens: pa.LargeBinaryArray
    merges: np.ndarray
    special_tokens: tuple[bytes, ...]
    definition: str

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", directory: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Truncation and padding settings are ignored. Unsupported tokenizers raise ``ValueError``.
        """
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        special = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        tokens = special | {
            token_id: token_str.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for token_str, token_id in vocab.items()
            if token_id not in special
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            pa.array(
                [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
            ),
            np.array(merges, np.int64).reshape(-1, 3),
            tuple(special.values()),
            definition,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, token_offsets = flatten_strings(
            self.tokens.take(valid_ids).fill_null(b"")
        )
        list_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = unflatten_strings(data, token_offsets[list_offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    options = [
        config["normalizer"],
        pre_tok.get("add_prefix_space"),
        not pre_tok.get("use_regex", True),
        *map(model.get, _MODEL_OPTIONS),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in _SPECIAL_TOKEN_OPTIONS
        ),
    ]
    return (model.get("type"), pre_tok.get("type")) == ("BPE", "ByteLevel") and not any(
        options
    )
