"""Near-duplicate document clustering with SimHash (Charikar, 2002).

Text is split on ASCII whitespace and ASCII letters are lowercased. A fingerprint bit is set if it
is set in more than half of the XXH64 hashes of the text's word shingles. Fingerprints within a
small Hamming distance are linked, and each connected component forms a group.

Fingerprints are deduplicated before the search, and text is never shuffled during clustering, so
groups can be arbitrarily large.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from xxhash import xxh64_intdigest

from gridmatch.llm.frames import (
    with_arrow_columns,
    nest_row,
    unnest_row,
    sanitized_text,
)
from gridmatch.llm.popcount_grid import find_spanning_edges
from gridmatch.operators.frames import first_per_group
from gridmatch.operators.graph import with_component_id
from gridmatch.operators.lookup import LookupTable, with_group_aggregates
from gridmatch.session import materialize

_SEED = 42
_SHINGLES_PER_STEP = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detection on full texts of any length.

    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has
    fingerprint zero and is matched like any other. Empty input gives empty output.

    :param cell_capacity: performance tuning parameter; does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_capacity: int = 512

    def with_fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``fingerprint``, the SimHash as a signed 64-bit integer."""
        fingerprint_fn = partial(_compute_fingerprints, self.shingle_words)
        return with_arrow_columns(
            docs, fingerprint_fn, "fingerprint bigint", sanitized_text()
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the group.

        Produces one row per input row, including duplicates; other columns are ignored. Null ids
        are excluded from the minimum, so ``component_id`` is null only if all ids in the group are.
        """
        fingerprints = self.with_fingerprint(docs.select("doc_id", "text")).drop("text")
        members = with_group_aggregates(
            self._with_group(fingerprints), ["group"], 2, least=F.min("doc_id")
        )
        return members.selectExpr(
            "doc_id", "fingerprint", "coalesce(least, doc_id) AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the minimum id, preserving all columns.

        Null ids sort last. Ties on id are broken by text hash, and any remaining ties arbitrarily.
        Text is not shuffled as long as the list of rows to drop is small enough to
        broadcast.
        """
        row_key = struct(
            col("doc_id").isNull().alias("has_no_id"),
            col("doc_id"),
            xxhash64("text").alias("text_hash"),
        )
        fingerprints = self.with_fingerprint(
            docs.select(row_key.alias("identity"), "text")
        ).drop("text")
        members = with_group_aggregates(
            self._with_group(fingerprints), ["group"], 2, least=F.min("identity")
        )
        duplicate_keys = LookupTable.measured(
            members.where("least IS NOT NULL")
            .groupBy("identity", (col("identity") == col("least")).alias("stays"))
            .count()
            .where("NOT stays OR count > 1")
            .drop("count")
        )
        joined = duplicate_keys.join(
            nest_row(docs, identity=row_key), ["identity"], "left"
        )
        deduplicated = joined.where("stays IS NULL")
        if not duplicate_keys.rows.where("stays").isEmpty():
            deduplicated = deduplicated.union(
                first_per_group(joined.where("stays"), ["identity"], "stays")
            )
        return unnest_row(deduplicated)

    def _with_group(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``group``, the minimum fingerprint in the row's connected component."""
        fingerprints = materialize(fingerprints)
        points = materialize(fingerprints.select("fingerprint").distinct())
        edges = materialize(
            find_spanning_edges(points, self.max_distance, self.cell_capacity)
        )
        return materialize(
            with_component_id(fingerprints, "fingerprint", edges, "group")
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    bits = [_majority_bits(text.lower().split(), shingle_words) for text in encoded]
    return [np.packbits(np.array(bits, bool)).view(np.int64)]


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return 2 * bit_counts > num_shingles
