"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004).

The lexicon contains a corpus's mid-frequency terms. A document's first signature is the hash of its
sorted distinct lexicon terms, so it is insensitive to word order, stop words and typos. Each
additional signature uses a random subset of the lexicon and is unaffected by edits to terms outside
that subset. Subset sizes decay geometrically: large subsets detect near-duplicates, and small ones
help estimate the overlap between less similar documents.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    first,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridmatch.llm.frames import sanitized_text
from gridmatch.operators.frames import quote_identifiers, with_columns_evaluated_once
from gridmatch.operators.lookup import LookupTable

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_MAX_SUBSETS = 32
# Number of terms packed into each row when joining against a broadcast lexicon.
_NUM_TERM_BUCKETS = 4


def _terms() -> Column:
    return array_distinct(split(lower(sanitized_text()), _TERM_SEPARATOR_PATTERN))


def _hash_term(term: Column) -> Column:
    """Hash a term. Empty strings, produced by leading or trailing separators, map to null."""
    return when(term != "", xxhash64(term))


def _explode_distinct_terms(docs: DataFrame) -> DataFrame:
    """Return one row per distinct lowercase term in each document, hashed as ``_term``."""
    exploded = docs.select(explode_outer(_terms()).alias("_term"))
    return exploded.withColumn("_term", _hash_term(col("_term")))


def _explode_bucketed_terms(
    docs: DataFrame, num_buckets: int, *columns: Column | str
) -> DataFrame:
    """Explode each document's distinct term hashes, bucketed into ``_term0``, ``_term1``, ...

    Each row has one term per bucket, padded with null for shorter buckets. Exactly one row per
    document has ``_is_first`` set.
    """
    bucket_exprs = (
        f"filter(_terms, t -> pmod(t, {num_buckets}) = {i}) AS _term{i}"
        for i in range(num_buckets)
    )
    return (
        docs.select(*columns, transform(_terms(), _hash_term).alias("_terms"))
        .withColumn("_terms", arrays_zip(*map(expr, bucket_exprs)))
        .selectExpr("* EXCEPT (_terms)", "posexplode_outer(_terms) AS (_place, _lanes)")
        .selectExpr(
            "* EXCEPT (_place, _lanes)",
            "zeroifnull(_place) = 0 AS _is_first",
            "_lanes.*",
        )
    )


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 10.0, min_documents: int = 2
) -> LookupTable:
    """Return the terms whose IDF, ``ln(total rows / rows containing the term)``, is within range.

    Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times the mean number of
    distinct terms per document. It is broadcast only if its measured size is small enough.
    """
    num_docs = docs.count()
    min_freq = max(num_docs / math.exp(max_idf), min_documents)
    max_freq = num_docs / math.exp(min_idf)
    doc_freqs = _explode_distinct_terms(docs).groupBy("_term").count()
    lexicon_df = doc_freqs.where(
        col("count").between(min_freq, max_freq) & col("_term").isNotNull()
    )
    return LookupTable.measured(lexicon_df)


@dataclass(frozen=True)
class IMatch:
    """A family of lexicon subsets; subset ``k`` includes a term with probability ``shrink ** k``.

    Fingerprints are comparable only if they were computed with the same family and lexicon.
    """

    subsets: int = 32
    shrink: float = 0.8
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.subsets <= _MAX_SUBSETS and 0 < self.shrink < 1):
            raise ValueError(f"Unsupported family: {self}")

    def fingerprints(
        self,
        docs: DataFrame,
        lexicon: LookupTable,
        key_cols: Sequence[str] = ("doc_id",),
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``n_terms`` (the lexicon term count) and ``signatures`` for each full document.

        A signature is null if the document has no terms in that subset. A document with no lexicon
        terms uses its text hash as the first signature, so it only matches exact duplicates. Null
        text is treated as empty. Other columns are ignored, and empty input returns no rows.

        :param key_cols: columns that identify a row. Rows with equal keys (null-safe) and text are
            deduplicated. With a broadcast lexicon, input partitioned by a key is not shuffled.
        :param passthrough_cols: extra columns to return. They are not duplicated for each term.
        """
        key_cols = quote_identifiers(key_cols)
        passthrough_cols = quote_identifiers(passthrough_cols)
        # To collect the codes, Spark sorts all rows in a task, each with two copies of its keys.
        # Bucketing reduces the row count, but would cost a shuffle per bucket without a broadcast.
        num_buckets = _NUM_TERM_BUCKETS if lexicon.is_small else 1
        terms = _explode_bucketed_terms(
            docs,
            num_buckets,
            xxhash64(sanitized_text()).alias("_text"),
            *key_cols,
            *passthrough_cols,
        )
        code_cols = [f"_code{bucket}" for bucket in range(num_buckets)]
        for bucket, code_col in enumerate(code_cols):
            bucket_df = lexicon.rows.where(pmod("_term", lit(num_buckets)) == bucket)
            codes_df = bucket_df.select(
                col("_term").alias(f"_term{bucket}"), self._code().alias(code_col)
            )
            terms = replace(lexicon, rows=codes_df).join(
                terms, [f"_term{bucket}"], "left"
            )
        matched_df = terms.where(coalesce(*code_cols).isNotNull() | col("_is_first"))
        passthrough_struct = when(col("_is_first"), struct(*passthrough_cols))
        distinct_codes = array_distinct(concat(*map(collect_set, code_cols)))
        per_doc_df = (
            with_columns_evaluated_once(matched_df, _carried=passthrough_struct)
            .groupBy("_text", *key_cols)
            .agg(
                first("_carried", ignorenulls=True).alias("_carried"),
                sort_array(distinct_codes).alias("_codes"),
            )
        )
        full_sig, *subset_sigs = (
            _subset_signature(col("_codes"), subset) for subset in range(self.subsets)
        )
        signatures = array(coalesce(full_sig, col("_text")), *subset_sigs).alias(
            "signatures"
        )
        return per_doc_df.select(
            *key_cols, "_carried.*", size("_codes").alias("n_terms"), signatures
        )

    def likeness(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two documents' lexicon terms.

        A signature matches if its subset excludes all differing terms and includes a shared one.
        If a fraction ``d`` of the terms differs, about ``log(d) / log(shrink)`` signatures match.
        """
        num_matches = size(
            F.filter(zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
        )
        num_non_null = size(array_compact(zip_with(a, b, lambda x, y: coalesce(x, y))))
        # The match count is approximately Poisson, so ``base ** num_matches`` has mean ``d``.
        base = max(1 + math.log(self.shrink), 0.0)
        return (1 - F.pow(base, num_matches)) / (1 - F.pow(base, num_non_null))

    def _code(self) -> Column:
        """Return the term hash with its low bits replaced by a subset membership bitmask."""
        code = col("_term").bitwiseAND(-(2**self.subsets))
        for subset in range(self.subsets):
            uniform = xxhash64("_term", lit(self.seed), lit(subset)) / 2.0**64 + 0.5
            code += shiftleft((uniform <= self.shrink**subset).cast("bigint"), subset)
        return code


def _subset_signature(codes: Column, subset: int) -> Column:
    members = F.filter(codes, lambda code: code.bitwiseAND(2**subset) > 0)
    # Bind the array to a lambda variable so it is evaluated once for the size check and the hash.
    return transform(array(members), lambda m: when(size(m) > 0, xxhash64(m)))[0]


def format_signatures(signatures: Column) -> Column:
    """Format signatures as colon-separated hex, with an empty string for each null signature."""
    hex_values = transform(signatures, lambda value: lower(lpad(F.hex(value), 16, "0")))
    return array_join(hex_values, ":", "")
