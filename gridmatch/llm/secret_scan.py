"""Secret detection and redaction, using a random forest to filter out false positives.

High-recall patterns generate candidates. The forest scores each one on its length, character class
transitions, dictionary coverage, document path and surrounding words. It is trained on labelled
findings: manually reviewed ones, synthetic ones from ``secret_examples``, or both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64

from gridmatch.llm.frames import with_arrow_columns, use_small_batches, sanitized_text
from gridmatch.llm.secret_features import (
    Candidate,
    FeatureExtractor,
    find_candidate_spans,
)
from gridmatch.llm.trees import TreeEnsemble, fit_forest

_FINDINGS_SCHEMA = "findings array<struct<start:int, end:int, kind:string, score:double, sha256:string>>"
_FINDING_TYPES = pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.string()


class Finding(NamedTuple):
    """A detected secret, with zero-based code point offsets and a digest that identifies it."""

    start: int
    end: int
    kind: str
    score: float
    sha256: str


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest and the feature extractor for its candidates."""

    describer: FeatureExtractor
    forest: TreeEnsemble

    def findings(
        self, texts: pa.Array, paths: pa.Array, threshold: float
    ) -> list[list[Finding]]:
        """Return the secrets detected in each text, ordered by offset."""
        locations, candidates = [], []
        for row_index, text, spans in find_candidate_spans(texts):
            locations += [(row_index, span) for span in spans]
            candidates += [
                span.candidate(text, paths[row_index].as_py() or "") for span in spans
            ]
        scores = self.forest.predict(self.describer.features(candidates))
        accepted = [[] for _ in range(len(texts))]
        for (row_index, span), score in zip(locations, scores):
            if score >= threshold:
                accepted[row_index].append((*span, score))
        return [
            spans and _joined(text.as_py(), spans)
            for text, spans in zip(texts, accepted)
        ]


def find_common_words(docs: DataFrame, size: int = 30_000) -> list[str]:
    """Return the ``size`` most frequent words of 3 to 12 ASCII letters across all texts."""
    use_small_batches(docs.sparkSession)
    counts = docs.select(sanitized_text()).mapInArrow(
        _count_words, "word string, count bigint"
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    return (
        totals.orderBy(desc("count"), "word").limit(size).toArrow()["word"].to_pylist()
    )


def train_scanner(
    findings: DataFrame, dictionary: Sequence[str], max_rows: int = 50_000
) -> SecretScanner:
    """Train the random forest. With no labelled findings, the scanner detects no secrets.

    :param findings: the candidate ``value``, its ``before`` and ``after`` context, its ``path`` and
        the ``is_secret`` label. Null strings are treated as empty; unlabelled rows are ignored.
    :param max_rows: maximum size of the hash-based sample collected for training.
    """
    describer = FeatureExtractor(dictionary)
    fields = [coalesce(name, lit("")) for name in Candidate._fields]
    labelled = findings.where("is_secret IS NOT NULL")
    features_df = with_arrow_columns(
        labelled,
        partial(_extract_features, describer),
        "features array<double>",
        *fields,
    )
    sample = features_df.orderBy(xxhash64(*fields), "is_secret").limit(max_rows)
    train_rows = sample.select("features", col("is_secret").cast("double")).toArrow()
    features = train_rows["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, describer.features([]).shape[1])
    return SecretScanner(
        describer, fit_forest(features, train_rows["is_secret"].to_numpy())
    )


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    path: Column | None = None,
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan the full ``text`` and add or replace the ``findings`` and ``redacted`` columns.

    ``redacted`` is the text with each :class:`Finding` replaced by ``mask``, or null if there are
    no findings (including null or empty text). Rows are scanned independently with no shuffle, so
    duplicates and all other columns are preserved, and empty input gives empty output.

    :param path: each document's source path; treated as empty if null or omitted.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> list[pa.Array]:
        findings = scanner.findings(texts, paths, threshold)
        redacted = [
            _redact_text(t.as_py(), matches, mask) if matches else None
            for t, matches in zip(texts, findings)
        ]
        finding_type = pa.struct(zip(Finding._fields, _FINDING_TYPES))
        return [
            pa.array(findings, pa.list_(finding_type)),
            pa.array(redacted, pa.string()),
        ]

    path = lit("") if path is None else path.cast("string")
    return with_arrow_columns(
        docs, scan_batch, f"{_FINDINGS_SCHEMA}, redacted string", sanitized_text(), path
    )


def _joined(text: str, spans: list[tuple]) -> list[Finding]:
    """Convert scored spans to findings, merging overlaps and keeping the first span's kind."""
    merged = []
    for start, end, kind, score in spans:
        if merged and start < merged[-1][1]:
            start, prev_end, kind, prev_score = merged.pop()
            end = max(end, prev_end)
            score = max(score, prev_score)
        merged.append((start, end, kind, score))
    return [
        Finding(*span, sha256(text[span[0] : span[1]].encode()).hexdigest())
        for span in merged
    ]


def _redact_text(text: str, findings: list[Finding], mask: str) -> str:
    offsets = [
        0,
        *(offset for finding in findings for offset in (finding.start, finding.end)),
        len(text),
    ]
    return mask.join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _extract_features(describer: FeatureExtractor, *fields: pa.Array) -> list[pa.Array]:
    candidates = map(Candidate, *(field.to_pylist() for field in fields))
    return [pa.array(list(describer.features(candidates)), pa.list_(pa.float64()))]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = (
            pc.ascii_split_whitespace(batch[0]).flatten().value_counts().flatten()
        )
        words = pc.ascii_lower(pc.ascii_trim(tokens, ".,;:!?\"'()"))
        is_valid_word = pc.match_substring_regex(words, "^[a-z]{3,12}$")
        yield pa.record_batch([words, counts], ["word", "count"]).filter(is_valid_word)
