"""Document quality scoring with attention-based multiple-instance learning.

Labels apply to whole documents, but the signal is often limited to a few passages. Each document
is therefore treated as a bag of passages: every passage is encoded, gated attention learns passage
weights from the document labels, and the weighted representation is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridmatch.llm.arrays import (
    unflatten_lists,
    unflatten_strings,
    lengths_to_offsets,
    flatten_strings,
)
from gridmatch.llm.attention import AttentionModel
from gridmatch.llm.frames import with_arrow_columns, sanitized_text
from gridmatch.llm.labels import sample_labelled_texts
from gridmatch.llm.passages import NUM_FEATURES, extract_passage_features
from gridmatch.session import materialize

_PASSAGE_BYTES = NUM_FEATURES * np.dtype(np.float16).itemsize


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 and per-passage ``attention`` over the full ``text``.

    Runs in a single pass with no shuffle. Null or empty text is scored as one blank passage. Rows
    are scored independently, so duplicates are preserved and empty input gives empty output. Input
    columns are preserved unless they share a name with an output column.
    """

    def score_batch(texts: pa.Array) -> list:
        passages, counts = extract_passage_features(texts)
        result = model.run(passages, counts)
        return [
            result.scores,
            unflatten_lists(result.attention, lengths_to_offsets(counts)),
        ]

    return with_arrow_columns(
        docs, score_batch, "quality double, attention array<double>", sanitized_text()
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    max_passages: int = 150_000,
) -> AttentionModel:
    """Train the quality classifier. With no usable labels, the model scores every text 0.5.

    :param labels: ``doc_id`` and the ``label`` column; see :func:`labels.sample_labelled_texts`.
    :param max_rows: maximum size of the labelled sample.
    :param max_passages: maximum number of passages collected for training. Whole texts are added
        in random order up to this limit; any text that needs over a tenth of it is skipped.
    """
    sample = sample_labelled_texts(docs, labels, label, max_rows)
    bags = with_arrow_columns(
        sample, _pack_passage_features, "passages binary, count bigint", col("text")
    )
    bags = materialize(bags.drop("text").where(col("count") <= max_passages / 10))
    running_total = F.sum("count").over(Window.orderBy("draw")).alias("so_far")
    within_limit = bags.select("draw", running_total).where(
        col("so_far") <= max_passages
    )
    draw_cutoff = within_limit.agg(F.max("draw")).scalar()
    train_rows = bags.where(col("draw") <= draw_cutoff).toArrow().sort_by("draw")

    data, _ = flatten_strings(train_rows["passages"].combine_chunks())
    passages = data.view(np.float16).reshape(-1, NUM_FEATURES)
    return AttentionModel.fit(
        passages, train_rows["count"].to_numpy(), train_rows["label"].to_numpy()
    )


def _pack_passage_features(texts: pa.Array) -> list:
    passages, counts = extract_passage_features(texts)
    packed = unflatten_strings(
        passages.astype(np.float16).ravel(), lengths_to_offsets(counts) * _PASSAGE_BYTES
    )
    return [packed.cast(pa.binary()), counts]
