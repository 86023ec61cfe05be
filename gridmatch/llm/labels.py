"""Size-limited samples of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from gridmatch.llm.frames import sanitized_text
from gridmatch.session import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text``, boolean ``label`` and text hash ``draw`` for up to ``max_rows`` ids.

    Labelled ids are sampled deterministically by hash. Null ids and labels other than 0 or 1 are
    ignored. Texts are deduplicated, and label conflicts are resolved by majority vote (1 on a tie).
    """
    votes = labels.select("doc_id", col(label_col).cast("double").alias("vote"))
    sampled_ids = (
        votes.where("doc_id IS NOT NULL AND vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.sum(2 * col("vote") - 1).alias("lead"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    deduped_df = texts.groupBy(sanitized_text().alias("text")).agg(
        (F.sum("lead") >= 0).alias("label")
    )
    return materialize(deduped_df.withColumn("draw", xxhash64("text")))
