"""Production settings and models shared by the standalone jobs and the pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.llm import bpe
from gridmatch.llm.attention import AttentionModel
from gridmatch.llm.bpe_vocabulary import Vocabulary
from gridmatch.llm.labels import in_fold
from gridmatch.llm.mixing import SourceMixer, round_robin_weights, word_count
from gridmatch.llm.quality import train_quality
from gridmatch.llm.secret_examples import generate_synthetic_findings
from gridmatch.llm.secret_scan import SecretScanner, find_common_words, train_scanner
from gridmatch.llm.simhash import SimHash
from gridmatch.llm.tables import DOCUMENTS, LABELS, load
from gridmatch.llm.toxicity import ToxicityModel, train_toxicity

# (index of the fold held out from training, number of folds)
QUALITY_HOLDOUT_FOLD = 2, 4
TOXICITY_HOLDOUT_FOLD = 0, 5
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

NEAR_DUPLICATE_DETECTOR = SimHash(shingle_words=3, max_distance=3)
END_OF_DOCUMENT_ID = 0


def build_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the documents and labels in ``data_dir``."""
    labels = load(spark, data_dir, LABELS).where(~in_fold(*QUALITY_HOLDOUT_FOLD))
    return train_quality(load(spark, data_dir, DOCUMENTS), labels)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents and labels in ``data_dir``."""
    labels = load(spark, data_dir, LABELS).where(~in_fold(*TOXICITY_HOLDOUT_FOLD))
    return train_toxicity(load(spark, data_dir, DOCUMENTS), labels)


def build_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on synthetic findings, using a dictionary built from ``docs``."""
    dictionary = find_common_words(docs)
    return train_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def build_source_mixer() -> SourceMixer:
    """Build a mixer with a budget of 1.5x the corpus word count and round-robin weights 3, 1, 2."""
    return SourceMixer(
        round_robin_weights([3, 1, 2]), word_count(), budget=1.5, max_repeats=2
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count, and digests of the ids and decoded text."""
    return bpe.round_trip(docs, Vocabulary.load()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
