"""Jobs that run each operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lower, lpad

from gridmatch.llm import bpe, production
from gridmatch.llm.bpe_vocabulary import Vocabulary
from gridmatch.llm.imatch import IMatch, format_signatures, build_lexicon
from gridmatch.llm.labels import in_fold
from gridmatch.llm.quality import score_quality
from gridmatch.llm.secret_scan import scan_secrets
from gridmatch.llm.sharding import shard_documents
from gridmatch.llm.tables import DOCUMENTS, EMBEDDINGS, load
from gridmatch.llm.token_store import read_token_store, write_token_store
from gridmatch.llm.toxicity import score_toxicity
from gridmatch.llm.vector_search import build_index, search
from gridmatch.operators.frames import spread
from gridmatch.session import new_output_path


def bit_sliced_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product."""
    vectors = load(spark, data_dir, EMBEDDINGS)
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per detected secret, with its offsets, kind, score and digest."""
    docs = _load_documents(spark, data_dir)
    scanned = scan_secrets(docs, production.build_secret_scanner(docs), col("source"))
    return scanned.select("doc_id", inline("findings"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = production.NEAR_DUPLICATE_DETECTOR.groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def imatch_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures using a lexicon built from the full corpus."""
    docs = load(spark, data_dir, DOCUMENTS)
    signatures = IMatch().fingerprints(docs, build_lexicon(docs))
    return signatures.select(
        "doc_id", "n_terms", format_signatures(col("signatures")).alias("fingerprint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of four folds held out."""
    scored = score_quality(
        _load_documents(spark, data_dir),
        production.build_quality_model(spark, data_dir),
    )
    held_out = in_fold(*production.QUALITY_HOLDOUT_FOLD)
    return _verdicts(scored, held_out, col("quality"), production.QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five folds held out."""
    scored = score_toxicity(
        _load_documents(spark, data_dir),
        production.build_toxicity_model(spark, data_dir),
    )
    held_out = in_fold(*production.TOXICITY_HOLDOUT_FOLD)
    return _verdicts(scored, held_out, col("toxicity"), production.TOXICITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    return production.tokenize_documents(_load_documents(spark, data_dir)).drop(
        "token_ids"
    )


def token_plane_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files and read back each document's offset and checksum."""
    output = output or new_output_path(spark, "tokens")
    encoder = bpe.library_encoder(Vocabulary.load())
    write_token_store(
        load(spark, data_dir, DOCUMENTS), output, encoder, production.END_OF_DOCUMENT_ID
    )
    return read_token_store(spark, output).selectExpr(
        "doc_id", "start", "bigint(size(token_ids)) AS n_tokens", "ids_crc32"
    )


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix and its source's target."""
    plan = production.build_source_mixer().plan(_load_documents(spark, data_dir))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating exact duplicates."""
    return shard_documents(load(spark, data_dir, DOCUMENTS), shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, DOCUMENTS))


def _verdicts(
    scored: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )
