"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name. Null text is treated as empty, text is
never truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from gridmatch.llm import production
from gridmatch.llm.frames import nest_row, unnest_row
from gridmatch.llm.secret_scan import scan_secrets
from gridmatch.llm.tables import DOCUMENTS, load
from gridmatch.llm.toxicity import score_toxicity
from gridmatch.operators.frames import spread
from gridmatch.session import build_session, new_output_path
from gridmatch.sources.files import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Only the text is scored, so null IDs have no effect and duplicate rows get the same result.
    """
    model = production.build_toxicity_model(spark, sf_dir)
    scored_df = score_toxicity(nest_row(docs, text=col("text")), model)
    return unnest_row(scored_df.where(col("toxicity") < production.TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping exactly one row with the lowest ID per group.

    Null IDs sort last and ties are broken by text hash. Texts with no words form a single group.
    """
    return production.NEAR_DUPLICATE_DETECTOR.deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and update ``n_chars``, without dropping any rows.

    Rows with no credentials are unchanged, including nulls. A null source is treated as an empty path.
    """
    nested_df = nest_row(docs, text=col("text"))
    scanned_df = scan_secrets(
        nested_df, production.build_secret_scanner(docs), col("_row.source")
    )
    text = coalesce("redacted", "text")
    n_chars = coalesce(length("redacted"), "_row.n_chars")
    redacted_row = col("_row").withField("text", text).withField("n_chars", n_chars)
    return unnest_row(scanned_df.select(redacted_row.alias("_row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words; copies keep their ID.

    Null is treated as a separate source. Rows with no words are dropped, and exact duplicates are
    sampled identically.
    """
    return production.build_source_mixer().apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests for verifying the IDs and the decoded text.

    Emits one row per input row, including duplicates. Empty text produces no token IDs. ``doc_id``
    is the only input column retained.
    """
    return production.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("mixing_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output``."""
    output = output or new_output_path(spark, "corpus")
    docs = spread(load(spark, sf_dir, DOCUMENTS))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a path that does not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)
