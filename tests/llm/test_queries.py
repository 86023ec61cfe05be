"""End-to-end tests for the jobs and the pipeline on sample, synthetic and empty tables."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from gridmatch.catalog import get_module_jobs
from gridmatch.llm import definitions, queries
from gridmatch.llm.__main__ import main
from gridmatch.llm.token_store import read_token_store
from tests.llm.corpora import (
    DOCUMENT_DDL,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    insert_words,
)
from tests.support.frames import collect_by_key, frame
from tests.support.results import assert_same_rows, run_sql, run_jobs_concurrently

LABEL_DDL = "doc_id bigint, quality int, toxic int"
JOBS = get_module_jobs(queries) | {"pipeline": corpus_pipeline.run}


def _to_pandas_by_doc_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("doc_id").sort_index()


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    return docs.set_index("doc_id").sort_index()["text"].fillna("")


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    embedding_ddl = "vec_id bigint, embedding array<float>"
    for name, ddl in dict(
        documents=DOCUMENT_DDL, labels=LABEL_DDL, embeddings=embedding_ddl
    ).items():
        frame(spark, ddl, []).write.parquet(f"{data_dir}/{name}.parquet")
    yield from run_jobs_concurrently(
        request, lambda job: JOBS[job](spark, str(data_dir)).toArrow()
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables(job, on_empty_tables):
    assert len(on_empty_tables[job].result()) == 0


def test_cli_writes_result_and_token_store(spark, tmp_path):
    documents(spark, ["Hello world", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["token_plane_files", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_by_key(result_df, "doc_id", "start", "n_tokens") == {
        0: (0, 3),
        1: (3, 1),
    }
    stored_df = read_token_store(spark, f"{tmp_path}/out.tables")
    assert collect_by_key(stored_df, "doc_id", "token_ids") == {
        0: [15496, 995, 0],
        1: [0],
    }


def test_top_k_search_matches_reference_sql(spark, sample_dir):
    expected = run_sql(definitions.TOP_INNER_PRODUCTS, sample_dir)
    assert len(expected)
    assert_same_rows(queries.bit_sliced_top_k(spark, sample_dir).toArrow(), expected)


def test_token_jobs_match_tokenizers_library(spark, sample_dir, sample_texts, ids_of):
    id_lists = sample_texts.map(ids_of)
    digests = _to_pandas_by_doc_id(queries.bpe_round_trip(spark, sample_dir))
    assert list(digests["ids_sha256"]) == [
        _sha256_hex(",".join(map(str, ids))) for ids in id_lists
    ]
    assert list(digests["decoded_sha256"]) == list(map(_sha256_hex, sample_texts))

    stored = _to_pandas_by_doc_id(queries.token_plane_files(spark, sample_dir))
    counts = id_lists.map(len) + 1
    assert list(stored["n_tokens"]) == list(counts)
    assert list(stored["start"]) == list(counts.cumsum() - counts)
    assert list(stored["ids_crc32"]) == [
        zlib.crc32(np.array([*ids, 0], "<u4")) for ids in id_lists
    ]


def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(
    spark, sample_dir, sample_texts
):
    manifest = _to_pandas_by_doc_id(queries.best_fit_shards(spark, sample_dir))
    assert list(manifest["size"]) == [len(text.encode()) + 1 for text in sample_texts]
    assert manifest.groupby(sample_texts)["shard"].nunique().max() == 1
    shards = manifest.groupby("shard")
    assert list(shards["size"].sum()) == pytest.approx(
        [manifest["size"].sum() / 8] * 8, rel=0.01
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "accuracy"),
    [
        ("quality_scores", "quality", 2, 4, 0.95),
        ("toxicity_scores", "toxic", 0, 5, 0.93),
    ],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path, job, label, fold, folds, accuracy
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    holdout_ids = labels.index[
        [zlib.crc32(b"%d" % i) % folds == fold for i in labels.index]
    ]
    flipped = labels.copy()
    flipped.loc[holdout_ids] = 1 - flipped.loc[holdout_ids]
    flipped.reset_index().to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    docs[::-1].assign(lang="", source="").to_parquet(
        tmp_path / "documents.parquet", index=False
    )

    scored, rescored = (
        _to_pandas_by_doc_id(JOBS[job](spark, str(data_dir)))
        for data_dir in (sample_dir, tmp_path)
    )
    assert list(scored["held_out"][labels.index]) == list(
        labels.index.isin(holdout_ids)
    )
    assert (
        scored["predicted"][holdout_ids] == labels[label][holdout_ids]
    ).mean() > accuracy
    assert list(scored["score"]) == pytest.approx(list(rescored["score"]), abs=1e-9)


def test_pipeline_applies_every_stage(spark, ids_of, tmp_path):
    # Synthetic corpus with toxic words in every fifth text, two duplicates and a fake password.
    texts = [
        insert_words(prose(n, 200), ["idiot", "moron"] * 2 * (n % 5 == 0))
        for n in range(200)
    ]
    secret_template = f"{prose(-1)} password={{}} {prose(-2)}"
    texts += [
        texts[1],
        texts[2].replace(" ", "\n"),
        secret_template.format("9f3c1be07a5d42c8e6"),
    ]
    texts += EDGE_CASE_TEXTS
    ids = [*range(len(texts)), 3, None]
    texts += [texts[3], prose(-3, 50) + prose(900)]
    docs = documents(
        spark, texts, ids, [["a", "b", None][n % 3] for n in range(len(texts))]
    )
    docs = add_conflicting_columns(docs, "toxicity", "findings", "copies", "token_ids")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = frame(spark, LABEL_DDL, [(n, 1, int(n % 5 == 0)) for n in range(150)])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.dtypes for df in stage_dfs[:-1]] == [docs.dtypes] * 4
    non_toxic_df, deduplicated_df, redacted_df, mixed_df, _ = stage_dfs
    non_toxic_ids = set(ids) - set(range(0, 200, 5))
    assert {row.doc_id for row in non_toxic_df.collect()} == non_toxic_ids
    deduplicated_by_id = collect_by_key(deduplicated_df, "doc_id", "text", "n_chars")
    assert deduplicated_by_id.keys() == non_toxic_ids - {200, 201, 204, 205}
    redacted_text = secret_template.format("[REDACTED]")
    assert collect_by_key(
        redacted_df, "doc_id", "text", "n_chars"
    ) == deduplicated_by_id | {202: (redacted_text, len(redacted_text))}

    def count_words(df):
        return sum(len((row.text or "").encode().split()) for row in df.collect())

    def build_expected_row(doc_id, text):
        tokens = ids_of(text)
        hash_inputs = ",".join(map(str, tokens)), text or ""
        return doc_id, tokens, len(tokens), *map(_sha256_hex, hash_inputs)

    assert count_words(mixed_df) == pytest.approx(
        1.5 * count_words(redacted_df), rel=0.01
    )
    expected = [build_expected_row(row.doc_id, row.text) for row in mixed_df.collect()]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
