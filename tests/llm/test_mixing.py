"""Tests for source mixing: budget redistribution, sampling rates and rounding to copy counts."""

import random
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, sqrt

from gridmatch.llm.mixing import (
    SourceMixer,
    weights_by_name,
    round_robin_weights,
    word_count,
)
from tests.llm.corpora import documents, add_conflicting_columns
from tests.support.frames import collect_by_key

DOC_COUNTS_BY_SOURCE = {"B": 40, "a": 1200, "b": 500, "c": 700, "é": 300, None: 400}


def _make_corpus(spark):
    rng = random.Random(0)
    sources = [
        source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
    ]
    texts = ["w " * int(rng.lognormvariate(3.5, 1)) for _ in sources]
    return documents(spark, texts, sources=sources)


def _make_mix():
    return SourceMixer(round_robin_weights([3, 1, 2]), word_count(), budget=1.5)


def _redistribute_budget(sizes, weights, total_budget):
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        scale = (total_budget - sum(targets.values())) / sum(uncapped.values())
        capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def plan(spark):
    plan_pdf = (
        _make_mix().plan(_make_corpus(spark)).toPandas().fillna({"source": "none"})
    )
    return plan_pdf.set_index("doc_id").sort_index()


def test_targets_are_capped_and_excess_is_redistributed(plan):
    by_source = plan.groupby("source", sort=False)
    sizes = by_source["size"].sum().to_dict()
    targets = _redistribute_budget(
        sizes, dict(zip(sizes, [3, 1, 2] * 2)), 1.5 * sum(sizes.values())
    )
    assert by_source["source_size"].first().to_dict() == sizes
    assert by_source["target"].first().to_dict() == pytest.approx(targets)
    assert {
        np.sign(targets[s] - sizes[s]) + (targets[s] == 2 * sizes[s]) for s in sizes
    } >= {-1, 2}


def test_rates_are_exponentially_tilted_and_meet_targets(plan):
    for _, rows in plan.groupby("source"):
        assert (rows["rate"] * rows["size"]).sum() == pytest.approx(
            rows["target"].iat[0], rel=1e-4
        )
        unclipped = rows[(rows["rate"] > 0) & (rows["rate"] < 2)]
        tilts = np.log(unclipped["rate"]) / unclipped["size"]
        assert np.allclose(tilts, tilts.mean())


def test_copy_counts_round_rates_and_approximate_targets(plan):
    assert ((plan["copies"] - plan["rate"]).abs() < 1).all() and plan[
        "copies"
    ].max() == 2
    for _, rows in plan.groupby("source"):
        assert abs((rows["copies"] * rows["size"]).sum() - rows["target"].iat[0]) < 10


def test_mixed_corpus_matches_plan_regardless_of_partitioning(shuffling_spark, plan):
    docs = add_conflicting_columns(
        _make_corpus(shuffling_spark).repartition(5), "copies", "rate", "draw"
    )
    mixed_df = _make_mix().apply(docs)
    assert mixed_df.columns == docs.columns
    copies = plan["copies"]
    assert (
        dict(mixed_df.groupBy("doc_id").count().collect())
        == copies[copies > 0].to_dict()
    )


@pytest.mark.parametrize("budget", [0.01, 0.5, 1, 1.3, 1.999])
def test_newton_solver_converges_across_size_magnitudes(spark, budget):
    docs = spark.range(600, numPartitions=2).selectExpr(
        "id AS doc_id", "'' AS text", "0 AS source"
    )
    mixer = SourceMixer(lit(1), expr("pow(1.025, doc_id)"), budget=budget)
    (ratio,) = mixer.plan(docs).selectExpr("sum(rate * size) / sum(size)").first()
    assert ratio == pytest.approx(budget, rel=1e-4)


def test_many_sources_are_ranked_and_allocated_across_partitions(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes = {f"host-{n:04}": 1 + n**2 % 97 for n in range(1500)} | {None: 50}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], sources=list(sizes)
    )
    targets = _redistribute_budget(
        sizes, dict(zip(sizes, cycle([3, 1, 2]))), 1.9 * sum(sizes.values())
    )
    plan_df = replace(_make_mix(), budget=1.9).plan(docs)
    assert collect_by_key(plan_df, "source", "target") == pytest.approx(targets)


@pytest.mark.parametrize("budget", [0.6, 1.42])
def test_short_documents_offset_rounding_error_of_long_document(spark, budget):
    docs = documents(spark, ["w " * 1000] + ["w " * 5] * 160)
    plan_df = SourceMixer(lit(1), word_count(), budget=budget).plan(docs)
    (sampled_size,) = plan_df.selectExpr("sum(size * copies)").first()
    assert sampled_size == pytest.approx(budget * 1800, rel=0.02)


def test_weights_can_use_source_size_and_invalid_weights_count_as_zero(spark):
    docs = documents(
        spark, ["w " * n for n in (4, 16, 5, 5)], sources=["a", "b", "minus", None]
    )
    weight = sqrt("source_size") * expr("1 - 2 * int(source = 'minus')")
    plan_df = SourceMixer(weight, word_count(), budget=0.6).plan(docs)
    assert collect_by_key(plan_df, "source", "target") == {
        "a": 6,
        "b": 12,
        "minus": 0,
        None: 0,
    }


def test_plan_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", "x"),
        (1, "c\td", "x"),
        (1, "c\td", "x"),
        (2, None, "x"),
        (3, "", "void"),
    ]
    rows += [(4, "unwanted", "other"), (5, "w " * 500_000, None)]
    ids, texts, sources = zip(*rows)
    mixer = SourceMixer(
        weights_by_name({"x": 1, "void": 1, None: 1}), word_count(), budget=5
    )
    plan_df = mixer.plan(documents(spark, texts, ids, sources)).select(
        "doc_id", "size", "copies"
    )
    expected = [(None, 2, 2), (1, 2, 2), (1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 1, 0)]
    assert plan_df.orderBy("doc_id").collect() == [*expected, (5, 500_000, 2)]
