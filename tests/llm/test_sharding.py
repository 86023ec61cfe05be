"""Tests for shard bin packing, using sequential best-fit decreasing as the reference."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from gridmatch.llm.best_fit import OpenBinTree, best_fit_decreasing, find_tight_capacity
from gridmatch.llm.sharding import assign_shards, shard_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support.frames import frame


def _pack_sequentially(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


@pytest.mark.parametrize("seed", range(20))
def test_run_length_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1) * 5) for _ in range(rng.randint(0, 300))]
    bins = {}
    for run in best_fit_decreasing(Counter(sizes), 100):
        bins.setdefault(run.bin, []).extend([run.size] * run.count)
    assert list(bins.values()) == _pack_sequentially(sizes, 100)

    capacity = find_tight_capacity(Counter(sizes), 8)
    assert len(_pack_sequentially(sizes, capacity)) <= 8
    assert len(sizes) <= 8 or len(_pack_sequentially(sizes, capacity - 1)) > 8


def test_open_bin_tree_stays_balanced():
    tree = OpenBinTree()
    for bin_id in range(2000):
        tree.put(bin_id // 2, bin_id)
    assert [tree.take_tightest(300)[1] for _ in range(1400)] == list(range(600, 2000))
    assert tree.take_tightest(300) is None and tree.height <= 13


def test_packs_groups_into_fixed_capacity_shards(either_spark):
    rng = random.Random(0)
    rows = [(i, rng.choice([None, *range(200)]), rng.randint(1, 9)) for i in range(600)]
    df = frame(either_spark, "id int, host int, bytes int", rows)
    df = add_conflicting_columns(df, "shard", "slot", "rank", "`order`")
    sharded_pdf = assign_shards(
        df, col("host"), col("bytes"), col("id"), capacity=90
    ).toPandas()

    sizes = sharded_pdf.groupby(["shard", "host"], dropna=False)["bytes"].sum()
    assert len(sizes) == sharded_pdf["host"].nunique(dropna=False)
    shards = [
        sorted(group_sizes, reverse=True) for _, group_sizes in sizes.groupby("shard")
    ]
    assert shards == _pack_sequentially(list(sizes), 90)
    assert (sharded_pdf["slot"] == sharded_pdf.groupby("shard")["id"].rank() - 1).all()
    assert set(sharded_pdf["rank"]) == {"mine"}


def test_handles_skewed_key_and_many_equal_sized_groups(spark):
    df = spark.range(21_000, numPartitions=4)
    sharded_df = assign_shards(
        df, expr("if(id % 3 = 0, 0, id)"), lit(1), col("id"), shards=8
    )
    slot_stats = (
        sharded_df.groupBy("shard").agg(count_distinct("slot"), F.max("slot")).collect()
    )
    assert sorted(slot_stats) == [
        (0, 7000, 6999),
        *((shard, 2000, 1999) for shard in range(1, 8)),
    ]


def test_balances_shards_and_colocates_duplicates(spark):
    texts = [prose(n % 300, 10 + n % 300) for n in range(400)] + [
        *EDGE_CASE_TEXTS,
        prose(0, 100_000),
    ]
    ids = [None, 2, *range(2, len(texts))]
    manifest_df = shard_documents(
        add_conflicting_columns(documents(spark, texts, ids)), shards=8
    )
    manifest_pdf = manifest_df.toPandas()

    encoded = [(text or "").encode() for text in texts]
    expected = Counter((len(text) + 1, zlib.crc32(text)) for text in encoded)
    assert Counter(zip(manifest_pdf["size"], manifest_pdf["text_crc32"])) == expected
    assert (manifest_pdf.groupby("text_crc32")["shard"].nunique() == 1).all()
    largest_size, *other_sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert (
        largest_size == len(encoded[-1]) + 1
        and len(other_sizes) == 7
        and max(other_sizes) < 1.01 * min(other_sizes)
    )
    for _, slots in manifest_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_of_shards_or_capacity(spark, limits):
    with pytest.raises(ValueError, match="either"):
        shard_documents(documents(spark, []), **limits)
