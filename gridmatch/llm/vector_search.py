"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a DataFrame with one row per block of a few thousand vectors. Queries are also grouped
into blocks, and each pair of query block and index block is processed by exactly one task. Nothing
is broadcast or collected, so both sides can be arbitrarily large.

Input vectors have ``vec_id`` and ``embedding`` columns; other columns are ignored. Each component
``x`` is quantised to ``floor(scale * x)`` and clipped to 61 bits. A row is dropped if its id or
vector is null, or if any component is null or not finite.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridmatch.llm.arrays import unflatten_lists
from gridmatch.llm.bit_slices import BitSlicedBlock
from gridmatch.llm.frames import use_small_batches
from gridmatch.operators.frames import top_n_per_group
from gridmatch.session import materialize_with_metrics, get_shuffle_partitions

_INDEX_SCHEMA = (
    "ids array<bigint>, lows array<bigint>, shape array<bigint>, slices array<bigint>"
)
_QUERIES_SCHEMA = "query_ids array<bigint>, weights array<bigint>"
_MAX_COMPONENT = 2.0**61
_QUERIES_PER_BLOCK = 1024
_QUERY_BLOCKS_PER_BUCKET = 16

Batches = Iterable[pa.RecordBatch]


def build_index(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Build a bit-sliced index of the vectors without a shuffle. It can be stored as Parquet."""
    return _prepare_vectors(vectors).mapInArrow(
        partial(_build_index_blocks, scale), _INDEX_SCHEMA
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, scale: float = 256
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of each query's top ``k``.

    Ties are broken by the smaller id, and candidates with the query's own id are excluded.
    Duplicate queries are deduplicated, but duplicate candidates are not. Vectors of different
    lengths are scored on their shared components. Scores saturate at the 64-bit limit. If either
    input is empty, the result is empty.
    """
    query_blocks = (
        _prepare_vectors(queries)
        .distinct()
        .mapInArrow(partial(_build_query_blocks, scale), _QUERIES_SCHEMA)
    )
    candidates = _cross_join_blocks(index, query_blocks).mapInArrow(
        partial(_search_tiles, k), "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_n_per_group(candidates, ["query_id"], "score DESC, vec_id", k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    use_small_batches(vectors.sparkSession)
    columns = col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    return vectors.select(*columns).dropna()


def _cross_join_blocks(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Cross join by hashing each side into buckets and replicating it across the other side's."""
    n_partitions = get_shuffle_partitions(index.sparkSession)
    index, n_index_blocks = materialize_with_metrics(index, "count(*)")
    queries, n_query_blocks = materialize_with_metrics(queries, "count(*)")
    buckets_for_parallelism = min(
        n_query_blocks, n_partitions // max(n_index_blocks, 1)
    )
    n_query_buckets = max(
        -(-n_query_blocks // _QUERY_BLOCKS_PER_BUCKET), buckets_for_parallelism, 1
    )
    n_index_buckets = max(min(n_index_blocks, 4 * n_partitions // n_query_buckets), 1)

    def bucket_and_replicate(
        blocks: DataFrame, own_spec: tuple[str, int], other_spec: tuple[str, int]
    ) -> DataFrame:
        bucket_expr = f"pmod(hash({blocks.columns[0]}), {own_spec[1]}) AS {own_spec[0]}"
        replicate_expr = f"explode(sequence(0, {other_spec[1] - 1})) AS {other_spec[0]}"
        return blocks.selectExpr("*", bucket_expr, replicate_expr).repartition(
            n_partitions, "index_lane", "query_lane"
        )

    bucket_specs = ("index_lane", n_index_buckets), ("query_lane", n_query_buckets)
    bucketed_queries = bucket_and_replicate(queries, *reversed(bucket_specs)).hint(
        "merge"
    )
    return bucket_and_replicate(index, *bucket_specs).join(
        bucketed_queries, ["index_lane", "query_lane"]
    )


def _quantise_vectors(
    scale: float, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and quantised vectors of valid rows, grouped by batch and vector length."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            values = rows["embedding"].flatten().to_numpy(zero_copy_only=False)
            values = values.reshape(len(rows), length)
            if (is_valid := np.isfinite(values).all(axis=1)).any():
                scaled = np.clip(
                    np.floor(scale * values[is_valid]), -_MAX_COMPONENT, _MAX_COMPONENT
                )
                yield rows["vec_id"].to_numpy()[is_valid], scaled.astype(np.int64)


def _to_single_row_batch(**arrays: np.ndarray) -> pa.RecordBatch:
    columns = [
        unflatten_lists(a.ravel().view(np.int64), np.array([0, a.size]))
        for a in arrays.values()
    ]
    return pa.record_batch(columns, list(arrays))


def _build_index_blocks(scale: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _quantise_vectors(scale, batches):
        block = BitSlicedBlock.of(ids, vectors)
        shape = np.array(block.slices.shape)
        yield _to_single_row_batch(
            ids=block.ids, lows=block.lows, shape=shape, slices=block.slices
        )


def _build_query_blocks(scale: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _quantise_vectors(scale, batches):
        for start in range(0, len(ids), _QUERIES_PER_BLOCK):
            block_slice = slice(start, start + _QUERIES_PER_BLOCK)
            yield _to_single_row_batch(
                query_ids=ids[block_slice], weights=vectors[block_slice]
            )


def _search_tiles(k: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    column_names = "ids", "lows", "shape", "slices", "query_ids", "weights"
    for batch in batches:
        for tile in zip(*batch.select(column_names).columns):
            ids, lows, shape, slices, query_ids, weights = (
                a.values.to_numpy() for a in tile
            )
            block = BitSlicedBlock(ids, lows, slices.view(np.uint64).reshape(shape))
            top_k = block.top(query_ids, weights.reshape(len(query_ids), -1), k)
            yield pa.record_batch(top_k, ["query_id", "vec_id", "score"])
