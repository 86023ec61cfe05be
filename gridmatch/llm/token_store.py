"""Store a tokenized corpus as binary files that support random access during training.

A store is a directory with three parts:

``planes``     token ids of all documents by ascending ``doc_id``, in the ``plane_files`` format
``documents``  Parquet: each document's ``file``, its ``offset`` in that file and its ``n_tokens``
``files``      Parquet: each file's corpus-wide ``first_token`` offset; written last

Each task attempt writes its own file, and Spark commits the index rows of only one attempt, so
orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, xxhash64

from gridmatch.llm.arrays import unflatten_lists, lengths_to_offsets, flatten_lists
from gridmatch.llm.frames import BATCH_BYTES, use_small_batches, sanitized_text
from gridmatch.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from gridmatch.sources import files

_DOCUMENTS_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_FILES_SCHEMA = "file string, first_token bigint"
_TOKENS_SCHEMA = "doc_id bigint, start bigint, token_ids array<int>, ids_crc32 bigint"

Encoder = Callable[[pa.Array], pa.ListArray]


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids by ascending ``doc_id``.

    Texts are range-partitioned in a single shuffle, and each is encoded once, by the task that
    writes it. A null or empty text is stored as just the end id, and a long text spans as many
    chunks as needed. Rows with duplicate ids are all stored, in a deterministic order; null ids
    sort last. Other columns are ignored. Empty input produces an empty store.

    :param path: a new directory on a file system accessible to both Spark and ``pyarrow.fs``.
    :param encoder: converts a batch of texts to lists of token ids; ``bpe`` provides two encoders.
    """
    spark = docs.sparkSession
    files.raise_if_exists(spark, path)
    use_small_batches(spark)
    sort_keys = asc_nulls_last("doc_id"), "tie"
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text().alias("text"))
    )
    write_partition = partial(
        _write_file, _resolve_planes_uri(spark, path), encoder, end_id, layout
    )
    documents = files.keep(
        sorted_docs.mapInArrow(write_partition, _DOCUMENTS_SCHEMA), f"{path}/documents"
    )
    file_totals = documents.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    first_token = F.sum("total").over(Window.orderBy("file")) - col("total")
    file_totals.select("file", first_token.alias("first_token")).write.parquet(
        f"{path}/files"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus-wide token offset) and ``token_ids`` per document.

    ``ids_crc32`` is the checksum of the ids that were read, as little-endian 32-bit integers. It
    is independent of the layout, so it can be used to compare stores and their copies.
    """
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    # Small enough to broadcast: there is only one file per write task.
    file_offsets = broadcast(spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/files"))
    index = documents.join(file_offsets, "file").withColumn(
        "start", expr("first_token + offset")
    )
    return index.mapInArrow(
        partial(_read_documents, _resolve_planes_uri(spark, path)), _TOKENS_SCHEMA
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI for ``pyarrow.fs``, which uses a different scheme for S3."""
    return re.sub("^s3[an]:", "s3:", uri)


def _resolve_planes_uri(spark: SparkSession, path: str) -> str:
    """Return the ``planes`` URI, failing before any shuffle if Arrow lacks its file system."""
    uri = to_arrow_uri(files.get_qualified_uri(spark, f"{path}/planes"))
    FileSystem.from_uri(uri)
    return uri


def _write_file(
    uri: str,
    encoder: Encoder,
    end_id: int,
    layout: PlaneLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task_context = TaskContext.get()
    file_name = f"{task_context.partitionId():09d}-{task_context.taskAttemptId()}.ids"
    filesystem, directory = FileSystem.from_uri(uri)
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(f"{directory}/{file_name}") as file:
        writer = PlaneWriter(file, layout)
        for batch in chain([first_batch], batches):
            token_ids, list_offsets = flatten_lists(encoder(batch["text"]))
            token_counts = np.diff(list_offsets) + 1
            doc_offsets = writer.count + lengths_to_offsets(token_counts)[:-1]
            writer.append(np.insert(token_ids, list_offsets[1:], end_id))
            columns = [
                batch["doc_id"],
                pa.repeat(file_name, len(batch)),
                doc_offsets,
                token_counts,
            ]
            yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
        writer.finish()


def _read_documents(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = FileSystem.from_uri(uri)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with filesystem.open_input_file(f"{directory}/{file_name}") as file:
            reader = PlaneReader(file)
            for _, batch_entries in groupby(
                file_entries, lambda entry: 4 * entry["offset"] // BATCH_BYTES
            ):
                yield _read_batch(reader, list(batch_entries))


def _read_batch(reader: PlaneReader, entries: list[dict]) -> pa.RecordBatch:
    ids_per_doc = [reader.read(entry["offset"], entry["n_tokens"]) for entry in entries]
    token_lists = unflatten_lists(
        np.concatenate(ids_per_doc),
        lengths_to_offsets([len(ids) for ids in ids_per_doc]),
    )
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64()})
    checksums = pa.array(
        [zlib.crc32(ids.astype("<u4")) for ids in ids_per_doc], pa.int64()
    )
    index_batch = pa.RecordBatch.from_pylist(entries, schema)
    return index_batch.append_column("token_ids", token_lists).append_column(
        "ids_crc32", checksums
    )
