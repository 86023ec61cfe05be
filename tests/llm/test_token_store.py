"""Tests for lossless round trips through the token store and its plane files."""

import struct
import zlib
from itertools import accumulate, chain
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from gridmatch.llm import bpe
from gridmatch.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from gridmatch.llm.token_store import to_arrow_uri, read_token_store, write_token_store
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def _file(ids, layout) -> bytes:
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    for batch in np.array_split(np.array(ids, np.int32), 3):
        writer.append(batch)
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(("id_bytes", "count"), [(2, 1003), (3, 200), (4, 1)])
def test_range_reads_return_written_ids(plane_bits, id_bytes, count):
    rng = np.random.default_rng(0)
    ids = rng.integers(min(256**id_bytes, 2**31), size=count)
    reader = PlaneReader(
        pa.BufferReader(_file(ids, PlaneLayout(100, id_bytes, plane_bits)))
    )
    for first, last in [(0, count - 1), *np.sort(rng.integers(count, size=(30, 2)))]:
        assert list(reader.read(first, last + 1 - first)) == list(ids[first : last + 1])
    with pytest.raises(IndexError):
        reader.read(1, count)


def test_file_layout_matches_format_spec():
    data = _file([0x0102, 0x0304, 0x0506], PlaneLayout(chunk_ids=2))
    assert struct.unpack("<QIBB8s", data[-22:]) == (3, 2, 2, 8, b"IDPLANE1")
    offsets = struct.unpack("<5Q", data[-62:-22])
    planes = [
        zstandard.decompress(data[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert planes == [b"\2\4", b"\1\3", b"\6", b"\5"]


def test_range_read_issues_one_read_per_overlapping_chunk():
    mock_file = Mock(
        wraps=pa.BufferReader(_file(range(1000), PlaneLayout(100, plane_bits=1)))
    )
    reader = PlaneReader(mock_file)
    mock_file.reset_mock()
    assert list(reader.read(250, 100)) == list(range(250, 350))
    assert mock_file.read_at.call_count == 2


def test_to_arrow_uri_converts_s3a_scheme_to_s3():
    assert to_arrow_uri("s3a://bucket/s3a:/planes") == "s3://bucket/s3a:/planes"
    assert to_arrow_uri("hdfs://host:8020/planes") == "hdfs://host:8020/planes"


def test_rejects_out_of_range_id_and_truncated_file():
    with pytest.raises(ValueError, match="2 bytes"):
        _file([65536], PlaneLayout())
    with pytest.raises(ValueError, match="finished"):
        PlaneReader(pa.BufferReader(_file([1], PlaneLayout())[:-1]))


def test_stores_edge_case_rows_in_doc_id_order(spark, vocabulary, ids_of, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 300_000),
        *map(prose, range(40)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(-5, len(texts) - 8), 2**40, 2**40, None]
    docs = add_conflicting_columns(
        documents(spark, texts[::-1], ids[::-1]), "tie", "file"
    )
    path = tmp_path / "a store"
    encoder = bpe.library_encoder(vocabulary)
    write_token_store(
        docs, str(path), encoder, end_id=0, layout=PlaneLayout(chunk_ids=1000)
    )

    token_lists = [[*ids_of(text), 0] for text in texts]
    starts = accumulate(map(len, token_lists), initial=0)
    checksums = [
        zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)) for tokens in token_lists
    ]
    readers = [
        PlaneReader(pa.OSFile(str(file))) for file in sorted(path.glob("planes/*"))
    ]
    assert len(readers) > 1
    assert np.concatenate([r.read(0, r.count) for r in readers]).tolist() == list(
        chain(*token_lists)
    )

    # Simulate a partial file left behind by a failed task attempt.
    (path / "planes" / "000000000-99999.ids").write_bytes(b"half")
    stored_rows = (
        read_token_store(spark, str(path)).toArrow().sort_by("start").to_pylist()
    )
    assert [tuple(row.values()) for row in stored_rows] == list(
        zip(ids, starts, token_lists, checksums)
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(path), encoder, end_id=0)
