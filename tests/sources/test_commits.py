import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gridmatch.sources import commits, files
from gridmatch.sources.commits import CommittedTable
from tests.support.frames import frame

KEY_VALUE_DDL = "key int, value string"


def _commit_rows(spark, table, rows, number=None):
    return table.commit(lambda: frame(spark, KEY_VALUE_DDL, rows), number)


def _rows(table, only=None):
    return sorted(map(tuple, table.read(only).collect()))


def test_commits_append_and_are_idempotent(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL)
    assert _rows(table) == []
    assert _commit_rows(spark, table, [(1, "a")]) == 0
    assert _commit_rows(spark, table, [(1, "b")]) == 1
    _commit_rows(spark, table, [(1, "again")], number=1)
    assert _rows(table) == [(1, "a"), (1, "b")]


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "FOLDERS_PER_LEVEL", 3)
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL, key=["key"])
    _commit_rows(spark, table, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    _commit_rows(spark, table, [(1, "e"), (2, "f")])
    _commit_rows(spark, table, [(2, "g"), (2, "h")])
    assert list(tmp_path.glob("changes/commit=2/attempt=0-*"))
    assert _rows(table) == [(1, "e"), (2, "g"), (2, "h"), (3, "d")]
    _commit_rows(spark, table, [(3, "i")])
    assert _rows(table) == [(1, "e"), (2, "g"), (2, "h"), (3, "i")]


def test_failed_or_partial_commit_is_never_read(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL, key=["key"])
    _commit_rows(spark, table, [(1, "kept")])
    failing_df = spark.range(8).selectExpr(
        "id AS key", "string(raise_error('stop')) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        table.commit(lambda: failing_df)
    _commit_rows(spark, table, [(1, "half")])
    next(tmp_path.glob("changes/commit=1/*/_SUCCESS")).unlink()
    assert _rows(table) == [(1, "kept")]
    assert _commit_rows(spark, table, [(1, "redone")]) == 1
    assert _rows(table) == [(1, "redone")]


def test_filtered_read_prunes_partitions(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL, partition_by="key")
    _commit_rows(spark, table, [(1, "a"), (2, "b")])
    # Deliberately corrupt a file in the partition that should be pruned, so opening it fails the read.
    next(tmp_path.glob("changes/*/*/key=2/*.parquet")).write_text("not Parquet")
    assert _rows(table, only=frame(spark, "key int", [(1,), (3,)])) == [(1, "a")]
    assert _rows(table, only=frame(spark, "key int", [])) == []


def test_filtered_read_pushes_down_bucket_predicate(spark, tmp_path, capsys):
    table = CommittedTable(
        spark, str(tmp_path), KEY_VALUE_DDL, key=["key"], bucket_by="key"
    )
    _commit_rows(spark, table, [(key, "old") for key in range(500)])
    _commit_rows(spark, table, [(7, "new")])
    keys_df = frame(spark, "key int", [(7,), (8,)])
    assert _rows(table, keys_df) == [(7, "new"), (8, "old")]
    table.read(keys_df).explain("formatted")
    assert "In(_bucket" in capsys.readouterr().out
    for file in tmp_path.rglob("*.parquet"):
        buckets = pq.ParquetFile(file).read()["_bucket"].to_pylist()
        assert buckets == sorted(buckets)


def test_compaction_limits_directories_listed_and_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "FOLDERS_PER_LEVEL", 3)
    table = CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL)
    for number in range(31):
        with monkeypatch.context() as patch:
            if number == 8:
                patch.setattr(table, "_compact", lambda: None)
            _commit_rows(spark, table, [(number, "")])

    listed_dirs, original_find = set(), files.find
    monkeypatch.setattr(
        files, "find", lambda *args: listed_dirs.add(args[1]) or original_find(*args)
    )
    assert _rows(table) == [(number, "") for number in range(31)]
    assert sorted(directory[-2:] for directory in listed_dirs) == [
        "26",
        "29",
        "30",
        "31",
    ]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 3
    assert table.rows_of(26).collect() == [(26, "")]
    assert CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL).next_number() == 31


def test_rejects_gap_in_commit_numbers(spark, tmp_path):
    with pytest.raises(ValueError, match="before commit 0"):
        _commit_rows(
            spark, CommittedTable(spark, str(tmp_path), KEY_VALUE_DDL), [], number=1
        )
