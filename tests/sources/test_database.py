"""Tests for JDBC reads, using an in-memory Derby database visible only to this process."""

import uuid

import pytest

from gridmatch.cli import main
from gridmatch.sources.tables import STORE_GRIDS, STORES
from tests.support.frames import frame, square_ring, text_grid


@pytest.fixture(scope="module")
def url(spark):
    java_system = spark._jvm.java.lang.System
    java_system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    stores = [
        {"store_id": 1, "name": "", "location": "42.605,-5.603"},
        {"store_id": 2, "name": None, "location": " 42.605 , -5.603"},
        {"store_id": 3, "name": "Elsewhere", "location": "1,1"},
    ]
    frame(spark, STORES.ddl, stores).write.jdbc(url, STORES.name)
    grids = frame(spark, STORE_GRIDS.ddl, [text_grid("G", square_ring(42, -6, 1))])
    grids.write.option("createTableColumnTypes", "grid_code VARCHAR(9)").jdbc(
        url, STORE_GRIDS.name
    )
    return url


def test_match_database_command_previews_tables_and_writes_matches(
    spark, url, tmp_path, capsys
):
    main(
        [
            "match-database",
            "--url",
            url,
            "--precision",
            "5",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    preview = capsys.readouterr().out
    assert "Elsewhere" in preview and "left_down" in preview
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == [
        (1, "", "42.605,-5.603", "ezs42", "G"),
        (2, None, " 42.605 , -5.603", "ezs42", "G"),
    ]
