"""Builders for small DataFrames and data directories. Columns omitted from a row are null."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmatch.sources import tables

ALL_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.TableSchema)
]


def _to_arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from rows given as tuples or dictionaries."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows))


def write_parquet_file(path: Path, table: tables.TableSchema, rows) -> None:
    """Write a single Parquet file, creating its parent directory if needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.ddl, rows), path)


def write_tables(data_dir: Path, **rows) -> str:
    """Write every table to a data directory. Tables not given in ``rows`` are written empty."""
    for table in ALL_TABLES:
        write_parquet_file(
            data_dir / f"{table.name}.parquet", table, rows.get(table.name, [])
        )
    return str(data_dir)


def new_session_without_broadcast(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so joins take the large-table path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dictionary. The key must be unique."""
    collected = rows.select(key, *columns).collect()
    result = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(result) == len(collected), f"{key} is not unique"
    return result


def square_ring(lat: float, lon: float, side: float) -> list[tuple[float, float]]:
    """Return the ring of a square with its south-west corner at ``(lat, lon)``."""
    return [(lat, lon), (lat, lon + side), (lat + side, lon + side), (lat + side, lon)]


def typed_grid(code: str, ring, district: int | None = None, center=None) -> dict:
    """Build a row for a grid table with typed coordinates."""
    corners = dict(zip(tables.TYPED_CORNERS, ring))
    return {"grid_code": code, **corners, "center": center, "district_code": district}


def location_text(position) -> str | None:
    """Format a position as ``lat,lon``, passing ``None`` through."""
    return position and f"{position[0]},{position[1]}"


def text_grid(code: str, ring, center=None) -> dict:
    """Build a row for a grid table with ``lat,lon`` string coordinates."""
    corners = dict(zip(tables.TEXT_CORNERS, map(location_text, ring)))
    return {"grid_code": code, **corners, "center": location_text(center)}
