"""Input table definitions and schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_LOCATION_TYPE = "struct<lat:double,lon:double>"

# Source types accepted in place of each declared type because they can be cast losslessly.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float"},
    "timestamp": {"timestamp_ntz", "date"},
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


@dataclass(frozen=True)
class TableSchema:
    """A named set of columns with their Spark SQL types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
        return spark.read.parquet(f"{data_dir}/{self.name}.parquet")

    def check(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the declared types, or raise :class:`SchemaError` listing every mismatch.

        Extra columns are allowed and preserved.
        """
        actual_types = dict(rows.dtypes)
        errors, casts = [], {}
        for name, expected_type in self.columns.items():
            if name not in actual_types:
                errors.append(f"{name} is missing")
            elif actual_types[name] in _COMPATIBLE_TYPES.get(expected_type, ()):
                casts[name] = col(name).cast(expected_type)
            elif actual_types[name] != expected_type:
                errors.append(
                    f"{name} is {actual_types[name]}, expected {expected_type}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return rows.withColumns(casts) if casts else rows


STORE_COLUMNS = {
    "name": "string",
    "city_code": "string",
    "city_name": "string",
    "address": "string",
    "brand_id": "int",
    "store_type_id": "int",
    "location": "string",
    "status": "int",
    "create_time": "timestamp",
    "update_time": "timestamp",
    "state": "int",
    "on_date": "timestamp",
    "off_date": "timestamp",
}

# Corner columns of the typed and text-form grid tables, in ring order.
TYPED_CORNERS = ("down_left", "down_right", "up_right", "up_left")
TEXT_CORNERS = ("left_down", "right_down", "right_up", "left_up")
TEXT_SHAPE_COLUMNS = dict.fromkeys(("center", *TEXT_CORNERS), "string")

POIS = TableSchema(
    "pois",
    {
        "poi_id": "bigint",
        "address": "string",
        "location": _LOCATION_TYPE,
        "district_code": "int",
    },
)
POI_GRIDS = TableSchema(
    "poi_grids",
    {
        "grid_code": "string",
        **dict.fromkeys((*TYPED_CORNERS, "center"), _LOCATION_TYPE),
        "district_code": "int",
    },
)
STORE_LISTINGS = TableSchema("stores", STORE_COLUMNS)
STORES = TableSchema("stores", {"store_id": "bigint", **STORE_COLUMNS})
STORE_GRIDS = TableSchema("store_grids", {"grid_code": "string", **TEXT_SHAPE_COLUMNS})
STORE_UPDATES = TableSchema(
    "store_updates",
    {
        "update_id": "bigint",
        "store_id": "bigint",
        "deleted": "boolean",
        **STORE_COLUMNS,
        "received_time": "timestamp",
    },
)
GRID_UPDATES = TableSchema(
    "grid_updates",
    {
        "revision_id": "bigint",
        "grid_code": "string",
        "retired": "boolean",
        **TEXT_SHAPE_COLUMNS,
        "valid_from": "timestamp",
    },
)
RAW_POINTS = TableSchema(
    "raw_points",
    {
        "point_id": "bigint",
        "device_id": "bigint",
        "x": "double",
        "y": "double",
        "area_hash": "string",
        "event_time": "timestamp",
        "received_time": "timestamp",
    },
)
POI_LINES = TableSchema(
    "poi_lines", {"line_id": "bigint", "file_name": "string", "line": "string"}
)
TRADE_ZONES = TableSchema(
    "trade_zones",
    {"zone_id": "bigint", "store_id": "bigint", "ring": f"array<{_LOCATION_TYPE}>"},
)


def read(spark: SparkSession, data_dir: str, *tables: TableSchema) -> list[DataFrame]:
    """Read the given tables from ``data_dir`` and return them in the same order."""
    return [table.read(spark, data_dir) for table in tables]
