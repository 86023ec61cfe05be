"""Build the geohash lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    max_by,
    sort_array,
    struct,
)

from gridmatch.functions import geohash, rings, wkt
from gridmatch.operators.validity import get_simple_grids
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.session import get_shuffle_partitions
from gridmatch.sources import layers
from gridmatch.sources.tables import STORES


def _aggregate_by_geohash(
    df: DataFrame, position_column: str, precision: int, **aggregates: Column
) -> DataFrame:
    cell = geohash.cell_of(position_column, precision).alias("cell")
    grouped = df.where(col(position_column).isNotNull()).groupBy(cell)
    aggregated = grouped.agg(*(value.alias(name) for name, value in aggregates.items()))
    return aggregated.select(
        geohash.text_of("cell", precision).alias("geohash"), *aggregates
    )


def store_lookup(
    stores: DataFrame,
    precision: int = DEFAULT_PRECISION,
    last_by: Sequence[str] = (),
    *,
    lon_first: bool = False,
) -> DataFrame:
    """Return the full row of the last store in each geohash, along with the store count.

    :param last_by: ordering columns that determine the last store; ties are broken by store id.
    """
    entries = _aggregate_by_geohash(
        layers.parse_store_positions(stores, lon_first=lon_first),
        "position",
        precision,
        store=max_by(struct(*STORES.columns), struct(*last_by, "store_id")),
        store_count=count("*"),
    )
    return entries.select("geohash", "store.*", "store_count")


def grid_lookup(
    grids: DataFrame, precision: int = DEFAULT_PRECISION, *, lon_first: bool = False
) -> DataFrame:
    """Group simple grids by centroid geohash, returning the maximum grid code and grid count."""
    return _aggregate_by_geohash(
        get_simple_grids(layers.distinct_grids(grids, lon_first=lon_first)),
        "centroid",
        precision,
        grid_code=F.max("grid_code"),
        grid_count=count("*"),
    )


def grid_buckets(
    grids: DataFrame, precision: int = DEFAULT_PRECISION, *, lon_first: bool = False
) -> DataFrame:
    """Collect the codes and polygons of usable grids by the geohash of their declared centre."""
    grid_entry = struct(
        "grid_code", wkt.polygon_text(wkt.closed.sql("ring")).alias("polygon")
    )
    buckets = _aggregate_by_geohash(
        layers.filter_usable_shapes(layers.distinct_grids(grids, lon_first=lon_first)),
        "center",
        precision,
        members=sort_array(collect_list(grid_entry)),
        grid_count=count("*"),
    )
    return buckets.selectExpr(
        "geohash",
        "members.grid_code AS grid_codes",
        "members.polygon AS polygons",
        "grid_count",
    )


def cover_index(
    grids: DataFrame, precision: int = DEFAULT_PRECISION, *, lon_first: bool = False
) -> DataFrame:
    """Index each usable grid by every geohash that its bounding box intersects.

    Unlike a lookup by centre, joining points to this index on geohash finds every grid that
    contains them. ``is_center_cell`` flags the one entry that a lookup by centre would have.
    """
    shapes = layers.filter_usable_shapes(
        layers.distinct_grids(grids, lon_first=lon_first)
    )
    cell_rows = shapes.withColumns(rings.bbox_columns("ring")).select(
        "grid_code",
        "min_lon",
        "max_lon",
        geohash.cell_of("center", precision).alias("center_cell"),
        explode(geohash.indexes_between("min_lat", "max_lat", "lat", precision)).alias(
            "row"
        ),
    )
    # Repartition to avoid skew from very large grids. The partition count is explicit because Spark
    # would otherwise coalesce partitions that look small before the explode.
    repartitioned = cell_rows.repartition(
        get_shuffle_partitions(grids.sparkSession), "grid_code", "row"
    )
    lon_indexes = geohash.indexes_between("min_lon", "max_lon", "lon", precision)
    cells = repartitioned.withColumn("column", explode(lon_indexes))
    cell_sql = geohash.cell_at.sql("row", "`column`")
    return cells.select(
        geohash.text_of(cell_sql, precision).alias("geohash"),
        "grid_code",
        expr(f"{cell_sql} <=> center_cell AS is_center_cell"),
    )
