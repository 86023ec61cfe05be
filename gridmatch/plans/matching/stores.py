"""Match stores to the grids that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gridmatch.functions import rings
from gridmatch.operators.containment import GridIndex, GridAssignmentIndex
from gridmatch.plans.homes import DEFAULT_PRECISION, NO_GRID, grid_code_or_default
from gridmatch.plans.matching.first_match import SearchStrategy, with_first_match
from gridmatch.sources import layers
from gridmatch.sources.tables import STORE_LISTINGS, SchemaError


def enrich_stores(
    stores: DataFrame,
    grids: DataFrame,
    strategy: SearchStrategy = SearchStrategy.COMPLETE,
    precision: int = DEFAULT_PRECISION,
    *,
    unmatched_value: str | None = NO_GRID,
    lon_first: bool = False,
) -> DataFrame:
    """Add the code of each store's first matching grid, or ``unmatched_value`` if there is none.

    No store id is required, and duplicate rows are preserved. Extra columns are passed through,
    but the name ``position`` is reserved.

    :param lon_first: whether locations in both tables are formatted as ``"lon,lat"``.
    """
    shapes = layers.parse_grid_shapes(grids, lon_first=lon_first)
    matched = with_first_match(
        _with_store_position(stores, lon_first), shapes, strategy, precision
    )
    return matched.drop("position").withColumn(
        "grid_code", grid_code_or_default(unmatched_value)
    )


def enrich_from_index(
    stores: DataFrame,
    grid_index: GridAssignmentIndex,
    *,
    unmatched_value: str | None = NO_GRID,
    lon_first: bool = False,
) -> DataFrame:
    """Like :func:`enrich_stores`, but use an index already built or loaded from a lookup table."""
    matched = grid_index.assign(_with_store_position(stores, lon_first))
    return matched.drop("position").withColumn(
        "grid_code", grid_code_or_default(unmatched_value)
    )


def _with_store_position(stores: DataFrame, lon_first: bool) -> DataFrame:
    listings = STORE_LISTINGS.check(stores).drop("grid_code")
    if "position" in listings.columns:
        raise SchemaError(
            f"{STORE_LISTINGS.name}: the column name position is reserved"
        )
    return layers.with_parsed_location(listings, lon_first=lon_first)


def relate_stores_to_grids(stores: DataFrame, grids: DataFrame) -> DataFrame:
    """Classify each store as inside, on or outside each grid whose bounding box contains it."""
    grid_index = GridIndex(layers.distinct_grids(grids).select("grid_code", "ring"))
    relation = (
        when(col("side") == rings.INSIDE, "inside")
        .when(col("side") == rings.OUTSIDE, "outside")
        .otherwise("boundary")
    )
    pairs = grid_index.sides(layers.parse_store_positions(stores))
    return pairs.select("store_id", "grid_code", relation.alias("relation"))
