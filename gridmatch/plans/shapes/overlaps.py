"""Overlap shares between shapes. Only simple polygons are included, and areas are planar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.operators.overlap import compute_overlap_shares
from gridmatch.operators.validity import get_simple_grids, get_simple_zones
from gridmatch.sources import layers

# Intersections below this fraction of the smaller shape are ignored as slivers.
MIN_OVERLAP_SHARE = 0.001


def _get_simple_rings(grids: DataFrame) -> DataFrame:
    return get_simple_grids(layers.distinct_grids(grids).select("grid_code", "ring"))


def find_overlapping_grids(
    grids: DataFrame, min_share: float = MIN_OVERLAP_SHARE
) -> DataFrame:
    """Find overlapping grid pairs within a layer, with the intersection's share of each grid."""
    pairs = compute_overlap_shares(_get_simple_rings(grids), None, min_share)
    return pairs.toDF("grid_a", "grid_b", "share_a", "share_b")


def build_crosswalk(
    poi_grids: DataFrame, store_grids: DataFrame, min_share: float = MIN_OVERLAP_SHARE
) -> DataFrame:
    """Compute area weights for reallocating per-grid metrics from one layer to the other."""
    pairs = compute_overlap_shares(
        _get_simple_rings(poi_grids), _get_simple_rings(store_grids), min_share
    )
    return pairs.toDF(
        "poi_grid_code", "store_grid_code", "poi_grid_share", "store_grid_share"
    )


def compute_zone_coverage(
    zones: DataFrame, grids: DataFrame, min_share: float = MIN_OVERLAP_SHARE
) -> DataFrame:
    """Return overlapping zone-grid pairs, with the intersection's share of the grid and zone."""
    simple_zones = get_simple_zones(
        layers.parse_zone_shapes(zones).select("zone_id", "ring")
    )
    pairs = compute_overlap_shares(simple_zones, _get_simple_rings(grids), min_share)
    coverage = pairs.toDF("zone_id", "grid_code", "zone_share", "grid_share")
    return coverage.select("zone_id", "grid_code", "grid_share", "zone_share")
