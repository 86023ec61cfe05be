"""Match trade zone polygons to the POIs they contain and check them against their stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridmatch.functions.sql import register_spatial_functions
from gridmatch.operators.containment import ZoneIndex
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.sources import layers
from gridmatch.sources.tables import STORES, TRADE_ZONES

_ZONE_STORE_CHECK_SQL = """
    WITH areas AS (SELECT zone_id, store_id, st_makePolygon(ring) AS polygon FROM {zones}),
         places AS (SELECT store_id, st_pointFromLocation(location) AS point FROM {stores})
    SELECT zone_id,
           areas.store_id,
           st_asText(point) AS store_point,
           st_contains(polygon, point) AS holds_store,
           st_geoHash(st_centroid(polygon), {precision}) AS centroid_geohash
    FROM areas
    -- Zones without a store are dealt out by their own id, or one task would get them all.
    LEFT JOIN places
        ON coalesce(areas.store_id, zone_id) = places.store_id AND areas.store_id IS NOT NULL
    WHERE polygon IS NOT NULL
"""


def match_pois_to_zones(zones: DataFrame, pois: DataFrame) -> DataFrame:
    """Return one ``(zone_id, poi_id)`` row for each POI that a zone contains."""
    points = layers.deduplicate_points(layers.parse_poi_positions(pois), "poi_id")
    return (
        ZoneIndex(layers.parse_zone_shapes(zones))
        .containing(points)
        .select("zone_id", "poi_id")
    )


def compute_zone_reach(zones: DataFrame, zone_poi_pairs: DataFrame) -> DataFrame:
    """Count the POIs in each zone, and how many of them are exclusive to that zone."""
    poi_counts = zone_poi_pairs.groupBy("zone_id").agg(count("*").alias("poi_count"))
    exclusive_counts = (
        zone_poi_pairs.groupBy("poi_id")
        .agg(F.min("zone_id").alias("zone_id"), count("*").alias("zones"))
        .where("zones = 1")
        .groupBy("zone_id")
        .agg(count("*").alias("exclusive_count"))
    )
    return (
        zones.select("zone_id", "store_id")
        .join(poi_counts, "zone_id", "left")
        .join(exclusive_counts, "zone_id", "left")
        .fillna(0, ["poi_count", "exclusive_count"])
    )


def check_zones_against_stores(zones: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each usable zone's store point, whether it contains it, and its centroid geohash.

    As a side effect, registers the spatial SQL functions that the query uses in the session.
    """
    register_spatial_functions(zones.sparkSession)
    return zones.sparkSession.sql(
        _ZONE_STORE_CHECK_SQL,
        zones=TRADE_ZONES.check(zones),
        stores=STORES.check(stores),
        precision=DEFAULT_PRECISION,
    )
