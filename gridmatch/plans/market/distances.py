"""Distance-based analysis of stores relative to POIs and other stores, independent of grids.

Distances are great-circle metres. Every store with a valid location is included, open or closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from gridmatch.operators import proximity
from gridmatch.operators.frames import union_all
from gridmatch.operators.lookup import with_group_aggregates
from gridmatch.operators.nearest import with_nearest_site
from gridmatch.session import materialize
from gridmatch.sources import layers

# SQL expression for the grouping key of each type of competitor group.
_COMPETITOR_GROUP_KEYS = {
    "all": "0",
    "brand": "brand_id",
    "trade": "store_type_id",
    "both": f"shiftleft(bigint(brand_id), 32) | store_type_id & {2**32 - 1}",
}


def _get_store_positions(stores: DataFrame, *columns: str) -> DataFrame:
    valid_stores = layers.filter_valid_positions(layers.parse_store_positions(stores))
    return valid_stores.select("store_id", "position", *columns)


def nearest_stores(pois: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per valid POI with its nearest store, with no distance limit."""
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois)).select(
        "poi_id", "position"
    )
    nearest = with_nearest_site(
        materialize(points), _get_store_positions(stores), "store_id", query_id="poi_id"
    )
    return nearest.select("poi_id", "store_id", "distance_m").distinct()


def count_competitors(stores: DataFrame, radius_m: float = 500) -> DataFrame:
    """Count the other stores within the radius of each store: total, same-brand and rivals.

    Each store is exploded into up to four groups, which are counted together. The rival count is
    the number of stores of the same type minus those of both the same type and the same brand.
    """
    group_keys_sql = ", ".join(_COMPETITOR_GROUP_KEYS.values())
    group_members = _get_store_positions(
        stores, "brand_id", "store_type_id"
    ).selectExpr(
        "store_id", "position", f"posexplode(array({group_keys_sql})) AS (kind, circle)"
    )
    group_members = materialize(group_members.where("circle IS NOT NULL"))
    counts = proximity.count_within_radius(
        group_members, group_members, radius_m, by=["kind", "circle"]
    )
    count_exprs = {
        name: expr(f"sum(IF(kind = {group_index}, site_count - 1, 0))")
        for group_index, name in enumerate(_COMPETITOR_GROUP_KEYS)
    }
    return counts.groupBy("store_id").agg(
        count_exprs["all"].alias("nearby_count"),
        count_exprs["brand"].alias("same_brand_count"),
        (count_exprs["trade"] - count_exprs["both"]).alias("rival_count"),
    )


def cluster_stores(
    stores: DataFrame, radius_m: float = 100, min_stores: int = 8
) -> DataFrame:
    """Cluster stores with DBSCAN and return each store's ``role`` and ``cluster_id``.

    A *core* store has at least ``min_stores`` within the radius, including itself. Connected core
    stores form a cluster, identified by their minimum store id. A non-core store within the radius
    of a core store is a *border* store of the lowest-id such cluster. All others are *noise*.
    """
    positions = materialize(_get_store_positions(stores))
    flagged_stores = materialize(
        proximity.with_is_crowded(positions, radius_m, min_stores)
    )
    core_stores = flagged_stores.where("is_crowded").select("store_id", "position")
    clustered_cores = proximity.with_cluster_id(
        core_stores, "store_id", radius_m, "cluster_id"
    )

    non_core_stores = flagged_stores.where("NOT is_crowded")
    store_cluster_pairs = proximity.find_label_pairs_within_radius(
        non_core_stores.withColumnRenamed("store_id", "label"),
        clustered_cores.withColumnRenamed("cluster_id", "site_label"),
        radius_m,
    )
    border_stores = (
        store_cluster_pairs.groupBy("label")
        .agg(F.min("site_label"))
        .toDF("store_id", "cluster_id")
    )
    role = when(col("cluster_id").isNull(), "noise").otherwise("border")
    role_dfs = [
        clustered_cores.withColumn("role", lit("core")),
        non_core_stores.join(border_stores, "store_id", "left").withColumn(
            "role", role
        ),
    ]
    return union_all(role_dfs).select("store_id", "role", "cluster_id")


def group_duplicates(stores: DataFrame, radius_m: float = 50) -> DataFrame:
    """Return every store with the id (minimum store id) and size of its duplicate group.

    Two listings are duplicates if they are within the radius and their names match after
    normalizing case and spacing. Groups are the connected components of that relation.
    """
    normalized_name = regexp_replace(trim(lower("name")), " +", " ").alias("name")
    listings = layers.parse_store_positions(stores).select(
        "store_id", "position", normalized_name
    )
    is_comparable = coalesce(
        (col("name") != "") & col("position").isNotNull(), lit(False)
    )
    grouped = proximity.with_cluster_id(
        listings.where(is_comparable), "store_id", radius_m, "group_id", by=["name"]
    ).select("store_id", "group_id")
    singletons = listings.where(~is_comparable).selectExpr(
        "store_id", "store_id AS group_id", "1L AS group_size"
    )
    return with_group_aggregates(
        grouped, ["group_id"], group_size=count("*")
    ).unionByName(singletons)
