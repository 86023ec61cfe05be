"""Brand presence metrics over all stores with an assigned grid and a brand, open or closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from gridmatch.operators.lookup import LookupTable, lookup_join, with_group_aggregates
from gridmatch.plans.homes import build_home_index, housed_stores
from gridmatch.session import materialize


def _get_branded_stores(stores: DataFrame, grids: DataFrame) -> DataFrame:
    return housed_stores(stores, build_home_index(grids)).where("brand_id IS NOT NULL")


def compute_coverage_by_city(stores: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute store, grid and exclusive grid counts, and coverage, per city and brand.

    ``coverage`` is the brand's share of the grids in which the city has any branded store.
    """
    branded_stores = _get_branded_stores(stores, grids).where("city_code IS NOT NULL")
    presence = materialize(
        branded_stores.groupBy("brand_id", "city_code", "grid_code").count()
    )
    is_sole_brand = F.min("brand_id") == F.max("brand_id")
    flagged = with_group_aggregates(presence, ["grid_code"], is_sole=is_sole_brand)
    brand_counts = flagged.groupBy("city_code", "brand_id").agg(
        F.sum("count").alias("store_count"),
        count("*").alias("grid_count"),
        count_if("is_sole").alias("sole_grid_count"),
    )
    city_grid_counts = presence.groupBy("city_code").agg(
        count_distinct("grid_code").alias("city_grids")
    )
    joined = lookup_join(brand_counts, city_grid_counts, ["city_code"])
    return joined.selectExpr(
        *brand_counts.columns, "grid_count / city_grids AS coverage"
    )


def compute_colocation(stores: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the brand pairs that share a grid, with their ``lift`` over chance co-occurrence.

    Stores are first deduplicated by grid and brand, so a grid counts at most once towards each
    pair, regardless of how many stores it has.
    """
    presence = materialize(
        _get_branded_stores(stores, grids).select("brand_id", "grid_code").distinct()
    )
    left = presence.toDF("brand_a", "grid_code")
    right = presence.toDF("brand_b", "grid_code")
    pairs = (
        lookup_join(left, right, ["grid_code"])
        .where("brand_a < brand_b")
        .groupBy("brand_a", "brand_b")
        .agg(count("*").alias("shared_grids"))
    )
    grids_per_brand = LookupTable.measured(presence.groupBy("brand_id").count())
    for side in "ab":
        pairs = grids_per_brand.renamed(f"brand_{side}", f"grids_{side}").join(
            pairs, [f"brand_{side}"]
        )
    grid_count = presence.agg(count_distinct("grid_code")).scalar()
    lift = (col("shared_grids") / col("grids_a")) * (grid_count / col("grids_b"))
    return pairs.withColumn("lift", lift)
