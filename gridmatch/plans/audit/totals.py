"""Summary metrics for POI-to-grid matching. Duplicate rows are counted once, except in ``poi_rows``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from gridmatch.functions import geohash
from gridmatch.operators import pyramid
from gridmatch.operators.containment import GridIndex, deduplicate_grids
from gridmatch.operators.frames import union_and_sum, union_all
from gridmatch.plans.homes import join_containing_rings
from gridmatch.session import materialize, materialize_with_metrics
from gridmatch.sources import layers

_log = logging.getLogger(__name__)


def summarize_match(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Return one row of totals, even for empty inputs. Log a warning if no POI matches a grid."""
    is_invalid = col("position").isNull().alias("is_invalid")
    rows_per_poi = (
        layers.parse_poi_positions(pois).groupBy("poi_id", is_invalid).count()
    )
    poi_totals = rows_per_poi.agg(
        F.sum("count").alias("poi_rows"),
        count("*").alias("poi_count"),
        count_if("is_invalid").alias("invalid_pois"),
    )
    grid_totals = layers.distinct_grids(grids).agg(
        count("*").alias("grid_count"),
        count("ring").alias("usable_grids"),
        count_distinct("district_code").alias("district_count"),
    )
    totals = union_and_sum(
        [poi_totals, grid_totals, _compute_match_totals(pois, grids)]
    )
    summary, matched_count = materialize_with_metrics(totals, "sum(matched_pois)")
    if not matched_count:
        _log.warning("No POI lies in any grid.")
    return summary.selectExpr(
        "poi_rows",
        "poi_count",
        "invalid_pois",
        "matched_pois",
        "poi_count - invalid_pois - matched_pois AS unmatched_pois",
        "grid_count",
        "usable_grids",
        "usable_grids - occupied_grids AS empty_grids",
        "district_count",
    )


def _compute_match_totals(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Count the POIs that match a grid and the grids that contain a POI."""
    ring_summary = expr("struct(min(grid_code) AS code, count(*) AS grids) AS pile")
    index = GridIndex(
        deduplicate_grids(layers.distinct_grids(grids), [], ring_summary).select(
            "ring", "pile.*"
        )
    )
    matches = index.containing(layers.parse_poi_positions(pois))
    grouped = matches.groupingSets(
        [["poi_id"], ["code", "grids"]], "poi_id", "code", "grids"
    )
    return grouped.count().selectExpr(
        "count(poi_id) AS matched_pois", "sum(grids) AS occupied_grids"
    )


def count_matches_by_district(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Count grids, POIs and matched POIs for each district present in either table."""
    poi_keys = ["poi_id", "district_code"]
    all_pois = layers.parse_poi_positions(pois).select(
        *poi_keys, col("position").isNull().alias("invalid")
    )
    matches = join_containing_rings(pois, grids, "grid_district").selectExpr(
        *poi_keys, "true AS matched", "district_code = grid_district AS own_district"
    )
    flags = ("invalid", "matched", "own_district")
    poi_counts = (
        union_all([all_pois, matches])
        .groupBy(*poi_keys)
        .agg(*(bool_or(flag).alias(flag) for flag in flags))
        .groupBy("district_code")
        .agg(
            count("*").alias("poi_count"),
            *(count_if(f).alias(f"{f}_count") for f in flags),
        )
    )
    grid_counts = layers.distinct_grids(grids).selectExpr(
        "district_code", "1 AS grid_count"
    )
    counts = union_and_sum([grid_counts, poi_counts], "district_code")
    return counts.withColumn("match_rate", try_divide("matched_count", "poi_count"))


def _count_candidate_pairs_per_length(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Count candidate pairs without generating them, as POIs times grid centres in each cell."""
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois))
    poi_cells = points.select(
        "poi_id", geohash.cell_of("position").alias("cell")
    ).distinct()
    centres = layers.filter_usable_shapes(layers.distinct_grids(grids)).where(
        col("center").isNotNull()
    )
    unit_counts = [
        poi_cells.select("cell", lit(1).alias("pois")),
        centres.select(geohash.cell_of("center").alias("cell"), lit(1).alias("grids")),
    ]
    cell_counts = pyramid.drill_down(
        materialize(union_all(unit_counts)), "pois > 0 AND grids > 0"
    )
    return cell_counts.selectExpr("length", "pois * grids AS candidate_pairs")


def _count_found_pois_per_length(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Count, per length, the POIs that share a geohash prefix with a containing grid's centre."""
    prefix_length = geohash.shared_length(
        geohash.cell_of.sql("position"), geohash.cell_of.sql("center")
    )
    matches = join_containing_rings(pois, grids, "center")
    longest_prefixes = matches.groupBy("poi_id").agg(
        F.max(prefix_length).alias("longest")
    )
    lengths = explode(sequence(lit(1), lit(geohash.MAX_PRECISION)))
    prefix_counts = (
        longest_prefixes.groupBy("longest").count().withColumn("length", lengths)
    )
    return prefix_counts.selectExpr(
        "length",
        "IF(longest >= length, count, 0) AS found_pois",
        "count AS contained_pois",
    )


def compute_center_search_recall(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute the candidate pair count and recall of a lookup by centre at each geohash length."""
    lengths = pois.sparkSession.range(1, geohash.MAX_PRECISION + 1, numPartitions=1)
    partial_counts = [
        lengths.selectExpr("CAST(id AS int) AS length"),
        _count_candidate_pairs_per_length(pois, grids),
        _count_found_pois_per_length(pois, grids),
    ]
    totals = union_and_sum(partial_counts, "length").withColumnRenamed(
        "length", "geohash_length"
    )
    return totals.withColumn("recall", try_divide("found_pois", "contained_pois"))
