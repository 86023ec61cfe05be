"""Detect skew in the POI rows and compute balanced range partitions for large jobs.

Both jobs summarise the rows in fixed-size sketches, so the rows themselves are never shuffled.
The sketches are merged in two stages, so no single task receives one from every partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from gridmatch.functions import geohash
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.sources import layers

_MAX_PARTIAL_SKETCHES = 256
# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count.
_COUNTERS_PER_HOT_CELL = 16
# A KLL quantile sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8000


def _group_by_partition(df: DataFrame) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % _MAX_PARTIAL_SKETCHES).groupBy(
        "lane"
    )


def find_hot_cells(
    pois: DataFrame, min_share: float = 0.001, precision: int = 7
) -> DataFrame:
    """Return geohashes with at least ``min_share`` of the valid POI rows, with estimated counts.

    There are no false negatives, no cell with less than half that share is reported, and counts
    are overestimated by at most a quarter of that share.
    """
    num_counters = math.ceil(_COUNTERS_PER_HOT_CELL / min_share)
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois))
    cells = points.select(geohash.cell_of("position", precision).alias("cell"))
    sketches = _group_by_partition(cells).agg(
        expr(f"approx_top_k_accumulate(cell, {num_counters}) AS sketch"),
        count("*").alias("rows"),
    )
    # Spark cannot combine zero sketches, so group by a constant: empty input then yields no group.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged.select("rows", inline(top_k))
    return estimates.where(col("count") >= col("rows") * (0.99 * min_share)).select(
        geohash.text_of("item", precision).alias("geohash"),
        col("count").alias("row_estimate"),
    )


def compute_balanced_ranges(pois: DataFrame, max_ranges: int = 32) -> DataFrame:
    """Return contiguous, non-empty ranges of 12-character geohashes with similar row counts.

    The bounds come from a quantile sketch and ``poi_rows`` is then counted exactly. Equal
    geohashes always share a range, so co-located POIs can produce fewer, larger ranges.
    """
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois))
    cells = points.select(geohash.cell_of("position").alias("cell"))
    keys = with_columns_evaluated_once(cells, key=geohash.sort_key("cell"))
    sketches = _group_by_partition(keys).agg(
        kll_sketch_agg_bigint("key", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    probabilities = lit([i / max_ranges for i in range(max_ranges)])
    quantiles = when(
        count("*") > 0, kll_sketch_get_quantile_bigint(merged, probabilities)
    )
    boundaries = sketches.agg(quantiles).first()[0] or []

    bucket = sum(
        ((col("key") >= boundary).cast("int") for boundary in set(boundaries)), lit(0)
    )
    by_bucket = keys.withColumn("slot", bucket).groupBy("slot")
    bucket_stats = by_bucket.agg(
        min_by("cell", "key").alias("first_cell"), count("*").alias("poi_rows")
    )
    start = geohash.text_of("first_cell", geohash.MAX_PRECISION).alias("start")
    ordered = bucket_stats.agg(
        sort_array(collect_list(struct(start, "poi_rows"))).alias("ranges")
    )
    range_no = col("range_no")
    return ordered.select(
        "ranges", posexplode("ranges").alias("range_no", "range")
    ).select(
        range_no,
        when(range_no > 0, col("range.start")).alias("lower_bound"),
        get("ranges", range_no + 1)["start"].alias("upper_bound"),
        "range.poi_rows",
    )
