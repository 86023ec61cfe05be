"""Cluster grids into neighbourhood segments using k-means on their store type shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    greatest,
    lit,
    row_number,
    sqrt,
)

from gridmatch.operators.lookup import lookup_join
from gridmatch.plans.homes import build_home_index, housed_stores
from gridmatch.plans.learning.vectors import index_categories, sparse_vector
from gridmatch.session import materialize


def _compute_store_type_shares(
    stores: DataFrame, grids: DataFrame, min_stores: int
) -> DataFrame:
    """Return one row per grid and store type, with its ``share`` of the grid's ``store_count``."""
    typed_stores = housed_stores(stores, build_home_index(grids)).where(
        "store_type_id IS NOT NULL"
    )
    type_counts = typed_stores.groupBy("grid_code", "store_type_id").count()
    grid_totals = type_counts.groupBy("grid_code").agg(
        F.sum("count").alias("store_count")
    )
    counts_with_totals = type_counts.join(
        grid_totals.where(col("store_count") >= min_stores), "grid_code"
    )
    return counts_with_totals.withColumn("share", col("count") / col("store_count"))


def _cluster_by_type_shares(
    type_shares: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    type_index, num_types = index_categories(type_shares.select("store_type_id"))
    distribution = expr("sort_array(collect_list(struct(dimension, share))) AS mix")
    grids = materialize(
        type_index.join(type_shares, ["store_type_id"])
        .groupBy("grid_code")
        .agg(distribution)
    )
    distinct_distributions = grids.select("mix").distinct().limit(num_segments + 1)
    if distinct_distributions.count() <= num_segments:
        segment_lookup = distinct_distributions.withColumn(
            "segment", row_number().over(Window.orderBy("mix")) - 1
        )
        return grids.join(broadcast(segment_lookup), "mix").drop("mix")
    features = sparse_vector(num_types, col("mix.dimension"), col("mix.share"))
    vectors = materialize(grids.select("grid_code", features.alias("features")))
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def segment_grids(
    stores: DataFrame,
    grids: DataFrame,
    num_segments: int = 5,
    min_stores: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each grid's ``segment`` and its Euclidean distance to the segment centroid.

    Grids with fewer than ``min_stores`` stores of a known type are excluded.
    """
    type_shares = materialize(_compute_store_type_shares(stores, grids, min_stores))
    clustered = materialize(
        type_shares.join(
            _cluster_by_type_shares(type_shares, num_segments, seed), "grid_code"
        )
    )

    segment_sizes = clustered.groupBy("segment").agg(
        count_distinct("grid_code").alias("grids")
    )
    share_sums = clustered.groupBy("segment", "store_type_id").agg(
        F.sum("share").alias("total")
    )
    centroids = share_sums.join(segment_sizes, "segment").selectExpr(
        "*", "total / grids AS mean"
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.pow("mean", 2)).alias("squared_length")
    )
    with_centroids = lookup_join(
        clustered,
        centroids.join(squared_norms, "segment"),
        ["segment", "store_type_id"],
    )

    # Start from the centroid's squared norm, so only the types present in the grid need a correction.
    correction = F.sum(col("share") * (col("share") - 2 * col("mean")))
    distance = sqrt(greatest(F.max("squared_length") + correction, lit(0.0)))
    return with_centroids.groupBy("grid_code", "store_count", "segment").agg(
        distance.alias("distance")
    )
