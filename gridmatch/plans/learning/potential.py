"""Predict how many stores a grid can support from the POIs in and around it."""

from __future__ import annotations

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, least, lit, log1p, right, signum

from gridmatch.operators.neighbours import with_neighbourhood_sums
from gridmatch.plans.homes import (
    build_home_index,
    store_counts,
    join_counts_to_usable_grids,
)
from gridmatch.session import materialize, materialize_with_metrics
from gridmatch.sources import layers


def _build_examples(grids: DataFrame, stores: DataFrame, pois: DataFrame) -> DataFrame:
    # Count distinct positions, so that POIs sharing a fallback coordinate are counted once.
    grid_index = build_home_index(grids)
    positions = grid_index.assign_distinct(
        layers.parse_poi_positions(pois).select("position", "position.*")
    )
    position_counts = positions.groupBy("grid_code").agg(count("*").alias("places"))
    grid_counts = join_counts_to_usable_grids(
        grids, store_counts(stores, grid_index), position_counts
    )
    grid_counts = materialize(
        grid_counts.select("grid_code", "ring", "store_count", "places")
    )
    neighbourhood_sums = with_neighbourhood_sums(grid_counts, size="1", nearby="places")
    log_places = log1p("places")
    log_nearby_mean = log1p(col("nearby") / col("size"))
    features = array(
        log_places, log_places * log_places, log_nearby_mean, signum("places")
    )
    return neighbourhood_sums.select(
        "grid_code",
        right("grid_code", lit(1)).isin("0", "5").alias("held_out"),
        "store_count",
        array_to_vector(features).alias("features"),
    )


def predict_store_counts(
    grids: DataFrame, stores: DataFrame, pois: DataFrame
) -> DataFrame:
    """Return each usable grid's actual store count and its Poisson regression prediction."""
    examples, max_training_label = materialize_with_metrics(
        _build_examples(grids, stores, pois), "max(IF(held_out, 0, store_count))"
    )
    if max_training_label:
        regression = GeneralizedLinearRegression(
            family="poisson", labelCol="store_count", regParam=1e-4, tol=1e-3
        )
        scored = regression.fit(examples.where("NOT held_out")).transform(examples)
    else:
        scored = examples.withColumn("prediction", lit(0.0))
    finite_prediction = least("prediction", lit(sys.float_info.max))
    return scored.select(
        "grid_code",
        "held_out",
        "store_count",
        finite_prediction.alias("predicted_stores"),
    )
