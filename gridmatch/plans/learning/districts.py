"""Predict districts from positions, training on POIs whose district may be mislabeled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gridmatch.functions import geohash
from gridmatch.operators.frames import first_per_group
from gridmatch.plans.learning import backoff
from gridmatch.session import materialize
from gridmatch.sources import layers

# Geohash prefix length, in bits, of each backoff level: from about 75 m to the whole world.
_CELL_BITS = (37, 35, 34, 33, 31, 27, 20, 0)
# A single POI may be mislabeled, so a cell needs this many votes for the same district.
_MIN_VOTES = 2


def _enclosing_cells() -> list[Column]:
    return [expr(f"cell & {geohash.prefix_mask(bits)}") for bits in _CELL_BITS]


def _compute_majority_per_cell(training: DataFrame) -> DataFrame:
    finest_cell_counts = training.groupBy("cell", "filed_district").count()
    cell_keys = ["level", "key"]
    grouped = backoff.explode_backoff_keys(
        finest_cell_counts, _enclosing_cells()
    ).groupBy(*cell_keys, "filed_district")
    vote_counts = grouped.agg(F.sum("count").alias("votes"))
    candidates = vote_counts.where(
        f"votes >= {_MIN_VOTES} OR level = {len(_CELL_BITS) - 1}"
    )
    top_districts = first_per_group(
        candidates, ["key", "level"], "votes DESC, filed_district"
    )
    return top_districts.selectExpr(*cell_keys, "filed_district AS predicted_district")


def predict_districts(pois: DataFrame) -> DataFrame:
    """Predict each valid POI's district by majority vote in the smallest cell with enough votes."""
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois)).select(
        "poi_id",
        (col("poi_id") % 5 == 0).alias("held_out"),
        col("district_code").alias("filed_district"),
        geohash.cell_of("position").alias("cell"),
    )
    points = materialize(points.distinct().withColumn("cell", _enclosing_cells()[0]))
    model = _compute_majority_per_cell(
        points.where("NOT held_out AND filed_district IS NOT NULL")
    )
    return backoff.predict(points, "cell", _enclosing_cells(), model).drop("cell")
