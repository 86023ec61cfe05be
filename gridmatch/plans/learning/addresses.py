"""Predict positions from addresses, training on POIs that have both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    get,
    lit,
    median,
    regexp_extract,
    regexp_replace,
    rint,
    split,
    struct,
    trim,
    try_element_at,
    upper,
)

from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.plans.learning import backoff
from gridmatch.session import materialize
from gridmatch.sources import layers

# Bucket widths, in house numbers, used to split a street into blocks.
_BLOCK_SIZES = (16, 64)
# With this many positions, the median is robust to one outlier such as a fallback coordinate.
_MIN_EXAMPLES = 3
# Positions are rounded to 1/2000 degree, about 55 m, to bound the memory used by the median.
_STEPS_PER_DEGREE = 2000


def _with_parsed_address(pois: DataFrame) -> DataFrame:
    """Add a ``place`` struct with the address's town, street and house number, in upper case.

    The address is split on commas and line breaks. The first part holds the street and house
    number, in either order, and the last part starts with the town, which may be several words.
    """
    with_parts = with_columns_evaluated_once(
        pois, parts=split(upper("address"), r"[,\n]")
    )
    first_part = get("parts", 0)
    last_part = try_element_at("parts", lit(-1))
    town = regexp_extract(last_part, r"\p{L}[\p{L} .'-]*+", 0)
    place = struct(
        regexp_replace(town, r"\P{L}+", "").alias("town"),
        regexp_replace(first_part, r"\P{L}+", "").alias("street"),
        regexp_extract(first_part, r"[0-9]+", 0).try_cast("bigint").alias("number"),
    )
    return with_parts.withColumn("place", place).drop("parts")


def _backoff_keys() -> list[Column]:
    town = col("place.town")
    street = concat(town, lit("/"), col("place.street"))
    blocks = [
        concat(street, floor(col("place.number") / size)) for size in _BLOCK_SIZES
    ]
    return [*blocks, street, town]


def _compute_median_per_key(training: DataFrame) -> DataFrame:
    def quantized_median(axis: str) -> Column:
        quantized = rint(col(f"position.{axis}") * _STEPS_PER_DEGREE)
        return (median(quantized) / _STEPS_PER_DEGREE).alias(f"predicted_{axis}")

    grouped = backoff.explode_backoff_keys(training, _backoff_keys()).groupBy(
        "key", "level"
    )
    medians = grouped.agg(
        quantized_median("lat"), quantized_median("lon"), count("*").alias("examples")
    )
    return medians.where(col("examples") >= _MIN_EXAMPLES).drop("examples")


def predict_positions(pois: DataFrame) -> DataFrame:
    """Predict a position for each POI with an address.

    Uses the median position of its block, falling back to its street and then its town.
    """
    pois_with_address = layers.parse_poi_positions(pois).where(trim("address") != "")
    points = _with_parsed_address(
        pois_with_address.select("poi_id", "address", "position").distinct()
    ).select(
        "poi_id",
        (col("poi_id") % 5 == 0).alias("held_out"),
        col("position").isNotNull().alias("has_position"),
        "position",
        "place",
    )
    points = materialize(points)
    model = _compute_median_per_key(points.where("has_position AND NOT held_out"))
    return backoff.predict(points, "place", _backoff_keys(), model).drop(
        "position", "place"
    )
