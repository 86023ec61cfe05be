"""Backoff models: lookup tables of per-key aggregates that fall back to coarser keys.

They are trained by aggregation and applied by joins, so they scale with the data, which a model
covering all streets or all districts requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, min_by, posexplode

from gridmatch.operators.lookup import lookup_join


def explode_backoff_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Explode each row into one row per non-null ``key``; ``level`` 0 is the most specific."""
    exploded = df.select("*", posexplode(array(*keys)).alias("level", "key"))
    return exploded.where(col("key").isNotNull())


def predict(
    df: DataFrame, feature_column: str, keys: Sequence[Column], model: DataFrame
) -> DataFrame:
    """Add the predictions for each row's most specific matching key, or null if no key matches.

    :param feature_column: the column from which ``keys`` are derived.
    :param model: a table of ``level``, ``key`` and the prediction columns.
    """
    prediction_columns = [
        name for name in model.columns if name not in ("level", "key")
    ]
    matches = lookup_join(
        explode_backoff_keys(df.select(feature_column).distinct(), keys),
        model,
        ["level", "key"],
    )
    predictions = matches.groupBy(feature_column).agg(
        *(min_by(name, "level").alias(name) for name in prediction_columns)
    )
    return lookup_join(df, predictions, [feature_column], "left")
