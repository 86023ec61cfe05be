"""Predict the risk that a store closes within two years of opening."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    log,
    when,
    zeroifnull,
)

from gridmatch.functions import utc
from gridmatch.operators.frames import union_all
from gridmatch.operators.lookup import lookup_join
from gridmatch.plans.homes import build_home_index
from gridmatch.plans.learning.vectors import index_categories, sparse_vector
from gridmatch.session import materialize, materialize_with_metrics
from gridmatch.sources import layers

_EARLY_CLOSURE_WINDOW = timedelta(days=730)
_CATEGORICAL_COLUMNS = ["brand_id", "store_type_id", "city_code"]
# Extra grouping keys for the per-grid store count features: all stores, same type and same brand.
_STORE_COUNT_GROUP_KEYS = {
    "in_grid": [],
    "of_trade": ["store_type_id"],
    "of_brand": ["brand_id"],
}
# Strength of the L2 prior that shrinks weights towards zero, to avoid overfitting small brands.
_PRIOR_STRENGTH = 4.0


def _build_examples(
    stores: DataFrame, grids: DataFrame, opened_before: date
) -> DataFrame:
    lifetime = utc.micros_between("on_date", "off_date")
    has_outcome = (col("on_date") < utc.midnight(opened_before)) & (
        zeroifnull(lifetime) >= 0
    )
    closed_early = coalesce(lifetime <= utc.micros(_EARLY_CLOSURE_WINDOW), lit(False))
    matched = build_home_index(grids).assign(layers.parse_store_positions(stores))
    labeled_stores = materialize(
        matched.select(
            "store_id",
            (col("store_id") % 5 == 0).alias("held_out"),
            when(has_outcome, closed_early).alias("closed_early"),
            "grid_code",
            *_CATEGORICAL_COLUMNS,
        )
    )
    examples = labeled_stores
    for name, group_keys in _STORE_COUNT_GROUP_KEYS.items():
        log_counts = labeled_stores.groupBy("grid_code", *group_keys).agg(
            log(count("*")).alias(name)
        )
        examples = lookup_join(
            examples, log_counts, ["grid_code", *group_keys], "left"
        ).fillna(0, [name])
    return _with_features(examples, labeled_stores)


def _with_features(examples: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a ``features`` vector: one-hot categories, including null, then the log store counts."""
    category_exprs = [
        f"concat_ws('=', {column_index}, {name}) AS category"
        for column_index, name in enumerate(_CATEGORICAL_COLUMNS)
    ]
    category_index, num_categories = index_categories(
        union_all(map(stores.selectExpr, category_exprs))
    )
    for name, category_expr in zip(_CATEGORICAL_COLUMNS, category_exprs):
        indexed = category_index.join(
            examples.selectExpr("*", category_expr).drop(name), ["category"]
        )
        examples = indexed.withColumnRenamed("dimension", name).drop("category")
    indices = array(
        *_CATEGORICAL_COLUMNS,
        *(lit(num_categories + i) for i in range(len(_STORE_COUNT_GROUP_KEYS))),
    )
    values = array(*(lit(1.0) for _ in _CATEGORICAL_COLUMNS), *_STORE_COUNT_GROUP_KEYS)
    return examples.withColumn(
        "features",
        sparse_vector(num_categories + len(_STORE_COUNT_GROUP_KEYS), indices, values),
    )


def predict_closures(
    stores: DataFrame, grids: DataFrame, opened_before: date = date(2023, 1, 1)
) -> DataFrame:
    """Score each store's ``risk`` by logistic regression on brand, type, city and store counts.

    :param opened_before: only stores opened before this date have been observed long enough to
        have a label; ``closed_early`` is null for the others.
    """
    output_columns = ["store_id", "held_out", "closed_early"]
    label = when(~col("held_out"), col("closed_early").cast("double")).alias("label")
    examples, training_count = materialize_with_metrics(
        _build_examples(stores, grids, opened_before).select(
            *output_columns, label, "features"
        ),
        "count(label)",
    )
    if not training_count:
        return examples.select(*output_columns, lit(0.5).alias("risk"))
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / training_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    scored = regression.fit(examples.where("label IS NOT NULL")).transform(examples)
    return scored.select(
        *output_columns, vector_to_array("probability")[1].alias("risk")
    )
