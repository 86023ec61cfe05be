import pytest
from pyspark.sql.functions import current_date, lit

from gridmatch.plans.matching.pois import match_within_district
from gridmatch.plans.matching.stores import enrich_stores
from gridmatch.sources.tables import (
    POI_GRIDS,
    POIS,
    STORE_GRIDS,
    STORES,
    SchemaError,
    read,
)


def test_schema_error_lists_every_mismatch(spark, empty_dir):
    stores, grids = read(spark, empty_dir, STORES, STORE_GRIDS)
    invalid_df = stores.drop("name").withColumn("location", lit(1.5))
    with pytest.raises(
        SchemaError, match="name is missing; location is double, expected string"
    ):
        enrich_stores(invalid_df, grids)


def test_rejects_reserved_column_name(spark, empty_dir):
    stores, grids = read(spark, empty_dir, STORES, STORE_GRIDS)
    with pytest.raises(SchemaError, match="position is reserved"):
        enrich_stores(stores.withColumn("position", lit("ground floor")), grids)


def test_validates_grid_schema(spark, empty_dir):
    pois, grids = read(spark, empty_dir, POIS, POI_GRIDS)
    with pytest.raises(SchemaError, match="poi_grids: up_left is missing"):
        match_within_district(pois, grids.drop("up_left"))


def test_upcasts_narrower_types_and_keeps_extra_columns(spark, empty_dir):
    column_overrides = {"store_id": lit(1), "on_date": current_date(), "note": lit("")}
    validated_df = STORES.check(
        STORES.read(spark, empty_dir).withColumns(column_overrides)
    )
    assert dict(validated_df.dtypes) == STORES.columns | {"note": "string"}
