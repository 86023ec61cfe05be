"""POI sampling for field checks and downsampled maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number

from gridmatch.operators.frames import top_n_per_group
from gridmatch.plans.homes import build_home_index, assign_poi_ids_to_grids


def sample_per_grid(
    pois: DataFrame, grids: DataFrame, sample_size: int = 3, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` POIs per home grid, with inverse-probability weights.

    POIs are ranked by a seeded hash of their ID, so the sample does not depend on input order or
    partitioning.
    """
    assignments = assign_poi_ids_to_grids(pois, build_home_index(grids))
    sort_key = f"xxhash64({seed}, poi_id), poi_id"
    sampled = top_n_per_group(
        assignments, ["grid_code"], sort_key, sample_size, "ticket"
    )
    return sampled.join(assignments.groupBy("grid_code").count(), "grid_code").select(
        "grid_code",
        row_number()
        .over(Window.partitionBy("grid_code").orderBy("poi_id"))
        .alias("draw_no"),
        "poi_id",
        (col("count") / least("count", lit(sample_size))).alias("weight"),
    )
