"""Partition and paginate data by district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    sort_array,
)

from gridmatch.operators.frames import union_and_sum
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.sources.files import keep
from gridmatch.sources.tables import POI_GRIDS, POIS


def write_district_buckets(pois: DataFrame, grids: DataFrame, output: str) -> DataFrame:
    """Write both tables, unchanged, into matching ``bucket=`` partitions under ``output``.

    With n distinct districts in the grids, a row's bucket is its district code modulo n, or n for
    a null code. Returns each district's bucket and the row counts written to it.
    """
    grids = POI_GRIDS.check(grids)
    pois = POIS.check(pois)
    num_buckets = max(grids.agg(count_distinct("district_code")).first()[0], 1)
    bucket = coalesce(pmod("district_code", lit(num_buckets)), lit(num_buckets)).cast(
        "int"
    )

    def write_table(df: DataFrame, table_name: str, count_column: str) -> DataFrame:
        stored = keep(
            df.withColumn("bucket", bucket), f"{output}/{table_name}", ["bucket"]
        )
        return stored.select("district_code", "bucket", lit(1).alias(count_column))

    written = [
        write_table(grids, POI_GRIDS.name, "grid_rows"),
        write_table(pois, POIS.name, "poi_rows"),
    ]
    return union_and_sum(written, "district_code", "bucket")


def paginate_pois_by_district(pois: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return each district's distinct POI ids in ascending order, in pages numbered from 0."""
    ids = POIS.check(pois).select("district_code", "poi_id").distinct()
    numbered = OrderedGroups.of(ids, ["district_code"], ["poi_id"]).with_running_sum(
        "n", lit(1)
    )
    page = floor((col("n") - 1) / page_size).cast("int").alias("page")
    return numbered.rows.groupBy("district_code", page).agg(
        sort_array(collect_list("poi_id")).alias("poi_ids"),
        count("*").cast("int").alias("poi_count"),
    )
