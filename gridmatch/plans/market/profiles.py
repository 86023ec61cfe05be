"""Per-grid store and POI statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lead,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    stack,
    when,
    year,
)

from gridmatch.functions import utc
from gridmatch.operators.containment import GridAssignmentIndex
from gridmatch.operators.frames import first_per_group, top_n_per_group
from gridmatch.plans.homes import (
    build_home_index,
    assign_poi_ids_to_grids,
    housed_stores,
    count_pois_per_grid,
    join_counts_to_usable_grids,
)
from gridmatch.session import materialize
from gridmatch.sources import layers

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def profile_grids(
    grids: DataFrame,
    stores: DataFrame,
    pois: DataFrame,
    as_of_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Return store, open store, brand and POI counts and the top store type per usable grid.

    A store counts as open if it is open at midnight UTC at the start of ``as_of_date``.
    """
    grid_index = build_home_index(grids)
    as_of_time = utc.midnight(as_of_date)
    not_closed = col("off_date").isNull() | (col("off_date") > as_of_time)
    is_open = ((col("on_date") <= as_of_time) & not_closed).alias("is_open")
    assigned_stores = housed_stores(stores, grid_index).select(
        "grid_code", "brand_id", "store_type_id", is_open
    )
    assigned_stores = materialize(assigned_stores)
    store_stats = assigned_stores.groupBy("grid_code").agg(
        count("*").alias("store_count"),
        count_if("is_open").alias("open_count"),
        count_distinct("brand_id").alias("brand_count"),
    )
    store_type_counts = (
        assigned_stores.groupBy("grid_code", "store_type_id").count().dropna()
    )
    top_store_types = first_per_group(
        store_type_counts, ["grid_code"], "count DESC, store_type_id"
    )
    grid_counts = join_counts_to_usable_grids(
        grids, store_stats, count_pois_per_grid(pois, grid_index)
    )
    return grid_counts.join(top_store_types, "grid_code", "left").selectExpr(
        *store_stats.columns, "store_type_id AS top_store_type_id", "poi_count"
    )


def rank_grids_in_districts(
    pois: DataFrame, grids: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each district's top grids by POI count, with their share of its grids' POIs."""
    grid_index = GridAssignmentIndex(
        layers.parse_grid_shapes(grids), carry=["district_code"]
    )
    assigned_pois = assign_poi_ids_to_grids(pois, grid_index).where(
        "district_code IS NOT NULL"
    )
    poi_counts = assigned_pois.groupBy("district_code", "grid_code").agg(
        count("*").alias("poi_count")
    )
    district_totals = poi_counts.groupBy("district_code").agg(
        F.sum("poi_count").alias("total")
    )
    order_by = "poi_count DESC, grid_code"
    top_grids = top_n_per_group(
        poi_counts, ["district_code"], order_by, top_n, "grid_rank"
    )
    share = (col("poi_count") / col("total")).alias("district_share")
    ranked = top_grids.join(district_totals, "district_code")
    return ranked.select("district_code", "grid_rank", "grid_code", "poi_count", share)


def compute_load_percentiles(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute approximate percentiles 1 to 99 of POIs per usable grid, including empty grids."""
    grid_counts = join_counts_to_usable_grids(
        grids, count_pois_per_grid(pois, build_home_index(grids))
    )
    probabilities = [percent / 100 for percent in range(1, 100)]
    summary = grid_counts.agg(
        percentile_approx("poi_count", probabilities, _PERCENTILE_ACCURACY).alias(
            "loads"
        ),
        count("*").alias("grid_count"),
    )
    percentiles = summary.select(
        posexplode("loads").alias("index", "poi_load"), "grid_count"
    )
    return percentiles.selectExpr("index + 1 AS p", "poi_load", "grid_count")


def count_stores_by_quarter(
    stores: DataFrame, grids: DataFrame, first_year: int = 2018, last_year: int = 2024
) -> DataFrame:
    """Count the stores opened, closed and open at quarter end, per grid and UTC quarter.

    Rows where all three counts are 0 are omitted. Stores that have no opening date, or that close
    before they open, are excluded.
    """
    quarter_count = 4 * (last_year - first_year + 1)

    def to_quarter_index(time_column: str) -> Column:
        day = utc.date_of(time_column)
        index = (year(day) - first_year) * 4 + F.quarter(day) - 1
        return when(index < 0, -1).otherwise(index)

    quarter = col("quarter")
    one = lit(1)
    zero = lit(0)
    assigned_stores = housed_stores(stores, build_home_index(grids)).where(
        "on_date <= nvl(off_date, on_date)"
    )
    stacked_events = stack(
        lit(2),
        to_quarter_index("on_date"),
        one,
        zero,
        to_quarter_index("off_date"),
        zero,
        one,
    )
    events = (
        assigned_stores.select(
            "grid_code", stacked_events.alias("quarter", "opened", "closed")
        )
        .where(quarter < quarter_count)
        .groupBy("grid_code", "quarter")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # A grid has at most one row per quarter here. Forward-fill its open count to its next event.
    grid_window = Window.partitionBy("grid_code").orderBy("quarter")
    running_totals = events.withColumns(
        {
            "open_at_end": F.sum(col("opened") - col("closed")).over(grid_window),
            "until": lead("quarter", 1, quarter_count).over(grid_window) - 1,
        }
    )
    filled_quarters = running_totals.withColumn(
        "shown", explode(sequence("quarter", "until"))
    )
    quarterly_counts = filled_quarters.where("shown >= 0").select(
        "grid_code",
        add_months(lit(f"{first_year}-01-01"), col("shown") * 3).alias("quarter_start"),
        *(
            expr(f"IF(shown = quarter, {name}, 0) AS {name}")
            for name in ("opened", "closed")
        ),
        "open_at_end",
    )
    return quarterly_counts.where("opened + closed + open_at_end > 0")
