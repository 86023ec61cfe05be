"""Site selection for new stores, using greedy maximum coverage of POIs.

A site serves the POIs in its own grid and in neighbouring grids of the same district. Each pick is
the grid with the largest marginal gain, with ties broken by the smallest grid code.

A grid's marginal gain never increases, so the picks nearly always come from a district's initial
top grids. Each pass therefore picks from a shortlist and accepts only the picks that no excluded
grid could outrank, which always includes the first. Unfinished districts get another pass with
recomputed gains, so the result matches the full greedy algorithm for districts of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from gridmatch.kernels import covering
from gridmatch.operators.frames import top_n_per_group, union_all
from gridmatch.operators.lookup import lookup_join
from gridmatch.operators.neighbours import explode_corners, with_neighbourhood_sums
from gridmatch.plans.homes import (
    build_home_index,
    count_pois_per_grid,
    join_counts_to_usable_grids,
)
from gridmatch.session import materialize, materialize_with_metrics

_DISTRICT_COLUMN = "district_code"
_CORNER_KEY_COLUMNS = [_DISTRICT_COLUMN, "lat", "lon"]

# In a regular tiling, a pick lowers the gains of the 5 by 5 grids around it.
_GRIDS_AFFECTED_PER_PICK = 25


def select_sites(
    pois: DataFrame, grids: DataFrame, sites_per_district: int = 5
) -> DataFrame:
    """Return each district's picks in order, with their marginal and cumulative POI coverage."""
    grid_counts = join_counts_to_usable_grids(
        grids, count_pois_per_grid(pois, build_home_index(grids))
    )
    district_grids = grid_counts.where(f"{_DISTRICT_COLUMN} IS NOT NULL")
    remaining_demand = district_grids.selectExpr(
        "grid_code", _DISTRICT_COLUMN, "ring", "poi_count AS unserved"
    )

    certain_picks = []
    for _ in range(sites_per_district):
        remaining_demand = materialize(remaining_demand)
        picks, uncertain_count = materialize_with_metrics(
            _pick_from_shortlists(remaining_demand, sites_per_district),
            "count_if(NOT is_certain)",
        )
        certain_picks.append(picks.where("is_certain"))
        if not uncertain_count:
            break
        remaining_demand = _get_remaining_demand(remaining_demand, picks)

    order_by = "added_pois DESC, grid_code"
    ranked_picks = top_n_per_group(
        union_all(certain_picks),
        [_DISTRICT_COLUMN],
        order_by,
        sites_per_district,
        "pick_no",
    )
    running_total_sql = f"sum(added_pois) OVER (PARTITION BY {_DISTRICT_COLUMN} ORDER BY {order_by}) AS served_pois"
    return ranked_picks.selectExpr(
        _DISTRICT_COLUMN, "pick_no", "grid_code", "added_pois", running_total_sql
    )


def _pick_from_shortlists(grids: DataFrame, num_picks: int) -> DataFrame:
    """Pick sites from each district's shortlist, with ``is_certain`` set on the accepted picks."""
    shortlist_size = _GRIDS_AFFECTED_PER_PICK * num_picks
    gains = with_neighbourhood_sums(grids, [_DISTRICT_COLUMN], gain="unserved").where(
        "gain > 0"
    )
    ranked = top_n_per_group(
        gains, [_DISTRICT_COLUMN], "gain DESC, grid_code", shortlist_size + 1, "place"
    )
    ranked = materialize(ranked)
    best_excluded = ranked.where(f"place > {shortlist_size}").selectExpr(
        _DISTRICT_COLUMN, "struct(-gain, grid_code) AS to_beat"
    )
    greedy_picks_udf = arrow_udf(covering.greedy_picks, covering.PICKS_TYPE)
    district_picks = _aggregate_demand(
        grids, ranked.where(f"place <= {shortlist_size}")
    ).select(
        _DISTRICT_COLUMN, greedy_picks_udf("demands", lit(num_picks)).alias("picks")
    )
    # If the shortlist is exhausted early, append a zero-gain sentinel that excluded grids outrank.
    is_exhausted_sql = f"to_beat IS NOT NULL AND size(picks) < {num_picks}"
    padded_picks_sql = f"IF({is_exhausted_sql}, array_append(picks, ('' AS grid_code, 0L AS added_pois)), picks)"
    picks = district_picks.join(best_excluded, _DISTRICT_COLUMN, "left").selectExpr(
        "*", f"inline({padded_picks_sql})"
    )
    is_certain_sql = (
        "to_beat IS NULL OR struct(-added_pois, grid_code) < to_beat AS is_certain"
    )
    return picks.selectExpr(_DISTRICT_COLUMN, "grid_code", "added_pois", is_certain_sql)


def _aggregate_demand(grids: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Sum each district's unserved ``pois`` by the set of ``candidates`` that would serve them.

    The size of the collected array depends on the shortlist, not on the size of the district.
    """
    grid_candidate_pairs = lookup_join(
        explode_corners(
            grids.where("unserved > 0"), "grid_code", _DISTRICT_COLUMN, "unserved"
        ),
        explode_corners(shortlist, "grid_code AS candidate", _DISTRICT_COLUMN),
        _CORNER_KEY_COLUMNS,
    )
    return (
        grid_candidate_pairs.groupBy("grid_code", _DISTRICT_COLUMN, "unserved")
        .agg(sort_array(collect_set("candidate")).alias("candidates"))
        .groupBy(_DISTRICT_COLUMN, "candidates")
        .agg(F.sum("unserved").alias("pois"))
        .groupBy(_DISTRICT_COLUMN)
        .agg(collect_list(struct("candidates", "pois")).alias("demands"))
    )


def _get_remaining_demand(grids: DataFrame, picks: DataFrame) -> DataFrame:
    """Return the grids of unfinished districts, zeroing the demand served by certain picks."""
    unfinished_districts = (
        picks.where("NOT is_certain").select(_DISTRICT_COLUMN).distinct()
    )
    sites = grids.join(picks.where("is_certain"), "grid_code", "semi")
    shared_corners = lookup_join(
        explode_corners(grids, "grid_code", _DISTRICT_COLUMN),
        explode_corners(sites, _DISTRICT_COLUMN),
        _CORNER_KEY_COLUMNS,
        "semi",
    )
    served_grids = shared_corners.selectExpr(
        "grid_code", "true AS is_served"
    ).distinct()
    flagged_grids = lookup_join(
        grids, unfinished_districts, [_DISTRICT_COLUMN], "semi"
    ).join(served_grids, "grid_code", "left")
    return flagged_grids.withColumn(
        "unserved", expr("IF(is_served, 0, unserved)")
    ).drop("is_served")
