"""Group grids into contiguous, compact territories with roughly equal POI counts.

A grid that reaches the minimum load on its own becomes a territory. Each connected component
(*area*) of the remaining grids is split into north-south strips, and each strip into territories,
at POI-weighted quantiles. If a river or an irregular boundary disconnects a territory, its lighter
components are reassigned to adjacent territories. Territories that are still imbalanced are then
rebalanced pairwise by shifting their borders with their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from gridmatch.functions import quads
from gridmatch.kernels.borders import shift_border
from gridmatch.operators.containment import GridAssignmentIndex
from gridmatch.operators.frames import first_per_group, union_all
from gridmatch.operators.lookup import LookupTable, lookup_join, with_group_aggregates
from gridmatch.operators.neighbours import (
    explode_corners,
    spread_to_unlabelled,
    with_connected_component,
    with_is_isolated,
)
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.plans.homes import (
    build_home_index,
    count_pois_per_grid,
    join_counts_to_usable_grids,
)
from gridmatch.session import materialize, materialize_if_shuffled

_ASPECT_RATIO_SQL = """try_divide(
    (max(position.lon) - min(position.lon)) * cos(radians(min(position.lat))),
    max(position.lat) - min(position.lat))"""
_MAX_BORDER_SHIFTS = 12


def balance_territories(
    pois: DataFrame,
    grids: DataFrame,
    pois_per_territory: int | None = None,
    tolerance: float = 0.25,
) -> DataFrame:
    """Return each usable grid with its POI count, ``territory_code`` and territory totals.

    ``exception`` is set if a territory's load deviates from ``target_pois`` by more than the
    tolerance: overloaded_grid, isolated_area if it has no neighbour to share load with, or uneven.

    :param pois_per_territory: the target load. Defaults to the mean POI count of the existing
        districts, which gives about as many territories as there are districts.
    """
    grid_loads = join_counts_to_usable_grids(
        grids, count_pois_per_grid(pois, build_home_index(grids))
    )
    grid_loads = materialize(grid_loads.withColumn("position", quads.middle("ring")))
    mean_load_sql = "ceil(sum(poi_count) / greatest(count(DISTINCT district_code), 1))"
    target_load = (
        pois_per_territory or grid_loads.selectExpr(mean_load_sql).first()[0] or 1
    )
    min_load = (1 - tolerance) * target_load
    max_load = (1 + tolerance) * target_load

    host_mapping = materialize(_assign_host_grids(grid_loads))
    weights = host_mapping.groupBy("host").sum("poi_count").toDF("grid_code", "weight")
    hosts = materialize(
        grid_loads.select("grid_code", "ring", "position").join(weights, "grid_code")
    )
    is_standalone = col("weight") >= min_load
    with_areas = materialize_if_shuffled(
        with_connected_component(hosts.where(~is_standalone), "area")
    )
    initial_territories = _make_contiguous(
        materialize(_split_into_territories(with_areas, target_load))
    ).selectExpr(
        *hosts.columns,
        "concat(area, '/', territory) AS territory_code",
        "IF(wanted = 1, 'isolated_area', 'uneven') AS exception",
    )
    standalone = hosts.where(is_standalone).selectExpr(
        "grid_code", "grid_code || '/0'", "'overloaded_grid'"
    )
    rebalanced = _rebalance_loads(initial_territories, min_load, max_load).select(
        "grid_code", "territory_code", "exception"
    )

    members = host_mapping.join(
        rebalanced.union(standalone).withColumnRenamed("grid_code", "host"), "host"
    )
    totals = {"territory_grids": count("*"), "territory_pois": F.sum("poi_count")}
    return with_group_aggregates(
        materialize(members), ["territory_code"], **totals
    ).selectExpr(
        "grid_code",
        "territory_code",
        "poi_count",
        *totals,
        f"bigint({target_load}) AS target_pois",
        f"IF(territory_pois BETWEEN {min_load} AND {max_load}, NULL, exception) AS exception",
    )


def _assign_host_grids(grids: DataFrame) -> DataFrame:
    """Return each grid's code, ``poi_count`` and the ``host`` grid that determines its territory.

    A grid is its own host, unless it has no neighbours and overlaps the tiling. Such a grid is
    assigned to the grid containing its centre instead of forming a territory of its own.
    """
    flagged = materialize(with_is_isolated(grids))
    connected = flagged.where("NOT is_isolated")
    isolated = flagged.where("is_isolated")
    assigned = GridAssignmentIndex(connected).assign_distinct(
        isolated.selectExpr("grid_code AS stray", "poi_count", "position")
    )
    return connected.selectExpr("grid_code", "poi_count", "grid_code AS host").union(
        assigned.selectExpr("stray", "poi_count", "coalesce(grid_code, stray)")
    )


def _split_into_territories(grids: DataFrame, target_load: int) -> DataFrame:
    """Add ``territory``, the territory's index within the grid's area.

    The number of strips per area is chosen to make territories roughly square. Territory t lies in
    strip ``floor(t * strips / wanted)``, where ``wanted`` is the area's territory count.
    """
    num_territories = f"greatest(round(sum(weight) / {target_load}), 1)"
    ideal_strips = f"round(sqrt({num_territories} * coalesce({_ASPECT_RATIO_SQL}, {num_territories})))"
    num_strips = f"least(greatest({ideal_strips}, 1), {num_territories})"
    with_counts = with_group_aggregates(
        grids, ["area"], wanted=expr(num_territories), strips=expr(num_strips)
    )

    with_strips = _with_cumulative_share(with_counts, ["area"], "lon").withColumn(
        "strip", expr("floor(floor(share * wanted) * strips / wanted)")
    )
    start = "ceil(strip * wanted / strips)"
    end = "ceil((strip + 1) * wanted / strips)"
    return _with_cumulative_share(with_strips, ["area", "strip"], "lat").selectExpr(
        *grids.columns,
        "wanted",
        f"int({start} + floor(share * ({end} - {start}))) AS territory",
    )


def _with_cumulative_share(
    grids: DataFrame, group_keys: list[str], axis: str
) -> DataFrame:
    """Add ``share``, the fraction in [0, 1) of the group's weight before each grid's centre."""
    ordered = OrderedGroups.of(grids, group_keys, [f"position.{axis}", "grid_code"])
    running_sums = ordered.with_running_sum("running", col("weight")).rows
    totals = ordered.rows.groupBy(*group_keys).agg(F.sum("weight").alias("total"))
    share = expr("(running - weight / 2) / (total + 0.5D)")
    return (
        lookup_join(running_sums, totals, group_keys)
        .withColumn("share", share)
        .drop("running", "total")
    )


def _make_contiguous(grids: DataFrame) -> DataFrame:
    """Keep each territory's heaviest connected component and propagate labels to the rest."""
    territory_keys = ["area", "territory"]
    components = materialize_if_shuffled(
        with_connected_component(grids, "piece", within=territory_keys)
    )
    weights = components.groupBy(*territory_keys, "piece").agg(
        F.sum("weight").alias("weight")
    )
    main_components = first_per_group(
        weights, territory_keys, "weight DESC, piece"
    ).select("piece", "territory")
    seeded = lookup_join(
        components.drop("territory"), main_components, ["piece"], "left"
    )
    return spread_to_unlabelled(seeded, "territory")


def _rebalance_loads(grids: DataFrame, min_load: float, max_load: float) -> DataFrame:
    """Shift borders until no untried imbalanced pair remains or the iteration limit is reached.

    In each iteration a territory is in at most one pair, and a task holds the grids of one pair.
    The grids are materialized once; each iteration materializes only those reassigned so far.
    """
    grids = initial_grids = materialize(grids)
    tried_pairs, prior_transfers = [], []
    for iteration in range(_MAX_BORDER_SHIFTS):
        candidates = _find_imbalanced_pairs(grids, min_load, max_load)
        if tried_pairs:
            candidates = candidates.join(
                union_all(tried_pairs), ["light", "heavy"], "anti"
            )
        pairs = LookupTable.measured(_select_widest_gap_pairs(candidates))
        if pairs.is_empty:
            break
        tried_pairs.append(pairs.rows)
        new_transfers = _find_grid_transfers(grids, pairs).withColumn(
            "turn", lit(iteration)
        )
        latest = first_per_group(
            union_all([*prior_transfers, new_transfers]), ["grid_code"], "turn DESC"
        )
        transfers = LookupTable.measured(latest)
        prior_transfers = [transfers.rows]
        territory_code = coalesce("receiver", "territory_code")
        reassigned = transfers.join(initial_grids, ["grid_code"], "left").withColumn(
            "territory_code", territory_code
        )
        grids = materialize_if_shuffled(reassigned.drop("receiver", "turn"))
    return grids


def _find_grid_transfers(grids: DataFrame, pairs: LookupTable) -> DataFrame:
    """Return ``grid_code`` and ``receiver`` for grids moving to their pair's lighter territory."""
    sides = pairs.rows.selectExpr(
        "light.code AS receiver",
        "stack(2, light.code, false, heavy.code, true) AS (territory_code, is_heavier)",
    )
    pair_grids = LookupTable(sides, 2 * pairs.max_bytes).join(grids, ["territory_code"])
    corner_hashes = "transform(ring, corner -> xxhash64(corner)) AS corners"
    pair_grids = pair_grids.selectExpr(
        "receiver", "is_heavier", "grid_code", "weight", "position.*", corner_hashes
    )
    return pair_grids.groupBy("receiver").applyInPandas(
        shift_border, "grid_code string, receiver string"
    )


def _find_imbalanced_pairs(
    grids: DataFrame, min_load: float, max_load: float
) -> DataFrame:
    """Return the lightest and heaviest territory at each corner an imbalanced territory touches.

    The ``light`` and ``heavy`` columns are both structs of load and code.
    """
    with_loads = with_group_aggregates(grids, ["territory_code"], load=F.sum("weight"))
    imbalanced_corners = explode_corners(
        with_loads.where(f"load < {min_load} OR load > {max_load}")
    ).distinct()
    corners = explode_corners(
        with_loads, "struct(load, territory_code AS code) AS side"
    )
    candidate_corners = lookup_join(corners, imbalanced_corners, ["lat", "lon"], "semi")
    min_max_aggs = F.min("side").alias("light"), F.max("side").alias("heavy")
    pairs = (
        candidate_corners.groupBy("lat", "lon")
        .agg(*min_max_aggs)
        .where("light.load < heavy.load")
    )
    return pairs.select("light", "heavy").distinct()


def _select_widest_gap_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that have the largest load difference for both of their territories."""
    exploded = pairs.selectExpr("*", "explode(array(light.code, heavy.code)) AS code")
    best_pairs = first_per_group(
        exploded, ["code"], "light.load - heavy.load, light, heavy"
    )
    return best_pairs.groupBy("light", "heavy").count().where("count = 2").drop("count")
