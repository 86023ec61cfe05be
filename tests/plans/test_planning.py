"""Tests for store site selection and territory load balancing."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

from gridmatch.plans.districts.queries import balanced_grid_territories
from gridmatch.plans.districts.territories import _rebalance_loads, balance_territories
from gridmatch.plans.market.sites import select_sites
from gridmatch.sources.tables import POI_GRIDS, POIS
from tests.support import brute_force
from tests.support.frames import collect_by_key, frame, square_ring, typed_grid
from tests.support.odd_tables import CELL_SIZE


def _cell(code, row, column, district=1):
    return typed_grid(
        code, square_ring(row * CELL_SIZE, column * CELL_SIZE, CELL_SIZE), district
    )


def _pois(spark, poi_counts):
    locations = (
        ((y + 0.5) * CELL_SIZE, (x + 0.5) * CELL_SIZE)
        for y, x in Counter(poi_counts).elements()
    )
    return frame(
        spark, POIS.ddl, [{"poi_id": i, "location": p} for i, p in enumerate(locations)]
    )


def test_site_selection_is_exact_when_duplicate_grids_fill_candidate_list(spark):
    grids = [
        _cell(f"pile {column} {n:03}", 0, column)
        for column in (0, 3)
        for n in range(200)
    ]
    grids += [_cell("lone", 0, 6), _cell("abroad", 0, 1, district=2)]
    pois = _pois(spark, {(0, 0): 9, (0, 3): 5, (0, 6): 2, (0, 1): 1})
    assert sorted(select_sites(pois, frame(spark, POI_GRIDS.ddl, grids)).collect()) == [
        (1, 1, "pile 0 000", 9, 9),
        (1, 2, "pile 3 000", 5, 14),
        (1, 3, "lone", 2, 16),
        (2, 1, "abroad", 1, 1),
    ]


def test_territories_are_balanced_and_compact(spark):
    rng = Random(0)
    cells = list(product(range(30), repeat=2))
    poi_counts = {(y, x): rng.randint(0, 12 if y < 10 else 4) for y, x in cells}
    grids = frame(spark, POI_GRIDS.ddl, [_cell(f"{y} {x}", y, x) for y, x in cells])
    target = sum(poi_counts.values()) // 9
    cells_by_territory = defaultdict(list)
    for row in balance_territories(_pois(spark, poi_counts), grids, target).collect():
        cells_by_territory[row.territory_code].append(
            tuple(map(int, row.grid_code.split()))
        )
    assert len(cells_by_territory) == 9
    for territory in cells_by_territory.values():
        height, width = (max(coords) - min(coords) + 1 for coords in zip(*territory))
        assert abs(sum(map(poi_counts.get, territory)) - target) < 0.05 * target
        assert max(height, width) ** 2 < 3 * len(territory)


def test_territories_are_connected_and_complete(spark, odd, odd_dir):
    rings = brute_force.get_valid_rings(odd["poi_grids"])
    poi_counts = Counter(
        brute_force.match_pois_to_grids(odd["pois"], odd["poi_grids"]).values()
    )
    result = balanced_grid_territories(spark, odd_dir)
    territories = collect_by_key(
        result, "grid_code", "territory_code", "territory_grids", "territory_pois"
    )
    assert territories.keys() == rings.keys()

    def are_adjacent(a, b):
        return set(rings[a]) & set(rings[b]) or brute_force.intersection_area(
            rings[a], rings[b]
        )

    for territory in set(territories.values()):
        members = [code for code in rings if territories[code] == territory]
        assert territory[1:] == (
            len(members),
            sum(poi_counts[code] for code in members),
        )
        assert (
            len(set(brute_force.connected_components(members, are_adjacent).values()))
            == 1
        )


def test_multi_pass_rebalancing_keeps_plan_size_estimate_bounded(either_spark):
    point_type = "struct<lat:double,lon:double>"
    ddl = f"grid_code string, ring array<{point_type}>, position {point_type}, weight bigint"
    cells = [
        (f"{x:02}", square_ring(0.0, x, 1.0), (0.5, x + 0.5), 1, territory)
        for x, territory in enumerate("ABCCCCCCCCCC")
    ]
    rebalanced = _rebalance_loads(
        frame(either_spark, f"{ddl}, territory_code string", cells), 3, 5
    )
    territory_by_grid = collect_by_key(rebalanced, "grid_code", "territory_code")
    assert (
        "".join(territory_by_grid[code] for code in sorted(territory_by_grid))
        == "AAABBBBCCCCC"
    )
    assert (
        rebalanced._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**128
    )


def test_only_overloaded_grids_and_isolated_areas_miss_target_load(spark, data_root):
    result_pdf = balanced_grid_territories(spark, str(data_root / "sf0.1")).toPandas()
    territories = result_pdf.sort_values("poi_count").groupby("territory_code").tail(1)
    load_ratio = territories["territory_pois"] / territories["target_pois"]
    area = territories["territory_code"].str.rpartition("/")[0]
    is_overloaded = territories["poi_count"] > 1.25 * territories["target_pois"]
    assert list(territories["exception"].isna()) == list(load_ratio.between(0.75, 1.25))
    assert list(territories["exception"] == "overloaded_grid") == list(is_overloaded)
    assert (
        load_ratio.between(0.75, 1.25) | is_overloaded | ~area.duplicated(keep=False)
    ).all()
