"""Test distance searches against brute force, covering dense clusters, poles and the antimeridian."""

import math
from collections import Counter
from random import Random

import pytest

from gridmatch.functions.positions import POSITION_TYPE
from gridmatch.operators import proximity
from gridmatch.operators.lookup import lookup_join
from gridmatch.operators.nearest import with_nearest_site
from gridmatch.plans.market.distances import nearest_stores
from gridmatch.sources.tables import POIS, STORES
from tests.support.brute_force import connected_components, distance_m
from tests.support.frames import collect_by_key, frame


def _random_positions(seed, crowd):
    rng = Random(seed)

    def jitter(lat, lon, degrees):
        wrapped_lon = (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180
        return lat + rng.uniform(-degrees, degrees), wrapped_lon

    positions = [
        *(jitter(48, 11, 0.0006) for _ in range(crowd)),
        *(jitter(48, 11, 0.006) for _ in range(150)),
        *(jitter(48, 11, 0.2) for _ in range(30)),
        *(jitter(-20, 180, 0.003) for _ in range(40)),
        *((90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)) for _ in range(40)),
        *(jitter(0, 90 * seed, 80) for _ in range(10)),
        *[(48.001, 11.001)] * 30,
    ]
    return dict(zip(rng.sample(range(-999, 9999), len(positions)), positions))


def _points(spark, positions, key="id"):
    return frame(spark, f"{key} bigint, position {POSITION_TYPE}", positions.items())


@pytest.mark.parametrize("limit_m", [math.inf, 150])
def test_nearest_site_matches_brute_force(spark, limit_m):
    sites = _random_positions(0, crowd=900)
    queries = _random_positions(1, crowd=50)

    def find_nearest_site(position):
        distances = (
            (distance_m(position, site), site_id) for site_id, site in sites.items()
        )
        candidates = [
            (round(metres, 2), site_id)
            for metres, site_id in distances
            if metres <= limit_m
        ]
        return min(candidates)[1] if candidates else None

    actual = with_nearest_site(
        _points(spark, queries), _points(spark, sites, "site"), "site", limit_m
    )
    assert collect_by_key(actual, "id", "site") == {
        i: find_nearest_site(position) for i, position in queries.items()
    }


def test_distances_tie_at_centimetre_precision(spark):
    sites = {1: (0.0, 0.00100002), 2: (0.0, -0.001), 3: (0.001, 0.0)}
    actual = with_nearest_site(
        _points(spark, {0: (0.0, 0.0)}), _points(spark, sites, "site"), "site"
    )
    expected_distance = pytest.approx(distance_m((0, 0), sites[1]), abs=1e-6)
    assert collect_by_key(actual, "id", "site", "distance_m") == {
        0: (1, expected_distance)
    }


def test_preserves_query_rows_when_sites_are_empty(spark):
    actual = with_nearest_site(
        _points(spark, {0: (1.0, 2.0)}), _points(spark, {}, "site"), "site"
    )
    assert collect_by_key(actual, "id", "site", "distance_m") == {0: (None, None)}


@pytest.mark.parametrize("limit_m", [math.inf, 150])
def test_passthrough_ids_may_be_null_duplicated_or_colocated(shuffling_spark, limit_m):
    sites = {7: (48.0, 11.0), 8: (48.0, 11.003)}
    near, far = (48.0005, 11.0), (10.0, 10.0)
    unique_position_rows = [
        (1, (48.0, 11.0001)),
        (1, (48.0, 11.0029)),
        (None, (48.0, 11.0002)),
        (2, (48.1, 11.0)),
    ]
    queries = [
        *unique_position_rows,
        (3, far),
        (3, far),
        (None, far),
        *((i, near) for i in range(10, 20)),
    ]

    def find_nearest_site(position):
        metres, site_id = min(
            (distance_m(position, site), i) for i, site in sites.items()
        )
        return site_id if metres <= limit_m else None

    queries_df = frame(shuffling_spark, f"id bigint, position {POSITION_TYPE}", queries)
    actual = with_nearest_site(
        queries_df, _points(shuffling_spark, sites, "site"), "site", limit_m, "id"
    )
    assert Counter(row[:3] for row in actual.collect()) == Counter(
        (i, position, find_nearest_site(position)) for i, position in queries
    )


@pytest.mark.parametrize("store_id", [5, None], ids=["one store", "no store"])
def test_only_colocated_pois_use_lookup_join(spark, monkeypatch, store_id):
    lookup_row_counts = []

    def lookup_join_spy(facts, lookup_df, *args):
        lookup_row_counts.append(lookup_df.count())
        return lookup_join(facts, lookup_df, *args)

    monkeypatch.setattr("gridmatch.operators.nearest.lookup_join", lookup_join_spy)
    pois = [
        {"poi_id": i, "location": (48.0, 11 + max(i, 2) / 10**6)}
        for i in [0, *range(30)]
    ]
    stores = [{"store_id": store_id, "location": "48,11"}] if store_id else []
    actual = nearest_stores(
        frame(spark, POIS.ddl, pois), frame(spark, STORES.ddl, stores)
    )
    assert collect_by_key(actual, "poi_id", "store_id") == dict.fromkeys(
        range(30), store_id
    )
    assert lookup_row_counts == [1]


def test_counts_are_exact_when_dense_cluster_straddles_radius(spark):
    positions = _random_positions(0, crowd=1200)
    points = _points(spark, positions)
    counts = collect_by_key(
        proximity.count_within_radius(points, points, 300), "id", "site_count"
    )
    assert counts == {
        i: sum(distance_m(position, other) <= 300 for other in positions.values())
        for i, position in positions.items()
    }


def test_cluster_ids_match_brute_force(spark):
    positions = _random_positions(0, crowd=900)
    clustered = proximity.with_cluster_id(_points(spark, positions), "id", 90, "chain")
    expected = connected_components(
        positions, lambda a, b: distance_m(positions[a], positions[b]) <= 90
    )
    assert collect_by_key(clustered, "id", "chain") == expected
