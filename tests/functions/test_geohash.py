import math
from random import Random

import pytest

from gridmatch.functions import geohash
from gridmatch.functions.positions import AXES, POSITION_TYPE
from tests.support import brute_force
from tests.support.frames import frame

KNOWN_GEOHASHES = {
    (42.605, -5.603): "ezs42s000esk",
    (57.64911, 10.40744): "u4pruydqqvj8",
    (31.103366, 121.367369): "wtw2cy1n0xtt",
    (0.0, 0.0): "s00000000000",
    (90.0, 180.0): "zzzzzzzzzzzz",
    (-90.0, -180.0): "000000000000",
}


def _points(spark, positions):
    return frame(spark, f"position {POSITION_TYPE}", zip(positions))


@pytest.fixture(scope="module")
def near_borders():
    """Return cell corners at every resolution, plus the adjacent doubles on either side."""
    rng = Random(0)
    corners = [
        tuple(
            rng.randrange(1, 2**bits) * span / 2**bits - span / 2 for span in (180, 360)
        )
        for bits in range(1, 31)
        for _ in range(10)
    ]
    adjacent = [
        tuple(math.nextafter(v, target) for v in c)
        for c in corners
        for target in (-999, 999)
    ]
    return corners + adjacent


def test_encode_matches_known_geohashes(spark):
    rows = (
        _points(spark, KNOWN_GEOHASHES).select(geohash.encode("position", 12)).collect()
    )
    assert [text for (text,) in rows] == list(KNOWN_GEOHASHES.values())


@pytest.mark.parametrize("length", [1, 2, 5, 6, 11, 12])
def test_encode_is_exact_at_cell_boundaries(spark, near_borders, length):
    rows = (
        _points(spark, near_borders)
        .select(geohash.encode("position", length))
        .collect()
    )
    assert [text for (text,) in rows] == [
        brute_force.geohash(p, length) for p in near_borders
    ]


@pytest.mark.parametrize("length", [1, 6, 7, 12])
def test_decoded_cell_contains_position(spark, near_borders, length):
    geohashes_df = frame(
        spark, "text string", [(brute_force.geohash(p, length),) for p in near_borders]
    )
    bounds = (
        geohash.degrees_at("cell", length, axis, fraction)
        for axis in AXES
        for fraction in (0, 1)
    )
    rows = (
        geohashes_df.select(geohash.decode("text").alias("cell"))
        .select(*bounds)
        .collect()
    )
    for (lat, lon), (south, north, west, east) in zip(near_borders, rows, strict=True):
        assert south <= lat < north and west <= lon < east
        assert (north - south) * (east - west) == 180 * 360 / 32**length


def test_sort_key_matches_lexicographic_order(spark, near_borders):
    cells_df = _points(spark, near_borders).select(
        geohash.cell_of("position").alias("cell")
    )
    rows = cells_df.select(
        geohash.sort_key("cell"), geohash.text_of("cell", 12)
    ).collect()
    assert [text for _, text in sorted(rows)] == sorted(text for _, text in rows)


def test_normalize_returns_null_for_invalid_geohashes(spark):
    inputs = [" EzS42 ", "", "a", "z" * 13, "ez s", "ezs\n", "\N{KELVIN SIGN}", None]
    rows = (
        frame(spark, "text string", zip(inputs))
        .select(geohash.normalize("text"))
        .collect()
    )
    assert [text for (text,) in rows] == ["ezs42", *[None] * 7]


@pytest.mark.parametrize("precision", [0, 13, -1, 6.0, "6", True, None])
def test_rejects_invalid_precision(precision):
    with pytest.raises(ValueError, match="1 to 12"):
        geohash.validate_precision(precision)
