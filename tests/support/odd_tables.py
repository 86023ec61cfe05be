"""Small synthetic test tables dominated by edge cases.

The test area spans the equator and the prime meridian. Coordinates are binary fractions, so a
position can lie exactly on a slanted edge. The data is skewed: about a third of the POIs share one
position, a third of the readings one device and a third of the store updates one store.
"""

import math
from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from tests.support.frames import location_text, square_ring, text_grid, typed_grid

CELL_SIZE = 2.0**-9
HOTSPOT_POSITION = (CELL_SIZE / 4, CELL_SIZE / 2)
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_BEFORE_EPOCH = datetime(1969, 12, 31, tzinfo=UTC)
_CELL_INDICES = range(-5, 5)
_INVALID_POSITIONS = [
    None,
    (None, 1.0),
    (math.nan, 0.0),
    (0.0, math.inf),
    (91.0, 0.0),
    (0.0, -180.5),
]
_OUTLIER_POSITIONS = [
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (10.5, 20.5),
    (20.5, 10.5),
]
_OUTLIER_POSITIONS += [
    (45.0, 179.9999),
    (45.0, -179.9999),
    (89.9999, 0.0),
    (89.9999, 179.0),
    (-1e-7, 100.0),
]
_MALFORMED_LOCATIONS = [
    None,
    "",
    "  ",
    "here",
    "1",
    "1,2,3",
    "NaN,0",
    "1d,2",
    "0x1p0,1",
    "(1,2)",
    "1;2",
    ",",
]
_MALFORMED_LOCATIONS += [
    "1，2",
    "1,2\n",
    "\t1,2",
    "91,0",
    "1e999,0",
    " +1e-3 , .1E-2 ",
    "0.,-0",
    "100,10.5",
]
_ADDRESSES = [
    None,
    "",
    " padded ",
    "1 Elm Road, Ton",
    'gate "B"',
    "a\\",
    "two\nlines",
    "街5号",
]
_ADDRESSES += ["dos\r\nline", "bare\rreturn", '"', ",", "#1", "x" * 5000]
_NAMES = [
    None,
    "",
    " ",
    "Café Ash",
    " CAFÉ  ASH",
    "cafe ash",
    "Oak",
    "oak ",
    "Elm",
    "Fir",
]


def _scale_corners(*corners):
    return [(row * CELL_SIZE, column * CELL_SIZE) for row, column in corners]


def _generate_grid_rings(rng: Random) -> list:
    """Generate a tiling with a missing column and a hole, followed by edge-case rings."""
    vertices = {
        (row, column): (
            (row + rng.choice((0, 0, 1 / 16))) * CELL_SIZE,
            column * CELL_SIZE,
        )
        for row in range(-5, 6)
        for column in range(-5, 6)
    }
    tiling = [
        [vertices[corner] for corner in square_ring(row, column, 1)][
            :: rng.choice((1, 1, -1))
        ]
        for row in _CELL_INDICES
        for column in _CELL_INDICES
        if column != 2 and (row, column) != (-3, -3)
    ]
    edge_cases = [
        *[tiling[50]] * 6,
        square_ring(-1.5 * CELL_SIZE, -1.25 * CELL_SIZE, CELL_SIZE),
        square_ring(1.5 * CELL_SIZE, -4.5 * CELL_SIZE, 3 * CELL_SIZE),
        _scale_corners((6, 0), (7, 1), (6, 1), (7, 0)),
        _scale_corners((6, 2), (6, 4), (6.5, 2.5), (8, 2)),
        _scale_corners((3.5, 1.5), (3.5, 3.5), (4, 2), (5.5, 1.5)),
        _scale_corners((6, -2), (6, -1), (7, -1), (7, -1)),
        _scale_corners((6, -4), (6, -3), (7, -3), (6, -3)),
        _scale_corners((-7, 0), (-7, 1), (-7, 2), (-7, 3)),
        _scale_corners(*[(-7, -2)] * 4),
        square_ring(10.0, 20.0, 1.0),
        square_ring(45 - CELL_SIZE / 2, 180 - CELL_SIZE, CELL_SIZE),
        square_ring(90 - CELL_SIZE, -CELL_SIZE / 2, CELL_SIZE),
        *([*tiling[0][:3], corner] for corner in _INVALID_POSITIONS),
    ]
    return tiling + edge_cases


def _generate_center(rng: Random, ring):
    if rng.random() < 0.1:
        return rng.choice([*_INVALID_POSITIONS, *_OUTLIER_POSITIONS])
    return tuple((a + b) / 2 for a, b in zip(ring[0], ring[2]))


def _random_position(rng: Random):
    if rng.random() < 0.12:
        return rng.choice([*_INVALID_POSITIONS, *_OUTLIER_POSITIONS])
    subdivisions = rng.choice((2, 64, 64))
    return tuple(
        rng.randint(-8 * subdivisions, 8 * subdivisions) / subdivisions * CELL_SIZE
        for _ in range(2)
    )


def _add_duplicates(rng: Random, rows: list) -> list:
    with_duplicates = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[50]] * 20]
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_store(rng: Random) -> dict:
    def random_date(*years):
        year = rng.choice(years)
        return year and datetime(year, rng.choice((1, 1, 4, 8)), 1, tzinfo=UTC)

    near_hotspot = tuple(
        degrees + rng.randint(-40, 40) * CELL_SIZE / 64 for degrees in HOTSPOT_POSITION
    )
    position = rng.choice(
        [HOTSPOT_POSITION, near_hotspot, *(_random_position(rng) for _ in range(5))]
    )
    return {
        "name": rng.choice(_NAMES),
        "city_code": rng.choice((None, "01", "1")),
        "address": rng.choice(_ADDRESSES),
        "brand_id": rng.choice((None, -1, 1, 1, 2, 2**31 - 1)),
        "store_type_id": rng.choice((None, -1, 1, 2)),
        "location": (
            rng.choice(_MALFORMED_LOCATIONS)
            if rng.random() < 0.15
            else location_text(position)
        ),
        "update_time": random_date(None, 2024, 2025),
        "on_date": random_date(None, 1960, 2017, 2018, 2020, 2024, 2025),
        "off_date": random_date(None, None, None, 2017, 2020, 2025, 2099),
    }


def _pois(rng: Random) -> list[dict]:
    return [
        {
            "poi_id": poi_id,
            "address": rng.choice(_ADDRESSES),
            "location": (
                HOTSPOT_POSITION if rng.random() < 1 / 3 else _random_position(rng)
            ),
            "district_code": rng.choice((None, -1, 0, 1, 1, 1, 2, 77)),
        }
        for poi_id in [-(2**63), 2**63 - 1, *range(-100, 1400)]
    ]


def _generate_store_updates(rng: Random) -> list[dict]:
    updates = []
    for update_id in range(400):
        deleted = rng.random() < 0.2
        update = {
            "update_id": update_id,
            "store_id": 7 if rng.random() < 1 / 3 else rng.randrange(380, 520),
            "deleted": deleted,
            "update_time": datetime(2025, rng.randint(1, 6), 1, tzinfo=UTC),
            "received_time": START_TIME + timedelta(hours=rng.randrange(100)),
        }
        updates.append(update if deleted else _random_store(rng) | update)
    return updates


def _generate_grid_updates(rng: Random, codes: list[str], rings: list) -> list[dict]:
    revisions = []
    for revision_id in range(120):
        code = rng.choice([*codes[:40], "new", "a"])
        retired = rng.random() < 0.2
        grid = {"grid_code": code} if retired else text_grid(code, rng.choice(rings))
        valid_from = START_TIME + timedelta(days=rng.randint(-1, 3))
        revisions.append(
            dict(grid, revision_id=revision_id, retired=retired, valid_from=valid_from)
        )
    return revisions


def _readings(rng: Random) -> list[dict]:
    readings, position = [], HOTSPOT_POSITION
    for point_id in range(900):
        position = _random_position(rng) if rng.random() < 0.4 else position
        event_time = START_TIME + timedelta(
            days=point_id // 300, minutes=point_id % 300 // 10 * 30
        )
        delay = timedelta(hours=rng.choice((-1, 0, 0, 0, 5, 24, 24.001, 90)))
        reading = {
            "point_id": point_id,
            "device_id": rng.choice((None, 0, 0, -1, 2, 3)),
            "area_hash": rng.choice(
                [None, "", " EZS42 ", "z" * 12, "z" * 13, "s", "ail", "0"]
            ),
            "event_time": event_time if rng.random() < 0.95 else None,
            "received_time": event_time + delay if point_id % 50 else _BEFORE_EPOCH,
        }
        readings.append(reading | dict(zip("yx", position or (None, None))))
    bbox_corners = [
        (23.22, 152.14),
        (23.23, 152.15),
        (0.0, -135.0),
        (90.0, 180.0),
        (0.0, 149.9),
    ]
    period_boundaries = [
        START_TIME + timedelta(hours=hours) for hours in (0, 120, 222, 234, 336)
    ]
    for point_id, ((y, x), event_time) in enumerate(
        product(bbox_corners, period_boundaries), 900
    ):
        timestamps = {"event_time": event_time, "received_time": event_time}
        readings.append(
            {"point_id": point_id, "device_id": None, "y": y, "x": x, **timestamps}
        )
    return readings


def _generate_poi_lines(rng: Random) -> list[dict]:
    def random_line() -> str:
        address = rng.choice(
            ["", " ", "New Road", "new  road ", '"1 Elm, Ton"', 'open "quote']
        )
        near_hotspot = tuple(
            degrees + rng.randint(-60, 60) * CELL_SIZE / 64
            for degrees in HOTSPOT_POSITION
        )
        return f"{address},{location_text(rng.choice([near_hotspot, HOTSPOT_POSITION, _random_position(rng)]))},"

    return [
        {"line_id": n, "file_name": f"{n % 3}.csv", "line": random_line()}
        for n in range(400)
    ]


def _generate_zone_rings(rng: Random) -> list:
    def random_star_ring(num_vertices: int, radius: float):
        lat, lon = (rng.randint(-5, 5) for _ in range(2))
        polar_coords = [
            (rng.uniform(0.4, 1), math.tau * i / num_vertices)
            for i in range(num_vertices)
        ]
        vertices = [
            (lat + r * radius * math.sin(a), lon + r * radius * math.cos(a))
            for r, a in polar_coords
        ]
        ring = _scale_corners(
            *((round(y * 256) / 256, round(x * 256) / 256) for y, x in vertices)
        )
        return (ring + ring[: rng.randint(0, 1)])[:: rng.choice((1, -1))]

    return [
        *(random_star_ring(rng.randint(3, 14), 2) for _ in range(16)),
        random_star_ring(120, 6),
        square_ring(-30.0, -40.0, 70.0),
        _scale_corners((0, 0), (0, 0), (0, 2), (2, 2), (2, 2), (2, 0)),
        _scale_corners((0, 0), (2, 2), (0, 2), (2, 0)),
        _scale_corners((0, 0), (3, 3), (0, 3), (1, 0)),
        _scale_corners((0, 0), (0, 4), (2, 4), (0, 2), (2, 0)),
        _scale_corners((0, 0), (1, 1), (2, 2)),
        _scale_corners((0, 0), (1, 1)),
        *([*square_ring(0.0, 0.0, CELL_SIZE), vertex] for vertex in _INVALID_POSITIONS),
        [],
        None,
    ]


def build_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table. Both grid layers share the same codes and rings."""
    rng = Random(seed)
    rings = _generate_grid_rings(rng)
    codes = [f"{rng.choice('GgÉ ')}{n}" for n in rng.sample(range(1000), len(rings))]
    centers = [_generate_center(rng, ring) for ring in rings]
    districts = [
        rng.choice((None, -1, 1, 1, 1, 2, 2)) if n > 36 else None for n in range(200)
    ]
    return {
        "pois": _add_duplicates(rng, _pois(rng)),
        "poi_grids": _add_duplicates(
            rng, list(map(typed_grid, codes, rings, districts, centers))
        ),
        "stores": [
            {"store_id": store_id, **_random_store(rng)} for store_id in range(-20, 480)
        ],
        "store_grids": list(map(text_grid, codes, rings, centers)),
        "store_updates": _add_duplicates(rng, _generate_store_updates(rng)),
        "grid_updates": _add_duplicates(rng, _generate_grid_updates(rng, codes, rings)),
        "raw_points": _add_duplicates(rng, _readings(rng)),
        "trade_zones": [
            {
                "zone_id": zone_id,
                "store_id": rng.choice((None, 9999, *range(20))),
                "ring": ring,
            }
            for zone_id, ring in enumerate(_generate_zone_rings(rng))
        ],
        "poi_lines": _generate_poi_lines(rng),
    }
