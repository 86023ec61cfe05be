"""Planar geometry, in degrees, for rings: arrays of positions whose last vertex joins the first.

See :mod:`gridmatch.functions.quads` for faster formulas for rings with exactly four corners.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gridmatch.functions.formula import Formula
from gridmatch.functions.positions import AXES, POSITION_TYPE, Point, in_range, position

RING_TYPE = f"array<{POSITION_TYPE}>"

# Results of a point-in-polygon test.
INSIDE, BOUNDARY, OUTSIDE = -1, 0, 1

BBOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")
EDGE_FIELDS = ("lat1", "lon1", "lat2", "lon2")


def bbox_columns(ring: str) -> dict[str, Column]:
    """Return the ring's bounding box as the four ``BBOX_COLUMNS``."""
    return {
        f"{bound}_{axis}": expr(f"array_{bound}({ring}.{axis})")
        for axis in AXES
        for bound in ("min", "max")
    }


def ends(edge: str) -> tuple[Point, Point]:
    """Return the start and end points of an element of :func:`edges`."""
    return Point(f"{edge}.lat1", f"{edge}.lon1"), Point(f"{edge}.lat2", f"{edge}.lon2")


@Formula
def if_usable(vertices: str) -> str:
    """Return the ring if it has at least three vertices and all are valid, otherwise null."""
    all_valid = f"forall({vertices}, _vertex -> {in_range.sql(*Point.of('_vertex'))})"
    return f"IF(size({vertices}) >= 3 AND {all_valid}, {vertices}, NULL)"


@Formula
def closed_if_usable(vertices: str) -> str:
    """Validate the ring with :func:`if_usable` and, if it is open, append its first vertex."""
    is_open = f"get({vertices}, 0) != get({vertices}, size({vertices}) - 1)"
    return f"concat({if_usable.sql(vertices)}, slice({vertices}, 1, int({is_open})))"


@Formula
def edges(ring: str) -> str:
    """Return the ring's edges in order, as structs with the ``EDGE_FIELDS``."""
    next_vertices = f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"
    zipped = (
        f"arrays_zip({ring}.lat, {ring}.lon, {next_vertices}.lat, {next_vertices}.lon)"
    )
    fields = ", ".join(f"{name}: double" for name in EDGE_FIELDS)
    return f"CAST({zipped} AS array<struct<{fields}>>)"


@Formula
def without_repeats(ring: str) -> str:
    """Remove consecutive duplicate vertices, including a closing vertex equal to the first."""
    return (
        f"filter({ring}, (_vertex, _i) -> _vertex != {ring}[(_i + 1) % size({ring})])"
    )


@Formula
def cross(origin: Point, a: Point, b: Point) -> str:
    """Return twice the signed area of the triangle (origin, a, b), positive if counter-clockwise."""
    lat, lon = origin
    return (
        f"({a.lon} - {lon}) * ({b.lat} - {lat}) - ({b.lon} - {lon}) * ({a.lat} - {lat})"
    )


@Formula
def edge_factor(a: Point, b: Point, p: Point) -> str:
    """Return -1 if edge ``a``-``b`` crosses a ray cast east from ``p``, 0 if ``p`` is on it, else 1.

    The product over a ring's edges is the point-in-polygon result under the even-odd rule.
    Reversing an edge gives a bit-identical factor, so a point never matches both grids that share
    an edge.
    """
    return f"""CASE
        WHEN ({a.lat} > {p.lat}) != ({b.lat} > {p.lat}) THEN signum(IF(
            {a.lon} = {b.lon}, {p.lon} - {a.lon}, {cross.sql(p, a, b)} * signum({a.lat} - {b.lat})))
        WHEN {a.lat} = {p.lat} AND (
            {a.lon} = {p.lon} OR {b.lat} = {p.lat} AND ({a.lon} < {p.lon}) != ({b.lon} < {p.lon}))
        THEN {BOUNDARY}
        ELSE {OUTSIDE}
    END"""


@Formula
def contains(ring: str, place: str) -> str:
    """Check whether a position is strictly inside the ring, using the even-odd rule."""
    factor = edge_factor.sql(*ends("_edge"), Point.of(place))
    side = f"aggregate({edges.sql(ring)}, 1D, (_side, _edge) -> _side * {factor})"
    return f"IF({place} IS NULL, NULL, {side} = {INSIDE})"


@Formula
def signed_area(ring: str) -> str:
    """Return the signed area in square degrees, positive for a counter-clockwise ring."""
    cross_product = cross.sql(Point.of(f"{ring}[0]"), *ends("_edge"))
    return (
        f"aggregate({edges.sql(ring)}, 0D, (_sum, _edge) -> _sum + {cross_product}) / 2"
    )


def triangle_moment_exprs(origin: Point, a: Point, b: Point) -> list[str]:
    """Return a triangle's contribution to the three sums used by :func:`centroid_of_moments`.

    Moments are relative to ``origin`` to preserve precision for small rings far from (0, 0).
    """
    weight = cross.sql(origin, a, b)
    return [
        weight,
        *(f"{weight} * (({u} - {o}) + ({v} - {o}))" for o, u, v in zip(origin, a, b)),
    ]


@Formula
def centroid_of_moments(origin: Point, weight: str, lat: str, lon: str) -> str:
    """Compute a centroid from the summed results of :func:`triangle_moment_exprs`."""
    offsets = (f"try_divide({moment}, 3 * {weight})" for moment in (lat, lon))
    return position.sql(
        *(f"{origin_coord} + {offset}" for origin_coord, offset in zip(origin, offsets))
    )


@Formula
def centroid(ring: str) -> str:
    """Return the signed-area-weighted centroid; null if the area is 0 or the result is out of range."""
    origin = Point.of(f"get({ring}, 0)")
    sums = [f"_sums[{i}]" for i in range(3)]
    updated_sums = map(
        " + ".join, zip(sums, triangle_moment_exprs(origin, *ends("_edge")))
    )
    return f"""aggregate(
        {edges.sql(ring)},
        array(0D, 0D, 0D),
        (_sums, _edge) -> array({", ".join(updated_sums)}),
        _sums -> {centroid_of_moments.sql(origin, *sums)})"""
