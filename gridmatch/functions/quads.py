"""Geometry functions for quadrilaterals, the four-corner rings used by grids.

Spark evaluates higher-order array functions in interpreted mode. These formulas are unrolled per
corner so that they use code generation instead. Most read the eight columns from :func:`corners`.
"""

from __future__ import annotations

from gridmatch.functions import rings
from gridmatch.functions.formula import Formula
from gridmatch.functions.positions import AXES, Point, in_range, position

_CORNERS = [Point(f"_lat{i}", f"_lon{i}") for i in range(4)]
CORNER_COLUMNS = [name for corner in _CORNERS for name in corner]


def vertex_exprs(ring: str) -> list[str]:
    """Return SQL expressions for the four vertices of a ring."""
    return [f"{ring}[{i}]" for i in range(4)]


def corners(ring: str) -> list[str]:
    """Return ``selectExpr`` expressions that flatten a ring into ``CORNER_COLUMNS`` (0 if null).

    Non-nullable columns let the generated code skip a null check on every operation.
    """
    return [
        f"coalesce({ring}[{i}].{axis}, 0D) AS _{axis}{i}"
        for i in range(4)
        for axis in AXES
    ]


def bbox_exprs() -> list[str]:
    """Return ``selectExpr`` expressions for the corners' bounding box, as ``rings.BBOX_COLUMNS``."""
    return [
        f"{sql_func}({', '.join(values)}) AS {bound}_{axis}"
        for axis, values in zip(AXES, zip(*_CORNERS))
        for bound, sql_func in (("min", "least"), ("max", "greatest"))
    ]


@Formula
def as_ring() -> str:
    """Rebuild the ring from the columns produced by :func:`corners`."""
    vertices = (f"struct({lat} AS lat, {lon} AS lon)" for lat, lon in _CORNERS)
    return f"array({', '.join(vertices)})"


@Formula
def if_usable(*locations: str) -> str:
    """Build a ring from four locations, returning null unless all are valid."""
    all_valid = " AND ".join(
        in_range.sql(*Point.of(location)) for location in locations
    )
    return f"IF({all_valid}, array({', '.join(locations)}), NULL)"


@Formula
def middle(ring: str) -> str:
    """Return the mean of the corners. Unlike the centroid, it is defined for every valid ring."""
    sums = (
        " + ".join(f"{vertex}.{axis}" for vertex in vertex_exprs(ring)) for axis in AXES
    )
    return position.sql(*(f"({total}) / 4" for total in sums))


@Formula
def side(point: Point) -> str:
    """Classify a point as ``INSIDE``, on the ``BOUNDARY`` of, or ``OUTSIDE`` the quadrilateral."""
    return " * ".join(
        rings.edge_factor.sql(_CORNERS[i - 1], _CORNERS[i], point) for i in range(4)
    )


@Formula
def turn_count(direction: int) -> str:
    """Count the corners at which the ring turns in ``direction``: left (1) or right (-1)."""
    cross_products = (
        rings.cross.sql(_CORNERS[i - 1], _CORNERS[i], _CORNERS[i - 2]) for i in range(4)
    )
    return " + ".join(
        f"int(signum({product}) = {direction})" for product in cross_products
    )


def _total_moment_exprs() -> list[str]:
    first, second, third, fourth = _CORNERS
    triangle_moments = rings.triangle_moment_exprs(
        first, second, third
    ), rings.triangle_moment_exprs(first, third, fourth)
    return [f"({left} + {right})" for left, right in zip(*triangle_moments)]


@Formula
def area() -> str:
    """Return the area of a simple ring in square degrees, regardless of winding order."""
    return f"abs({_total_moment_exprs()[0]}) / 2"


@Formula
def centroid() -> str:
    """Return the area centroid of a simple ring."""
    return rings.centroid_of_moments.sql(_CORNERS[0], *_total_moment_exprs())
