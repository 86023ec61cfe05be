"""Kernels that clip an edge against the rings touching it and assemble segments into polygons.

Points are ``(lon, lat)`` and rings are counter-clockwise, so a ring's interior is to the left of
its edges. Intersections use exact rational arithmetic. Two crossing edges are therefore split at
the same double, so segments from different tasks can be joined without a tolerance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Point = Sequence[float]
Ring = Sequence[Point]
Edge = Sequence[Point]
Interval = tuple[Fraction | float, Fraction | float]

_LEFT, _RIGHT = 1, -1
_EDGES_ARROW_TYPE = pa.list_(pa.list_(pa.list_(pa.float64())))
_CHAINS_ARROW_TYPE = pa.list_(
    pa.struct([("points", pa.list_(pa.float64())), ("text", pa.string())])
)
_POLYGONS_ARROW_TYPE = pa.struct([("area", pa.float64()), ("text", pa.string())])


def _edges(ring: Sequence) -> Iterator[tuple]:
    return zip(ring, [*ring[1:], ring[0]])


def _crossings(edge: Edge, ring: Ring, side: int) -> list[Fraction]:
    """Return the sorted positions where the edge's line crosses the ring.

    The line is offset infinitesimally toward ``side``. The edge spans positions 0 to 1.
    """
    ratios = [value.as_integer_ratio() for point in (*edge, *ring) for value in point]
    scale = max(denominator for _, denominator in ratios)
    x0, y0, *coords = (
        numerator * (scale // denominator) for numerator, denominator in ratios
    )
    (dx, dy), *vertices = ((x - x0, y - y0) for x, y in zip(coords[::2], coords[1::2]))
    offset_vertices = [(x, y, dx * y - dy * x) for x, y in vertices]
    return sorted(
        Fraction(ax * by - bx * ay, b_offset - a_offset)
        for (ax, ay, a_offset), (bx, by, b_offset) in _edges(offset_vertices)
        if (a_offset * side > 0) != (b_offset * side > 0)
    )


def _find_inside_intervals(
    edge: Edge, rings: Iterable[Ring], side: int
) -> list[Interval]:
    bounds = [crossing for ring in rings for crossing in _crossings(edge, ring, side)]
    return list(zip(bounds[::2], bounds[1::2]))


def _find_outside_intervals(edge: Edge, ring: Ring, side: int) -> list[Interval]:
    bounds = [-math.inf, *_crossings(edge, ring, side), math.inf]
    return list(zip(bounds[::2], bounds[1::2]))


def _subtract_intervals(edge: Edge, intervals: list[Interval]) -> list[Edge]:
    """Return the segments of an edge that are not covered by any interval."""

    def interpolate(t: Fraction | int) -> Point:
        if t in (0, 1):
            return edge[int(t)]
        return [
            float(Fraction(a) + t * (Fraction(b) - Fraction(a))) for a, b in zip(*edge)
        ]

    segments, cursor = [], 0
    for start, end in sorted([*intervals, (1, math.inf)]):
        if start > cursor:
            segments.append([interpolate(cursor), interpolate(start)])
        cursor = max(cursor, end)
    return [segment for segment in segments if segment[0] != segment[1]]


def _find_uncovered_segments(
    edge: Edge, earlier: list[Ring], later: list[Ring], frame: Ring | None
) -> list[Edge]:
    # Deduplicate boundary segments shared by two rings: only the earlier ring keeps them.
    covered = _find_inside_intervals(
        edge, earlier + later, _RIGHT
    ) + _find_inside_intervals(edge, earlier, _LEFT)
    if frame:
        covered += _find_outside_intervals(
            edge, frame, _RIGHT
        ) + _find_outside_intervals(edge, frame, _LEFT)
    return _subtract_intervals(edge, covered)


def exposed_pieces(
    edge: pa.Array, earlier: pa.Array, later: pa.Array, frame: pa.Array
) -> pa.Array:
    """Return each edge's segments that lie on the boundary of the union with the touching rings.

    If ``frame`` is given, only segments strictly inside that ring are kept.
    """
    columns = (column.to_pylist() for column in (edge, earlier, later, frame))
    return pa.array(list(map(_find_uncovered_segments, *columns)), _EDGES_ARROW_TYPE)


def _build_tile_chains(pieces: Iterable[Edge]) -> Iterator[dict]:
    """Join segments at vertices of out-degree 1; a tile has all segments leaving its vertices."""
    outgoing = defaultdict(list)
    for start, end in sorted(pieces):
        outgoing[tuple(start)].append(tuple(end))
    pass_through = {
        end
        for ends in outgoing.values()
        for end in ends
        if len(outgoing.get(end, ())) == 1
    }
    for start in sorted(outgoing, key=pass_through.__contains__):
        while outgoing[start]:
            points = [start, outgoing[start].pop()]
            while points[-1] in pass_through and outgoing[points[-1]]:
                points.append(outgoing[points[-1]].pop())
            wkt_coords = (
                " ".join(np.format_float_positional(v, trim="-") for v in p)
                for p in points
            )
            yield {"points": np.ravel(points), "text": ", ".join(wkt_coords)}


def chains(pieces: pa.Array) -> pa.Array:
    """Merge the segments starting in each tile into unbranched chains, as coordinates and text."""
    return pa.array(
        [list(_build_tile_chains(tile.as_py())) for tile in pieces], _CHAINS_ARROW_TYPE
    )


class _Chain(NamedTuple):
    points: np.ndarray
    text: str


def _joined(parts: Sequence[_Chain]) -> _Chain:
    first, *rest = parts
    points = np.concatenate([first.points, *(part.points[1:] for part in rest)])
    return _Chain(
        points, ",".join([first.text, *(part.text.partition(",")[2] for part in rest)])
    )


def _turn_angle(incoming: _Chain, outgoing: _Chain) -> float:
    (ux, uy), (vx, vy) = (
        incoming.points[-1] - incoming.points[-2],
        outgoing.points[1] - outgoing.points[0],
    )
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _stitch_rings(parts: Iterable[_Chain]) -> Iterator[_Chain]:
    """Stitch chains into simple rings, taking the sharpest left turn at each junction."""
    outgoing = defaultdict(list)
    for part in parts:
        outgoing[tuple(part.points[0])].append(part)
    for vertex in list(outgoing):
        path, previous = {}, None
        while outgoing[vertex]:
            next_idx = (
                np.argmax([_turn_angle(previous, part) for part in outgoing[vertex]])
                if previous
                else 0
            )
            previous = path[vertex] = outgoing[vertex].pop(next_idx)
            vertex, cycle = tuple(previous.points[-1]), []
            while vertex in path:
                cycle.append(path.popitem()[1])
            if cycle and len((ring := _joined(cycle[::-1])).points) > 3:
                yield ring


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return math.fsum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2


def _contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    crosses_east = (x[:-1] * y[1:] > x[1:] * y[:-1]) == (y[1:] > 0)
    return np.count_nonzero(((y[:-1] > 0) != (y[1:] > 0)) & crosses_east) % 2 == 1


def _build_multipolygon(parts: pa.StructArray) -> dict:
    stitched = _stitch_rings(
        _Chain(points.values.to_numpy().reshape(-1, 2), text.as_py())
        for points, text in zip(*parts.flatten())
    )
    rings = sorted(
        ((_signed_area(ring.points), ring) for ring in stitched),
        key=lambda pair: pair[0],
    )
    polygons = [[ring] for area, ring in rings if area > 0]
    shells = [shell.points for (shell,) in polygons]
    bbox_min = np.array([shell.min(axis=0) for shell in shells]).reshape(-1, 2)
    bbox_max = np.array([shell.max(axis=0) for shell in shells]).reshape(-1, 2)
    for hole in (ring for area, ring in rings if area < 0):
        test_point = hole.points[:2].mean(axis=0)
        candidates = np.flatnonzero(
            ((bbox_min <= test_point) & (test_point <= bbox_max)).all(axis=1)
        )
        next(
            (polygons[i] for i in candidates if _contains_point(shells[i], test_point)),
            [],
        ).append(hole)

    def format_wkt_list(parts: Iterable[str]) -> str:
        return f"({', '.join(parts)})"

    body = format_wkt_list(
        format_wkt_list(f"({ring.text})" for ring in polygon) for polygon in polygons
    )
    area = math.fsum(area for area, _ in rings)
    return {"area": area, "text": f"MULTIPOLYGON {body if polygons else 'EMPTY'}"}


def multipolygons(parts: pa.Array) -> pa.Array:
    """Build a multipolygon from each list of :func:`chains`; return its ``area`` and WKT ``text``."""
    return pa.array(
        [_build_multipolygon(group.values) for group in parts], _POLYGONS_ARROW_TYPE
    )
