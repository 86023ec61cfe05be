"""Slow, exact reference implementations. Positions are ``(lat, lon)``; rings are lists of them."""

import math
import re
from fractions import Fraction
from itertools import combinations

from gridmatch.sources.tables import TYPED_CORNERS


def is_valid(position) -> bool:
    if position is None or None in position:
        return False
    return abs(position[0]) <= 90 and abs(position[1]) <= 180


def geohash(position, length: int) -> str:
    """Encode a geohash by alternately bisecting the longitude and latitude ranges."""
    ranges, bits = [[-90.0, 90.0], [-180.0, 180.0]], ""
    for bit_index in range(5 * length):
        axis = 1 - bit_index % 2
        midpoint = sum(ranges[axis]) / 2
        is_upper = position[axis] >= midpoint
        ranges[axis][not is_upper] = midpoint
        bits += str(int(is_upper))
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(b, 2)] for b in re.findall(".{5}", bits)
    )


def distance_m(a, b) -> float:
    """Return the great-circle distance in meters, using the angle between two unit vectors."""

    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    u, v = to_unit_vector(a), to_unit_vector(b)
    return 2 * 6371008.8 * math.atan2(math.dist(u, v), math.dist(u, [-x for x in v]))


def _edges(ring):
    return list(zip(ring, [*ring[1:], *ring[:1]]))


def _to_fractions(*positions):
    return [tuple(map(Fraction, position)) for position in positions]


def _cross_product(a, b, c) -> Fraction:
    a, b, c = _to_fractions(a, b, c)
    return (b[1] - a[1]) * (c[0] - a[0]) - (b[0] - a[0]) * (c[1] - a[1])


def _bboxes_intersect(points_a, points_b) -> bool:
    return all(
        min(a) <= max(b) and min(b) <= max(a)
        for a, b in zip(zip(*points_a), zip(*points_b))
    )


def _is_on_edge(edge, position) -> bool:
    return _bboxes_intersect(edge, [position]) and _cross_product(*edge, position) == 0


def relation(ring, position) -> str:
    """Classify a position as ``inside``, ``boundary`` or ``outside`` using the even-odd rule."""
    if not _bboxes_intersect(ring, [position]):
        return "outside"
    if any(_is_on_edge(edge, position) for edge in _edges(ring)):
        return "boundary"
    spanning_edges = [
        sorted(e) for e in _edges(ring) if min(e)[0] <= position[0] < max(e)[0]
    ]
    return (
        "inside"
        if sum(_cross_product(*edge, position) > 0 for edge in spanning_edges) % 2
        else "outside"
    )


def containing(rings: dict, position) -> list:
    """Return the keys of the rings that strictly contain a position, in ascending order."""
    if not is_valid(position):
        return []
    return sorted(
        key for key, ring in rings.items() if relation(ring, position) == "inside"
    )


def get_valid_rings(typed_grids) -> dict:
    """Map grid code to ring for each grid with four valid corners."""
    rings = {
        grid["grid_code"]: [grid[name] for name in TYPED_CORNERS]
        for grid in typed_grids
    }
    return {code: ring for code, ring in rings.items() if all(map(is_valid, ring))}


def match_pois_to_grids(pois, typed_grids) -> dict:
    """Map each POI ID to the smallest code among its containing grids, omitting unmatched POIs."""
    rings = get_valid_rings(typed_grids)
    codes = {
        position: containing(rings, position)
        for position in {poi["location"] for poi in pois}
    }
    return {
        poi["poi_id"]: codes[poi["location"]][0]
        for poi in pois
        if codes[poi["location"]]
    }


def signed_area(ring) -> Fraction:
    return sum(_cross_product((0, 0), a, b) for a, b in _edges(ring)) / 2


def is_simple(ring) -> bool:
    def edges_intersect(e, f):
        if any(_is_on_edge(e, end) for end in f) or any(
            _is_on_edge(f, end) for end in e
        ):
            return True
        return (
            _cross_product(*e, f[0]) * _cross_product(*e, f[1]) < 0
            and _cross_product(*f, e[0]) * _cross_product(*f, e[1]) < 0
        )

    edges = [(a, b) for a, b in _edges(ring) if a != b]
    non_adjacent_pairs = (
        (i, j)
        for i, j in combinations(range(len(edges)), 2)
        if 1 < j - i < len(edges) - 1
    )
    candidate_pairs = (
        (edges[i], edges[j])
        for i, j in non_adjacent_pairs
        if _bboxes_intersect(edges[i], edges[j])
    )
    return signed_area(ring) != 0 and not any(
        edges_intersect(e, f) for e, f in candidate_pairs
    )


def _clip_to_half_plane(edge, ring):
    """Clip a ring to the half-plane on the left of an edge."""
    clipped = []
    for a, b in _edges(ring):
        side_a, side_b = _cross_product(*edge, a), _cross_product(*edge, b)
        if side_a >= 0:
            clipped.append(a)
        if side_a * side_b < 0:
            clipped.append(
                tuple(u + (v - u) * side_a / (side_a - side_b) for u, v in zip(a, b))
            )
    return clipped


def intersection_area(ring_a, ring_b) -> Fraction:
    """Compute the intersection area by clipping one ring to a fan triangulation of the other."""
    if not _bboxes_intersect(ring_a, ring_b):
        return Fraction(0)
    total = 0
    for a, b in _edges(ring_b)[1:-1]:
        orientation = _cross_product(ring_b[0], a, b)
        clipped = _to_fractions(*ring_a)
        for edge in _edges([ring_b[0], a, b] if orientation > 0 else [ring_b[0], b, a]):
            clipped = _clip_to_half_plane(edge, clipped)
        total += Fraction(signed_area(clipped)) * (
            (orientation > 0) - (orientation < 0)
        )
    return abs(total)


def parse_multipolygon(wkt: str) -> list:
    """Parse a WKT multipolygon into polygons, each an outer ring followed by its holes."""

    def parse_ring(vertices: str):
        return [
            tuple(map(float, reversed(vertex.split())))
            for vertex in vertices.split(",")
        ]

    assert wkt.startswith("MULTIPOLYGON (((") and wkt.endswith(")))")
    polygons = wkt.removeprefix("MULTIPOLYGON (((").removesuffix(")))").split(")), ((")
    return [list(map(parse_ring, polygon.split("), ("))) for polygon in polygons]


def multipolygon_contains(polygons, position) -> bool:
    return any(
        relation(outer, position) == "inside"
        and all(relation(hole, position) == "outside" for hole in holes)
        for outer, *holes in polygons
    )


def connected_components(nodes, are_adjacent) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in roots and are_adjacent(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return roots
