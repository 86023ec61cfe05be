"""Distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from gridmatch.functions.formula import Formula

# The mean radius of the Earth.
EARTH_RADIUS_M = 6371008.8


@Formula
def distance_m(a: str, b: str) -> str:
    """Return the great-circle (haversine) distance between two positions, in metres."""
    lat_term, lon_term = (
        f"pow(sin(radians({b}.{axis} - {a}.{axis}) / 2), 2)" for axis in ("lat", "lon")
    )
    haversine = (
        f"{lat_term} + cos(radians({a}.lat)) * cos(radians({b}.lat)) * {lon_term}"
    )
    return f"nanvl(asin(sqrt({haversine})), pi() / 2) * {2 * EARTH_RADIUS_M}D"


def to_cartesian(position: str) -> tuple[str, str, str]:
    """Return Earth-centred x, y, z in metres, which are continuous at the poles and antimeridian."""
    lat = f"radians({position}.lat)"
    lon = f"radians({position}.lon)"
    parallel_radius = f"{EARTH_RADIUS_M}D * cos({lat})"
    return (
        f"{parallel_radius} * cos({lon})",
        f"{parallel_radius} * sin({lon})",
        f"{EARTH_RADIUS_M}D * sin({lat})",
    )


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
