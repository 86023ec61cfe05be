"""Format and parse geometries as well-known text (WKT), with longitude first."""

from __future__ import annotations

from gridmatch.functions.formula import Formula

_DECIMAL_PLACES = 16


@Formula
def plain(degrees: str) -> str:
    """Format a coordinate as its shortest decimal: up to 16 places, no exponent or trailing zeros.

    Only magnitudes below 1 can need rounding or print in scientific notation. Other values use a
    cast, which is several times faster than ``format_number``.
    """
    return f"""CASE
        WHEN {degrees} = int({degrees}) THEN string(int({degrees}))
        WHEN abs({degrees}) > 1 THEN string({degrees})
        ELSE format_number(CAST({degrees} AS decimal(18, {_DECIMAL_PLACES})), '0.{"#" * _DECIMAL_PLACES}')
    END"""


def _format_coordinates(position: str) -> str:
    return (
        f"concat({plain.sql(f'{position}.lon')}, ' ', {plain.sql(f'{position}.lat')})"
    )


def _path(vertices: str) -> str:
    return f"array_join(transform({vertices}, _vertex -> {_format_coordinates('_vertex')}), ', ')"


@Formula
def closed(ring: str) -> str:
    """Close a ring by appending its first vertex."""
    return f"concat({ring}, slice({ring}, 1, 1))"


@Formula
def point_text(position: str) -> str:
    """Format a position as ``POINT (lon lat)``."""
    return f"concat('POINT (', {_format_coordinates(position)}, ')')"


@Formula
def polygon_text(closed_ring: str) -> str:
    """Format a :func:`closed` ring as ``POLYGON ((lon lat, ...))``."""
    return f"concat('POLYGON ((', {_path(closed_ring)}, '))')"


@Formula
def polygon_vertices(text: str) -> str:
    """Parse the output of :func:`polygon_text` back into a closed ring."""
    lat, lon = (f"double(substring_index(_pair, ' ', {count}))" for count in (-1, 1))
    pairs = f"split(btrim({text}, 'POLYGON ()'), ', ')"
    return f"transform({pairs}, _pair -> struct({lat} AS lat, {lon} AS lon))"


@Formula
def multipolygon_text(closed_ring: str) -> str:
    """Format a :func:`closed` ring as a single-part ``MULTIPOLYGON``."""
    return f"concat('MULTIPOLYGON (((', {_path(closed_ring)}, ')))')"


@Formula
def location_text(position: str) -> str:
    """Format a position as ``lat,lon``, the format used by string location columns."""
    return (
        f"concat({plain.sql(f'{position}.lat')}, ',', {plain.sql(f'{position}.lon')})"
    )
