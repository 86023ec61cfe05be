"""Parse and validate positions: ``struct<lat, lon>`` in degrees, or null for invalid coordinates."""

from __future__ import annotations

from typing import NamedTuple

from gridmatch.functions.formula import Formula

POSITION_TYPE = "struct<lat:double,lon:double>"
AXES = ("lat", "lon")

# A string limited to these characters is a decimal number if and only if Spark can cast it. The
# cast alone would also accept "NaN", "Infinity", "1d" and hexadecimal.
_NUMBER_PATTERN = "[0-9.eE +-]++"


class Point(NamedTuple):
    """A position represented as separate latitude and longitude SQL expressions."""

    lat: str
    lon: str

    @classmethod
    def of(cls, location: str) -> Point:
        """Create a Point that references the fields of a ``struct<lat, lon>``."""
        return cls(f"{location}.lat", f"{location}.lon")


@Formula
def in_range(lat: str, lon: str) -> str:
    """Check that lat is in [-90, 90] and lon in [-180, 180]. Spark orders NaN above every number."""
    return f"abs({lat}) <= 90 AND abs({lon}) <= 180"


@Formula
def position(lat: str, lon: str) -> str:
    """Build a position, returning null if either coordinate is null, NaN or out of range."""
    return (
        f"IF({in_range.sql(lat, lon)}, named_struct('lat', {lat}, 'lon', {lon}), NULL)"
    )


@Formula
def checked(location: str) -> str:
    """Return a location struct if it is a valid position, otherwise null."""
    return position.sql(*Point.of(location))


@Formula
def parse_number(text: str) -> str:
    """Parse a decimal string as a double, returning null if it is malformed."""
    return (
        rf"IF({text} RLIKE r'\A{_NUMBER_PATTERN}\z', try_cast({text} AS DOUBLE), NULL)"
    )


@Formula
def parse_pair(text: str, *, lon_first: bool = False) -> str:
    """Parse ``"lat,lon"`` (or ``"lon,lat"``) without raising. Use :func:`checked` to validate it."""
    first, last = (
        f"try_cast(substring_index({text}, ',', {count}) AS DOUBLE)"
        for count in (1, -1)
    )
    lat, lon = (last, first) if lon_first else (first, last)
    is_pair = rf"{text} RLIKE r'\A{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z'"
    return f"IF({is_pair}, named_struct('lat', {lat}, 'lon', {lon}), NULL)"


@Formula
def parse_location(text: str, *, lon_first: bool = False) -> str:
    """Parse a location with :func:`parse_pair`, returning null unless it is a valid position."""
    return checked.sql(parse_pair.sql(text, lon_first=lon_first))


@Formula
def location_problem(text: str) -> str:
    """Return the reason :func:`parse_location` rejects a string, or null if it is valid."""
    lat, lon = Point.of(parse_pair.sql(text))
    return f"""CASE
        WHEN {text} IS NULL OR trim({text}) = '' THEN 'missing'
        WHEN regexp_count({text}, ',') != 1 THEN 'field_count'
        WHEN {lat} IS NULL OR {lon} IS NULL THEN 'not_number'
        WHEN NOT {in_range.sql(lat, lon)} THEN 'out_of_range'
    END"""
