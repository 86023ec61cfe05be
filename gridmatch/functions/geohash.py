"""Standard base-32 geohashes, with precision measured in characters.

Jobs use a *cell* as their grouping and join key: a bigint that packs the 30-bit longitude index
(high bits) and 30-bit latitude index (low bits) of a 12-character geohash. For shorter geohashes,
the low bits of both indexes are cleared. Cells are converted to strings only for output rows.

A ``length`` argument is either an integer or the name of an integer column.
"""

from __future__ import annotations

from typing import NamedTuple

from gridmatch.functions.formula import Formula

MAX_PRECISION = 12

# The 32 geohash characters, ordered by value.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_BITS_PER_AXIS = 30
_CELLS_PER_AXIS = 1 << _BITS_PER_AXIS
_AXIS_RANGE_DEGREES = {"lat": 180, "lon": 360}
_PRECISIONS = range(1, MAX_PRECISION + 1)


def validate_precision(precision: int) -> int:
    """Return ``precision``, or raise ``ValueError`` if it is not an integer from 1 to 12."""
    if type(precision) is not int or precision not in _PRECISIONS:
        raise ValueError(
            f"precision must be 1 to {MAX_PRECISION} characters, not {precision!r}"
        )
    return precision


def _count_unused_bits(axis: str, prefix_bits: int) -> int:
    """Count the low bits of an axis index that a geohash prefix of ``prefix_bits`` does not use."""
    return _BITS_PER_AXIS - (prefix_bits + (axis == "lon")) // 2


def prefix_mask(prefix_bits: int) -> int:
    """Return the bitmask that selects the first ``prefix_bits`` of a cell's 60 geohash bits."""
    lat_mask, lon_mask = (
        _CELLS_PER_AXIS - (1 << _count_unused_bits(axis, prefix_bits))
        for axis in _AXIS_RANGE_DEGREES
    )
    return lon_mask << _BITS_PER_AXIS | lat_mask


class _CharBitLayout(NamedTuple):
    """Bit offsets of one character within a cell: three bits from one axis, two from the other."""

    three_at: int
    two_at: int

    @classmethod
    def number(cls, char_pos: int) -> _CharBitLayout:
        lat_offset = _count_unused_bits("lat", 5 * char_pos)
        lon_offset = _count_unused_bits("lon", 5 * char_pos) + _BITS_PER_AXIS
        return (
            cls(lon_offset, lat_offset) if char_pos % 2 else cls(lat_offset, lon_offset)
        )


def _interleave_bits(even_bits: int, odd_bits: int) -> int:
    return int(f"{even_bits:b}", 4) + 2 * int(f"{odd_bits:b}", 4)


# The alphabet as a flattened 8x4 lookup table, which avoids interleaving bits for every record.
_ENCODING_TABLE = "".join(
    ALPHABET[_interleave_bits(row, col)] for row in range(8) for col in range(4)
)


def _index(degrees: str, axis: str) -> str:
    # Divide before shifting the origin so the index is exact even one ULP from a cell boundary.
    # Adding 90 or 180 first would round such a value onto the boundary.
    signed_index = f"floor({degrees} / {_AXIS_RANGE_DEGREES[axis] / _CELLS_PER_AXIS}D)"
    return f"({signed_index} + {_CELLS_PER_AXIS // 2} - int({degrees} = {_AXIS_RANGE_DEGREES[axis] // 2}))"


def _axis_index_sql(cell: str, axis: str) -> str:
    return (
        f"shiftright({cell}, {_BITS_PER_AXIS})"
        if axis == "lon"
        else f"({cell} & {_CELLS_PER_AXIS - 1})"
    )


@Formula
def coarsen(cell: str, length: int | str) -> str:
    """Return the enclosing cell whose geohash has ``length`` characters."""
    if isinstance(length, str):
        masks = ", ".join(str(prefix_mask(5 * n)) for n in _PRECISIONS)
        return f"{cell} & element_at(array({masks}), {length})"
    return f"{cell} & {prefix_mask(5 * validate_precision(length))}"


@Formula
def cell_at(lat_index: str, lon_index: str) -> str:
    """Pack latitude and longitude indexes into a cell."""
    return f"shiftleft({lon_index}, {_BITS_PER_AXIS}) + {lat_index}"


@Formula
def cell_of(position: str, length: int = MAX_PRECISION) -> str:
    """Return the cell containing a valid position. Boundaries belong to the north or east cell."""
    return coarsen.sql(
        cell_at.sql(
            *(_index(f"{position}.{axis}", axis) for axis in _AXIS_RANGE_DEGREES)
        ),
        length,
    )


def _cell_stride_sql(axis: str, length: int | str) -> str:
    """Return SQL for the index difference between adjacent cells along an axis."""
    if isinstance(length, str):
        return f"element_at(array({', '.join(_cell_stride_sql(axis, n) for n in _PRECISIONS)}), {length})"
    return str(1 << _count_unused_bits(axis, 5 * validate_precision(length)))


@Formula
def indexes_between(low: str, high: str, axis: str, length: int | str) -> str:
    """Return the indexes of all cells between two latitudes or two longitudes, inclusive."""
    stride = _cell_stride_sql(axis, length)
    return f"sequence({_index(low, axis)} & -{stride}, {_index(high, axis)}, {stride})"


@Formula
def count_between(low: str, high: str, axis: str, length: int | str) -> str:
    """Count the indexes that :func:`indexes_between` would return."""
    first, last = (
        f"{_index(bound, axis)} DIV {_cell_stride_sql(axis, length)}"
        for bound in (low, high)
    )
    return f"{last} - {first} + 1"


@Formula
def shared_length(a: str, b: str) -> str:
    """Return the length of the common geohash prefix of two 12-character cells."""
    return " + ".join(f"int({coarsen.sql(f'({a} ^ {b})', n)} = 0)" for n in _PRECISIONS)


@Formula
def sort_key(cell: str) -> str:
    """Return the cell's 60-bit Morton (Z-order) code, which sorts in geohash order."""

    def spread_bits(index: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit before each one.
        return f"bigint(conv(bin({index}), 4, 10))"

    return f"2 * {spread_bits(_axis_index_sql(cell, 'lon'))} + {spread_bits(_axis_index_sql(cell, 'lat'))}"


@Formula
def text_of(cell: str, length: int | str) -> str:
    """Convert a cell to its geohash string."""
    if isinstance(length, str):
        return f"left({text_of.sql(cell, MAX_PRECISION)}, {length})"
    table_indexes = (
        f"int((shiftright({cell}, {row_offset}) & 7) * 4 + (shiftright({cell}, {col_offset}) & 3) + 1)"
        for row_offset, col_offset in map(
            _CharBitLayout.number, _PRECISIONS[: validate_precision(length)]
        )
    )
    return " || ".join(
        f"substr('{_ENCODING_TABLE}', {table_index}, 1)"
        for table_index in table_indexes
    )


@Formula
def encode(position: str, length: int | str) -> str:
    """Encode a valid position as a geohash string."""
    return text_of.sql(cell_of.sql(position), length)


@Formula
def normalize(text: str) -> str:
    """Trim and lowercase a geohash, returning null if it is invalid."""
    pattern = rf"(?i)\A *+[{ALPHABET}]{{1,{MAX_PRECISION}}} *+\z"
    normalized = f"translate(trim({text}), '{ALPHABET.upper()}', '{ALPHABET}')"
    return f"IF({text} RLIKE r'{pattern}', {normalized}, NULL)"


@Formula
def decode(text: str) -> str:
    """Decode a valid geohash string into a cell."""

    def decode_char(char_pos: int) -> str:
        table_index = (
            f"bigint(instr('{_ENCODING_TABLE}', substr({text}, {char_pos}, 1)) - 1)"
        )
        row_offset, col_offset = _CharBitLayout.number(char_pos)
        return f"shiftleft({table_index} DIV 4, {row_offset}) | shiftleft({table_index} & 3, {col_offset})"

    return " | ".join(map(decode_char, _PRECISIONS))


@Formula
def degrees_at(cell: str, length: int | str, axis: str, share: float) -> str:
    """Interpolate a latitude or longitude within a cell; ``share`` values 0 and 1 give its bounds."""
    axis_bits = f"(5 * {length} + {int(axis == 'lon')}) DIV 2"
    index = _axis_index_sql(cell, axis)
    axis_range = _AXIS_RANGE_DEGREES[axis]
    return f"{index} * {axis_range / _CELLS_PER_AXIS}D - {axis_range // 2} + {share * axis_range}D / pow(2, {axis_bits})"


@Formula
def outline(cell: str, length: int | str) -> str:
    """Return a cell's boundary as a closed ring, counter-clockwise from the south-west corner."""

    def corner_sql(*fractions: int) -> str:
        fields = (
            f"{degrees_at.sql(cell, length, axis, fraction)} AS {axis}"
            for axis, fraction in zip(_AXIS_RANGE_DEGREES, fractions)
        )
        return f"struct({', '.join(fields)})"

    ring = ", ".join(
        [
            corner_sql(0, 0),
            corner_sql(0, 1),
            corner_sql(1, 1),
            corner_sql(1, 0),
            corner_sql(0, 0),
        ]
    )
    return f"IF({cell} IS NULL, NULL, array({ring}))"
