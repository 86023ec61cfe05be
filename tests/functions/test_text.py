"""Tests for parsing location strings and formatting WKT coordinates."""

import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from gridmatch.functions import positions, wkt
from tests.support.frames import collect_by_key, frame

VALID_LOCATIONS = {
    "31.2,121.4": (31.2, 121.4),
    " 31.2 , 121.4 ": (31.2, 121.4),
    "+3.12e1,-.5": (31.2, -0.5),
    "-90.,180": (-90.0, 180.0),
    "0,0": (0.0, 0.0),
}
# Synthetic invalid locations, grouped by the expected rejection reason.
INVALID_LOCATIONS_BY_REASON = {
    "missing": [None, "", "   "],
    "field_count": ["31.2", "1,2,3", "1;2", "1，2", "\t"],
    "not_number": [
        *("a,b", ",", "1,", "NaN,0", "Infinity,0", "1d,2", "0x1p0,1", "1,2\n", "١,2"),
        *(
            " ,1",
            ".,1",
            "1,-",
            "1 2,3",
            "1e,2",
            "e1,2",
            "1.2.3,4",
            "+-1,2",
            "- 1,2",
            "1e1.5,2",
        ),
    ],
    "out_of_range": ["95.0,10.0", "0,180.0000001", "1e999,0"],
}


def test_locations_are_parsed_or_rejected_with_reason(spark):
    expected = {text: (location, None) for text, location in VALID_LOCATIONS.items()}
    expected |= {
        text: (None, reason)
        for reason, texts in INVALID_LOCATIONS_BY_REASON.items()
        for text in texts
    }
    parsed_df = frame(spark, "text string", zip(expected)).withColumns(
        {
            "place": positions.parse_location("text"),
            "problem": positions.location_problem("text"),
        }
    )
    assert collect_by_key(parsed_df, "text", "place", "problem") == expected


def test_parse_location_supports_longitude_first(spark):
    df = frame(spark, "text string", [("121.4,31.2",), ("31.2,121.4",)])
    rows = df.select(positions.parse_location("text", lon_first=True)).collect()
    assert [location for (location,) in rows] == [(31.2, 121.4), None]


def test_parse_location_rejects_column_object(spark):
    with pytest.raises(TypeError, match="column names"):
        positions.parse_location(col("text"))


def test_numbers_are_formatted_without_scientific_notation(spark):
    def format_decimal(number):
        rounded = Decimal(repr(number)).quantize(Decimal("1e-16"), ROUND_HALF_UP)
        return f"{rounded.normalize():f}" if rounded else "0"

    rng = Random(0)
    boundaries = [
        rng.randrange(2**n) * 360 / 2**n - 180 for n in range(1, 31) for _ in range(99)
    ]
    numbers = [
        *(100.0, -180.0, 1.0, -1e-7, 1e-16, 4e-17, -5e-324, 0.002, 0.1 + 0.2),
        *(rng.uniform(-1, 1) * 180 / 10 ** rng.randrange(8) for _ in range(9000)),
        *(
            math.nextafter(boundary, toward)
            for boundary in boundaries
            for toward in (-180, boundary, 180)
        ),
    ]
    rows = (
        frame(spark, "number double", zip(numbers))
        .select(wkt.plain("number"))
        .collect()
    )
    assert [text for (text,) in rows] == list(map(format_decimal, numbers))
