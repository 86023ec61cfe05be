from collections import Counter

import pytest

from gridmatch.plans.ingest.deliveries import ingest_poi_files
from gridmatch.sources.csv_files import POI_HEADER, read_csv, read_export, write_csv
from tests.support.frames import frame

# Synthetic test data that mimics messy CSV lines from suppliers.
VALID_LINES = {
    "plain,1,2,3": ("plain", 1.0, 2.0, 3),
    '"a, ""b""", -1.5 ,+2e1,': ('a, "b"', -1.5, 20.0, None),
    ' back\\slash\\ ,"0","0","-7"': (" back\\slash\\ ", 0.0, 0.0, -7),
    '"ends\\",90,-180,2147483647': ("ends\\", 90.0, -180.0, 2**31 - 1),
    '"",1,2,""': (None, 1.0, 2.0, None),
    ",1,2,": (None, 1.0, 2.0, None),
    '"""",1,2,': ('"', 1.0, 2.0, None),
    "#5 街,1,2,": ("#5 街", 1.0, 2.0, None),
    '"' + 'a""' * 20_000 + '",1,2,': ('a"' * 20_000, 1.0, 2.0, None),
}
INVALID_LINES = [
    '"never closed,1,2,3',
    'x,1,2,"3',
    "few,1,2",
    "many,1,2,3,",
    "x,NaN,2,3",
    "x,1d,2,3",
    "x,,,3",
    "x,91,2,3",
    "x,1,2,2147483648",
    "x,1,2,3.0",
    "x,1,2, 3",
    " ",
    POI_HEADER.upper(),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_each_line_is_loaded_or_quarantined(spark, tmp_path, line_end):
    lines = [POI_HEADER, *INVALID_LINES, "", *VALID_LINES, POI_HEADER, *VALID_LINES]
    file_name = "a b+c%20.csv"
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / file_name).write_bytes(line_end.join(lines).encode())
    loaded_df = ingest_poi_files(spark, str(input_dir), str(tmp_path / "out"))
    valid_rows = [
        (file_name, True, *fields, None) for fields in VALID_LINES.values()
    ] * 2
    invalid_rows = [
        (file_name, False, None, None, None, None, line) for line in INVALID_LINES
    ]
    assert Counter(loaded_df.collect()) == Counter(valid_rows + invalid_rows)
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == len(
        invalid_rows
    )


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_text(spark, tmp_path, header):
    values = [
        None,
        "",
        " a ",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "\0",
    ]
    rows = [(a, b, 0) for a in values for b in values]
    ddl = "a string, b string, c int"
    write_csv(frame(spark, ddl, rows), str(tmp_path / "out"), header=header)
    loaded_df = read_csv(spark, str(tmp_path / "out"), ddl, header=header)
    assert Counter(loaded_df.collect()) == Counter(rows)


@pytest.mark.parametrize(("field", "is_shared"), [('a ""b""', True), ("a\nb", False)])
def test_export_is_split_into_partitions_unless_multiline(
    spark, tmp_path, field, is_shared
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines = ["id,text", *(f'{n},"{field}"' for n in range(500))]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    df = read_export(session, str(tmp_path), "id int, text string")
    assert sorted(df.collect()) == [(n, field.replace('""', '"')) for n in range(500)]
    assert (df.rdd.getNumPartitions() > 1) == is_shared
