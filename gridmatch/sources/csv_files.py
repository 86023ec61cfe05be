"""CSV I/O: lossless table round trips and parsing of untrusted POI deliveries."""

from __future__ import annotations

import logging
import re
from collections.abc import Set

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from gridmatch.functions.positions import parse_number, position
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.sources import files

_log = logging.getLogger(__name__)

# Quotes are escaped by doubling. Backslashes and whitespace are treated as literal characters.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads a quoted empty string as null unless nullValue is overridden. This sentinel consists
# of Unicode noncharacters. Unquoted empty fields are still read as null.
_NULL_SENTINEL = "\ufdd0\ufdd1"

POI_FIELDS = ("address", "lat", "lon", "district_code")
POI_HEADER = ",".join(POI_FIELDS)
_POI_TEXT_SCHEMA = ", ".join(f"{name} string" for name in POI_FIELDS)
_DELIVERY_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Spark's marker files, and partition-style names, which it reads despite the leading underscore.
_IGNORED_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc|_.*=.*")

_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_UNQUOTED_FIELD_PATTERN = r'[^",]++(?:"[^",]*+"[^",]*+)*+'
_POI_RECORD_PATTERN = (
    r"\A"
    + ",".join(
        [f"(?:{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})?"] * len(POI_FIELDS)
    )
    + r"\z"
)


def write_csv(
    df: DataFrame, path: str, *, header: bool, single_file: bool = False
) -> None:
    """Write CSV files to a new directory, failing if the path exists.

    :param single_file: write a single output file. Upstream stages still run in parallel.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**_DIALECT_OPTIONS, header=header, lineSep="\n").csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str, *, header: bool) -> DataFrame:
    """Read the output of :func:`write_csv`. Files are not split, since fields may span lines.

    The header, if present, must list the schema's columns in order.
    """
    return _build_reader(spark, ddl).csv(
        path, header=header, lineSep="\n", multiLine=True
    )


def read_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read CSV files with a header and any line endings, splitting large files across tasks.

    Falls back to non-splittable multiline mode if unbalanced quotes show that a field spans lines.
    """
    unbalanced_lines_df = spark.read.text(path).where(
        regexp_count("value", lit('"')) % 2 == 1
    )
    return _build_reader(spark, ddl).csv(
        path, header=True, multiLine=not unbalanced_lines_df.isEmpty()
    )


def _build_reader(spark: SparkSession, ddl: str) -> DataFrameReader:
    return spark.read.schema(ddl).options(
        **_DIALECT_OPTIONS, nullValue=_NULL_SENTINEL, enforceSchema=False
    )


def report_skipped_files(
    spark: SparkSession, directory: str, already_reported: Set[str] = frozenset()
) -> set[str]:
    """Return the file names Spark skips as hidden, logging a warning for any not yet reported."""
    names = (path.rsplit("/", 1)[1] for path in files.find(spark, directory, "[_.]*"))
    skipped = {name for name in names if not _IGNORED_FILE_PATTERN.fullmatch(name)}
    for name in sorted(skipped - already_reported):
        _log.warning(
            "%s in %s is skipped until it is renamed to start otherwise.",
            name,
            directory,
        )
    return skipped


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for each line of the files delivered to a directory.

    A delivery may also be a subdirectory of part files, in which case ``file_name`` is its name.
    """
    report_skipped_files(spark, directory)
    return _select_lines_with_file_name(
        spark.read.options(**_DELIVERY_OPTIONS).text(directory), directory
    )


def stream_lines(spark: SparkSession, directory: str, **options: str) -> DataFrame:
    """Stream the lines of files arriving in a directory, in the format of :func:`read_lines`."""
    reader = spark.readStream.schema("value string").options(
        **_DELIVERY_OPTIONS, **options
    )
    return _select_lines_with_file_name(reader.text(directory), directory)


def _select_lines_with_file_name(text_df: DataFrame, directory: str) -> DataFrame:
    depth = files.depth(text_df.sparkSession, directory)
    child_name_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/([^/]+)"
    encoded_name = regexp_extract("_metadata.file_path", child_name_pattern, 1)
    return text_df.select(
        url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def parse_poi_records(lines_df: DataFrame) -> DataFrame:
    """Parse POI lines into records, skipping headers and empty lines. Never fails on bad input.

    A record is ``accepted`` if its quotes are balanced, it has exactly the four ``POI_FIELDS``, its
    position is valid and its district is empty or a 32-bit integer. Accepted records have typed
    fields; rejected records have only ``raw_line``. Lines are split and validated here because
    Spark's CSV file reader tolerates unclosed quotes and parses "NaN" as a number.
    """
    line = col("line")
    lines_df = lines_df.where(~line.isin("", POI_HEADER))
    fields = when(
        line.rlike(_POI_RECORD_PATTERN),
        from_csv(line, _POI_TEXT_SCHEMA, _DIALECT_OPTIONS),
    )
    raw_district = col("fields.district_code")
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(lines_df, fields=fields),
        address=col("fields.address"),
        lat=parse_number("fields.lat"),
        lon=parse_number("fields.lon"),
        district_code=when(
            raw_district.rlike(r"\A[+-]?[0-9]+\z"), raw_district.try_cast("int")
        ),
    )
    has_position = position("lat", "lon").isNotNull()
    is_accepted = has_position & (
        raw_district.isNull() | col("district_code").isNotNull()
    )
    return typed_df.select(
        *lines_df.drop("line").columns,
        is_accepted.alias("accepted"),
        *(when(is_accepted, col(name)).alias(name) for name in POI_FIELDS),
        when(~is_accepted, line).alias("raw_line"),
    )


def get_accepted_points(records_df: DataFrame) -> DataFrame:
    """Return the accepted POI records with a ``position`` column."""
    position_col = position("lat", "lon").alias("position")
    return records_df.where("accepted").select("file_name", *POI_FIELDS, position_col)
