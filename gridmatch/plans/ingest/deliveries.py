"""Ingest supplier POI files; see :mod:`gridmatch.sources.csv_files` for the format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridmatch.operators.frames import union_all
from gridmatch.plans.homes import build_home_index, grid_code_or_default
from gridmatch.sources import csv_files, files
from gridmatch.sources.tables import STORE_GRIDS


def ingest_poi_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of POI files into ``<output>/pois`` and ``<output>/quarantine``.

    Returns the union of both written tables, with an ``accepted`` flag.
    """
    records = csv_files.parse_poi_records(csv_files.read_lines(spark, folder))
    accepted = records.where("accepted").select("file_name", *csv_files.POI_FIELDS)
    rejected = records.where("NOT accepted").select("file_name", "raw_line")
    written_dfs = [
        files.keep(accepted, f"{output}/pois").withColumn("accepted", lit(True)),
        files.keep(rejected, f"{output}/quarantine").withColumn("accepted", lit(False)),
    ]
    return union_all(written_dfs).select(*records.columns)


def match_files(
    spark: SparkSession, poi_folder: str, grid_path: str, output: str
) -> DataFrame:
    """Write each accepted POI record with its grid code as CSV, then read the output back.

    :param grid_path: a CSV export of a text-form grid table, with a header.
    :param output: the output path, which must not exist yet.
    """
    files.raise_if_exists(spark, output)
    grids = csv_files.read_export(spark, grid_path, STORE_GRIDS.ddl)
    records = csv_files.parse_poi_records(csv_files.read_lines(spark, poi_folder))
    matched = build_home_index(grids).assign(csv_files.get_accepted_points(records))
    result = matched.select(
        "file_name", "address", "lat", "lon", grid_code_or_default()
    )
    csv_files.write_csv(result, output, header=True)
    return csv_files.read_csv(spark, output, result.schema.toDDL(), header=True)
