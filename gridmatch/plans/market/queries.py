"""Entry points for the market analysis jobs, which read their inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.operators.frames import spread
from gridmatch.plans.market import brands, distances, profiles, sites, surroundings
from gridmatch.session import new_output_path
from gridmatch.sources.files import keep
from gridmatch.sources.tables import POI_GRIDS, POIS, STORE_GRIDS, STORES, read


def grid_portrait(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each grid's profile: its store, brand and POI counts and top store type."""
    grid_profiles = profiles.profile_grids(
        *read(spark, data_dir, STORE_GRIDS, STORES, POIS)
    )
    return keep(grid_profiles, output or new_output_path(spark, "grid-portraits"))


def top_grids_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten grids with the most POIs in each district."""
    return profiles.rank_grids_in_districts(*read(spark, data_dir, POIS, POI_GRIDS))


def approx_grid_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of POIs per grid, for map class breaks and density thresholds."""
    return profiles.compute_load_percentiles(*read(spark, data_dir, POIS, POI_GRIDS))


def open_stores_by_grid_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store openings, closings and open stores per grid and quarter, 2018 to 2024."""
    return profiles.count_stores_by_quarter(*read(spark, data_dir, STORES, STORE_GRIDS))


def brand_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's grid coverage per city, including where it is the only brand."""
    return brands.compute_coverage_by_city(*read(spark, data_dir, STORES, STORE_GRIDS))


def brand_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that co-occur in grids and compute their lift over chance."""
    return brands.compute_colocation(*read(spark, data_dir, STORES, STORE_GRIDS))


def grid_neighbourhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's neighbours and nearby POIs per store, to identify underserved areas."""
    return surroundings.compare_neighbourhoods(
        *read(spark, data_dir, STORE_GRIDS, STORES, POIS)
    )


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each grid for a statistically significant concentration of nearby stores."""
    return surroundings.score_hotspots(*read(spark, data_dir, STORES, STORE_GRIDS))


def dense_grid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent POI-dense grids into regions, such as commercial centres."""
    return surroundings.find_dense_regions(*read(spark, data_dir, POIS, POI_GRIDS))


def site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select five grids per district for new stores, by combined POI coverage."""
    return sites.select_sites(*read(spark, data_dir, POIS, POI_GRIDS))


def nearest_store_per_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each POI's nearest store, with no distance limit."""
    return distances.nearest_stores(*read(spark, data_dir, POIS, STORES))


def competitors_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other stores, same-brand stores and rivals within 500 metres of each store."""
    return distances.count_competitors(spread(STORES.read(spark, data_dir)))


def store_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shopping clusters using only store positions."""
    return distances.cluster_stores(spread(STORES.read(spark, data_dir)))


def duplicate_store_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate store listings by proximity and normalized name."""
    return distances.group_duplicates(spread(STORES.read(spark, data_dir)))
