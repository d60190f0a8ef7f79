"""Boundary jobs: GML scan, staging, the small-area table and its measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastat.functions import region_manifest
from areastat.operators import measures, quality
from areastat.operators.catchments import catchments
from areastat.operators.staging import small_area, stage_boundaries
from areastat.plans.common import store_for
from areastat.sources.boundaries import boundary_scan
from areastat.sources.landed import Landed

SMALL_AREA_TABLE = "small_area"
DEFAULT_GROUPING = ("prefecture_name", "city_name")


def scanned_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Every feature of every regional file, one scan over all of them."""
    return boundary_scan(Landed(spark, base).boundary_features)


def boundary_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return scanned_boundaries(spark, base)


def stage_boundaries_job(spark: SparkSession, base: str) -> DataFrame:
    return stage_boundaries(scanned_boundaries(spark, base))


def small_areas(spark: SparkSession, base: str) -> DataFrame:
    return small_area(stage_boundaries(scanned_boundaries(spark, base)))


def boundary_publish_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Write the small-area table of representative land districts."""
    store = store_for(spark, warehouse, "boundary_publish")
    return store.write(SMALL_AREA_TABLE, small_areas(spark, base))


def boundary_multi_polygon_keys_job(spark: SparkSession, base: str) -> DataFrame:
    return measures.multi_polygon_keys(stage_boundaries(scanned_boundaries(spark, base)))


def area_measures_by_key_job(spark: SparkSession, base: str) -> DataFrame:
    return measures.area_measures(small_areas(spark, base), ["key_code"])


def area_measures_by_prefecture_job(spark: SparkSession, base: str) -> DataFrame:
    return measures.area_measures(small_areas(spark, base), ["prefecture_code"])


def area_measures_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return measures.area_measures(small_areas(spark, base), ["prefecture_code", "city_code"])


def area_measures_grouped_job(spark: SparkSession, base: str,
                              by: tuple[str, ...] = DEFAULT_GROUPING) -> DataFrame:
    return measures.area_measures(small_areas(spark, base), by)


def population_density_by_city_job(spark: SparkSession, base: str) -> DataFrame:
    return measures.density_by_city(area_measures_by_city_job(spark, base))


def small_area_catchments_job(spark: SparkSession, base: str, radius: float = 1000.0) -> DataFrame:
    """Residents and households within walking distance (in metres) of each small area."""
    return catchments(small_areas(spark, base), radius)


def pending_boundary_files_job(spark: SparkSession, base: str) -> DataFrame:
    present = Landed(spark, base).boundary_features.select("source_file")
    return quality.pending_files(region_manifest(spark), present)
