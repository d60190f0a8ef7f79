"""The boundary measures: sums of population, households and area.

The semantic model declares entities and dimensions of the small-area table
and three sum measures; any combination of them may be grouped on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITIES = ("key_code", "prefecture_code", "city_code")
DIMENSIONS = ("prefecture_name", "city_name", "area_name", "kigo_e", "kigo_d", "kigo_i")
# measure name -> column of the small-area table it sums
MEASURES = {"population": "jinko", "households": "setai", "area_sqm": "area_m2"}


def area_measures(areas: DataFrame, by: list[str] | tuple[str, ...]) -> DataFrame:
    """Sum the measures grouped by declared entities and dimensions.

    NULL inputs are skipped and a sum over only NULLs is NULL; NULL group
    values form their own groups. Partial sums are combined map-side before
    the shuffle.
    """
    by = list(by)
    if not by:
        raise ValueError("group by at least one entity or dimension")
    unknown = [c for c in by if c not in ENTITIES + DIMENSIONS]
    if unknown:
        raise ValueError(f"not a declared entity or dimension: {unknown}")
    return areas.groupBy(*by).agg(*[F.sum(col).alias(name) for name, col in MEASURES.items()])


def density_by_city(city_measures: DataFrame) -> DataFrame:
    """Residents and households per square kilometre per city."""
    km2 = F.col("area_sqm") / F.lit(1_000_000.0)
    usable = km2.isNotNull() & (km2 != 0)
    return city_measures.select(
        "prefecture_code", "city_code", "population", km2.alias("area_km2"),
        F.when(usable, F.col("population") / km2).alias("density"),
        F.when(usable, F.col("households") / km2).alias("household_density"))


def multi_polygon_keys(staged: DataFrame, land_hcode: int = 8101) -> DataFrame:
    """Land keys drawn with more than one polygon: polygon count, how many of
    them carry a KIGO_E rank, and the (smallest) prefecture code."""
    land = staged.where(F.col("hcode") == land_hcode)
    return (land.groupBy("key_code")
            .agg(F.count(F.lit(1)).alias("polygons"),
                 F.count("kigo_e").alias("ranked"),
                 F.min("prefecture_code").alias("prefecture_code"))
            .where(F.col("polygons") > 1)
            .select("key_code", "prefecture_code", "polygons", "ranked"))
