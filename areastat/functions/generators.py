"""Row generators: the date spine and the manifest of regional files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The published daily spine runs from 2000-01-01 through 2030-12-31.
SPINE_START = "2000-01-01"
SPINE_END = "2030-12-31"

# Boundaries come as one file per prefecture, codes 01 to 47.
REGION_COUNT = 47
REGION_FILE_PATTERN = "bnd_{code}.gml"


def date_spine(spark: SparkSession, start: str = SPINE_START, end: str = SPINE_END) -> DataFrame:
    """One row per day from start to end inclusive, column ``date_day``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("INTERVAL 1 DAY"))).alias("date_day"))


def region_manifest(spark: SparkSession, count: int = REGION_COUNT,
                    pattern: str = REGION_FILE_PATTERN) -> DataFrame:
    """Expected regional files: zero-padded ``code`` and its ``file_name``."""
    prefix, _, suffix = pattern.partition("{code}")
    code = F.format_string("%02d", F.col("id"))
    return spark.range(1, count + 1, numPartitions=1).select(
        code.alias("code"), F.concat(F.lit(prefix), code, F.lit(suffix)).alias("file_name"))
