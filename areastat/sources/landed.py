"""Scans of the landed tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastat import schemas

# Columns by which a landed table is spread over the cluster when its files
# give fewer scan splits than there are cores: the row id of a response page
# or feature. Cells are light, and every load deals them out by key itself.
SPREAD_KEYS = {
    "data_responses": ["response_id"],
    "meta_responses": ["response_id"],
    "catalog_pages": ["page_id"],
    "boundary_features": ["feature_seq"],
}


def landed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread_small_scan(spark: SparkSession, df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan by ``keys`` when it has fewer splits than cores.

    A large input already arrives in many splits and is left alone; a small
    one (a few files or row groups holding many heavy rows, such as response
    pages) would otherwise be parsed by a handful of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landed table below ``base`` with its declared schema.

    Column pruning and filter pushdown reach the Parquet reader, so callers
    select only what they use.
    """
    df = spark.read.schema(schemas.LANDED[name]).parquet(landed_path(base, name))
    keys = SPREAD_KEYS.get(name)
    return spread_small_scan(spark, df, keys) if keys else df


class Landed:
    """Access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_landed(self.spark, self.base, name)
        raise AttributeError(name)
