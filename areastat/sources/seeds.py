"""Lookup seeds stored as UTF-8 CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from areastat import schemas


def seed_load(spark: SparkSession, path: str, schema: T.StructType = schemas.STAT_FIELDS) -> DataFrame:
    """Read a seed CSV with its header checked against ``schema``.

    Every column is read with the declared type (text for codes, so '01'
    stays '01'); an empty field loads as NULL.
    """
    return (spark.read.option("header", True).option("encoding", "UTF-8")
            .option("enforceSchema", False).option("multiLine", True)
            .option("escape", '"')  # a quote inside a value is doubled
            .schema(schema).csv(path))
