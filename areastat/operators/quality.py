"""Coverage checks and audits. A check passes when it returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions import safe_number
from areastat.operators.catalog import REGIONAL_SURVEY_CODE

CATEGORY_COLUMNS = ["main_category_code", "main_category", "sub_category_code", "sub_category"]


def taxonomy_coverage(staged: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Catalog category pairs whose (main, sub) code pair the taxonomy seed
    does not list. Names take no part in matching; NULL codes never match."""
    pairs = staged.select(*CATEGORY_COLUMNS).distinct()
    # The taxonomy seed is a fixed lookup of a few dozen rows.
    known = F.broadcast(taxonomy.select("main_category_code", "sub_category_code").distinct())
    cond = ((pairs["main_category_code"] == known["main_category_code"])
            & (pairs["sub_category_code"] == known["sub_category_code"]))
    return pairs.join(known, cond, "left_anti")


def item_coverage(staged: DataFrame, items: DataFrame, specs: DataFrame,
                  stat_code: str = REGIONAL_SURVEY_CODE) -> DataFrame:
    """Configured tables in the survey's catalog that have no catalog items.

    A configured id absent from the catalog is not reported.
    """
    in_catalog = (staged.where(F.col("stat_code") == stat_code)
                  .select(F.col("id")).distinct())
    configured = F.broadcast(specs.select(F.col("stats_data_id").alias("id")).distinct())
    candidates = in_catalog.join(configured, "id")
    covered = items.select(F.col("stats_data_id").alias("id")).distinct()
    return candidates.join(covered, "id", "left_anti")


def unparsed_values(loaded: DataFrame) -> DataFrame:
    """Reported value texts that do not read as numbers (or are NULL), per
    table and exact text, with the number of cells."""
    bad = loaded.where(safe_number("value").isNull())
    return (bad.groupBy("stats_data_id", F.col("value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("cells")))


def unreadable_year_labels(staged: DataFrame) -> DataFrame:
    """Period labels from which no year is read, per table and period."""
    return (staged.where(F.col("year").isNull())
            .groupBy("stats_data_id", "time", "time_name")
            .agg(F.count(F.lit(1)).alias("cells")))


def pending_files(manifest: DataFrame, present_files: DataFrame) -> DataFrame:
    """Manifest rows whose file_name is not among the present files."""
    present = present_files.select(F.col("source_file").alias("file_name")).distinct()
    return manifest.join(present, "file_name", "left_anti").select("code", "file_name")
