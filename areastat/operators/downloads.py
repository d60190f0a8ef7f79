"""Completeness of paged downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions import one_or_many
from areastat.sources.observations import DATA_STATUSES

_PAGE = ("GET_STATS_DATA struct<RESULT: struct<STATUS: string>, STATISTICAL_DATA: struct<"
         "RESULT_INF: struct<TOTAL_NUMBER: string>, DATA_INF: struct<VALUE: string>>>")
DOWNLOAD = ["stats_data_id", "fetch_date"]


def page_ranges(responses: DataFrame) -> DataFrame:
    """Per landed page the cell positions it covers, ``first`` to ``last``, and the
    number of cells that the source announced. Pages without data, with an error or
    unreadable ones cover nothing."""
    page = responses.select(
        "stats_data_id", F.to_date("fetched_at").alias("fetch_date"), "start_position",
        F.from_json("body", _PAGE)["GET_STATS_DATA"].alias("page"))
    counts = F.col("page.RESULT.STATUS").try_cast("int").isin(*DATA_STATUSES)
    data = F.col("page.STATISTICAL_DATA")
    cells = F.size(F.coalesce(F.from_json(one_or_many(data["DATA_INF"]["VALUE"]), "array<string>"), F.array().cast("array<string>")))
    read = page.select(*DOWNLOAD, "start_position", F.when(counts, data["RESULT_INF"]["TOTAL_NUMBER"].try_cast("long")).alias("announced"),
                       F.when(counts, cells).otherwise(0).alias("cells"))
    return read.select(*DOWNLOAD, "announced", F.when(F.col("cells") > 0, F.col("start_position")).alias("first"),
                       F.when(F.col("cells") > 0, F.col("start_position") + F.col("cells") - 1).alias("last"))


def download_gaps(responses: DataFrame) -> DataFrame:
    """Per table and day of download: landed ``pages``, ``announced`` cells, how many
    of their positions no page covers (``missing``), and the ``first_missing`` one.

    Ranges are read by their start: each adds what lies beyond the farthest end so
    far, and leaves a gap where it starts later. Positions are never listed.
    """
    download = Window.partitionBy(*DOWNLOAD)
    earlier = download.orderBy(F.col("first").asc_nulls_last(), "last").rowsBetween(Window.unboundedPreceding, -1)
    ranges = page_ranges(responses).select(
        *DOWNLOAD, "first", "last", F.coalesce(F.max("announced").over(download), F.lit(0)).alias("announced"),
        F.greatest(F.coalesce(F.max("last").over(earlier), F.lit(0)), F.lit(0)).alias("reached"))
    added = F.least("last", "announced") - F.greatest(F.col("first") - 1, "reached")
    gap = F.when(F.col("first") > F.col("reached") + 1, F.col("reached") + 1)
    found = ranges.groupBy(*DOWNLOAD, "announced").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.when(F.col("first").isNotNull(), F.greatest(added, F.lit(0)))).alias("covered"),
        F.least(F.min(gap), F.greatest(F.coalesce(F.max("last"), F.lit(0)), F.lit(0)) + 1).alias("open"))
    return found.select(
        *DOWNLOAD, "pages", "announced", (F.col("announced") - F.coalesce("covered", F.lit(0))).alias("missing"),
        F.when(F.col("open") <= F.col("announced"), F.col("open")).alias("first_missing"))
