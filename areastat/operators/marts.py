"""Indicator marts: staged observations enriched with catalog item names and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions import prefer_catalog
from areastat.schemas import MART_COLUMNS

INDICATOR_AXIS = "cat01"
# Catalog items are sent to the cells up to this many rows (about 100 bytes each);
# above it the join shuffles both sides by indicator code.
MAX_BROADCAST_ITEMS = 500_000


def mart_names(specs: DataFrame) -> DataFrame:
    """(stats_data_id, mart): mart is the subject letter, '_' and table name."""
    return specs.select("stats_data_id",
                        F.concat("subject", F.lit("_"), "table_name").alias("mart"))


def _enrich(joined: DataFrame) -> DataFrame:
    return joined.select(
        "mart", F.col("s.cat01").alias("cat01"),
        prefer_catalog(F.col("i.item_name"), F.col("s.item_name")).alias("item_name"),
        "s.area", "s.area_name", "s.time_name", "s.year",
        prefer_catalog(F.col("i.unit"), F.col("s.unit")).alias("unit"),
        "s.value")


def indicator_marts(staged: DataFrame, items: DataFrame, specs: DataFrame) -> DataFrame:
    """All configured marts in one frame, column ``mart`` naming each.

    Staged cells are left-joined to the item catalog on cat01 = item_code
    alone, whatever the item's table: a code listed k times gives k rows, an
    unlisted code one row. The catalog's name and unit win unless NULL ('' is
    a value). An item catalog of a checked size is broadcast, so the cells stay
    where they are. A larger one is joined by a shuffle, whose skewed codes
    adaptive execution splits.
    """
    # table_specs is configuration: one row per configured table.
    s = staged.join(F.broadcast(mart_names(specs)), "stats_data_id").alias("s")
    items = items.select("item_code", "item_name", "unit")
    i = (F.broadcast(items) if items.count() <= MAX_BROADCAST_ITEMS else items).alias("i")
    joined = s.join(i, F.col("s.cat01") == F.col("i.item_code"), "left")
    return _enrich(joined)


def scoped_items(items: DataFrame) -> DataFrame:
    """Item rows of the indicator axis, one per (table, code): the row of the
    smallest table title (NULL last) when a table has several titles."""
    ind = items.where(F.col("class_id") == INDICATOR_AXIS)
    title_rank = F.struct(F.col("table_title").isNull().alias("null_title"), "table_title",
                          "item_name", "unit")
    best = ind.groupBy("stats_data_id", "item_code").agg(F.min(title_rank).alias("b"))
    return best.select("stats_data_id", "item_code", "b.item_name", "b.unit")


def indicator_marts_scoped(staged: DataFrame, items: DataFrame, specs: DataFrame) -> DataFrame:
    """Marts whose item lookup is limited to the cell's own table and the
    indicator axis, so every staged cell gives exactly one row."""
    s = staged.join(F.broadcast(mart_names(specs)), "stats_data_id").alias("s")
    i = scoped_items(items).alias("i")
    cond = (F.col("s.stats_data_id") == F.col("i.stats_data_id")) & (
        F.col("s.cat01") == F.col("i.item_code"))
    return _enrich(s.join(i, cond, "left"))


def one_mart(marts: DataFrame, mart: str) -> DataFrame:
    """The rows of one mart without the ``mart`` column."""
    return marts.where(F.col("mart") == mart).select(MART_COLUMNS)


def mart_row_inflation(staged: DataFrame, items: DataFrame, specs: DataFrame) -> DataFrame:
    """Per mart: staged rows, mart rows, cells matching several item rows and
    cells matching none. Marts without rows are listed with zeros. Cells are
    counted per table and code before they meet the items."""
    per_code = items.groupBy("item_code").agg(F.count(F.lit(1)).alias("k"))
    s = staged.groupBy("stats_data_id", "cat01").agg(F.count(F.lit(1)).alias("cells"))
    joined = s.join(per_code, s["cat01"] == per_code["item_code"], "left")
    counts = joined.groupBy("stats_data_id").agg(
        F.sum("cells").alias("staged_rows"),
        F.sum(F.col("cells") * F.coalesce("k", F.lit(1))).alias("mart_rows"),
        F.sum(F.when(F.col("k") >= 2, F.col("cells"))).alias("multiplied_cells"),
        F.sum(F.when(F.col("k").isNull(), F.col("cells"))).alias("unmatched_cells"))
    out = mart_names(specs).join(counts, "stats_data_id", "left")
    return out.select("mart", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                ["staged_rows", "mart_rows", "multiplied_cells", "unmatched_cells"]])


def unit_conflicts(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Cells whose catalog unit (not NULL) overrides a different staged unit;
    a NULL staged unit differs. Counted per (table, code, both units); a code
    listed k times with a unit counts each cell k times."""
    s = (staged.groupBy("stats_data_id", "cat01", F.col("unit").alias("observed_unit"))
         .agg(F.count(F.lit(1)).alias("n")))
    i = (items.where(F.col("unit").isNotNull())
         .groupBy("item_code", F.col("unit").alias("catalog_unit")).agg(F.count(F.lit(1)).alias("k")))
    joined = s.join(i, s["cat01"] == i["item_code"])
    return (joined.where(~F.col("observed_unit").eqNullSafe(F.col("catalog_unit")))
            .select("stats_data_id", "cat01", "observed_unit", "catalog_unit",
                    (F.col("n") * F.col("k")).alias("cells")))


def orphan_codes(loaded: DataFrame, items: DataFrame) -> DataFrame:
    """(table, indicator code) pairs of loaded cells that no item row
    describes, with the number of cells."""
    codes = items.select(F.col("item_code").alias("cat01")).distinct()
    counted = loaded.groupBy("stats_data_id", "cat01").agg(F.count(F.lit(1)).alias("cells"))
    return counted.join(codes, "cat01", "left_anti").select("stats_data_id", "cat01", "cells")


def mart_freshness(loaded: DataFrame, specs: DataFrame) -> DataFrame:
    """Per configured mart: loaded cell count, latest landed_at and greatest
    period code. Cells are counted per period first: the greatest text of many
    rows would sort them all."""
    per_period = loaded.groupBy("stats_data_id", "time").agg(
        F.count(F.lit(1)).alias("cells"), F.max("landed_at").alias("landed_at"))
    per_table = per_period.groupBy("stats_data_id").agg(
        F.sum("cells").alias("cells"), F.max("landed_at").alias("last_landed_at"),
        F.max("time").alias("last_period"))
    out = mart_names(specs).join(per_table, "stats_data_id", "left")
    return out.select("mart", "stats_data_id", F.coalesce("cells", F.lit(0)).alias("cells"),
                      "last_landed_at", "last_period")
