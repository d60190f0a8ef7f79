"""Loaded axis metadata: winners of landed responses, changes, table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions import valid_iso_date
from areastat.operators.merge import pick_latest, reject_null_keys
from areastat.schemas import META_ITEM_COLUMNS, META_KEY
from areastat.sources.metadata import OK_STATUS, response_status

NON_ITEM_AXES = ("tab", "area", "time")


def response_winners(ingested: DataFrame) -> DataFrame:
    """One parsed item row per (table, axis, item code): the latest fetched_at
    wins, then the greatest response_id, then the greatest row by its
    columns as text (NULL lowest). A NULL key fails the job."""
    checked = reject_null_keys(ingested, META_KEY, "metadata item")
    best = pick_latest(checked.select("fetched_at", "response_id", *META_ITEM_COLUMNS), META_KEY,
                       ["fetched_at", "response_id"])
    return best


def table_axis_profile(items: DataFrame) -> DataFrame:
    """Per table: distinct axes, item rows, classification items, whether it
    has region and period axes, and the greatest numeric level."""
    level = F.when(F.col("level").rlike("^[0-9]+$"), F.col("level").try_cast("int"))
    return items.groupBy("stats_data_id").agg(
        F.countDistinct("class_id").alias("axes"),
        F.count(F.lit(1)).alias("items"),
        F.sum((~F.col("class_id").isin(*NON_ITEM_AXES)).cast("long")).alias("classification_items"),
        F.max((F.col("class_id") == "area")).alias("has_area"),
        F.max((F.col("class_id") == "time")).alias("has_time"),
        F.max(level).alias("max_level"))


def item_changes(loaded: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys present on both sides whose item name or unit changed."""
    old = loaded.select(*META_KEY, F.col("item_name").alias("old_name"),
                        F.col("unit").alias("old_unit"))
    new = winners.select(*META_KEY, F.col("item_name").alias("new_name"),
                         F.col("unit").alias("new_unit"))
    joined = old.join(new, META_KEY)
    changed = (~joined["old_name"].eqNullSafe(joined["new_name"])
               | ~joined["old_unit"].eqNullSafe(joined["new_unit"]))
    return joined.where(changed).select(*META_KEY, "old_name", "new_name", "old_unit", "new_unit")


def shared_code_lists(items: DataFrame) -> DataFrame:
    """Axes whose list of (code, name) pairs is also that of another table's axis.

    Returns per axis the number of ``items``, the number of ``tables`` that use the
    list, and the list's first axis (``list_table``, ``list_class``), which names it.
    Lists meet by a fingerprint that doesn't depend on order, never axis by axis.
    Each axis is then held against its list's first axis item by item; a fingerprint
    shared by different lists fails the job.
    """
    axis = ["stats_data_id", "class_id"]
    pairs = items.select(*axis, "item_code", "item_name").distinct()
    mark = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "item_code", F.col("item_name").isNull(), "item_name"))
    lists = pairs.groupBy(*axis).agg(F.count(F.lit(1)).alias("items"), mark(1).alias("one"), mark(2).alias("two"))
    same = ["items", "one", "two"]
    shared = (lists.groupBy(*same).agg(F.countDistinct("stats_data_id").alias("tables"), F.min(F.struct(*axis)).alias("first"))
              .where("tables > 1"))
    found = lists.join(shared, same).select(
        *axis, "items", "tables", F.col("first.stats_data_id").alias("list_table"), F.col("first.class_id").alias("list_class"))

    pair = F.struct("item_code", "item_name").alias("pair")
    named = found.where("stats_data_id = list_table and class_id = list_class").select("list_table", "list_class", *axis)
    listed = pairs.join(named, axis).select("list_table", "list_class", pair, F.lit(True).alias("listed"))
    matched = (pairs.join(found, axis).select(*found.columns, pair).join(listed, ["list_table", "list_class", "pair"], "left")
               .groupBy(*found.columns).agg(F.count("listed").alias("matched")))
    message = F.concat(F.lit("axis "), F.col("class_id"), F.lit(" of "), F.col("stats_data_id"), F.lit(" only seems to share its list"))
    return matched.where(F.when(F.col("matched") == F.col("items"), True).otherwise(F.raise_error(message))).drop("matched")


def fetch_plan(flat_catalog: DataFrame, responses: DataFrame, items: DataFrame) -> DataFrame:
    """Catalog tables whose axis metadata must be requested.

    ``reason`` is 'missing' for a table without an OK response and without loaded
    items, and 'outdated' when the catalog was updated after the day of the last OK
    response. Also returns the day of the update, the last OK response and the number
    of ``failed`` ones.
    """
    tables = (flat_catalog.where("aid is not null").groupBy(F.col("aid").alias("id"))
              .agg(F.max(valid_iso_date("updated_date")).alias("updated_on")))
    ok = F.coalesce(response_status() == OK_STATUS, F.lit(False))
    fetched = (responses.select(F.col("stats_data_id").alias("id"), "fetched_at", ok.alias("ok")).groupBy("id")
               .agg(F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_ok"), F.count_if(~F.col("ok")).alias("failed")))
    loaded = items.select(F.col("stats_data_id").alias("id")).distinct().withColumn("loaded", F.lit(True))
    known = tables.join(fetched, "id", "left").join(loaded, "id", "left")
    reason = (F.when(F.col("last_ok").isNull() & F.col("loaded").isNull(), "missing")
              .when(F.to_date("last_ok") < F.col("updated_on"), "outdated"))
    return known.select("id", reason.alias("reason"), "updated_on", "last_ok",
                        F.coalesce("failed", F.lit(0)).alias("failed")).where("reason is not null")
