"""Metadata jobs: status filter, unnesting, keyed merges, refresh and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators import catalog as cat
from areastat.operators.hierarchy import item_paths
from areastat.operators.merge import upsert
from areastat.operators.metadata import fetch_plan, item_changes, response_winners, shared_code_lists, table_axis_profile
from areastat.plans.catalog import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS, flattened_catalog
from areastat.plans.common import store_for
from areastat.schemas import META_ITEM_COLUMNS, META_ITEMS, META_KEY
from areastat.sinks.store import TableStore
from areastat.sources.landed import Landed
from areastat.sources.metadata import metadata_ingest, metadata_status_filter

METADATA_TABLE = "meta_items"


def metadata_status_filter_job(spark: SparkSession, base: str) -> DataFrame:
    ok = metadata_status_filter(Landed(spark, base).meta_responses)
    return ok.select("response_id", "stats_data_id", "fetched_at")


def metadata_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    return metadata_ingest(Landed(spark, base).meta_responses)


def current_metadata(store: TableStore, initial: DataFrame) -> DataFrame:
    """The metadata table of ``store``, or ``initial`` before its first write."""
    return store.read(METADATA_TABLE, META_ITEMS) if store.exists(METADATA_TABLE) else initial


def merge_responses(store: TableStore, responses: DataFrame, initial: DataFrame) -> DataFrame:
    """Upsert the winning parsed rows of ``responses`` into the metadata table
    by (table, axis, item code) and write the merged snapshot."""
    winners = response_winners(metadata_ingest(responses)).select(META_ITEM_COLUMNS)
    merged = upsert(current_metadata(store, initial), winners, META_KEY)
    return store.write(METADATA_TABLE, merged)


def metadata_merge_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Merge every landed metadata response into the loaded metadata table."""
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "metadata_merge")
    return merge_responses(store, landed.meta_responses, landed.meta_items)


def refresh_metadata(store: TableStore, flat_catalog: DataFrame, responses: DataFrame,
                     initial: DataFrame, as_of: str, days: int) -> DataFrame:
    """Merge metadata of the tables updated in the look-back window.

    When no catalog table was updated, nothing is written and the current
    table is returned unchanged.
    """
    ids = cat.updated_ids(flat_catalog, as_of, days)
    if ids.isEmpty():
        return current_metadata(store, initial)
    wanted = responses.join(ids.withColumnRenamed("id", "stats_data_id"), "stats_data_id", "left_semi")
    return merge_responses(store, wanted, initial)


def metadata_refresh_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                         days: int = DEFAULT_LOOKBACK_DAYS, warehouse: str | None = None) -> DataFrame:
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "metadata_refresh")
    return refresh_metadata(store, flattened_catalog(spark, base), landed.meta_responses,
                            landed.meta_items, as_of, days)


def backfill_metadata(store: TableStore, flat_catalog: DataFrame, responses: DataFrame,
                      initial: DataFrame, chunks: int = 1, stop_after: int | None = None) -> DataFrame:
    """Merge metadata of every catalog table, in ``chunks`` work units.

    The work list (distinct catalog ids) is split by a hash of the id; each
    unit is merged and written before the next starts, so a stopped backfill
    keeps the units already merged. A rerun processes every id again, which
    changes nothing for units already merged. ``stop_after`` ends the run
    after that many units.
    """
    ids = cat.distinct_ids(flat_catalog).withColumnRenamed("id", "stats_data_id")
    unit = F.pmod(F.xxhash64("stats_data_id"), F.lit(chunks))
    wanted = responses.join(ids, "stats_data_id", "left_semi")
    result = current_metadata(store, initial)
    for number in range(chunks):
        if stop_after is not None and number >= stop_after:
            break
        part = wanted.where(unit == number) if chunks > 1 else wanted
        result = merge_responses(store, part, initial)
    return result


def metadata_backfill_job(spark: SparkSession, base: str, warehouse: str | None = None,
                          chunks: int = 1) -> DataFrame:
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "metadata_backfill")
    return backfill_metadata(store, flattened_catalog(spark, base), landed.meta_responses,
                             landed.meta_items, chunks)


def metadata_backfill_resume_job(spark: SparkSession, base: str, warehouse: str | None = None,
                                 chunks: int = 4, stopped_after: int = 2) -> DataFrame:
    """A backfill stopped after some work units, then run again from the start
    over all ids with the same metadata table."""
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "metadata_backfill_resume")
    flat = flattened_catalog(spark, base)
    backfill_metadata(store, flat, landed.meta_responses, landed.meta_items, chunks, stopped_after)
    return backfill_metadata(store, flat, landed.meta_responses, landed.meta_items, chunks)


def metadata_item_changes_job(spark: SparkSession, base: str) -> DataFrame:
    landed = Landed(spark, base)
    winners = response_winners(metadata_ingest(landed.meta_responses))
    return item_changes(landed.meta_items, winners)


def table_axis_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return table_axis_profile(Landed(spark, base).meta_items)


def item_hierarchy_paths_job(spark: SparkSession, base: str) -> DataFrame:
    return item_paths(Landed(spark, base).meta_items)


def shared_code_lists_job(spark: SparkSession, base: str) -> DataFrame:
    """Axes of different tables that use the same list of items."""
    return shared_code_lists(Landed(spark, base).meta_items)


def metadata_fetch_plan_job(spark: SparkSession, base: str) -> DataFrame:
    """Catalog tables whose metadata is missing or older than their last update."""
    landed = Landed(spark, base)
    return fetch_plan(flattened_catalog(spark, base), landed.meta_responses, landed.meta_items)


# Reference SQL (DuckDB dialect, landed tables as views under their names),
# used by the tests to check the Spark plans.

# Shape of each table's loaded axis metadata.
TABLE_AXIS_PROFILE_SQL = """
SELECT stats_data_id,
       count(DISTINCT class_id) AS axes,
       count(*) AS items,
       count(*) FILTER (WHERE class_id NOT IN ('tab', 'area', 'time')) AS classification_items,
       bool_or(class_id = 'area') AS has_area,
       bool_or(class_id = 'time') AS has_time,
       max(CASE WHEN regexp_full_match(level, '[0-9]+') THEN try_cast(level AS INTEGER) END)
           AS max_level
FROM meta_items GROUP BY stats_data_id
"""

# Root, depth and path of every item, walking parent codes upwards; a walk
# that revisits an item is a cycle.
ITEM_PATHS_SQL = """
WITH RECURSIVE items AS (
    SELECT DISTINCT stats_data_id, class_id, item_code, parent_code FROM meta_items
), walk AS (
    SELECT stats_data_id, class_id, item_code, item_code AS cur, parent_code AS parent,
           0 AS depth, item_code AS path, [item_code] AS seen, false AS cycle
    FROM items
    UNION ALL
    SELECT w.stats_data_id, w.class_id, w.item_code, p.item_code, p.parent_code, w.depth + 1,
           p.item_code || '/' || w.path, list_append(w.seen, p.item_code),
           list_contains(w.seen, p.item_code)
    FROM walk w JOIN items p
      ON p.stats_data_id = w.stats_data_id AND p.class_id = w.class_id AND p.item_code = w.parent
    WHERE coalesce(w.parent, '') <> '' AND NOT w.cycle
), deepest AS (
    SELECT *, row_number() OVER (
        PARTITION BY stats_data_id, class_id, item_code ORDER BY depth DESC) AS rk
    FROM walk
)
SELECT stats_data_id, class_id, item_code,
       CASE WHEN cycle THEN NULL ELSE cur END AS root_code,
       CASE WHEN cycle THEN NULL ELSE depth END AS depth,
       CASE WHEN cycle THEN NULL ELSE path END AS path,
       cycle OR coalesce(parent, '') <> '' AS broken
FROM deepest WHERE rk = 1
"""


def _sql_attr(obj: str, name: str) -> str:
    return f"json_extract_string({obj}, '$.\"{name}\"')"


def _sql_optional(obj: str, name: str) -> str:
    """An optional attribute: '' when absent, NULL when JSON null."""
    return f"CASE WHEN json_exists({obj}, '$.\"{name}\"') THEN {_sql_attr(obj, name)} ELSE '' END"


def _sql_elements(value: str) -> str:
    """Elements of a JSON array; a lone object is one element."""
    return (f"unnest(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') "
            f"WHEN json_type({value}) = 'OBJECT' THEN [{value}] ELSE [] END)")


# One row per (response, axis, item) of the OK metadata responses.
METADATA_ITEMS_SQL = f"""
WITH ok AS (
    SELECT response_id, fetched_at, stats_data_id, body::JSON AS j FROM meta_responses
    WHERE json_valid(body)
      AND json_type(body, '$.GET_META_INFO.RESULT.STATUS') IN ('UBIGINT', 'BIGINT')
      AND json_extract(body, '$.GET_META_INFO.RESULT.STATUS')::BIGINT = 0
), axes AS (
    SELECT response_id, fetched_at, stats_data_id,
           {_sql_elements("json_extract(j, '$.GET_META_INFO.METADATA_INF.CLASS_INF.CLASS_OBJ')")}
               AS axis
    FROM ok
), items AS (
    SELECT *, {_sql_elements("json_extract(axis, '$.CLASS')")} AS item FROM axes
)
SELECT response_id, fetched_at, stats_data_id,
       {_sql_attr("axis", "@id")} AS class_id, {_sql_attr("axis", "@name")} AS class_name,
       {_sql_optional("axis", "@description")} AS class_description,
       {_sql_attr("item", "@code")} AS item_code, {_sql_attr("item", "@name")} AS item_name,
       {_sql_optional("item", "@level")} AS level, {_sql_optional("item", "@unit")} AS unit,
       {_sql_optional("item", "@parentCode")} AS parent_code,
       {_sql_optional("item", "@addInf")} AS add_inf
FROM items
"""

# The loaded metadata upserted with the winning parsed row of every key.
METADATA_MERGED_SQL = f"""
WITH parsed AS ({METADATA_ITEMS_SQL}), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY stats_data_id, class_id, item_code
        ORDER BY fetched_at DESC, response_id DESC, class_name DESC NULLS LAST,
                 class_description DESC NULLS LAST, item_name DESC NULLS LAST,
                 level DESC NULLS LAST, unit DESC NULLS LAST, parent_code DESC NULLS LAST,
                 add_inf DESC NULLS LAST) AS rk
    FROM parsed
), winners AS (
    SELECT stats_data_id, class_id, class_name, class_description, item_code, item_name,
           level, unit, parent_code, add_inf
    FROM ranked WHERE rk = 1
)
SELECT t.stats_data_id, t.class_id, t.class_name, t.class_description, t.item_code,
       t.item_name, t.level, t.unit, t.parent_code, t.add_inf
FROM meta_items t ANTI JOIN winners w USING (stats_data_id, class_id, item_code)
UNION ALL
SELECT * FROM winners
"""
