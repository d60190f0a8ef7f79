"""Observation jobs: period-cursor loads, staging, marts and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastat import schemas
from areastat.functions import safe_number
from areastat.operators import analytics, marts, quality
from areastat.operators.downloads import download_gaps
from areastat.operators.history import revision_history
from areastat.operators.merge import (
    apply_landed_batches, contending_cells, greatest_periods, merge_all_batches, merge_pages, pick_latest,
    replace_with_latest_batch,
)
from areastat.operators.peers import similar_areas
from areastat.operators.staging import stage_observations
from areastat.plans.boundaries import area_measures_by_city_job
from areastat.plans.catalog import item_catalog_frame
from areastat.plans.common import store_for
from areastat.session import shared_folder
from areastat.sinks.store import TableStore
from areastat.sources.landed import Landed
from areastat.sources.observations import observation_ingest

OBSERVATION_TABLES = "observations"
PAGE_CELLS = "page_cells"  # those of the last load that were merged into the tables
STORED_OBSERVATIONS = T.StructType(
    schemas.OBSERVATION_CELLS.fields + [T.StructField("table_name", T.StringType())])
CELL_COLUMNS = schemas.OBSERVATION_CELLS.fieldNames()
PREF_POPULATION_MART = "a_pref_population"
MUNICIPAL_POPULATION_MART = "a_municipal_population"


def loaded_observations(spark: SparkSession, base: str, ids: list[str] | None = None,
                        target: DataFrame | None = None, info: bool = True, labels: bool = True) -> DataFrame:
    """The configured tables after applying every landed batch in landing
    order (with ``table_name``) to ``target``, their content so far; ``ids``
    limits the load to some tables, a filter that reaches the Parquet scan.
    Without ``info`` the long ``stat_inf`` text is neither read nor returned;
    it ranks last, so all other columns stay the same. Without ``labels`` the
    same holds for the unit and every label."""
    landed = Landed(spark, base)
    cells, specs = landed.observation_cells, landed.table_specs
    if not info:
        cells = cells.drop("stat_inf")
    if not labels:
        cells = cells.drop("unit", *schemas.OBSERVATION_LABELS)
    if ids is not None:
        cells = cells.where(F.col("stats_data_id").isin(*ids))
        specs = specs.where(F.col("stats_data_id").isin(*ids))
    return apply_landed_batches(cells, specs, target)


def load_landed_batches(spark: SparkSession, base: str, store: TableStore) -> DataFrame:
    """Apply the landed batches to the stored tables, or to empty ones, and
    write them. Batches that were loaded before change nothing."""
    return write_observation_tables(store, loaded_observations(spark, base, target=stored_observations(store)))


def stored_observations(store: TableStore) -> DataFrame | None:
    """The stored observation tables, or None before their first write."""
    return store.read(OBSERVATION_TABLES, STORED_OBSERVATIONS) if store.exists(OBSERVATION_TABLES) else None


def load_batches_and_pages(spark: SparkSession, base: str, store: TableStore) -> DataFrame:
    """Apply the landed batches to the stored tables, merge today's landed pages into
    the result, and write the tables once.

    Each table's mark is its greatest period after the batches. Page cells at or past
    it replace the row of their key or are added.
    """
    landed = Landed(spark, base)
    contending, settled = contending_cells(landed.observation_cells, landed.table_specs, stored_observations(store))
    # A key holds its period, so the table's greatest period is that of the rows that contend for it.
    marks = period_marks(contending if settled is None else contending.unionByName(settled))
    marks = marks.coalesce(1).persist()  # one row per table
    pages = store.write(PAGE_CELLS, response_winners(response_batch(spark, landed.data_responses, landed.table_specs), marks))
    written = write_observation_tables(store, merge_pages(contending, settled, pages, marks))
    marks.unpersist()
    return written


def mart_table_ids(spark: SparkSession, base: str, mart: str) -> list[str]:
    """Ids of the configured tables behind one mart (read from the small
    configuration table)."""
    specs = marts.mart_names(Landed(spark, base).table_specs)
    return [r["stats_data_id"] for r in specs.where(F.col("mart") == mart).collect()]


def write_observation_tables(store: TableStore, tables: DataFrame) -> DataFrame:
    """Write the configured tables as one snapshot with a folder per table."""
    written = store.write(OBSERVATION_TABLES, tables.select(STORED_OBSERVATIONS.fieldNames()),
                          partition_by=["table_name"])
    return written


def observation_load_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed batch into its configured table and write the tables.
    Rows that ``warehouse`` already holds are kept."""
    store = store_for(spark, warehouse, "observation_load")
    return load_landed_batches(spark, base, store).select(CELL_COLUMNS)


def observation_full_merge_job(spark: SparkSession, base: str,
                               warehouse: str | None = None) -> DataFrame:
    """Merge every landed batch by key with no period cursor and write the tables."""
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "observation_full_merge")
    merged = merge_all_batches(landed.observation_cells, landed.table_specs)
    return write_observation_tables(store, merged).select(CELL_COLUMNS)


def observation_replace_load_job(spark: SparkSession, base: str,
                                 warehouse: str | None = None) -> DataFrame:
    """Full refresh: each configured table holds its latest landed batch."""
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "observation_replace_load")
    latest = replace_with_latest_batch(landed.observation_cells, landed.table_specs)
    return write_observation_tables(store, latest).select(CELL_COLUMNS)


def revisions_missed_job(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose latest landed value the period cursor kept out of the tables."""
    landed = Landed(spark, base)
    # Value and landing time are the same without the columns that rank after them.
    narrow = landed.observation_cells.drop("unit", *schemas.OBSERVATION_LABELS)
    full = merge_all_batches(narrow, landed.table_specs)
    loaded = loaded_observations(spark, base, labels=False)
    key = schemas.OBSERVATION_KEY
    f = full.select(*key, F.col("value").alias("latest_value"), F.col("landed_at").alias("latest_at"))
    lo = loaded.select(*key, F.col("value").alias("loaded_value"),
                       F.col("landed_at").alias("loaded_at"))
    joined = f.join(lo, key, "left")
    missed = (F.col("loaded_at").isNull()
              | ~F.col("loaded_value").eqNullSafe(F.col("latest_value"))
              | (F.col("loaded_at") != F.col("latest_at")))
    return joined.where(missed).select(*key, "loaded_value", "loaded_at", "latest_value", "latest_at")


def observation_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    return observation_ingest(Landed(spark, base).data_responses)


def response_batch(spark: SparkSession, responses: DataFrame, specs: DataFrame) -> DataFrame:
    """Decoded cells of landed pages of configured tables, stamped with the
    page's fetched_at as landed_at."""
    cells = observation_ingest(responses).withColumnRenamed("fetched_at", "landed_at")
    configured = specs.select("stats_data_id", "table_name")
    # table_specs is configuration, one row per configured table.
    return cells.join(F.broadcast(configured), "stats_data_id").select(STORED_OBSERVATIONS.fieldNames())


def response_winners(batch: DataFrame, marks: DataFrame) -> DataFrame:
    """Cells at or past their table's mark, one per key: latest landed_at,
    then greatest value as text (NULL lowest), then the other columns."""
    # One mark per configured table.
    kept = (batch.join(F.broadcast(marks), "stats_data_id", "left")
            .where(F.col("time") >= F.coalesce("mark", F.lit("0000000000")))
            .drop("mark"))
    return pick_latest(kept, schemas.OBSERVATION_KEY, ["landed_at", "value"])


def period_marks(tables: DataFrame) -> DataFrame:
    """Greatest period per table: the cursor of the next load."""
    return greatest_periods(tables, ["stats_data_id"], "mark")


def observation_response_load_job(spark: SparkSession, base: str,
                                  warehouse: str | None = None) -> DataFrame:
    """Merge today's landed observation pages into the loaded tables.

    The landed batches are first applied to the stored tables; each table's
    mark is its greatest period before this load, and kept cells replace the
    row of their key or are added.
    """
    store = store_for(spark, warehouse, "observation_response_load")
    return load_batches_and_pages(spark, base, store).select(CELL_COLUMNS)


def staged_observations(spark: SparkSession, base: str) -> DataFrame:
    return stage_observations(loaded_observations(spark, base, info=False))


def staged_values(spark: SparkSession, base: str, ids: list[str] | None = None) -> DataFrame:
    """Keys and typed values of the staged observations, without units and labels."""
    loaded = loaded_observations(spark, base, ids, labels=False)
    return loaded.select(*schemas.OBSERVATION_KEY, safe_number("value").alias("value"))


def stage_observations_job(spark: SparkSession, base: str) -> DataFrame:
    return staged_observations(spark, base)


def indicator_latest_value_job(spark: SparkSession, base: str) -> DataFrame:
    return analytics.latest_values(staged_observations(spark, base))


def indicator_period_change_job(spark: SparkSession, base: str) -> DataFrame:
    return analytics.period_changes(staged_values(spark, base))


def prefecture_rank_topk_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    specs = Landed(spark, base).table_specs.where("area_level = 'prefecture'")
    ids = [r["stats_data_id"] for r in specs.collect()]  # configuration, one row per table
    return analytics.top_prefectures(stage_observations(loaded_observations(spark, base, ids, info=False)), specs, k)


def municipal_sum_vs_prefecture_job(spark: SparkSession, base: str) -> DataFrame:
    return analytics.municipal_vs_prefecture(staged_observations(spark, base),
                                             Landed(spark, base).table_specs)


def indicator_value_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return analytics.value_quantiles(staged_values(spark, base))


def approx_distinct_areas_job(spark: SparkSession, base: str) -> DataFrame:
    return analytics.distinct_areas(staged_values(spark, base))


def indicator_outliers_job(spark: SparkSession, base: str, k: float = 3) -> DataFrame:
    """Areas whose value lies far from the other areas' values."""
    return analytics.value_outliers(staged_values(spark, base), k)


def period_label_years_job(spark: SparkSession, base: str) -> DataFrame:
    """The western year of every period label, era years included."""
    return analytics.label_years(staged_observations(spark, base))


def municipal_indicator_rates_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest municipal values related to census residents and area."""
    return analytics.municipal_rates(indicator_latest_value_job(spark, base), Landed(spark, base).table_specs,
                                     area_measures_by_city_job(spark, base))


def similar_municipalities_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each municipality, those with the most similar latest indicators."""
    shared_folder(spark)
    specs = Landed(spark, base).table_specs.where("area_level = 'municipal'")
    ids = [r["stats_data_id"] for r in specs.collect()]  # configuration, one row per table
    return similar_areas(analytics.latest_values(staged_values(spark, base, ids)), k)


def observation_revision_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every landed revision of each cell, with the span in which it was current."""
    landed = Landed(spark, base)
    return revision_history(landed.observation_cells, landed.table_specs)


def observation_download_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    """Per table and day, announced cells that no landed page covers."""
    return download_gaps(Landed(spark, base).data_responses)


def unparsed_value_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return quality.unparsed_values(loaded_observations(spark, base, info=False))


def year_label_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return quality.unreadable_year_labels(staged_observations(spark, base))


def indicator_marts_frame(spark: SparkSession, base: str) -> DataFrame:
    return marts.indicator_marts(staged_observations(spark, base), item_catalog_frame(spark, base),
                                 Landed(spark, base).table_specs)


def indicator_marts_job(spark: SparkSession, base: str) -> DataFrame:
    return indicator_marts_frame(spark, base)


def indicator_marts_scoped_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.indicator_marts_scoped(staged_observations(spark, base),
                                        item_catalog_frame(spark, base),
                                        Landed(spark, base).table_specs)


def single_mart(spark: SparkSession, base: str, mart: str) -> DataFrame:
    """One mart, loading only the observation table behind it."""
    ids = mart_table_ids(spark, base, mart)
    staged = stage_observations(loaded_observations(spark, base, ids, info=False))
    specs = Landed(spark, base).table_specs.where(F.col("stats_data_id").isin(*ids))
    return marts.one_mart(marts.indicator_marts(staged, item_catalog_frame(spark, base), specs), mart)


def pref_population_mart_job(spark: SparkSession, base: str) -> DataFrame:
    return single_mart(spark, base, PREF_POPULATION_MART)


def municipal_population_mart_job(spark: SparkSession, base: str) -> DataFrame:
    return single_mart(spark, base, MUNICIPAL_POPULATION_MART)


def mart_row_inflation_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.mart_row_inflation(staged_observations(spark, base),
                                    item_catalog_frame(spark, base), Landed(spark, base).table_specs)


def mart_freshness_job(spark: SparkSession, base: str) -> DataFrame:
    """Per mart: loaded cells, the latest landed batch and the greatest period,
    to spot configured tables that stopped updating. Marts without loaded
    cells report 0 cells and NULL dates."""
    return marts.mart_freshness(loaded_observations(spark, base, info=False), Landed(spark, base).table_specs)


def unit_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.unit_conflicts(staged_observations(spark, base), item_catalog_frame(spark, base))


def orphan_observation_codes_job(spark: SparkSession, base: str) -> DataFrame:
    return marts.orphan_codes(loaded_observations(spark, base, info=False), item_catalog_frame(spark, base))


# Reference SQL (DuckDB dialect, landed tables as views under their names) of
# the loads above, used by the tests to check the Spark plans.

# The configured tables after every landed batch: per table, batch marks are
# the running maximum of earlier batch maxima (merged tables) or follow the
# replace recursion (tables replaced by each batch).
LOADED_OBSERVATIONS_SQL = """
WITH RECURSIVE specs AS (
    SELECT stats_data_id, incremental, coalesce(len(merge_keys), 0) > 0 AS merged
    FROM table_specs
), cells AS (
    SELECT c.*, s.incremental, s.merged
    FROM observation_cells c JOIN specs s USING (stats_data_id)
), batches AS (
    SELECT stats_data_id, landed_at, any_value(merged) AS merged, max(time) AS batch_max,
           row_number() OVER (PARTITION BY stats_data_id ORDER BY landed_at) AS n,
           count(*) OVER (PARTITION BY stats_data_id) AS batch_count
    FROM cells GROUP BY stats_data_id, landed_at
), merged_marks AS (
    SELECT stats_data_id, landed_at, n, batch_count,
           greatest('0000000000', coalesce(max(batch_max) OVER (
               PARTITION BY stats_data_id ORDER BY landed_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '0000000000')) AS mark
    FROM batches WHERE merged
), replace_steps(stats_data_id, n, mark) AS (
    SELECT stats_data_id, 1, '0000000000' FROM batches WHERE NOT merged AND n = 1
    UNION ALL
    SELECT b.stats_data_id, r.n + 1,
           CASE WHEN b.batch_max >= r.mark THEN b.batch_max ELSE '0000000000' END
    FROM replace_steps r JOIN batches b ON b.stats_data_id = r.stats_data_id AND b.n = r.n
    WHERE r.n < b.batch_count
), marks AS (
    SELECT stats_data_id, landed_at, n, batch_count, mark FROM merged_marks
    UNION ALL
    SELECT b.stats_data_id, b.landed_at, b.n, b.batch_count, r.mark
    FROM replace_steps r JOIN batches b USING (stats_data_id, n)
), kept AS (
    SELECT c.* FROM cells c JOIN marks m USING (stats_data_id, landed_at)
    WHERE (NOT c.incremental OR c.time >= m.mark) AND (c.merged OR m.n = m.batch_count)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY stats_data_id, tab, cat01, area, time
        ORDER BY landed_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST,
                 tab_metadata DESC NULLS LAST, cat01_metadata DESC NULLS LAST,
                 area_metadata DESC NULLS LAST, time_metadata DESC NULLS LAST,
                 stat_inf DESC NULLS LAST) AS rk
    FROM kept
)
SELECT stats_data_id, tab, cat01, area, time, unit, value, tab_metadata, cat01_metadata,
       area_metadata, time_metadata, stat_inf, landed_at
FROM ranked WHERE rk = 1
"""

# Every landed batch merged by key without a period cursor.
ALL_BATCHES_MERGED_SQL = """
WITH ranked AS (
    SELECT c.*, row_number() OVER (
        PARTITION BY stats_data_id, tab, cat01, area, time
        ORDER BY landed_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST,
                 tab_metadata DESC NULLS LAST, cat01_metadata DESC NULLS LAST,
                 area_metadata DESC NULLS LAST, time_metadata DESC NULLS LAST,
                 stat_inf DESC NULLS LAST) AS rk
    FROM observation_cells c WHERE stats_data_id IN (SELECT stats_data_id FROM table_specs)
)
SELECT stats_data_id, tab, cat01, area, time, unit, value, tab_metadata, cat01_metadata,
       area_metadata, time_metadata, stat_inf, landed_at
FROM ranked WHERE rk = 1
"""

# Per configured table, the rows of its latest landed batch exactly as landed.
LATEST_BATCH_SQL = """
SELECT c.stats_data_id, c.tab, c.cat01, c.area, c.time, c.unit, c.value, c.tab_metadata,
       c.cat01_metadata, c.area_metadata, c.time_metadata, c.stat_inf, c.landed_at
FROM observation_cells c
JOIN (SELECT stats_data_id, max(landed_at) AS landed_at FROM observation_cells
      WHERE stats_data_id IN (SELECT stats_data_id FROM table_specs)
      GROUP BY stats_data_id) latest
  ON c.stats_data_id = latest.stats_data_id AND c.landed_at = latest.landed_at
"""

# A reported value as a double: the text without surrounding white space when it
# is an ASCII decimal number (single underscores allowed between digits).
_SQL_NUMBER = r"\s*[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?\s*"
_SQL_VALUE = (f"CASE WHEN regexp_full_match(value, '{_SQL_NUMBER}') THEN TRY_CAST(replace("
              r"regexp_replace(value, '^\s+|\s+$', '', 'g'), '_', '') AS DOUBLE) END")


def _sql_label(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN json_extract_string({column}, '$.name') END"


# Loaded cells staged: axis labels decoded, year read from the period label,
# value typed.
STAGED_OBSERVATIONS_SQL = f"""
WITH loaded AS ({LOADED_OBSERVATIONS_SQL}), labelled AS (
    SELECT *, {_sql_label("time_metadata")} AS time_name FROM loaded
)
SELECT stats_data_id, tab, cat01, {_sql_label("cat01_metadata")} AS item_name, area,
       {_sql_label("area_metadata")} AS area_name, time, time_name,
       TRY_CAST(nullif(regexp_extract(time_name, '([0-9]{{4}})', 1), '') AS INTEGER) AS year,
       unit, {_SQL_VALUE} AS value
FROM labelled
"""

# Per series, the row of the greatest period with a numeric value.
LATEST_VALUES_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL}), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stats_data_id, tab, cat01, area
                                 ORDER BY time DESC) AS rk
    FROM staged WHERE value IS NOT NULL
)
SELECT stats_data_id, tab, cat01, area, time, time_name, year, value FROM ranked WHERE rk = 1
"""

# Top five prefectures by value per table, measure, indicator and period.
TOP_PREFECTURES_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL}), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stats_data_id, tab, cat01, time
                                 ORDER BY value DESC, area ASC) AS rank
    FROM staged
    WHERE value IS NOT NULL AND area LIKE '%000' AND area <> '00000'
      AND stats_data_id IN (SELECT stats_data_id FROM table_specs WHERE area_level = 'prefecture')
)
SELECT stats_data_id, tab, cat01, time, rank, area, area_name, value FROM ranked WHERE rank <= 5
"""

# Loaded value texts that do not read as numbers, per table and exact text.
UNPARSED_VALUES_SQL = f"""
WITH loaded AS ({LOADED_OBSERVATIONS_SQL})
SELECT stats_data_id, value AS raw_value, count(*) AS cells
FROM loaded WHERE ({_SQL_VALUE}) IS NULL GROUP BY stats_data_id, value
"""

# Period labels without a readable year, per table and period.
UNREADABLE_YEARS_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL})
SELECT stats_data_id, time, time_name, count(*) AS cells
FROM staged WHERE year IS NULL GROUP BY stats_data_id, time, time_name
"""

# Each numeric value against the previous reported period of its series.
PERIOD_CHANGES_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL}), reported AS (
    SELECT * FROM staged WHERE value IS NOT NULL
)
SELECT stats_data_id, tab, cat01, area, time, value,
       lag(time) OVER w AS prev_time, lag(value) OVER w AS prev_value,
       value - lag(value) OVER w AS change,
       CASE WHEN lag(value) OVER w <> 0 THEN value / lag(value) OVER w END AS ratio
FROM reported
WINDOW w AS (PARTITION BY stats_data_id, tab, cat01, area ORDER BY time)
"""

# Sum of municipal values per prefecture against the prefecture's own value.
MUNICIPAL_VS_PREFECTURE_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL}), reported AS (
    SELECT s.*, t.subject, t.area_level
    FROM staged s JOIN table_specs t USING (stats_data_id) WHERE s.value IS NOT NULL
), muni AS (
    SELECT subject, tab, cat01, time, substr(area, 1, 2) AS prefecture,
           sum(value) AS municipal_sum, count(*) AS municipal_count
    FROM reported WHERE area_level = 'municipal'
    GROUP BY subject, tab, cat01, time, substr(area, 1, 2)
)
SELECT m.subject, m.tab, m.cat01, m.time, m.prefecture, m.municipal_sum, m.municipal_count,
       p.value AS prefecture_value, m.municipal_sum - p.value AS difference
FROM muni m LEFT JOIN reported p
  ON p.area_level = 'prefecture' AND p.subject = m.subject AND p.tab = m.tab
 AND p.cat01 = m.cat01 AND p.time = m.time AND p.area = m.prefecture || '000'
"""


def _orphan_codes_sql() -> str:
    from areastat.plans.catalog import ITEM_CATALOG_SQL
    return f"""
WITH loaded AS ({LOADED_OBSERVATIONS_SQL}), items AS ({ITEM_CATALOG_SQL})
SELECT stats_data_id, cat01, count(*) AS cells
FROM loaded l WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.item_code = l.cat01)
GROUP BY stats_data_id, cat01
"""


# Loaded indicator codes that no item catalog row describes.
ORPHAN_CODES_SQL = _orphan_codes_sql()

# Per mart: loaded cells, latest landed batch and greatest period.
MART_FRESHNESS_SQL = f"""
WITH loaded AS ({LOADED_OBSERVATIONS_SQL}), per_table AS (
    SELECT stats_data_id, count(*) AS cells, max(landed_at) AS last_landed_at,
           max(time) AS last_period
    FROM loaded GROUP BY stats_data_id
)
SELECT t.subject || '_' || t.table_name AS mart, t.stats_data_id,
       coalesce(p.cells, 0) AS cells, p.last_landed_at, p.last_period
FROM table_specs t LEFT JOIN per_table p USING (stats_data_id)
"""


def _sql_items(value: str) -> str:
    """Elements of a JSON array; a lone object is one element."""
    return (f"unnest(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') "
            f"WHEN json_type({value}) = 'OBJECT' THEN [{value}] ELSE [] END)")


def _sql_item_json(axis: str) -> str:
    item = f"{axis}.item"
    return (f"json_object('code', {item}->>'$.\"@code\"', 'name', {item}->>'$.\"@name\"', "
            f"'level', {item}->>'$.\"@level\"', 'unit', {item}->>'$.\"@unit\"', "
            f"'parentCode', {item}->>'$.\"@parentCode\"')")


# One row per cell of the OK or partial observation pages, with the page's item
# of each axis as JSON (absent attributes as JSON null; compare parsed values).
OBSERVATION_PAGE_CELLS_SQL = f"""
WITH pages AS (
    SELECT response_id, stats_data_id, fetched_at, body::JSON AS j FROM data_responses
    WHERE TRY_CAST(json_extract_string(body, '$.GET_STATS_DATA.RESULT.STATUS') AS INTEGER) IN (0, 2)
), axes AS (
    SELECT response_id,
           {_sql_items("json_extract(j, '$.GET_STATS_DATA.STATISTICAL_DATA.CLASS_INF.CLASS_OBJ')")}
               AS axis
    FROM pages
), items AS (
    SELECT response_id, axis->>'$."@id"' AS axis_id, {_sql_items("json_extract(axis, '$.CLASS')")}
               AS item
    FROM axes
), lookup AS (
    SELECT response_id, axis_id, item->>'$."@code"' AS code, any_value(item) AS item
    FROM items GROUP BY response_id, axis_id, item->>'$."@code"'
), cells AS (
    SELECT response_id, stats_data_id, fetched_at,
           json_extract(j, '$.GET_STATS_DATA.STATISTICAL_DATA.TABLE_INF') AS stat_inf,
           {_sql_items("json_extract(j, '$.GET_STATS_DATA.STATISTICAL_DATA.DATA_INF.VALUE')")}
               AS cell
    FROM pages
), decoded AS (
    SELECT response_id, stats_data_id, fetched_at, stat_inf,
           cell->>'$."@tab"' AS tab, cell->>'$."@cat01"' AS cat01, cell->>'$."@area"' AS area,
           cell->>'$."@time"' AS time, cell->>'$."@unit"' AS unit, cell->>'$."$"' AS value
    FROM cells
)
SELECT d.response_id, d.stats_data_id, d.tab, d.cat01, d.area, d.time, d.unit, d.value,
       CASE WHEN tab_l.item IS NOT NULL THEN {_sql_item_json("tab_l")} END AS tab_metadata,
       CASE WHEN cat01_l.item IS NOT NULL THEN {_sql_item_json("cat01_l")} END AS cat01_metadata,
       CASE WHEN area_l.item IS NOT NULL THEN {_sql_item_json("area_l")} END AS area_metadata,
       CASE WHEN time_l.item IS NOT NULL THEN {_sql_item_json("time_l")} END AS time_metadata,
       d.stat_inf, d.fetched_at
FROM decoded d
LEFT JOIN lookup tab_l ON tab_l.response_id = d.response_id AND tab_l.axis_id = 'tab'
     AND tab_l.code = d.tab
LEFT JOIN lookup cat01_l ON cat01_l.response_id = d.response_id AND cat01_l.axis_id = 'cat01'
     AND cat01_l.code = d.cat01
LEFT JOIN lookup area_l ON area_l.response_id = d.response_id AND area_l.axis_id = 'area'
     AND area_l.code = d.area
LEFT JOIN lookup time_l ON time_l.response_id = d.response_id AND time_l.axis_id = 'time'
     AND time_l.code = d.time
"""

# Exact number of distinct areas with a numeric value per table and indicator.
DISTINCT_AREAS_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL})
SELECT stats_data_id, cat01, count(DISTINCT area) AS areas
FROM staged WHERE value IS NOT NULL GROUP BY stats_data_id, cat01
"""

# Count, median and 90th percentile per table, measure, indicator and period; a
# quantile p is the value at rank ceil(p * n) of the group's sorted values.
VALUE_QUANTILES_SQL = f"""
WITH staged AS ({STAGED_OBSERVATIONS_SQL}), ranked AS (
    SELECT stats_data_id, tab, cat01, time, value,
           row_number() OVER (PARTITION BY stats_data_id, tab, cat01, time ORDER BY value) AS r,
           count(*) OVER (PARTITION BY stats_data_id, tab, cat01, time) AS n
    FROM staged WHERE value IS NOT NULL
)
SELECT stats_data_id, tab, cat01, time, count(*) AS n,
       min(value) FILTER (WHERE r >= (n + 1) // 2) AS p50,
       min(value) FILTER (WHERE r >= (9 * n + 9) // 10) AS p90
FROM ranked GROUP BY stats_data_id, tab, cat01, time
"""

# Keys whose latest landed value the period cursor kept out of the loaded tables.
MISSED_REVISIONS_SQL = f"""
WITH latest AS ({ALL_BATCHES_MERGED_SQL}), loaded AS ({LOADED_OBSERVATIONS_SQL})
SELECT f.stats_data_id, f.tab, f.cat01, f.area, f.time, l.value AS loaded_value,
       l.landed_at AS loaded_at, f.value AS latest_value, f.landed_at AS latest_at
FROM latest f LEFT JOIN loaded l USING (stats_data_id, tab, cat01, area, time)
WHERE l.landed_at IS NULL OR l.value IS DISTINCT FROM f.value OR l.landed_at <> f.landed_at
"""
