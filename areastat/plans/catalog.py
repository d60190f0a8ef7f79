"""Catalog jobs: status check, flattening, staging, refresh and the published catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators import catalog as cat
from areastat.operators import quality
from areastat.operators.staging import stage_catalog
from areastat.plans.common import store_for
from areastat.sources.catalog import catalog_flatten, catalog_status_check
from areastat.sources.landed import Landed

DEFAULT_AS_OF = "2027-01-08"
DEFAULT_LOOKBACK_DAYS = 3
CATALOG_TABLE = "stats_list"


def flattened_catalog(spark: SparkSession, base: str) -> DataFrame:
    return catalog_flatten(Landed(spark, base).catalog_pages)


def staged_catalog(spark: SparkSession, base: str) -> DataFrame:
    return stage_catalog(flattened_catalog(spark, base))


def catalog_status_check_job(spark: SparkSession, base: str) -> DataFrame:
    """(page_id, status) of every catalog page; fails on a status other than 0 or 2."""
    return catalog_status_check(Landed(spark, base).catalog_pages)


def catalog_flatten_job(spark: SparkSession, base: str) -> DataFrame:
    return flattened_catalog(spark, base)


def stage_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return staged_catalog(spark, base)


def distinct_catalog_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return cat.distinct_ids(flattened_catalog(spark, base))


def updated_ids_job(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF,
                    days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return cat.updated_ids(flattened_catalog(spark, base), as_of, days)


def catalog_category_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return cat.category_counts(staged_catalog(spark, base))


def catalog_update_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return cat.update_histogram(staged_catalog(spark, base))


def catalog_open_date_lag_job(spark: SparkSession, base: str) -> DataFrame:
    """Per survey: days from a table's open date to its last update."""
    return cat.open_date_lag(staged_catalog(spark, base))


def catalog_duplicate_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return cat.duplicate_ids(staged_catalog(spark, base))


def axis_name_lists_job(spark: SparkSession, base: str) -> DataFrame:
    return cat.axis_name_lists(Landed(spark, base).meta_items)


def published_catalog(spark: SparkSession, base: str, sort: bool = True) -> DataFrame:
    return cat.stats_catalog(staged_catalog(spark, base), Landed(spark, base).meta_items, sort)


def stats_catalog_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Write the published catalog as a stored table and return it sorted."""
    store = store_for(spark, warehouse, "stats_catalog")
    written = store.write("stats_catalog", published_catalog(spark, base, sort=False))
    return written.orderBy(*[F.col(c).asc_nulls_last() for c in cat.CATALOG_SORT])


def survey_tables_job(spark: SparkSession, base: str,
                      stat_code: str = cat.REGIONAL_SURVEY_CODE) -> DataFrame:
    return cat.survey_tables(staged_catalog(spark, base), stat_code)


def item_catalog_frame(spark: SparkSession, base: str) -> DataFrame:
    return cat.item_catalog(Landed(spark, base).meta_items, staged_catalog(spark, base))


def item_catalog_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Write the item catalog as a stored table (every mart reads it)."""
    store = store_for(spark, warehouse, "item_catalog")
    return store.write("item_catalog", item_catalog_frame(spark, base))


def catalog_keyword_search_job(spark: SparkSession, base: str, term: str = "population") -> DataFrame:
    return cat.keyword_search(published_catalog(spark, base, sort=False), term)


def taxonomy_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return quality.taxonomy_coverage(staged_catalog(spark, base), Landed(spark, base).stat_fields)


def item_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    landed = Landed(spark, base)
    return quality.item_coverage(staged_catalog(spark, base), item_catalog_frame(spark, base),
                                 landed.table_specs)


def catalog_refresh_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Replace the staged catalog table with all landed pages.

    A page with a status other than 0 or 2 fails the write, which leaves the
    previous snapshot in place.
    """
    store = store_for(spark, warehouse, "catalog_refresh")
    return store.write(CATALOG_TABLE, staged_catalog(spark, base))


# Reference SQL (DuckDB dialect, landed tables as views under their names),
# used by the tests to check the Spark plan.


def _sql_text(path: str) -> str:
    return f"json_extract_string(e, '$.{path}')"


# Flattened catalog columns and the JSON path each is read from, in order.
_FLAT_SQL_COLUMNS = [
    ("aid", '"@id"'), ("stat_name__acode", 'STAT_NAME."@code"'), ("stat_name__x", 'STAT_NAME."$"'),
    ("gov_org__acode", 'GOV_ORG."@code"'), ("gov_org__x", 'GOV_ORG."$"'),
    ("statistics_name", "STATISTICS_NAME"),
    ("statistics_name_spec__tabulation_category", "STATISTICS_NAME_SPEC.TABULATION_CATEGORY"),
] + [(f"statistics_name_spec__tabulation_sub_category{i}",
      f"STATISTICS_NAME_SPEC.TABULATION_SUB_CATEGORY{i}") for i in range(1, 6)]
_FLAT_SQL_TAIL = [
    ("title_spec__table_category", "TITLE_SPEC.TABLE_CATEGORY"),
    ("title_spec__table_name", "TITLE_SPEC.TABLE_NAME"),
    ("title_spec__table_explanation", "TITLE_SPEC.TABLE_EXPLANATION"),
] + [(f"title_spec__table_sub_category{i}", f"TITLE_SPEC.TABLE_SUB_CATEGORY{i}")
     for i in range(1, 4)] + [
    ("main_category__acode", 'MAIN_CATEGORY."@code"'), ("main_category__x", 'MAIN_CATEGORY."$"'),
    ("sub_category__acode", 'SUB_CATEGORY."@code"'), ("sub_category__x", 'SUB_CATEGORY."$"'),
    ("cycle", "CYCLE"), ("survey_date", "SURVEY_DATE"), ("open_date", "OPEN_DATE"),
    ("updated_date", "UPDATED_DATE"),
]

# One flat row per TABLE_INF entry of the landed pages; a lone entry object is
# one entry, and TITLE is either plain text or a {$, @no} object.
CATALOG_FLAT_SQL = (
    "WITH pages AS (\n"
    "    SELECT page_id, json_extract(body, '$.GET_STATS_LIST.DATALIST_INF.TABLE_INF') AS ti\n"
    "    FROM catalog_pages\n"
    "), entries AS (\n"
    "    SELECT page_id, unnest(CASE WHEN json_type(ti) = 'ARRAY' THEN json_extract(ti, '$[*]')\n"
    "                                WHEN json_type(ti) = 'OBJECT' THEN [ti] ELSE [] END) AS e\n"
    "    FROM pages\n"
    ")\nSELECT page_id,\n"
    + "".join(f"    {_sql_text(p)} AS {c},\n" for c, p in _FLAT_SQL_COLUMNS)
    + "    CASE WHEN json_type(e, '$.TITLE') = 'VARCHAR' THEN json_extract_string(e, '$.TITLE') END"
    " AS title,\n"
    "    CASE WHEN json_type(e, '$.TITLE') = 'OBJECT' THEN json_extract_string(e, '$.TITLE.\"$\"')"
    " END AS title__x,\n"
    "    CASE WHEN json_type(e, '$.TITLE') = 'OBJECT' THEN json_extract_string(e, '$.TITLE.\"@no\"')"
    " END AS title__ano,\n"
    + "".join(f"    {_sql_text(p)} AS {c},\n" for c, p in _FLAT_SQL_TAIL)
    + "    TRY_CAST(json_extract_string(e, '$.SMALL_AREA') AS BIGINT) AS small_area,\n"
    "    json_extract_string(e, '$.COLLECT_AREA') AS collect_area,\n"
    "    TRY_CAST(json_extract_string(e, '$.OVERALL_TOTAL_NUMBER') AS BIGINT) AS overall_total_number\n"
    "FROM entries\n")


def _sql_breadcrumb(*columns: str) -> str:
    parts = ", ".join(f"nullif({c}, '')" for c in columns)
    return f"concat_ws(' > ', {parts})"


# Flattened rows named and cleaned: sub-category breadcrumbs, best title.
STAGED_CATALOG_SQL = f"""
WITH flat AS ({CATALOG_FLAT_SQL})
SELECT aid AS id, stat_name__acode AS stat_code, stat_name__x AS stat_name,
       gov_org__acode AS gov_org_code, gov_org__x AS gov_org_name, statistics_name,
       statistics_name_spec__tabulation_category AS tabulation_category,
       {_sql_breadcrumb(*[f"statistics_name_spec__tabulation_sub_category{i}" for i in range(1, 6)])}
           AS tabulation_sub_category,
       coalesce(nullif(title, ''), title__x, title_spec__table_name) AS title,
       title__ano AS table_number, title_spec__table_category AS table_category,
       title_spec__table_name AS table_name, title_spec__table_explanation AS table_explanation,
       {_sql_breadcrumb(*[f"title_spec__table_sub_category{i}" for i in range(1, 4)])}
           AS table_sub_category,
       main_category__acode AS main_category_code, main_category__x AS main_category,
       sub_category__acode AS sub_category_code, sub_category__x AS sub_category,
       cycle, survey_date, open_date, updated_date, small_area, collect_area, overall_total_number
FROM flat
"""

# Distinct tables and entries per category code and name pair.
CATEGORY_COUNTS_SQL = f"""
WITH staged AS ({STAGED_CATALOG_SQL})
SELECT main_category_code, main_category, sub_category_code, sub_category,
       count(DISTINCT id) AS tables, count(*) AS entries
FROM staged GROUP BY main_category_code, main_category, sub_category_code, sub_category
"""

# Distinct tables per month of last update; unreadable dates form the NULL month.
UPDATE_HISTOGRAM_SQL = f"""
WITH staged AS ({STAGED_CATALOG_SQL})
SELECT CASE WHEN regexp_full_match(updated_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(updated_date, '%Y-%m-%d') IS NOT NULL
            THEN substr(updated_date, 1, 7) END AS month,
       count(DISTINCT id) AS tables
FROM staged GROUP BY 1
"""

# Unique ids of the whole catalog.
DISTINCT_IDS_SQL = f"""
WITH flat AS ({CATALOG_FLAT_SQL})
SELECT DISTINCT aid AS id FROM flat
"""

# Distinct (id, title) pairs of the regional-indicator survey's catalog records.
SURVEY_TABLES_SQL = f"""
WITH staged AS ({STAGED_CATALOG_SQL})
SELECT DISTINCT id AS stats_data_id, title AS table_title FROM staged WHERE stat_code = '00200502'
"""

# Classification items of the survey's tables, once per (id, title) pair.
ITEM_CATALOG_SQL = f"""
WITH tables AS ({SURVEY_TABLES_SQL})
SELECT t.table_title, m.stats_data_id, m.class_id, m.class_name, m.class_description,
       m.item_code, m.item_name, m.level, m.unit, m.parent_code, m.add_inf
FROM meta_items m JOIN tables t USING (stats_data_id)
WHERE m.class_id NOT IN ('tab', 'area', 'time')
"""

# Catalog category pairs whose code pair the taxonomy seed does not list.
TAXONOMY_GAPS_SQL = f"""
WITH staged AS ({STAGED_CATALOG_SQL}), pairs AS (
    SELECT DISTINCT main_category_code, main_category, sub_category_code, sub_category FROM staged
)
SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM stat_fields f
    WHERE f.main_category_code = p.main_category_code AND f.sub_category_code = p.sub_category_code)
"""

# Per survey: days from open date to last update over distinct dated tables;
# a quantile p is the value at rank ceil(p * n) of the sorted values.
OPEN_DATE_LAG_SQL = f"""
WITH staged AS ({STAGED_CATALOG_SQL}), dated AS (
    SELECT DISTINCT stat_code, id,
           CASE WHEN regexp_full_match(open_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_strptime(open_date, '%Y-%m-%d') END AS opened,
           CASE WHEN regexp_full_match(updated_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_strptime(updated_date, '%Y-%m-%d') END AS updated
    FROM staged
), ranked AS (
    SELECT stat_code, id, date_diff('day', opened, updated) AS lag,
           row_number() OVER (PARTITION BY stat_code ORDER BY date_diff('day', opened, updated)) AS r,
           count(*) OVER (PARTITION BY stat_code) AS n
    FROM dated WHERE opened IS NOT NULL AND updated IS NOT NULL
)
SELECT stat_code, count(DISTINCT id) AS tables,
       min(lag) FILTER (WHERE r >= (n + 1) // 2) AS median_days,
       min(lag) FILTER (WHERE r >= (9 * n + 9) // 10) AS p90_days,
       max(lag) AS max_days
FROM ranked GROUP BY stat_code
"""
