"""Spark plans against reference SQL run by DuckDB over the same tables.

Both sides read the landed Parquet tables; results are compared as
multisets of rows, on the small data set and on the odd one (NULLs,
repeated rows, repeated keys).
"""

from __future__ import annotations

import collections
import datetime as dt
import glob
import json
import os

import duckdb
import pytest

from areastat.plans import catalog, metadata, observations

CASES = {
    "observation_load": (observations.observation_load_job, observations.LOADED_OBSERVATIONS_SQL),
    "observation_full_merge": (observations.observation_full_merge_job,
                               observations.ALL_BATCHES_MERGED_SQL),
    "observation_replace_load": (observations.observation_replace_load_job,
                                 observations.LATEST_BATCH_SQL),
    "stage_observations": (observations.stage_observations_job,
                           observations.STAGED_OBSERVATIONS_SQL),
    "indicator_latest_value": (observations.indicator_latest_value_job,
                               observations.LATEST_VALUES_SQL),
    "prefecture_rank_topk": (observations.prefecture_rank_topk_job,
                             observations.TOP_PREFECTURES_SQL),
    "unparsed_value_audit": (observations.unparsed_value_audit_job,
                             observations.UNPARSED_VALUES_SQL),
    "year_label_audit": (observations.year_label_audit_job, observations.UNREADABLE_YEARS_SQL),
    "metadata_ingest": (metadata.metadata_ingest_job, metadata.METADATA_ITEMS_SQL),
    "metadata_merge": (metadata.metadata_merge_job, metadata.METADATA_MERGED_SQL),
    "mart_freshness": (observations.mart_freshness_job, observations.MART_FRESHNESS_SQL),
    "revisions_missed_by_cursor": (observations.revisions_missed_job,
                                   observations.MISSED_REVISIONS_SQL),
    "approx_distinct_areas_per_indicator": (observations.approx_distinct_areas_job,
                                            observations.DISTINCT_AREAS_SQL),
    "indicator_value_quantiles": (observations.indicator_value_quantiles_job,
                                  observations.VALUE_QUANTILES_SQL),
    "indicator_period_change": (observations.indicator_period_change_job,
                                observations.PERIOD_CHANGES_SQL),
    "municipal_sum_vs_prefecture": (observations.municipal_sum_vs_prefecture_job,
                                    observations.MUNICIPAL_VS_PREFECTURE_SQL),
    "orphan_observation_codes": (observations.orphan_observation_codes_job,
                                 observations.ORPHAN_CODES_SQL),
    "survey_tables": (catalog.survey_tables_job, catalog.SURVEY_TABLES_SQL),
    "catalog_open_date_lag": (catalog.catalog_open_date_lag_job, catalog.OPEN_DATE_LAG_SQL),
    "item_catalog": (catalog.item_catalog_job, catalog.ITEM_CATALOG_SQL),
    "taxonomy_coverage": (catalog.taxonomy_coverage_job, catalog.TAXONOMY_GAPS_SQL),
    "table_axis_profile": (metadata.table_axis_profile_job, metadata.TABLE_AXIS_PROFILE_SQL),
    "item_hierarchy_paths": (metadata.item_hierarchy_paths_job, metadata.ITEM_PATHS_SQL),
    "catalog_flatten": (catalog.catalog_flatten_job, catalog.CATALOG_FLAT_SQL),
    "stage_catalog": (catalog.stage_catalog_job, catalog.STAGED_CATALOG_SQL),
    "catalog_category_counts": (catalog.catalog_category_counts_job, catalog.CATEGORY_COUNTS_SQL),
    "catalog_update_histogram": (catalog.catalog_update_histogram_job,
                                 catalog.UPDATE_HISTOGRAM_SQL),
    "distinct_catalog_ids": (catalog.distinct_catalog_ids_job, catalog.DISTINCT_IDS_SQL),
}


def _norm(value):
    if isinstance(value, float):
        # sums of doubles may differ in the last bits with summation order
        return float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def run_sql(folder: str, sql: str, columns: list[str]) -> collections.Counter:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    index = [rel.columns.index(c) for c in columns]
    return collections.Counter(tuple(_norm(row[i]) for i in index) for row in rel.fetchall())


def run_spark(spark, job, folder: str) -> tuple[list[str], collections.Counter]:
    df = job(spark, folder)
    rows = df.collect()
    return df.columns, collections.Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, dataset):
    folder = f"{data_root}/{dataset}"
    job, sql = CASES[name]
    columns, got = run_spark(spark, job, folder)
    expected = run_sql(folder, sql, columns)
    assert sum(got.values()) == sum(expected.values())
    assert got == expected


JSON_COLUMNS = {"tab_metadata", "cat01_metadata", "area_metadata", "time_metadata", "stat_inf"}


def _parsed(value):
    """A JSON text as a comparable value; members that are null count as absent."""
    if value is None:
        return None
    parsed = json.loads(value)
    if isinstance(parsed, dict):
        return tuple(sorted((k, json.dumps(v, sort_keys=True)) for k, v in parsed.items()
                            if v is not None))
    return json.dumps(parsed, sort_keys=True)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_observation_pages_match_reference_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    df = observations.observation_ingest_job(spark, folder)
    columns = df.columns

    def normal(row):
        return tuple(_parsed(v) if c in JSON_COLUMNS else _norm(v) for c, v in zip(columns, row))

    got = collections.Counter(normal(r) for r in df.collect())
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(observations.OBSERVATION_PAGE_CELLS_SQL)
    index = [rel.columns.index(c) for c in columns]
    expected = collections.Counter(normal([row[i] for i in index]) for row in rel.fetchall())
    assert got == expected
