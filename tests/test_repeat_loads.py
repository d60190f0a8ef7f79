"""Loads into a warehouse that already has rows keep and extend its tables."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from areastat import schemas
from areastat.operators.merge import upsert, upsert_recent
from areastat.plans import catalog, daily, observations
from areastat.sources.catalog import catalog_flatten
from areastat.sources.landed import Landed, landed_path
from areastat.sources.seeds import seed_load
from areastat.plans.common import store_for

SPLIT = "2026-12-01"


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def two_days(spark, tiny, tmp_path_factory):
    """The landed tables twice: with the cells landed before SPLIT, and after.
    The tables are stored as folders of part files."""
    folders = []
    for condition in (F.col("landed_at") < SPLIT, F.col("landed_at") >= SPLIT):
        folder = str(tmp_path_factory.mktemp("landed"))
        for name in schemas.LANDED:
            if name != "observation_cells":
                os.symlink(landed_path(tiny, name), landed_path(folder, name))
        cells = Landed(spark, tiny).observation_cells.where(condition)
        cells.repartition(3).write.parquet(landed_path(folder, "observation_cells"))
        folders.append(folder)
    return folders


def test_two_loads_equal_one(spark, tiny, two_days, tmp_path):
    for folder in two_days:
        twice = observations.observation_load_job(spark, folder, f"{tmp_path}/warehouse")
    once = observations.observation_load_job(spark, tiny)
    assert _rows(twice) == _rows(once)
    again = observations.observation_load_job(spark, two_days[1], f"{tmp_path}/warehouse")
    assert _rows(again) == _rows(once)


def test_response_load_keeps_stored_rows(spark, tiny, two_days, tmp_path):
    observations.observation_load_job(spark, two_days[0], f"{tmp_path}/warehouse")
    got = observations.observation_response_load_job(spark, two_days[1], f"{tmp_path}/warehouse")
    assert _rows(got) == _rows(observations.observation_response_load_job(spark, tiny))


def test_batches_and_pages_are_merged_in_one_write(spark, two_days, tmp_path):
    store, steps = (store_for(spark, f"{tmp_path}/{name}", "load") for name in ("once", "steps"))
    for loads, folder in enumerate(two_days, 1):
        landed = Landed(spark, folder)
        merged = observations.load_batches_and_pages(spark, folder, store)
        loaded = observations.load_landed_batches(spark, folder, steps)
        marks = observations.period_marks(loaded)
        pages = observations.response_winners(observations.response_batch(spark, landed.data_responses, landed.table_specs), marks)
        expected = observations.write_observation_tables(steps, upsert_recent(loaded, pages, marks))
        assert _rows(merged) == _rows(expected)
        assert len(store.snapshots(observations.OBSERVATION_TABLES)) == loads


def test_daily_build_takes_in_newly_landed_cells(spark, two_days, tmp_path):
    store = store_for(spark, f"{tmp_path}/warehouse", "daily")
    counts = []
    for folder in two_days:
        built = daily.run_daily_build(spark, folder, store)
        counts.append(store.read(observations.OBSERVATION_TABLES, observations.STORED_OBSERVATIONS).count())
    assert counts[1] > counts[0]

    gaps = catalog.taxonomy_coverage_job(spark, two_days[1]).count()
    assert ("taxonomy_coverage" in built.failed_checks) == (gaps > 0)

    later = spark.newSession()
    docs = daily.open_published(later, store_for(later, f"{tmp_path}/warehouse", "daily"))
    described = docs.where("relation = 'a_pref_population' and column_name = 'area'").first()
    assert described["description"] and described["column_title"] == "area code"
    mart = later.table("a_pref_population")
    assert mart.schema["area"].metadata["comment"] == "area code"
    reported = built.report.where("relation = 'a_pref_population'").first()["row_count"]
    assert mart.count() == reported > 0


def test_upsert_keeps_the_column_order(spark):
    target = spark.createDataFrame([("x", "k1", "old"), ("y", "k2", "kept")], "name string, key string, value string")
    batch = spark.createDataFrame([("new", "k1", "z")], "value string, key string, name string")
    merged = upsert(target, batch, ["key"])
    assert merged.columns == target.columns
    assert _rows(merged) == {("z", "k1", "new"): 1, ("y", "k2", "kept"): 1}


def test_seed_values_with_doubled_quotes(spark, tmp_path):
    header = ",".join(schemas.STAT_FIELDS.fieldNames())
    (tmp_path / "seed.csv").write_text(f'{header}\n01,"Land, ""wide""",02,Climate\n', encoding="utf-8")
    assert [tuple(r) for r in seed_load(spark, str(tmp_path / "seed.csv")).collect()] == [("01", 'Land, "wide"', "02", "Climate")]


def test_plain_title_with_a_brace(spark):
    body = ('{"GET_STATS_LIST": {"RESULT": {"STATUS": 0}, "DATALIST_INF": {"NUMBER": 2, "TABLE_INF": ['
            '{"@id": "1", "TITLE": "{a} plain"}, {"@id": "2", "TITLE": {"@no": "7", "$": "named"}}]}}}')
    pages = spark.createDataFrame([(1, None, body)], schemas.LANDED["catalog_pages"])
    found = {r["aid"]: (r["title"], r["title__ano"], r["title__x"]) for r in catalog_flatten(pages).collect()}
    assert found == {"1": ("{a} plain", None, None), "2": (None, "7", "named")}


def test_analyses_leave_the_table_info_unread(spark, tiny):
    plan = observations.indicator_period_change_job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "stat_inf" not in plan


def test_cells_are_not_shuffled_by_table_alone(spark, tiny):
    landed = Landed(spark, tiny)
    from areastat.operators.merge import replace_with_latest_batch
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = replace_with_latest_batch(landed.observation_cells, landed.table_specs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
