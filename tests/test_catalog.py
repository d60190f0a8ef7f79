"""Catalog, coverage and boundary operators on rows made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from areastat.functions import date_spine, region_manifest
from areastat.operators import catalog, measures, quality
from areastat.plans.catalog import axis_name_lists_job
from areastat.schemas import strings
from areastat.sources.landed import Landed

SURVEY = catalog.REGIONAL_SURVEY_CODE
STAGED = [name for name, _ in catalog.PUBLISHED_CATALOG_COLUMNS]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staged(spark):
    rows = [dict(id="t1", title="People", stat_code=SURVEY, main_category="b"),
            dict(id="t1", title="People", stat_code=SURVEY, main_category="b"),
            dict(id="t1", title=None, stat_code=SURVEY, main_category="b"),
            dict(id="t2", title="Land", stat_code=SURVEY, main_category="a"),
            dict(id="t3", title="Prices", stat_code="other", statistics_name="Retail PRICES")]
    return spark.createDataFrame([tuple(r.get(c) for c in STAGED) for r in rows], strings(*STAGED))


@pytest.fixture(scope="module")
def axes(spark):
    return spark.createDataFrame([
        ("t1", "tab", "measure"), ("t1", "cat02", "sex"), ("t1", "cat01", "age"), ("t1", "cat03", "age"),
        ("t1", "area", "region"), ("t2", "time", "year")], strings("stats_data_id", "class_id", "class_name"))


def test_published_catalog(staged, axes):
    found = [(r["stats_data_id"], r["table_title"], r["class_names"]) for r in catalog.stats_catalog(staged, axes).collect()]
    assert found[0] == ("t2", "Land", None) and found[3] == ("t3", "Prices", None)
    names = ["age", "sex", "measure"]
    assert sorted(found[1:3], key=str) == [("t1", "People", names), ("t1", None, names)]


def test_axis_names_stand_once_at_their_smallest_axis(spark):
    items = spark.createDataFrame([
        ("t1", "tab", "measure"), ("t1", "cat02", "sex"), ("t1", "cat02", "sex"), ("t1", "cat03", "age"),
        ("t1", "cat01", "age"), ("t1", "area", "region"), ("t2", "cat01", "b"), ("t2", "cat01", None),
        ("t2", "cat01", "a"), ("t3", "time", "year")], strings("stats_data_id", "class_id", "class_name"))
    found = {r["stats_data_id"]: r["class_names"] for r in catalog.axis_name_lists(items).collect()}
    assert found == {"t1": ["age", "sex", "measure"], "t2": [None, "a", "b"]}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_axis_names_match_a_plain_walk(spark, data_root, dataset):
    folder, first = f"{data_root}/{dataset}", {}
    for row in Landed(spark, folder).meta_items.collect():
        axis, name = row["class_id"], row["class_name"]
        if axis not in (None, "area", "time"):
            names = first.setdefault(row["stats_data_id"], {})
            names[name] = min(axis, names.get(name, axis))
    expected = {table: sorted(names, key=lambda n: (names[n], n is not None, n or "")) for table, names in first.items()}
    found = axis_name_lists_job(spark, folder).collect()
    assert {r["stats_data_id"]: r["class_names"] for r in found} == expected and len(found) == len(expected)


def test_keyword_search_ignores_case(staged, axes):
    published = catalog.stats_catalog(staged, axes, sort=False)
    found = lambda term: Counter(r["stats_data_id"] for r in catalog.keyword_search(published, term).collect())
    assert found(" prices ") == {"t3": 1}
    assert found("SEX") == {"t1": 2}
    assert found(" ") == {"t1": 2, "t2": 1, "t3": 1}


def test_duplicate_ids(staged):
    assert _rows(catalog.duplicate_ids(staged)) == {("t1", 3, 2, 2): 1}


def test_updated_ids_include_both_ends(spark):
    flat = spark.createDataFrame([
        ("early", "2026-01-03"), ("first", "2026-01-04"), ("last", "2026-01-10"), ("last", "2026-01-10"),
        ("late", "2026-01-11"), ("odd", "2026-13-01"), ("none", None)], strings("aid", "updated_date"))
    assert _rows(catalog.updated_ids(flat, "2026-01-10", 6)) == {("first",): 1, ("last",): 1}


def test_item_coverage_reports_listed_tables_without_items(spark, staged):
    specs = spark.createDataFrame([("t1",), ("t2",), ("t3",), ("absent",)], strings("stats_data_id"))
    items = spark.createDataFrame([("t1",)], strings("stats_data_id"))
    assert _rows(quality.item_coverage(staged, items, specs)) == {("t2",): 1}


def test_pending_files(spark):
    manifest = region_manifest(spark)
    first = manifest.orderBy("code").first()
    assert manifest.count() == 47
    others = manifest.where(manifest["code"] != first["code"]).selectExpr("file_name as source_file")
    assert _rows(quality.pending_files(manifest, others)) == {(first["code"], first["file_name"]): 1}


def test_date_spine_has_every_day_once(spark):
    days = [r[0].isoformat() for r in date_spine(spark).collect()]
    assert len(set(days)) == len(days) == 11323
    assert min(days) == "2000-01-01" and max(days) == "2030-12-31"


def test_area_measures_and_density(spark):
    areas = spark.createDataFrame([
        ("k1", "13", "13101", 10, 4, 2e6), ("k2", "13", "13101", None, 2, 2e6), ("k3", "13", "13102", None, None, 0.0)],
        "key_code string, prefecture_code string, city_code string, jinko long, setai long, area_m2 double")
    by_city = measures.area_measures(areas, ["prefecture_code", "city_code"])
    assert _rows(by_city) == {("13", "13101", 10, 6, 4e6): 1, ("13", "13102", None, None, 0.0): 1}
    assert _rows(measures.density_by_city(by_city)) == {
        ("13", "13101", 10, 4.0, 2.5, 1.5): 1, ("13", "13102", None, 0.0, None, None): 1}
    with pytest.raises(ValueError):
        measures.area_measures(areas, ["jinko"])


def test_keys_with_several_polygons(spark):
    staged = spark.createDataFrame([
        ("k1", "13", 8101, "E1"), ("k1", "13", 8101, None), ("k1", "13", 8154, "E2"), ("k2", "13", 8101, None)],
        "key_code string, prefecture_code string, hcode int, kigo_e string")
    assert _rows(measures.multi_polygon_keys(staged)) == {("k1", "13", 2, 1): 1}
