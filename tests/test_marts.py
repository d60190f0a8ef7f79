"""Marts and their audits on a few cells and catalog items made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from areastat.operators import marts
from areastat.plans import observations


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def specs(spark):
    return spark.createDataFrame([("t1", "a", "people"), ("t2", "b", "land")],
                                 "stats_data_id string, subject string, table_name string")


@pytest.fixture(scope="module")
def staged(spark):
    return spark.createDataFrame([
        ("t1", "A1", "seen A1", "13000", "Tokyo", "2020", 2020, "persons", 1.0),
        ("t1", "A1", "seen A1", "13000", "Tokyo", "2020", 2020, "persons", 1.0),
        ("t1", "A1", "seen A1", "27000", "Osaka", "2020", 2020, None, 2.0),
        ("t1", "A2", "seen A2", "13000", "Tokyo", "2020", 2020, "km", None),
        ("t1", None, None, "13000", "Tokyo", "2020", 2020, None, 4.0),
    ], "stats_data_id string, cat01 string, item_name string, area string, area_name string, "
       "time_name string, year int, unit string, value double")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([
        ("t1", "cat01", "title 1", "A1", "Population", "persons"),
        ("t1", "cat01", "title 2", "A1", None, "persons"),
        ("t9", "cat01", "title 9", "A1", "People", ""),
        ("t9", "cat01", "title 9", "A9", "Unused", None),
    ], "stats_data_id string, class_id string, table_title string, item_code string, item_name string, unit string")


def test_marts_repeat_cells_for_each_item_of_their_code(staged, items, specs):
    got = marts.indicator_marts(staged, items, specs).select("mart", "cat01", "item_name", "area", "unit", "value")
    assert _rows(got) == Counter({
        ("a_people", "A1", "Population", "13000", "persons", 1.0): 2,
        ("a_people", "A1", "seen A1", "13000", "persons", 1.0): 2,
        ("a_people", "A1", "People", "13000", "", 1.0): 2,
        ("a_people", "A1", "Population", "27000", "persons", 2.0): 1,
        ("a_people", "A1", "seen A1", "27000", "persons", 2.0): 1,
        ("a_people", "A1", "People", "27000", "", 2.0): 1,
        ("a_people", "A2", "seen A2", "13000", "km", None): 1,
        ("a_people", None, None, "13000", None, 4.0): 1})


def test_scoped_marts_hold_each_cell_once(staged, items, specs):
    got = marts.indicator_marts_scoped(staged, items, specs).select("cat01", "item_name", "unit", "value")
    assert _rows(got) == Counter({
        ("A1", "Population", "persons", 1.0): 2, ("A1", "Population", "persons", 2.0): 1,
        ("A2", "seen A2", "km", None): 1, (None, None, None, 4.0): 1})


def test_row_inflation_agrees_with_the_marts(staged, items, specs):
    got = _rows(marts.mart_row_inflation(staged, items, specs))
    assert got == {("a_people", 5, 11, 3, 2): 1, ("b_land", 0, 0, 0, 0): 1}
    assert marts.indicator_marts(staged, items, specs).count() == 11


def test_unit_conflicts_count_joined_cells(staged, items):
    assert _rows(marts.unit_conflicts(staged, items)) == {
        ("t1", "A1", "persons", "", 2): 1, ("t1", "A1", None, "persons", 2): 1, ("t1", "A1", None, "", 1): 1}


def test_orphan_codes(staged, items):
    assert _rows(marts.orphan_codes(staged, items)) == {("t1", "A2", 1): 1, ("t1", None, 1): 1}


def test_large_item_catalogs_are_joined_alike(spark, odd, monkeypatch):
    sent = _rows(observations.indicator_marts_job(spark, odd))
    monkeypatch.setattr(marts, "MAX_BROADCAST_ITEMS", 0)
    assert sent and _rows(observations.indicator_marts_job(spark, odd)) == sent
