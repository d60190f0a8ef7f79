"""Revision history, download gaps, outliers, code lists, fetch plans and years on hand-written rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from areastat import schemas
from areastat.functions import period_year
from areastat.operators.analytics import municipal_rates, value_outliers
from areastat.operators.downloads import download_gaps
from areastat.operators.merge import merge_all_batches
from areastat.operators.metadata import fetch_plan, shared_code_lists
from areastat.plans import observations
from areastat.sources.landed import Landed


def test_history_deals_cells_out_once(spark, tiny):
    plan = observations.observation_revision_history_job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    by_key = [m.start() for m in re.finditer(r"Exchange hashpartitioning\(stats_data_id#\d+, tab#", plan)]
    assert len(by_key) == 1
    assert "Sort" not in plan[by_key[0]:]  # scanned splits aren't sorted whole


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_history_has_no_gaps_and_ends_with_the_merged_cells(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    landed = Landed(spark, folder)
    history = collections.defaultdict(list)
    for r in observations.observation_revision_history_job(spark, folder).orderBy("revision").collect():
        history[tuple(r)[:5]].append(tuple(r)[5:])
    expected = collections.defaultdict(dict)
    ids = {r[0] for r in landed.table_specs.select("stats_data_id").collect()}
    rank = lambda row: tuple((x is not None, x or "") for x in row)
    for r in landed.observation_cells.select(*schemas.OBSERVATION_KEY, "landed_at", "value", "unit").collect():
        if r[0] in ids:
            batches = expected[tuple(r)[:5]]
            batches[r["landed_at"]] = max(batches.get(r["landed_at"], r[6:]), r[6:], key=rank)
    for key, batches in expected.items():
        kept = []
        for at, row in sorted(batches.items()):
            if not kept or kept[-1][1] != row:
                kept.append((at, row))
        ends = [at for at, _ in kept[1:]] + [None]
        assert history[key] == [(i, *row, at, end) for i, ((at, row), end) in enumerate(zip(kept, ends), 1)]
    merged = merge_all_batches(landed.observation_cells, landed.table_specs).select(*schemas.OBSERVATION_KEY, "value", "unit").collect()
    assert {tuple(r) for r in merged} == {(*key, *rows[-1][1:3]) for key, rows in history.items()}


def page(status, total, cells):
    return json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": status}, "STATISTICAL_DATA": {
        "RESULT_INF": {"TOTAL_NUMBER": total}, "DATA_INF": {"VALUE": cells}}}})


def test_download_gaps_match_listing_every_position(spark):
    chance, rows, expected = random.Random(2), [], {}
    for table in range(40):
        total, covered, pages = chance.randint(0, 60), set(), chance.randint(1, 8)
        for _ in range(pages):
            start, n = chance.randint(1, 60), chance.randint(0, 20)
            status = chance.choice([0, 0, 2, 1, 100])
            rows.append((str(table), start, page(status, total, [{"$": "1"}] * n if n != 1 else {"$": "1"})))
            if status in (0, 2):
                covered |= set(range(start, start + n))
        counted = any(json.loads(b)["GET_STATS_DATA"]["RESULT"]["STATUS"] in (0, 2) for t, _, b in rows if t == str(table))
        missing = sorted(set(range(1, total + 1)) - covered) if counted else []
        expected[str(table)] = (pages, total if counted else 0, len(missing), missing[0] if missing else None)
    rows += [("bad", 1, "no JSON"), ("bad", 1, "{}"), ("absent", 1, page(0, 3, None))]
    expected |= {"bad": (2, 0, 0, None), "absent": (1, 3, 3, 1)}
    day = dt.datetime(2027, 1, 8, 23, 59)
    frame = spark.createDataFrame([(i, t, day, s, b) for i, (t, s, b) in enumerate(rows)], schemas.DATA_RESPONSES)
    got = download_gaps(frame).collect()
    assert {r["stats_data_id"]: tuple(r)[2:] for r in got} == expected
    assert {r["fetch_date"] for r in got} == {day.date()}


def test_outliers_use_exact_medians(spark):
    groups = {"odd": [1, 2, 3, 4, 100], "even": [1, 2, 4, 5, 9, 50], "flat": [7, 7, 7, 8], "limit": [0, 1, 2, 5], "pair": [1, 99], "one": [4]}
    rows = [("t", "m", name, f"{i + 1:02}000", "p", float(v)) for name, values in groups.items() for i, v in enumerate(values)]
    rows += [("t", "m", "odd", "00000", "p", 1e9), ("t", "m", "odd", "99000", "p", None)]
    staged = spark.createDataFrame(rows, "stats_data_id string, tab string, cat01 string, area string, time string, value double")
    for k in (1, 3):
        expected = set()
        for name, values in groups.items():
            middle = statistics.median(values)
            mad = statistics.median(abs(v - middle) for v in values)
            expected |= {(name, v, middle, mad, abs(v - middle) / mad if mad else None) for v in values if abs(v - middle) > k * mad}
        got = value_outliers(staged, k).select("cat01", "value", "median", "mad", "score").collect()
        assert {tuple(r) for r in got} == expected
    assert ("flat", 8.0, 7.0, 0.0, None) in expected


def test_axes_with_equal_lists_meet(spark):
    lists = {("1", "cat01"): [("01", "a"), ("02", None)], ("2", "tab"): [("02", None), ("01", "a")], ("2", "cat02"): [("01", "a"), ("02", None)],
             ("3", "cat01"): [("1", "a"), ("02", None)], ("4", "cat01"): [("01", "a"), ("02", "")], ("5", "cat01"): [("01", "a")],
             ("6", "a"): [("x", "y")], ("6", "b"): [("x", "y")], ("7", "cat01"): [("01", "a"), ("02", None), ("03", "c")]}
    rows = [(table, axis, code, name) for (table, axis), pairs in lists.items() for code, name in pairs]
    items = spark.createDataFrame(rows, "stats_data_id string, class_id string, item_code string, item_name string")
    got = {tuple(r) for r in shared_code_lists(items).collect()}
    assert got == {(t, c, 2, 2, "1", "cat01") for t, c in (("1", "cat01"), ("2", "tab"), ("2", "cat02"))}


def test_fetch_plan_lists_missing_and_outdated_tables(spark):
    day = lambda n: dt.datetime(2027, 1, n, 12)
    catalog = [("new", "2027-01-05"), ("old", "2027-01-05"), ("old", "2027-01-09"), ("same", "2027-01-05"), ("loaded", "2027-01-05"),
               ("undated", "5 Jan"), (None, "2027-01-05"), ("failing", None)]
    responses = [("old", day(8), 0), ("old", day(9), 100), ("same", day(5), 0), ("undated", day(1), 0), ("failing", day(1), 1),
                 ("failing", day(2), None), ("other", day(1), 1)]
    body = lambda status: "{}" if status is None else json.dumps({"GET_META_INFO": {"RESULT": {"STATUS": status}}})
    got = fetch_plan(spark.createDataFrame(catalog, "aid string, updated_date string"),
                     spark.createDataFrame([(i, t, at, body(s)) for i, (t, at, s) in enumerate(responses)], schemas.META_RESPONSES),
                     spark.createDataFrame([("loaded",)], "stats_data_id string")).collect()
    assert {tuple(r) for r in got} == {
        ("new", "missing", dt.date(2027, 1, 5), None, 0), ("old", "outdated", dt.date(2027, 1, 9), day(8), 1),
        ("failing", "missing", None, None, 2)}


@pytest.mark.parametrize("label, year", [
    ("2020年度", 2020), ("２０２０年", 2020), ("令和2年", 2020), ("平成元年", 1989), ("2015-2020", 2015), ("昭和６０年", 1985), ("明治45年", 1912),
    ("大正元年", 1912), ("令和年", None), ("平成 3年", None), ("12", None), ("", None), (None, None), ("令和2年 (2020)", 2020)])
def test_period_years(spark, label, year):
    frame = spark.createDataFrame([(label,)], "label string")
    assert frame.select(period_year("label")).first()[0] == year


def test_municipal_rates_keep_every_value(spark):
    latest = spark.createDataFrame([("m", "t", "c", area, "p", 10.0) for area in ("01100", "01200", "01300", "02100")] + [("p", "t", "c", "01000", "p", 1.0)],
                                   "stats_data_id string, tab string, cat01 string, area string, time string, value double")
    specs = spark.createDataFrame([("m", "municipal"), ("p", "prefecture")], "stats_data_id string, area_level string")
    cities = spark.createDataFrame([("01", "100", 2000, 5e6), ("01", "200", 0, None), ("1", "300", 5, 5.0)],
                                   "prefecture_code string, city_code string, population long, area_sqm double")
    got = {r["area"]: tuple(r)[6:] for r in municipal_rates(latest, specs, cities).collect()}
    assert got == {"01100": (2000, 5.0, 5.0, 2.0), "01200": (0, None, None, None), "01300": (None,) * 4, "02100": (None,) * 4}
