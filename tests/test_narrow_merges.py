"""Merges of observation cells keep the long label texts out of sorts and shuffles."""

from __future__ import annotations

import re
from datetime import datetime

from areastat import schemas
from areastat.operators.merge import apply_landed_batches, batch_marks, merge_all_batches, upsert_recent
from areastat.operators.staging import label_names, stage_observations
from areastat.plans.observations import loaded_observations

SPECS = "stats_data_id string, table_name string, incremental boolean, merge_keys array<string>"
DAY = datetime(2026, 11, 1)


def _cells(spark, rows):
    """Made-up cells of one table: area, period, value and area label."""
    return spark.createDataFrame([
        ("0000010101", "00001", "A1", area, time, None, value, None, "item", label, None, "info", DAY)
        for area, time, value, label in rows], schemas.OBSERVATION_CELLS)


def test_equal_cells_are_ranked_by_label_text(spark):
    specs = spark.createDataFrame([("0000010101", "pref_population", True, ["area"])], SPECS)
    cells = _cells(spark, [("01000", "2020", "1", "b"), ("01000", "2020", "1", "a"), ("01000", "2020", "1", None),
                           ("02000", "2020", "2", None), ("03000", "2020", "3", "a")])
    merged = merge_all_batches(cells, specs)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange hashpartitioning(stats_data_id"):]
    assert not re.search(r"Sort \[[^\]]*cat01", before_shuffle)  # scanned splits aren't sorted whole
    assert sorted((r["area"], r["area_metadata"], r["cat01_metadata"], r["stat_inf"]) for r in merged.collect()) == [
        ("01000", "b", "item", "info"), ("02000", None, "item", "info"), ("03000", "a", "item", "info")]


def test_only_recent_periods_meet_the_batch(spark):
    name = lambda rows: _cells(spark, rows).selectExpr("*", "'pref_population' AS table_name")
    target = name([("01000", "2019", "1", "a"), ("01000", "2020", "2", "a"), ("02000", "2020", "3", "b")])
    marks = spark.createDataFrame([("0000010101", "2020")], "stats_data_id string, mark string")
    merged = upsert_recent(target, name([("01000", "2020", "9", "c"), ("01000", "2021", "8", "c")]), marks)
    assert sorted((r["area"], r["time"], r["value"], r["area_metadata"]) for r in merged.collect()) == [
        ("01000", "2019", "1", "a"), ("01000", "2020", "9", "c"), ("01000", "2021", "8", "c"), ("02000", "2020", "3", "b")]


def test_stored_cells_are_dealt_out_once_with_the_landed_ones(spark):
    specs = spark.createDataFrame([("0000010101", "pref_population", True, ["area"])], SPECS)
    target = _cells(spark, [("01000", "2019", "1", "a"), ("01000", "2020", "2", "a"), ("02000", "2020", "3", "b")])
    landed = _cells(spark, [("01000", "2019", "7", "c"), ("01000", "2020", "9", "c")]).selectExpr("* EXCEPT (landed_at)", "landed_at + INTERVAL 1 DAY AS landed_at")
    merged = apply_landed_batches(landed, specs, target.selectExpr("*", "'pref_population' AS table_name"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(stats_data_id#\d+, tab#", plan)) == 1
    assert sorted((r["area"], r["time"], r["value"], r["area_metadata"]) for r in merged.collect()) == [
        ("01000", "2019", "1", "a"), ("01000", "2020", "9", "c"), ("02000", "2020", "3", "b")]


def test_period_marks_are_taken_without_sorting_cells(spark):
    specs = spark.createDataFrame([("0000010101", "pref_population", True, ["area"])], SPECS)
    cells = _cells(spark, [("01000", "2019", "1", "a"), ("01000", "2020", "2", "a")])
    later = cells.selectExpr("* EXCEPT (landed_at)", "landed_at + INTERVAL 1 DAY AS landed_at")
    marks = batch_marks(cells.unionByName(later), specs)
    before_shuffle = marks._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[-1]
    assert "Union" in before_shuffle and "Sort" not in before_shuffle
    assert sorted(r["mark"] for r in marks.collect()) == ["0000000000", "2020"]


def test_values_are_the_same_without_labels(spark, tiny):
    columns = [*schemas.OBSERVATION_KEY, "value", "landed_at"]
    narrow = loaded_observations(spark, tiny, labels=False)
    assert not set(schemas.OBSERVATION_LABELS) & set(narrow.columns)
    assert sorted(map(str, narrow.select(columns).collect())) == sorted(map(str, loaded_observations(spark, tiny).select(columns).collect()))


def test_labels_looked_up_equal_labels_decoded(spark):
    labels = ['{"name":"2020年度"}', '{"name":"令和2年"}', '{"name":5}', '{"name":null}', '{"code":"1"}', '{"name', "", None]
    cells = _cells(spark, [(f"{n:05}", "2020", " 1_000 ", label) for n, label in enumerate(labels)]).selectExpr(
        "* EXCEPT (time_metadata)", "area_metadata AS time_metadata")
    staged = stage_observations(cells, label_names(cells))
    decoded = re.findall(r"get_json_object\((\w+)#", staged._jdf.queryExecution().optimizedPlan().toString())
    assert set(decoded) == {"label"}  # the distinct labels, not those of each cell
    rows = sorted(map(tuple, staged.collect()))
    assert rows == sorted(map(tuple, stage_observations(cells).collect()))
    assert [r[7:9] for r in rows[:3]] == [("2020年度", 2020), ("令和2年", None), ("5", None)] and rows[0][-1] == 1000.0
