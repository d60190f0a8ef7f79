"""Repairs of outdated periods, and the changes between two releases of the marts."""

from __future__ import annotations

import collections
import datetime as dt
from pathlib import Path

import pytest

from areastat import schemas
from areastat.plans import observations, releases
from areastat.sinks.store import TableStore

CELLS = schemas.OBSERVATION_CELLS


def cell(area, time, value, day):
    return ("1", "1", "A", area, time, None, value, None, None, None, None, None, dt.datetime(2027, 1, day))


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def counted(df, columns):
    return collections.Counter(tuple(r) for r in df.select(columns).collect())


def test_row_changes_count_copies(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a string, b double")
    old, new = [("x", 1.0)] * 3 + [("y", None), ("z", 2.0)], [("x", 1.0), ("y", None), ("z", 3.0), (None, None), (None, None)]
    assert {tuple(r) for r in releases.row_changes(frame(old), frame(new)).collect()} == {
        ("x", 1.0, "removed", 2), ("z", 2.0, "removed", 1), ("z", 3.0, "added", 1), (None, None, "added", 2)}


def test_changes_turn_one_release_into_the_next(spark, tiny, tmp_path):
    changes = releases.mart_release_changes_job(spark, tiny, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    old, new = (counted(store.read(releases.MARTS_TABLE, snapshot=n), releases.MART_ROW) for n in (1, 2))
    assert old == counted(observations.indicator_marts_job(spark, tiny), releases.MART_ROW)
    rows, moved = changes.collect(), {"added": collections.Counter(), "removed": collections.Counter()}
    for r in rows:
        moved[r["change"]][tuple(r)[:9]] += r["copies"]
    assert rows and old - moved["removed"] + moved["added"] == new
    assert not moved["added"].keys() & moved["removed"].keys() and store.read(releases.CHANGES_TABLE).count() == len(rows)
