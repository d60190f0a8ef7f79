"""Loads into tables stored by period, and loads repeated with older batches."""

from __future__ import annotations

import collections
import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from areastat import schemas
from areastat.operators.merge import apply_landed_batches
from areastat.sources.landed import Landed, landed_path

CELLS = schemas.OBSERVATION_CELLS
DAYS = [dt.date(2026, 11, 1), dt.date(2026, 11, 9), dt.date(2026, 12, 24), dt.date(2026, 12, 31)]


def cell(table, area, time, value, day):
    return (table, "1", "A", area, time, None, value, None, None, None, None, None, dt.datetime(2027, 1, day))


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def counted(df):
    return collections.Counter(tuple(r) for r in df.select(CELLS.fieldNames()).collect())


@pytest.fixture(scope="module")
def four_days(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    base = f"{data_root}/odd"
    os.symlink(landed_path(base, "table_specs"), landed_path(folder, "table_specs"))
    cells = Landed(spark, base).observation_cells.where(F.to_date("landed_at").isin(DAYS))
    cells.write.parquet(landed_path(folder, "observation_cells"))
    return folder


@pytest.mark.parametrize("keys", [[], ["area"]])
@pytest.mark.parametrize("incremental", [False, True])
def test_an_older_batch_changes_nothing(spark, keys, incremental):
    specs = spark.createDataFrame([("t", "1", "municipal", "a", keys, incremental, None)], schemas.TABLE_SPECS)
    batches = [[cell("1", "x", "2001", "1", 1), cell("1", "y", "2001", "1", 1)], [cell("1", "x", "2002", "2", 2), cell("1", "z", "2003", "2", 2)]]
    target = None
    for batch in batches:
        rows = apply_landed_batches(spark.createDataFrame(batch, CELLS), specs, target)
        target = spark.createDataFrame(rows.collect(), rows.schema)
    assert target.count() == (4 if keys else 2)
    for batch in batches:
        assert counted(apply_landed_batches(spark.createDataFrame(batch, CELLS), specs, target)) == counted(target)
