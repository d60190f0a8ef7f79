"""Keyed merges and the period-cursor load against a brute-force replay.

The replay applies landed batches one at a time exactly as the load rules
say; the Spark operators compute the same result in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from areastat import schemas
from areastat.operators.merge import (
    INITIAL_MARK, apply_landed_batches, merge_all_batches, replace_with_latest_batch, upsert,
)

COLS = schemas.OBSERVATION_CELLS.fieldNames()
KEY = schemas.OBSERVATION_KEY

SPECS = [
    # table_name, stats_data_id, area_level, subject, merge_keys, incremental
    ("t_merged", "0000000001", "prefecture", "a", ["tab", "cat01", "area", "time"], True),
    ("t_replaced", "0000000002", "prefecture", "b", [], True),
    ("t_full", "0000000003", "municipal", "a", ["tab", "cat01", "area", "time"], False),
]


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 11, day, 6, 0)


def _cell(table, area, time, value, day, unit="人", cat="A1"):
    return {"stats_data_id": table, "tab": "020", "cat01": cat, "area": area, "time": time,
            "unit": unit, "value": value, "tab_metadata": None, "cat01_metadata": None,
            "area_metadata": None, "time_metadata": None, "stat_inf": None, "landed_at": _at(day)}


def _cells():
    rows = []
    for table in ("0000000001", "0000000002", "0000000003"):
        rows += [
            _cell(table, "01000", "2020000000", "10", 1),
            _cell(table, "02000", "2020000000", "20", 1),
            _cell(table, "01000", "2021000000", "11", 1),
            # the same row replayed in a later batch
            _cell(table, "01000", "2021000000", "11", 2),
            # a revision of an older period: below the mark of batch 2
            _cell(table, "02000", "2020000000", "21", 2),
            _cell(table, "01000", "2022000000", "12", 2),
            # two rows of one key in one batch: the greater value wins
            _cell(table, "03000", "2022000000", "5", 2),
            _cell(table, "03000", "2022000000", "7", 2),
            # a NULL value and a marker
            _cell(table, "04000", "2022000000", None, 2),
            _cell(table, "05000", "2022000000", "-", 3, unit=None),
            # a late row of an old period in the last batch
            _cell(table, "06000", "2019000000", "3", 3),
            _cell(table, "01000", "2022000000", "13", 3),
        ]
    # a table that is not configured is ignored
    rows.append(_cell("9999999999", "01000", "2020000000", "1", 1))
    return rows


def _tiebreak(row):
    return tuple((0, "") if row[c] is None else (1, row[c]) for c in schemas.OBSERVATION_TIEBREAK)


def _replay(rows):
    """Apply batches one by one per configured table, as the rules state."""
    specs = {s[1]: s for s in SPECS}
    out = {}
    for table, spec in specs.items():
        merged, incremental = bool(spec[4]), spec[5]
        state = {}
        for at in sorted({r["landed_at"] for r in rows if r["stats_data_id"] == table}):
            batch = [r for r in rows if r["stats_data_id"] == table and r["landed_at"] == at]
            mark = max([INITIAL_MARK] + [r["time"] for r in state.values()])
            kept = [r for r in batch if not incremental or r["time"] >= mark]
            best = {}
            for r in kept:
                k = tuple(r[c] for c in KEY)
                if k not in best or _tiebreak(r) > _tiebreak(best[k]):
                    best[k] = r
            state = {**state, **best} if merged else best
        for k, r in state.items():
            out[k] = {**r, "table_name": spec[0]}
    return out


def _frames(spark, rows):
    cells = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows],
                                  schemas.OBSERVATION_CELLS)
    specs = spark.createDataFrame([s + ("made-up table for the test",) for s in SPECS],
                                  schemas.TABLE_SPECS)
    return cells, specs


def _as_dict(df):
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d[c] for c in KEY)
        assert k not in out, f"key {k} twice"
        out[k] = d
    return out


def test_load_equals_replay(spark):
    rows = _cells()
    cells, specs = _frames(spark, rows)
    assert _as_dict(apply_landed_batches(cells, specs)) == _replay(rows)


def test_incremental_loads_in_order_equal_one_full_load(spark):
    rows = _cells()
    cells, specs = _frames(spark, rows)
    target = None
    for day in (1, 2, 3):
        batch = cells.where(F.col("landed_at") == F.lit(_at(day)))
        target = apply_landed_batches(batch, specs, target)
        target = spark.createDataFrame(target.collect(), target.schema)
    assert _as_dict(target) == _as_dict(apply_landed_batches(cells, specs))


def test_applying_a_batch_again_changes_nothing(spark):
    rows = _cells()
    cells, specs = _frames(spark, rows)
    once = apply_landed_batches(cells, specs)
    once = spark.createDataFrame(once.collect(), once.schema)
    last = cells.where(F.col("landed_at") == F.lit(_at(3)))
    again = apply_landed_batches(last, specs, once)
    assert _as_dict(again) == _as_dict(once)


def test_full_merge_takes_latest_batch_per_key(spark):
    rows = _cells()
    cells, specs = _frames(spark, rows)
    merged = _as_dict(merge_all_batches(cells, specs))
    # the revision of an old period counts without a cursor
    assert merged[("0000000001", "020", "A1", "02000", "2020000000")]["value"] == "21"
    assert merged[("0000000001", "020", "A1", "03000", "2022000000")]["value"] == "7"
    assert all(k[0] != "9999999999" for k in merged)


def test_replace_keeps_latest_batch_as_landed(spark):
    rows = _cells()
    cells, specs = _frames(spark, rows)
    latest = replace_with_latest_batch(cells, specs).where(F.col("stats_data_id") == "0000000002")
    assert sorted(r["area"] for r in latest.collect()) == ["01000", "05000", "06000"]


def test_upsert_twice_equals_once(spark):
    rows = _cells()
    cells, _ = _frames(spark, rows)
    target = cells.where(F.col("landed_at") == F.lit(_at(1))).dropDuplicates(KEY)
    batch = cells.where(F.col("landed_at") == F.lit(_at(3))).dropDuplicates(KEY)
    once = upsert(target, batch, KEY)
    twice = upsert(once, batch, KEY)
    assert _as_dict(once) == _as_dict(twice)
    assert _as_dict(once)[("0000000001", "020", "A1", "01000", "2022000000")]["value"] == "13"


def test_upsert_replaces_rows_with_a_null_key_column(spark):
    target = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("b", None, 3)], "k string, l string, v int")
    batch = spark.createDataFrame([("a", None, 9)], target.schema)
    once = upsert(target, batch, ["k", "l"])
    for merged in (once, upsert(once, batch, ["k", "l"])):
        assert sorted(r["v"] for r in merged.collect()) == [2, 3, 9]
