"""Item ancestry on hand-built trees: deep chains, cycles and missing parents,
against a brute-force walk. The items are made up for the test."""

from __future__ import annotations

from areastat import schemas
from areastat.operators.hierarchy import item_paths


def _walk(items):
    parent = {code: p for code, p in items}
    out = {}
    for code in parent:
        path, seen, cur = [code], {code}, code
        while parent[cur] not in (None, ""):
            nxt = parent[cur]
            if nxt not in parent:
                out[code] = (cur, len(path) - 1, "/".join(reversed(path)), True)
                break
            if nxt in seen:
                out[code] = (None, None, None, True)
                break
            seen.add(nxt)
            path.append(nxt)
            cur = nxt
        else:
            out[code] = (cur, len(path) - 1, "/".join(reversed(path)), False)
    return out


def test_item_paths_match_a_brute_force_walk(spark):
    chain = [("c0", "")] + [(f"c{i}", f"c{i - 1}") for i in range(1, 12)]
    cycle = [("x1", "x2"), ("x2", "x1"), ("x3", "x2")]
    broken = [("b1", "missing"), ("b2", "b1"), ("r", None), ("s", "s")]
    items = chain + cycle + broken
    rows = [("0000000001", "cat01", "indicator", "", code, code, "", "", parent, "")
            for code, parent in items]
    df = spark.createDataFrame(rows, schemas.META_ITEMS)
    got = {r.item_code: (r.root_code, r.depth, r.path, r.broken)
           for r in item_paths(df, checkpoint_every=3).collect()}
    assert got == _walk(items)
    assert got["c11"][1] == 11
