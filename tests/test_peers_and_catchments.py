"""Similar municipalities and small-area catchments against plain loops."""

from __future__ import annotations

import collections
import math
import random
import statistics

import pytest

from areastat.operators import peers
from areastat.operators.catchments import EARTH_RADIUS, catchments
from areastat.plans import boundaries, observations

AREAS = "key_code string, jinko long, setai long, x_code double, y_code double"
LATEST = "stats_data_id string, tab string, cat01 string, area string, value double"


def distance(a, b):
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(math.sqrt(h), 1))


def within_reach(rows, radius):
    rank = lambda row: tuple((v is not None, v or 0) for v in row)
    once = {}
    for key, *rest in rows:
        if key is not None and None not in rest[2:] and all(map(math.isfinite, rest[2:])):
            once[key] = max(once.get(key, rest), rest, key=rank)
    for key, own in once.items():
        near = [a for a in once.values() if distance(own[2:], a[2:]) <= radius]
        yield key, len(near), sum(a[0] or 0 for a in near), sum(a[1] or 0 for a in near)


@pytest.mark.parametrize("radius", [1, 900, 60_000, 30_000_000])
def test_catchments_across_the_date_line_and_the_poles(spark, radius):
    draw = random.Random(3)
    centres = [(179.999, 0.0), (139.7, 35.6), (20.0, 89.999), (-60.0, -90.0)]
    rows = [(f"k{i}", draw.randrange(90), draw.choice([None, 3]), x + draw.uniform(-.02, .02), max(min(y + draw.uniform(-.02, .02), 90.0), -90.0))
            for i, (x, y) in enumerate(centres * 20)]
    rows += [(f"same{i}", 1, 1, 139.7, 35.6) for i in range(30)] + [("west", 5, 5, -179.995, 0.0), ("k1", 99, 1, 10.0, 10.0), ("k1", None, 9, 11.0, 10.0)]
    rows += [(None, 1, 1, 1.0, 1.0), ("nowhere", 1, 1, None, 1.0), ("odd", 1, 1, float("nan"), 1.0), ("odd", 1, 1, 1.0, float("inf"))]
    got = catchments(spark.createDataFrame(rows, AREAS), radius).collect()
    assert sorted(map(tuple, got)) == sorted(within_reach(rows, radius))


def test_catchments_of_landed_areas(spark, odd):
    rows = boundaries.small_areas(spark, odd).select("key_code", "jinko", "setai", "x_code", "y_code").collect()
    assert sorted(map(tuple, boundaries.small_area_catchments_job(spark, odd).collect())) == sorted(within_reach(map(tuple, rows), 1000))
    assert catchments(spark.createDataFrame([], AREAS)).count() == 0


def most_similar(rows):
    """All similarities and shared series of each area, from the definition."""
    series, profiles, present = collections.defaultdict(dict), collections.defaultdict(dict), collections.defaultdict(set)
    for table, tab, item, area, value in rows:
        series[table, tab, item][area] = value
    for name, values in series.items():
        if len(set(values.values())) > 1 and all(map(math.isfinite, values.values())):
            mean, deviation = statistics.fmean(values.values()), statistics.pstdev(values.values())
            for area, value in values.items():
                profiles[area][name] = 0.0 if math.isclose(value, mean, rel_tol=1e-12) else (value - mean) / deviation
                present[area].add(name)
    length = {a: math.sqrt(sum(z * z for z in p.values())) for a, p in profiles.items()}
    placed = sorted(a for a in profiles if length[a])
    return {a: {b: (sum(z * profiles[b].get(n, 0) for n, z in profiles[a].items()) / length[a] / length[b], len(present[a] & present[b]))
                for b in placed if b != a} for a in placed}


def check_peers(got, expected, k):
    found = collections.defaultdict(list)
    for r in sorted(got, key=lambda r: (r["area"], r["rank"])):
        found[r["area"]].append(r)
    assert found.keys() == {a for a, others in expected.items() if others}
    for area, rows in found.items():
        best = sorted((s for s, _ in expected[area].values()), reverse=True)[:k]
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert [r["similarity"] for r in rows] == pytest.approx(best, abs=1e-9)
        for r in rows:
            assert (r["similarity"], r["shared"]) == (pytest.approx(expected[area][r["peer"]][0], abs=1e-9), expected[area][r["peer"]][1])


@pytest.mark.parametrize("block", [4, 256])
def test_peers_by_definition(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    monkeypatch.setattr(peers, "SLICE", 5)
    draw = random.Random(5)
    rows = [("t", "1", f"i{i}", f"{a:05}", draw.uniform(-5, 5) * 10 ** i) for i in range(12) for a in range(20) if draw.random() < .7]
    rows += [("t", "2", "flat", f"{a:05}", 7.0) for a in range(20)] + [("t", "2", "endless", f"{a:05}", float("inf") if a == 3 else float(a)) for a in range(20)]
    rows += [("u", "1", "middle", "low", .1), ("u", "1", "middle", "mean", .2), ("u", "1", "middle", "high", .3)]
    check_peers(peers.similar_areas(spark.createDataFrame(rows, LATEST), 4).collect(), most_similar(rows), 4)
    assert peers.similar_areas(spark.createDataFrame([], LATEST)).count() == 0


def test_peers_of_landed_municipalities(spark, tiny):
    latest = observations.indicator_latest_value_job(spark, tiny)
    municipal = observations.Landed(spark, tiny).table_specs.where("area_level = 'municipal'")
    rows = latest.join(municipal, "stats_data_id", "left_semi").select("stats_data_id", "tab", "cat01", "area", "value").collect()
    check_peers(observations.similar_municipalities_job(spark, tiny).collect(), most_similar(map(tuple, rows)), 5)
