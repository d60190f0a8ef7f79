"""Point lookups against a plain walk over all areas."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from areastat.operators.spatial import locate_points
from areastat.plans.boundaries import scanned_boundaries, small_areas

POINTS = "feature_seq long, longitude double, latitude double"
AREAS = "key_code string, area_m2 double, geometry string"


def parsed(wkt):
    """Polygons of rings of (longitude, latitude) points."""
    body = wkt[wkt.index("("):]
    polygons = re.findall(r"\((\([^()]*\)(?:, \([^()]*\))*)\)", body)
    return [[[tuple(map(float, reversed(p.split()))) for p in ring.split(", ")] for ring in re.findall(r"\(([^()]*)\)", polygon)]
            for polygon in polygons]


def in_ring(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def looked_up(points, areas):
    shapes = [(key, size, parsed(wkt)) for key, size, wkt in areas if key is not None and wkt is not None]
    for point_id, x, y in points:
        found = [] if x is None or y is None else [
            (size is None, size or 0, key) for key, size, polygons in shapes
            if any(in_ring(rings[0], x, y) and not any(in_ring(hole, x, y) for hole in rings[1:]) for rings in polygons)]
        yield point_id, x, y, len({key for *_, key in found}), min(found)[2] if found else None


def box(low, high):
    return f"({low} {low}, {low} {high}, {high} {high}, {high} {low}, {low} {low})"


def test_holes_members_and_overlaps(spark):
    areas = [("ring", 9.0, f"POLYGON({box(0, 10)}, {box(4, 6)})"), ("hole", 1.0, f"POLYGON({box(4, 6)})"),
             ("two", 5.0, f"MULTIPOLYGON(({box(1, 2)}), ({box(20, 30)}, {box(24, 26)}))"), ("wide", None, f"POLYGON({box(-80, 80)})"),
             ("wide", None, f"POLYGON({box(-80, 80)})"), (None, 1.0, f"POLYGON({box(0, 10)})"), ("none", 1.0, None),
             ("speck", 0.5, f"POLYGON({box(1.5, 1.500001)})")]
    spots = [0.5, 1.5, 1.5000005, 5.0, 9.9, 15.0, 21.0, 25.0, 79.9, 81.0, -0.5]
    points = [(i, v, v) for i, v in enumerate(spots)] + [(50, None, 1.0), (51, 1.0, None), (52, 3.0, 70.0)]
    got = locate_points(spark.createDataFrame(points, POINTS), spark.createDataFrame(areas, AREAS)).collect()
    expected = {p[0]: p for p in looked_up(points, areas)}
    assert {r["feature_seq"]: tuple(r) for r in got if r["feature_seq"] != 1} == {k: v for k, v in expected.items() if k != 1}
    assert expected[3][3:] == (2, "hole") and expected[7][3:] == (1, "wide") and expected[2][3:] == (4, "speck")


def test_no_areas_and_no_points(spark):
    points, areas = spark.createDataFrame([(1, 1.0, 1.0)], POINTS), spark.createDataFrame([("a", 1.0, f"POLYGON({box(0, 2)})")], AREAS)
    assert [tuple(r)[3:] for r in locate_points(points, areas.limit(0)).collect()] == [(0, None)]
    assert locate_points(points.limit(0), areas).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_centres_of_the_landed_areas(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    centres = scanned_boundaries(spark, folder).select("feature_seq", F.col("X_CODE").alias("longitude"), F.col("Y_CODE").alias("latitude"))
    areas = small_areas(spark, folder)
    expected = set(looked_up([tuple(r) for r in centres.collect()], [tuple(r) for r in areas.select("key_code", "area_m2", "geometry").collect()]))
    got = locate_points(centres, areas).collect()
    assert {tuple(r) for r in got} == expected and len(got) == centres.count()
