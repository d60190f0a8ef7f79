"""Spatial join: which small areas contain a point.

Areas are filed in grids of several cell sizes, each in the grid whose cells are
just larger than the area, so it touches four cells at most, however large it is. A
point meets only the areas filed in its own cell of each grid; a ray test on their
rings then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.session import shared_folder

#: Grids from 128 degrees a cell (2 ** 7) to about ten centimetres (2 ** -20).
FINEST, COARSEST = 20, -7


def wkt_polygons(wkt: Column) -> Column:
    """The polygons of a POLYGON or MULTIPOLYGON text, each an array of rings of
    (x, y) points. The text lists latitude, so y, first."""
    def point(text: Column) -> Column:
        pair = F.split(text, " ")
        return F.struct(F.get(pair, F.lit(1)).try_cast("double").alias("x"), F.get(pair, F.lit(0)).try_cast("double").alias("y"))

    body = F.regexp_replace(wkt, r"^[A-Z ]*\(+|\)+$", "")
    return F.transform(F.split(body, r"\)\), ?\(\("), lambda polygon: F.transform(
        F.split(polygon, r"\), ?\("), lambda ring: F.transform(F.split(ring, ", ?"), point)))


def _in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point crosses the ring an odd number of times. The
    last point is joined to the first."""
    def crossed(to: Column, i: Column) -> Column:
        start = F.get(ring, F.when(i == 0, F.size(ring) - 1).otherwise(i - 1))
        side = ((to["x"] - start["x"]) * (y - start["y"]) - (x - start["x"]) * (to["y"] - start["y"]))
        return ((start["y"] > y) != (to["y"] > y)) & F.when(to["y"] > start["y"], side > 0).otherwise(side < 0)

    return F.size(F.filter(ring, crossed)) % 2 == 1


def contains(polygons: Column, x: Column, y: Column) -> Column:
    """Whether any polygon has the point inside its first ring and no other one."""
    return F.exists(polygons, lambda rings: _in_ring(F.get(rings, F.lit(0)), x, y) & ~F.exists(
        F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))), lambda hole: _in_ring(hole, x, y)))


def _cell(value: Column, grid: Column) -> Column:
    return F.floor(value * F.pow(F.lit(2.0), grid)).cast("long")


def locate_points(points: DataFrame, areas: DataFrame, id_col: str = "feature_seq", x_col: str = "longitude",
                  y_col: str = "latitude") -> DataFrame:
    """The small area of each point.

    ``areas`` has ``key_code``, ``area_m2`` and ``geometry``. Returns one row per
    row of ``points``: its id and coordinates, ``matches`` (distinct keys that
    contain it) and ``key_code``, of these the one of the smallest area (NULL
    last), then the smallest key. A point outside all areas, or without a
    coordinate, has 0 matches and no key. Areas without key or geometry play no part.
    """
    shared_folder(points.sparkSession)
    parsed = (areas.where("key_code is not null and geometry is not null")
              .select("key_code", "area_m2", wkt_polygons(F.col("geometry")).alias("polygons"))
              .withColumn("outline", F.flatten(F.flatten("polygons"))))
    edge = lambda pick, axis: pick(F.transform("outline", lambda p: p[axis]))
    boxed = parsed.select("key_code", "area_m2", "polygons", *(
        edge(pick, axis).alias(f"{name}_{axis}") for name, pick in (("low", F.array_min), ("high", F.array_max)) for axis in "xy"))
    side = F.greatest(F.expr("high_x - low_x"), F.expr("high_y - low_y"), F.lit(2.0 ** -FINEST))
    filed = boxed.where("low_x is not null and low_y is not null").withColumn(
        "grid", F.greatest(F.floor(-F.log2(side)), F.lit(COARSEST)).cast("int")).checkpoint()
    grids = filed.agg(F.sort_array(F.collect_set("grid"))).first()[0] or [0]
    cells = lambda axis: F.explode(F.sequence(_cell(F.col(f"low_{axis}"), F.col("grid")), _cell(F.col(f"high_{axis}"), F.col("grid"))))
    spread = filed.withColumn("cell_x", cells("x")).withColumn("cell_y", cells("y"))

    located = points.select(F.col(id_col).alias(id_col), F.col(x_col).alias("longitude"), F.col(y_col).alias("latitude"))
    x, y = F.col("longitude"), F.col("latitude")
    asked = (located.where(x.isNotNull() & y.isNotNull()).distinct().withColumn("grid", F.explode(F.lit(grids)))
             .withColumn("cell_x", _cell(x, F.col("grid"))).withColumn("cell_y", _cell(y, F.col("grid"))))
    near = asked.join(spread, ["grid", "cell_x", "cell_y"]).where(
        x.between(F.col("low_x"), F.col("high_x")) & y.between(F.col("low_y"), F.col("high_y")))
    inside = (near.where(contains(F.col("polygons"), x, y)).groupBy(id_col, "longitude", "latitude", "key_code")
              .agg(F.min("area_m2").alias("area_m2")))
    best = F.min(F.struct(F.col("area_m2").isNull(), "area_m2", "key_code"))["key_code"]
    found = inside.groupBy(id_col, "longitude", "latitude").agg(F.count(F.lit(1)).alias("matches"), best.alias("key_code"))
    return located.join(found, [id_col, "longitude", "latitude"], "left").select(
        id_col, "longitude", "latitude", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "key_code")
