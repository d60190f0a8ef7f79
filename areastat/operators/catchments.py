"""Who lives within walking distance of each small area.

Centre points are placed on the globe in metres and filed in cubes whose edge is the
straight line below the walking distance. Two centres that are near enough then lie in
neighbouring cubes, at the poles and across the date line as well.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
AXES = ("px", "py", "pz")


def catchments(areas: DataFrame, radius: float = 1000.0) -> DataFrame:
    """Areas, residents and households at most ``radius`` metres from each area's centre.

    ``areas`` has ``key_code``, ``jinko``, ``setai`` and the centre's longitude ``x_code``
    and latitude ``y_code``; rows lacking a key or a finite coordinate play no part. Of
    several rows of a key the greatest counts. Distances run along the globe, and an
    area belongs to its own catchment. Areas with the same centre are added up before
    they meet others, so a spot that many areas share is one row of the join.
    """
    if radius < 0:
        raise ValueError("the radius can't be negative")
    finite = lambda c: F.abs(F.col(c)) < float("inf")  # false for NaN, which sorts last
    once = (areas.where(F.col("key_code").isNotNull() & finite("x_code") & finite("y_code")).groupBy("key_code")
            .agg(F.max(F.struct("jinko", "setai", "x_code", "y_code")).alias("a")).select("key_code", "a.*"))
    spots = once.groupBy("x_code", "y_code").agg(
        F.count(F.lit(1)).alias("areas"), F.sum(F.coalesce("jinko", F.lit(0))).alias("residents"),
        F.sum(F.coalesce("setai", F.lit(0))).alias("households"))

    east, north = F.radians("x_code"), F.radians("y_code")
    at = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    placed = spots.select("*", *((place * EARTH_RADIUS).alias(axis) for place, axis in zip(at, AXES)))
    # Half the globe's girth away is everywhere.
    angle = min(radius / EARTH_RADIUS / 2, math.pi / 2)
    reach = 2 * EARTH_RADIUS * math.sin(angle) + 1e-6
    edge = max(reach, 1.0)
    cell = lambda axis: F.floor(F.col(axis) / edge)
    filed = placed.select("areas", "residents", "households", *(F.col(a).alias(f"to_{a}") for a in AXES), *(cell(a).alias(f"cell_{a}") for a in AXES))
    asked = placed.select("x_code", "y_code", *AXES)
    for axis in AXES:
        asked = asked.withColumn(f"cell_{axis}", F.explode(F.sequence(cell(axis) - 1, cell(axis) + 1)))
    apart = sum(((F.col(a) - F.col(f"to_{a}")) * (F.col(a) - F.col(f"to_{a}")) for a in AXES), F.lit(0.0))
    near = asked.join(filed, [f"cell_{a}" for a in AXES]).where(apart <= reach * reach)
    totals = near.groupBy("x_code", "y_code").agg(*(F.sum(c).alias(c) for c in ("areas", "residents", "households")))
    return once.select("key_code", "x_code", "y_code").join(totals, ["x_code", "y_code"]).select("key_code", "areas", "residents", "households")
