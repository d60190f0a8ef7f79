"""Municipalities whose indicators are most alike.

Every area gets a profile: one standardised number per series. Profiles are dealt
over blocks of about BLOCK areas, and each pair of blocks is one group of the
comparison: it multiplies two small matrices and returns only each area's best peers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["stats_data_id", "tab", "cat01"]
BLOCK = 256
#: Series multiplied at a time, which bounds a task's matrices.
SLICE = 4096
PEERS = "area string, peer string, similarity double, shared long"


def standardised(latest: DataFrame) -> DataFrame:
    """``series``, ``area`` and ``z``, the value less its series' mean over the areas,
    in standard deviations. Series of equal values, or with an infinite one, are left out."""
    spread = latest.groupBy(*SERIES).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"),
                                         F.min("value").alias("low"), F.max("value").alias("high"))
    size = F.greatest(F.abs("low"), F.abs("high"))
    used = spread.where((F.col("low") < F.col("high")) & (size < float("inf")) & (F.col("deviation") > 0)).withColumn("size", size)
    off = F.col("value") - F.col("mean")
    # What is left of a value at the mean is the mean's rounding error.
    z = F.when(F.abs(off) <= F.col("size") * 1e-13, F.lit(0.0)).otherwise(off / F.col("deviation"))
    return latest.join(used, SERIES).select(F.xxhash64(*SERIES).alias("series"), "area", z.alias("z"))


def _matrices(rows: pd.DataFrame, series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Profiles and a mark for each value present, limited to some series (sorted)."""
    profile, present = np.zeros((len(rows), len(series))), np.zeros((len(rows), len(series)), np.float32)
    for i, (names, numbers) in enumerate(zip(rows["series"], rows["z"])):
        spot = np.minimum(np.searchsorted(series, names), len(series) - 1)
        known = series[spot] == names
        profile[i, spot[known]], present[i, spot[known]] = numbers[known], 1
    return profile, present


def similar_areas(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` areas most similar to each area, by the cosine of their profiles.

    ``latest`` holds one ``value`` per series (``stats_data_id``, ``tab``, ``cat01``) and
    ``area``. A profile is 0 where the area has no value; areas with nothing but zeros
    are left out. Returns ``area``, ``rank`` from 1, ``peer``, ``similarity`` and
    ``shared``, the number of series in which both have a value. Equal similarities are
    ranked by the peer's code.
    """
    both = F.array_sort(F.collect_list(F.struct("series", "z")))
    profiles = standardised(latest).groupBy("area").agg(F.sqrt(F.sum(F.col("z") * F.col("z"))).alias("length"), both.alias("p"))
    profiles = profiles.where("length > 0").select(
        "area", F.col("p.series").alias("series"), F.transform("p.z", lambda z: z / F.col("length")).alias("z")).checkpoint()
    blocks = max(-(-profiles.count() // BLOCK), 1)

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("area", ignore_index=True)
        first, second = (rows[rows["block"] == rows[side].iloc[0]] for side in ("low", "high"))
        if not len(first) or not len(second):
            return pd.DataFrame({"area": [], "peer": [], "similarity": [], "shared": []})
        series = np.unique(np.concatenate(rows["series"].tolist()))
        alike, shared = np.zeros((len(first), len(second))), np.zeros((len(first), len(second)))
        for at in range(0, len(series), SLICE):
            (a, in_a), (b, in_b) = (_matrices(side, series[at:at + SLICE]) for side in (first, second))
            alike, shared = alike + a @ b.T, shared + in_a @ in_b.T
        names, peers = first["area"].to_numpy(), second["area"].to_numpy()
        inside = rows["low"].iloc[0] == rows["high"].iloc[0]
        found = []
        for own, others, score, common in ((names, peers, alike, shared), (peers, names, alike.T, shared.T))[:1 if inside else 2]:
            score = np.where(own[:, None] == others[None, :], -np.inf, score)
            order = np.argsort(-score, axis=1, kind="stable")[:, :k]  # ties: the smaller code, as rows are sorted
            row = np.repeat(np.arange(len(own)), order.shape[1])
            found.append(pd.DataFrame({"area": own[row], "peer": others[order.ravel()], "similarity": score[row, order.ravel()],
                                       "shared": common[row, order.ravel()].astype(np.int64)}))
        found = pd.concat(found)
        return found[found["similarity"] > -np.inf]

    block = F.pmod(F.xxhash64("area"), F.lit(blocks)).cast("int")
    pairs = (profiles.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other"))
    ranked = Window.partitionBy("area").orderBy(F.desc("similarity"), "peer")
    return (pairs.groupBy("low", "high").applyInPandas(best, PEERS).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("area", "rank", "peer", "similarity", "shared"))
