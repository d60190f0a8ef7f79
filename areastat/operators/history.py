"""Revision history of observation cells, with the span in which each value held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.schemas import OBSERVATION_KEY


def revision_history(cells: DataFrame, specs: DataFrame) -> DataFrame:
    """Every landed revision of the configured tables' cells.

    Rows of one cell and batch count once: value and unit rank first among the
    columns that decide between them, so the greatest pair is the winner's and the
    long metadata texts are not read. A batch that repeats the value and unit of the
    one before it is no revision. ``valid_from`` is the batch's landing time and
    ``valid_to`` that of the next revision, NULL for the current one.
    """
    # table_specs is configuration, one row per configured table.
    configured = cells.join(F.broadcast(specs.select("stats_data_id").distinct()), "stats_data_id", "left_semi")
    # Dealt out before the aggregation, which would else sort each scanned split first.
    dealt = configured.select(*OBSERVATION_KEY, "landed_at", "value", "unit").repartition(*OBSERVATION_KEY)
    landed = dealt.groupBy(*OBSERVATION_KEY, "landed_at").agg(F.max(F.struct("value", "unit")).alias("now"))
    series = Window.partitionBy(*OBSERVATION_KEY).orderBy("landed_at")
    changed = landed.withColumn("before", F.lag("now").over(series)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(
        *OBSERVATION_KEY, F.row_number().over(series).alias("revision"), "now.value", "now.unit",
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(series).alias("valid_to"))
