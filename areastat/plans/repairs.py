"""Repairs of stored observation periods that the period cursor left outdated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat import schemas
from areastat.plans.daily_runs import changed_columns, latest_rows, merge_batches
from areastat.session import new_run_folder
from areastat.sinks.periods import PARTITION, PeriodStore, period_year, small_frame
from areastat.sources.landed import Landed

PERIOD = ["stats_data_id", "time"]
REPAIRS = schemas.struct_of(("stats_data_id", schemas.S), ("time", schemas.S), *(
    (name, schemas.L) for name in ("cells_before", "cells_after", "inserted", "updated")))


def passed_over(store: PeriodStore, cells: DataFrame, specs: DataFrame) -> DataFrame:
    """Landed cells that the stored tables didn't take in: those below the period mark of
    their batch, and those of batches that weren't loaded. Only they can be later than
    the stored ones."""
    # Configuration, one row per table, and one mark per table and batch.
    tables = F.broadcast(specs.select("stats_data_id", "table_name", "incremental"))
    marks = [(table, batch, mark) for (table, batch), (mark, _) in store.batch_marks().items()]
    named = cells.join(tables, "stats_data_id").withColumn("period_year", period_year())
    if not marks:
        return named
    known = F.broadcast(small_frame(store.spark, marks, ["stats_data_id", "landed_at", "mark"]))
    return named.join(known, ["stats_data_id", "landed_at"], "left").where("mark IS NULL OR (incremental AND time < mark)")


def repair_periods(store: PeriodStore, cells: DataFrame, specs: DataFrame) -> list[tuple]:
    """Bring each outdated period to the latest row of every key; returns the rows of
    REPAIRS. Files of a table's years without an outdated period aren't touched, and
    nothing is written when all is up to date. Stored cells that ``cells`` lacks stay.
    ``specs`` are tables with merge keys."""
    late = passed_over(store, cells, specs)
    years = {tuple(r) for r in late.select(*PARTITION).distinct().collect()}
    if not years:
        return []
    merged, with_texts = latest_rows(late, store.read(years), True, updated=changed_columns(["landed_at", "value"]))
    # One row per outdated period, never per cell.
    outdated = merged.groupBy(*PERIOD, *PARTITION).agg(
        F.count_if(~F.col("inserted")).alias("cells_before"), F.count(F.lit(1)).alias("cells_after"),
        F.count_if("inserted").alias("inserted"), F.count_if("updated").alias("updated")).where("inserted + updated > 0").collect()
    store.replace(merged, {(r["table_name"], r["period_year"]) for r in outdated}, with_texts)
    merged.unpersist()
    return [tuple(r[name] for name in REPAIRS.fieldNames()) for r in outdated]


def observation_period_repair_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load the landed cells with the period cursor, then bring the periods up to date
    that it left outdated. One row per repaired period.

    Tables without merge keys hold their last batch only and take no part. Run again on
    the same ``warehouse``, the job finds and writes nothing.
    """
    landed = Landed(spark, base)
    keyed = landed.table_specs.where(F.size("merge_keys") > 0)
    store = PeriodStore(spark, warehouse or new_run_folder(spark, "period_repair"))
    merge_batches(landed.observation_cells, keyed.collect(), store)
    return spark.createDataFrame(repair_periods(store, landed.observation_cells, keyed), REPAIRS)
