"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from areastat.session import new_run_folder
from areastat.sinks.store import TableStore


def store_for(spark: SparkSession, warehouse: str | None, label: str) -> TableStore:
    """The table store of ``warehouse``, or of a fresh run folder."""
    return TableStore(spark, warehouse or new_run_folder(spark, label))
