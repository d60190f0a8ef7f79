"""Releases of the indicator marts, each stored with its changes from the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.operators import catalog as cat
from areastat.operators.marts import indicator_marts
from areastat.operators.merge import upsert_recent
from areastat.operators.staging import stage_observations
from areastat.plans.catalog import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS, flattened_catalog, staged_catalog
from areastat.plans.common import store_for
from areastat.plans.daily import MARTS_TABLE
from areastat.plans.metadata import current_metadata, refresh_metadata
from areastat.plans.observations import (
    load_landed_batches, period_marks, response_batch, response_winners, write_observation_tables,
)
from areastat.schemas import MART_COLUMNS
from areastat.sources.landed import Landed

CHANGES_TABLE = "mart_changes"
MART_ROW = ["mart", *MART_COLUMNS]


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which ``old`` and ``new`` hold different numbers of copies.

    Whole rows are compared, NULL equal to NULL. ``change`` is 'added' or 'removed',
    ``copies`` by how many. Copies are counted before the shuffle.
    """
    signed = old.withColumn("copies", F.lit(-1)).unionByName(new.withColumn("copies", F.lit(1)))
    counted = signed.groupBy(*old.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return counted.select(*old.columns, F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"), F.abs("copies").alias("copies"))


def mart_release_changes_job(spark: SparkSession, base: str, warehouse: str | None = None,
                             as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Publish the marts before and after today's response pages and metadata, and list
    the rows that came or went.

    A copy of the earlier release becomes the new one by dropping the removed copies and
    adding the added ones. Both releases and the list are stored.
    """
    landed = Landed(spark, base)
    store = store_for(spark, warehouse, "mart_release")
    staged, specs = staged_catalog(spark, base), landed.table_specs

    def release(cells: DataFrame, metadata: DataFrame) -> DataFrame:
        marts = indicator_marts(stage_observations(cells), cat.item_catalog(metadata, staged), specs)
        return store.write(MARTS_TABLE, marts.select(MART_ROW), ["mart"])

    loaded = load_landed_batches(spark, base, store)
    old = release(loaded, current_metadata(store, landed.meta_items))
    cursor = period_marks(loaded)
    winners = response_winners(response_batch(spark, landed.data_responses, specs), cursor)
    metadata = refresh_metadata(store, flattened_catalog(spark, base), landed.meta_responses, landed.meta_items, as_of, days)
    new = release(write_observation_tables(store, upsert_recent(loaded, winners, cursor)), metadata)
    return store.write(CHANGES_TABLE, row_changes(old, new))
