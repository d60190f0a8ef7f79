"""Streams over several landed files end in the same tables as the batch jobs.

The landed tables are split into a few files that arrive in order, and each
stream reads one file per micro-batch, so state crosses micro-batches; some
landed batches span two files.
"""

from __future__ import annotations

import collections
import datetime as dt
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from areastat import schemas
from areastat.plans.boundaries import small_areas
from areastat.plans.metadata import METADATA_TABLE, merge_responses
from areastat.plans.observations import OBSERVATION_TABLES, STORED_OBSERVATIONS
from areastat.sinks.store import TableStore
from areastat.sources.landed import Landed
from areastat.streaming.boundaries import boundary_stream
from areastat.streaming.metadata import metadata_stream


def _rows(df, columns):
    return collections.Counter(tuple(r) for r in df.select(columns).collect())


def _land(source: str, folder, prefix: str, masks) -> None:
    """Write the rows of each mask as its own file, in order."""
    table = pq.read_table(source)
    for number, mask in enumerate(masks(table)):
        pq.write_table(table.filter(mask), folder / f"{prefix}_{number}.parquet")
        time.sleep(1.1)  # distinct modification times keep the arrival order


def _by_landing_day(table):
    """Files in landing order. The first landing day's batches are each split
    over the first two files, later periods first, so their older periods
    reach a later micro-batch than the rest of their batch."""
    at, period = table["landed_at"], table["time"]
    first_day_end = dt.datetime(2026, 11, 2)
    first_day = pc.less(at, first_day_end)
    recent = pc.greater_equal(period, "2012")
    yield pc.and_(first_day, recent)
    yield pc.and_(first_day, pc.invert(recent))
    bounds = [first_day_end, dt.datetime(2026, 11, 16), dt.datetime(2026, 12, 1), None]
    for lo, hi in zip(bounds, bounds[1:]):
        mask = pc.greater_equal(at, lo)
        if hi is not None:
            mask = pc.and_(mask, pc.less(at, hi))
        yield mask


@pytest.fixture(scope="module")
def landed_files(odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    _land(f"{odd}/observation_cells.parquet", folder, "cells", _by_landing_day)
    _land(f"{odd}/meta_responses.parquet", folder, "meta",
          lambda t: [pc.equal(pc.bit_wise_and(t["response_id"], 1), r) for r in (1, 0)])
    _land(f"{odd}/boundary_features.parquet", folder, "features",
          lambda t: [pc.less(t["feature_seq"], 100), pc.greater_equal(t["feature_seq"], 100)])
    return folder


def test_metadata_stream_equals_merge(spark, odd, landed_files, tmp_path):
    landed = Landed(spark, odd)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    metadata_stream(spark, str(landed_files), landed.meta_items, store,
                    str(tmp_path / "checkpoint"), glob="meta_*.parquet", max_files_per_trigger=1)
    streamed = store.read(METADATA_TABLE, schemas.META_ITEMS)
    merged = merge_responses(TableStore(spark, str(tmp_path / "batch")), landed.meta_responses,
                             landed.meta_items)
    assert _rows(streamed, schemas.META_ITEM_COLUMNS) == _rows(merged, schemas.META_ITEM_COLUMNS)


def test_metadata_stream_keeps_rows_that_another_job_added(spark, odd, landed_files, tmp_path):
    landed = Landed(spark, odd)
    store = TableStore(spark, str(tmp_path / "warehouse"))
    start = lambda glob: metadata_stream(spark, str(landed_files), landed.meta_items, store,
                                         str(tmp_path / "checkpoint"), glob=glob)
    start("meta_0.parquet")
    before = store.read(METADATA_TABLE, schemas.META_ITEMS)
    added = before.limit(1).withColumn("stats_data_id", F.lit("another job"))
    store.write(METADATA_TABLE, before.unionByName(added))
    start("meta_*.parquet")
    after = store.read(METADATA_TABLE, schemas.META_ITEMS)
    assert after.where("stats_data_id = 'another job'").count() == 1
    merged = merge_responses(TableStore(spark, str(tmp_path / "batch")), landed.meta_responses,
                             landed.meta_items)
    assert _rows(after.where("stats_data_id != 'another job'"), schemas.META_ITEM_COLUMNS) == _rows(
        merged, schemas.META_ITEM_COLUMNS)


def test_boundary_stream_appends_each_feature_once(spark, odd, landed_files, tmp_path):
    output, checkpoint = str(tmp_path / "small_area"), str(tmp_path / "checkpoint")
    boundary_stream(spark, str(landed_files), output, checkpoint, glob="features_*.parquet",
                    max_files_per_trigger=1)
    boundary_stream(spark, str(landed_files), output, checkpoint, glob="features_*.parquet")
    streamed = spark.read.parquet(output)
    assert _rows(streamed, schemas.SMALL_AREA_COLUMNS) == _rows(
        small_areas(spark, odd), schemas.SMALL_AREA_COLUMNS)
