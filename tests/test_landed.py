"""Landed-table scans: small inputs are spread by key, large ones left alone."""

from __future__ import annotations

from areastat.sources.landed import spread_small_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_split_input_is_hash_partitioned_by_key(spark):
    df = spark.range(100).coalesce(1).withColumnRenamed("id", "page_id")
    spread = spread_small_scan(spark, df, ["page_id"])
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert "hashpartitioning(page_id" in _plan(spread)
    assert sorted(r.page_id for r in spread.collect()) == list(range(100))


def test_input_with_enough_splits_is_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, cores * 2).withColumnRenamed("id", "page_id")
    assert spread_small_scan(spark, df, ["page_id"]) is df
