"""Analyses of staged observations: latest values, changes, ranks, sums, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastat.functions import period_year

SERIES_KEY = ["stats_data_id", "tab", "cat01", "area"]
PREFECTURE_SUFFIX = "000"
NATION_AREA = "00000"
# percentile_approx accuracy: rank error at most 1/10,000 of a group's size.
QUANTILE_ACCURACY = 10_000


def reported(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("value").isNotNull())


def latest_values(staged: DataFrame) -> DataFrame:
    """Per series (table, measure, indicator, area): the row of the greatest
    period with a numeric value. ``staged`` may lack the period's name and year."""
    columns = [c for c in ("time", "time_name", "year", "value") if c in staged.columns]
    latest = F.max(F.struct(*columns)).alias("l")
    return reported(staged).groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, *(f"l.{c}" for c in columns))


def period_changes(staged: DataFrame) -> DataFrame:
    """Each numeric value against the previous reported period of its series.

    Series are short (one row per period), so the window's partitions stay
    small even when one table holds most of the rows.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("time")
    prev_time = F.lag("time").over(w)
    prev_value = F.lag("value").over(w)
    out = reported(staged).select(*SERIES_KEY, "time", "value", prev_time.alias("prev_time"),
                                  prev_value.alias("prev_value"))
    return out.select(
        "*", (F.col("value") - F.col("prev_value")).alias("change"),
        F.when(F.col("prev_value") != 0, F.col("value") / F.col("prev_value")).alias("ratio"))


def top_prefectures(staged: DataFrame, specs: DataFrame, k: int = 5) -> DataFrame:
    """Top k prefectures by value per (table, measure, indicator, period) of
    the prefecture tables; ties broken by area code.

    The rank filter lets Spark keep only k rows per group before the final
    sort (window group limit).
    """
    pref_tables = F.broadcast(specs.where(F.col("area_level") == "prefecture").select("stats_data_id"))
    rows = (reported(staged).join(pref_tables, "stats_data_id")
            .where(F.col("area").endswith(PREFECTURE_SUFFIX) & (F.col("area") != NATION_AREA)))
    w = Window.partitionBy("stats_data_id", "tab", "cat01", "time").orderBy(
        F.col("value").desc(), F.col("area").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("stats_data_id", "tab", "cat01", "time", "rank", "area", "area_name", "value")


def municipal_vs_prefecture(staged: DataFrame, specs: DataFrame) -> DataFrame:
    """Sum of municipal values per prefecture against the prefecture's own
    value, per subject, measure, indicator and period.

    One pass: municipal and prefecture rows of a subject meet in the group
    (subject, measure, indicator, period, first two area digits), where
    conditional aggregates give the municipal sum and count and the
    prefecture table's value for area 'pp000'. No join, and the aggregation
    is partial before its shuffle.
    """
    # table_specs is configuration: one row per configured table.
    level = F.broadcast(specs.select("stats_data_id", "subject", "area_level"))
    rows = reported(staged).join(level, "stats_data_id").withColumn(
        "prefecture", F.substring("area", 1, 2))
    muni = F.col("area_level") == "municipal"
    own = ((F.col("area_level") == "prefecture")
           & (F.col("area") == F.concat(F.col("prefecture"), F.lit(PREFECTURE_SUFFIX))))
    grouped = rows.groupBy("subject", "tab", "cat01", "time", "prefecture").agg(
        F.sum(F.when(muni, F.col("value"))).alias("municipal_sum"),
        F.count(F.when(muni, F.lit(1))).alias("municipal_count"),
        F.max(F.when(own, F.col("value"))).alias("prefecture_value"))
    return grouped.where(F.col("municipal_count") > 0).select(
        "subject", "tab", "cat01", "time", "prefecture", "municipal_sum", "municipal_count",
        "prefecture_value", (F.col("municipal_sum") - F.col("prefecture_value")).alias("difference"))


def value_quantiles(staged: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile per (table,
    measure, indicator, period); each quantile is a value of its group."""
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (reported(staged).groupBy("stats_data_id", "tab", "cat01", "time")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("stats_data_id", "tab", "cat01", "time", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def distinct_areas(staged: DataFrame) -> DataFrame:
    """Number of distinct areas with a numeric value per (table, indicator).

    Area codes per indicator number in the thousands at most, so the count
    is made exactly by two hash aggregations (distinct triples, then a
    count); it meets any approximate-count tolerance and needs no sketch.
    """
    triples = reported(staged).select("stats_data_id", "cat01", "area").distinct()
    return triples.groupBy("stats_data_id", "cat01").agg(F.count(F.lit(1)).alias("areas"))


def value_outliers(staged: DataFrame, k: float = 3) -> DataFrame:
    """Areas whose value lies more than ``k`` median deviations from the median of
    the other areas' values of the same table, measure, indicator and period.

    The national total takes no part. Both medians are exact; an even group's is the
    mean of its middle values. Where most values are equal the deviation is 0; then
    every other value is returned, without a score. A group has one row per area, so
    one exchange serves both medians.
    """
    group = Window.partitionBy("stats_data_id", "tab", "cat01", "time")
    rows = (reported(staged).where(F.col("area") != NATION_AREA)
            .select("stats_data_id", "tab", "cat01", "time", "area", "value", F.median("value").over(group).alias("median")))
    distance = F.abs(F.col("value") - F.col("median"))
    measured = rows.withColumn("distance", distance).withColumn("mad", F.median("distance").over(group))
    return (measured.where(F.col("distance") > k * F.col("mad"))
            .withColumn("score", F.when(F.col("mad") != 0, F.col("distance") / F.col("mad"))).drop("distance"))


def label_years(staged: DataFrame) -> DataFrame:
    """The western year of each period label of a table, and its number of cells."""
    labels = staged.groupBy("stats_data_id", "time", "time_name").agg(F.count(F.lit(1)).alias("cells"))
    return labels.select("stats_data_id", "time", "time_name", period_year("time_name").alias("year"), "cells")


def municipal_rates(latest: DataFrame, specs: DataFrame, cities: DataFrame) -> DataFrame:
    """Latest municipal values per 1,000 residents and per square kilometre.

    ``cities`` has the census ``population`` and ``area_sqm`` by prefecture and city
    code. Values without a census row stay, without rates; a divisor of 0 gives none.
    """
    # table_specs is configuration, one row per configured table.
    municipal = latest.join(F.broadcast(specs.where("area_level = 'municipal'").select("stats_data_id")), "stats_data_id", "left_semi")
    census = cities.select(F.struct("prefecture_code", "city_code").alias("place"), "population", (F.col("area_sqm") / 1_000_000).alias("area_km2"))
    place = F.struct(F.substring("area", 1, 2).alias("prefecture_code"), F.expr("substring(area, 3)").alias("city_code"))
    per = lambda value, divisor: F.when(F.col(divisor) != 0, value / F.col(divisor))
    return municipal.withColumn("place", place).join(census, "place", "left").select(
        "stats_data_id", "tab", "cat01", "area", "time", "value", "population", "area_km2",
        per(F.col("value") * 1000, "population").alias("per_1000_residents"), per(F.col("value"), "area_km2").alias("per_km2"))
