"""Table catalog: id lists, the published catalog, survey tables and item catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions import valid_iso_date

# The regional-indicator survey whose tables feed the marts.
REGIONAL_SURVEY_CODE = "00200502"
# Axes that are not classifications: region and period.
STRUCTURAL_AXES = ("area", "time")
# The measure axis is also left out of the item catalog.
NON_ITEM_AXES = ("tab", "area", "time")

PUBLISHED_CATALOG_COLUMNS = [
    ("id", "stats_data_id"), ("stat_code", "stat_code"), ("stat_name", "stat_name"),
    ("gov_org_name", "gov_org_name"), ("statistics_name", "statistics_name"),
    ("title", "table_title"), ("main_category_code", "main_category_code"),
    ("main_category", "main_category"), ("sub_category_code", "sub_category_code"),
    ("sub_category", "sub_category"), ("collect_area", "collect_area"), ("cycle", "cycle"),
    ("survey_date", "survey_date"), ("updated_date", "updated_date"),
]
CATALOG_SORT = ["main_category", "sub_category", "stat_name", "stats_data_id"]


def distinct_ids(flat: DataFrame) -> DataFrame:
    """Unique table ids (``aid``) of flattened catalog entries, as ``id``."""
    return flat.select(F.col("aid").alias("id")).distinct()


def updated_ids(flat: DataFrame, as_of: str | dt.date, days: int) -> DataFrame:
    """Distinct ids whose updated_date lies in [as_of - days, as_of].

    Both ends are included; NULL or unreadable dates never match and an empty
    window simply gives no rows.
    """
    as_of_date = F.lit(str(as_of)).cast("date")
    updated = valid_iso_date("updated_date")
    in_window = updated.between(F.date_sub(as_of_date, days), as_of_date)
    return flat.where(in_window).select(F.col("aid").alias("id")).distinct()


def distinct_tables(staged: DataFrame) -> DataFrame:
    """Distinct staged records over the 14 published columns; an id with two
    titles stays two rows."""
    return staged.select(*[F.col(s).alias(d) for s, d in PUBLISHED_CATALOG_COLUMNS]).distinct()


def axis_name_lists(items: DataFrame) -> DataFrame:
    """Per table, names of its non-region, non-period axes ordered by axis id.

    Each name appears once, at its smallest class_id (compared as text, so
    'cat01' < 'cat02' < 'tab'); a NULL name is one name. Names sharing an
    axis id follow in name order, NULL first. The per-table list is bounded
    by the number of axes of a table.
    """
    axes = (items.where(~F.col("class_id").isin(*STRUCTURAL_AXES))
            .groupBy("stats_data_id", "class_name")
            .agg(F.min("class_id").alias("class_id")))
    ordered = F.array_sort(F.collect_list(F.struct("class_id", "class_name")))
    return axes.groupBy("stats_data_id").agg(
        F.transform(ordered, lambda a: a.getField("class_name")).alias("class_names"))


def stats_catalog(staged: DataFrame, items: DataFrame, sort: bool = True) -> DataFrame:
    """The published catalog: distinct staged records with their axis names.

    ``class_names`` is NULL (not empty) for a table without usable axes. Rows
    are sorted by category names, survey name and id, NULLs last.
    """
    tables = distinct_tables(staged)
    out = tables.join(axis_name_lists(items), "stats_data_id", "left")
    out = out.select(*[d for _, d in PUBLISHED_CATALOG_COLUMNS], "class_names")
    if sort:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in CATALOG_SORT])
    return out


def survey_tables(staged: DataFrame, stat_code: str = REGIONAL_SURVEY_CODE) -> DataFrame:
    """Distinct (stats_data_id, table_title) of one survey's catalog records."""
    tables = staged.where(F.col("stat_code") == stat_code)
    return tables.select(F.col("id").alias("stats_data_id"),
                         F.col("title").alias("table_title")).distinct()


def item_catalog(items: DataFrame, staged: DataFrame,
                 stat_code: str = REGIONAL_SURVEY_CODE) -> DataFrame:
    """Classification items of a survey's tables, with the table title.

    Every item row of a survey table whose axis is not measure, region or
    period, once per (id, title) pair of the table.
    """
    classification = items.where(~F.col("class_id").isin(*NON_ITEM_AXES))
    tables = survey_tables(staged, stat_code)
    return classification.join(tables, "stats_data_id").select(
        "table_title", "stats_data_id", "class_id", "class_name", "class_description",
        "item_code", "item_name", "level", "unit", "parent_code", "add_inf")


def category_counts(staged: DataFrame) -> DataFrame:
    """Distinct ids and entries per (main, sub) category code and name."""
    keys = ["main_category_code", "main_category", "sub_category_code", "sub_category"]
    return staged.groupBy(*keys).agg(F.countDistinct("id").alias("tables"),
                                     F.count(F.lit(1)).alias("entries"))


def update_histogram(staged: DataFrame) -> DataFrame:
    """Distinct ids per month (yyyy-mm) of last update; unreadable dates form
    the NULL month."""
    month = F.when(valid_iso_date("updated_date").isNotNull(), F.substring("updated_date", 1, 7))
    return (staged.select(month.alias("month"), "id").groupBy("month")
            .agg(F.countDistinct("id").alias("tables")))


def duplicate_ids(staged: DataFrame) -> DataFrame:
    """Ids listed by two or more entries: entries, distinct titles (NULL is a
    value) and the number of published catalog rows of the id."""
    dup = (staged.groupBy("id")
           .agg(F.count(F.lit(1)).alias("entries"),
                (F.countDistinct("title") + F.max(F.col("title").isNull().cast("int")))
                .alias("titles"))
           .where(F.col("entries") >= 2))
    published = (distinct_tables(staged).groupBy("stats_data_id")
                 .agg(F.count(F.lit(1)).alias("published_rows")))
    joined = dup.join(published, dup["id"].eqNullSafe(published["stats_data_id"]), "left")
    return joined.select("id", "entries", F.col("titles").cast("bigint").alias("titles"),
                         F.coalesce("published_rows", F.lit(0)).alias("published_rows"))


def keyword_search(catalog: DataFrame, term: str) -> DataFrame:
    """Catalog rows whose title, survey name or an axis name contains ``term``.

    Letter case is ignored and surrounding white space of the term is
    dropped; an empty term matches every row.
    """
    needle = F.lower(F.lit(term.strip()))
    hit = (F.coalesce(F.lower("table_title").contains(needle), F.lit(False))
           | F.coalesce(F.lower("statistics_name").contains(needle), F.lit(False))
           | F.coalesce(F.exists("class_names", lambda n: F.lower(n).contains(needle)), F.lit(False)))
    if not term.strip():
        hit = F.lit(True)
    return catalog.where(hit).select("stats_data_id", "table_title", "statistics_name")


def open_date_lag(staged: DataFrame) -> DataFrame:
    """Per survey (stat_code): distinct tables with readable open and update
    dates, and the median, 90th percentile and greatest number of days from
    open date to last update, to choose the metadata look-back window.

    Each distinct (id, open date, update date) counts once; rows with an
    unreadable date are left out. A quantile p is the value at rank
    ceil(p * n) of the survey's sorted values: ``percentile_approx`` is exact
    when its accuracy exceeds the group size, as it does for the tables of
    one survey.
    """
    dated = staged.select(
        "stat_code", "id", valid_iso_date("open_date").alias("opened"),
        valid_iso_date("updated_date").alias("updated"))
    dated = dated.where(F.col("opened").isNotNull() & F.col("updated").isNotNull()).distinct()
    lag = F.datediff("updated", "opened")
    q = F.percentile_approx(lag, [0.5, 0.9], 1_000_000)
    return (dated.groupBy("stat_code")
            .agg(F.countDistinct("id").alias("tables"), q.alias("q"), F.max(lag).alias("max_days"))
            .select("stat_code", "tables", F.col("q")[0].alias("median_days"),
                    F.col("q")[1].alias("p90_days"), "max_days"))
