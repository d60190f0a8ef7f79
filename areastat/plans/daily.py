"""The daily build: refresh every input, publish all relations, run the checks.

Stages run in order and a failing stage stops the run; tables written by
earlier stages stay. Every relation is written even when a coverage check
reports rows; the run then reports the failure after writing its report.

Run it with ``python -m areastat.plans.daily LANDED_FOLDER [WAREHOUSE] [--as-of DATE]``.
Metadata is refreshed for tables updated in the days before the date, today by default.
The exit status is 1 when a coverage check returns rows.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastat import schemas
from areastat.functions import date_spine
from areastat.operators import catalog as cat
from areastat.operators import marts, quality
from areastat.operators.staging import label_names, stage_observations
from areastat.plans.boundaries import SMALL_AREA_TABLE, small_areas
from areastat.plans.catalog import CATALOG_TABLE, DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS, staged_catalog
from areastat.plans.common import store_for
from areastat.plans.metadata import refresh_metadata
from areastat.plans.observations import load_batches_and_pages, staged_observations
from areastat.session import build_session
from areastat.sinks.publish import (
    DICTIONARY, DOC_SCHEMA, RELATION_DOCS, RelationDoc, dictionary, documentation, mart_doc, materialize, with_titles,
)
from areastat.sinks.store import TableStore
from areastat.sources.catalog import catalog_flatten
from areastat.sources.landed import Landed

REPORT_SCHEMA = schemas.struct_of(("relation", T.StringType()), ("kind", T.StringType()),
                                  ("row_count", T.LongType()))
MARTS_TABLE = "indicator_marts"
DOCS_TABLE = "relation_docs"
DICTIONARY_TABLE = "data_dictionary"


@dataclass
class BuildResult:
    report: DataFrame
    failed_checks: list[str]
    published: dict


def run_daily_build(spark: SparkSession, base: str, store: TableStore,
                    as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS) -> BuildResult:
    landed = Landed(spark, base)
    specs = landed.table_specs
    published: dict = {}

    # 1. boundaries
    areas = materialize(spark, store.write(SMALL_AREA_TABLE, small_areas(spark, base)), SMALL_AREA_TABLE,
                        RELATION_DOCS["small_area"])
    published["small_area"] = (areas, RELATION_DOCS["small_area"])

    # 2. catalog: replace the staged catalog table
    staged = store.write(CATALOG_TABLE, staged_catalog(spark, base))

    # 3. metadata of recently updated tables
    flat = catalog_flatten(landed.catalog_pages)
    metadata = refresh_metadata(store, flat, landed.meta_responses, landed.meta_items, as_of, days)

    # 4. observations: landed batches, then today's response pages
    observations = load_batches_and_pages(spark, base, store)

    # 5. published relations
    catalog_rel = materialize(spark, cat.stats_catalog(staged, metadata, sort=False), "stats_catalog",
                              RELATION_DOCS["stats_catalog"], store)
    published["stats_catalog"] = (catalog_rel, RELATION_DOCS["stats_catalog"])
    items = materialize(spark, cat.item_catalog(metadata, staged), "item_catalog",
                        RELATION_DOCS["item_catalog"], store)
    published["item_catalog"] = (items, RELATION_DOCS["item_catalog"])
    all_marts = marts.indicator_marts(stage_observations(observations, label_names(observations)), items, specs)
    all_marts = store.write(MARTS_TABLE, all_marts, partition_by=["mart"])
    for name, doc in mart_docs(specs).items():
        published[name] = (materialize(spark, marts.one_mart(all_marts, name), name, doc), doc)
    spine = materialize(spark, date_spine(spark), "date_spine", RELATION_DOCS["date_spine"], store)
    published["date_spine"] = (spine, RELATION_DOCS["date_spine"])
    store.write(DOCS_TABLE, spark.createDataFrame(documentation(published), DOC_SCHEMA))

    # 6. coverage checks
    checks = {
        "taxonomy_coverage": quality.taxonomy_coverage(staged, landed.stat_fields),
        "item_coverage": quality.item_coverage(staged, items, specs),
    }
    check_tables = {name: store.write(name, df) for name, df in checks.items()}

    # 7. report
    mart_counts = (marts.mart_names(specs).join(
        all_marts.groupBy("mart").agg(F.count(F.lit(1)).alias("row_count")), "mart", "left")
        .select(F.col("mart").alias("relation"), F.lit("relation").alias("kind"),
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
    singles = [(name, "relation", published[name][0].count())
               for name in ("stats_catalog", "item_catalog", "small_area", "date_spine")]
    check_counts = [(name, "check", df.count()) for name, df in check_tables.items()]
    report_rows = spark.createDataFrame(singles + check_counts, REPORT_SCHEMA)
    report = store.write("build_report", mart_counts.unionByName(report_rows))
    failed = [name for name, kind, n in check_counts if n > 0]
    return BuildResult(report, failed, published)


def mart_docs(specs: DataFrame) -> dict[str, RelationDoc]:
    """The documentation of each configured mart."""
    rows = specs.join(marts.mart_names(specs), "stats_data_id").select("mart", "description", "area_level").collect()
    return {r["mart"]: mart_doc(*r) for r in sorted(rows)}


def open_published(spark: SparkSession, store: TableStore) -> DataFrame:
    """Make the relations of the last build readable by name in this session.
    Returns their stored documentation, one row per column."""
    docs = store.read(DOCS_TABLE, DOC_SCHEMA)
    open_relations(spark, store, [r["relation"] for r in docs.select("relation").distinct().collect()])
    return docs


def open_relations(spark: SparkSession, store: TableStore, names: list[str]) -> None:
    """Make stored relations readable by name in this session, with their column titles."""
    all_marts = store.read(MARTS_TABLE)
    for name in names:
        if store.exists(name):
            relation = store.read(name)
        else:
            relation = marts.one_mart(all_marts, name)
        titles = RELATION_DOCS.get(name, mart_doc(name)).titles
        with_titles(relation, titles).createOrReplaceTempView(name)


def daily_build_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """The build report: one row per published relation and check."""
    store = store_for(spark, warehouse, "daily_build")
    return run_daily_build(spark, base, store).report


def materialize_with_docs_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Publish every relation and list each published column with its title."""
    store = store_for(spark, warehouse, "materialize_with_docs")
    run_daily_build(spark, base, store)
    return store.read(DOCS_TABLE, DOC_SCHEMA)


def publish_relations(spark: SparkSession, base: str, store: TableStore) -> None:
    """Store the published relations as the landed tables give them, and their
    dictionary: columns, titles, descriptions, tags and whether they are published."""
    landed = Landed(spark, base)
    staged = staged_catalog(spark, base)
    items = store.write("item_catalog", cat.item_catalog(landed.meta_items, staged))
    relations = {"stats_catalog": store.write("stats_catalog", cat.stats_catalog(staged, landed.meta_items, sort=False)),
                 "item_catalog": items, SMALL_AREA_TABLE: store.write(SMALL_AREA_TABLE, small_areas(spark, base))}
    published = {name: (df, RELATION_DOCS[name]) for name, df in relations.items()}
    all_marts = store.write(MARTS_TABLE, marts.indicator_marts(staged_observations(spark, base), items, landed.table_specs), ["mart"])
    published |= {name: (marts.one_mart(all_marts, name), doc) for name, doc in mart_docs(landed.table_specs).items()}
    store.write(DICTIONARY_TABLE, spark.createDataFrame(dictionary(published), DICTIONARY))


def published_data_dictionary_job(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Publish all relations, open them by name in a new session, and return the
    dictionary that it finds: one row per relation and column."""
    root = store_for(spark, warehouse, "dictionary").root
    publish_relations(spark, base, TableStore(spark, root))
    later = spark.newSession()
    return open_dictionary(later, TableStore(later, root))


def open_dictionary(spark: SparkSession, store: TableStore) -> DataFrame:
    """Make all stored relations readable by name; returns their dictionary."""
    found = store.read(DICTIONARY_TABLE, DICTIONARY)
    open_relations(spark, store, [r["relation"] for r in found.select("relation").distinct().collect()])
    return found


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(description="Refresh, publish and check all relations.")
    parser.add_argument("landed", help="folder of the landed tables")
    parser.add_argument("warehouse", nargs="?", help="folder of the stored tables; a new one by default")
    parser.add_argument("--as-of", type=date.fromisoformat, default=date.today(), help="day of the run, yyyy-mm-dd; today by default")
    parser.add_argument("--days", type=int, default=DEFAULT_LOOKBACK_DAYS, help="look-back for updated tables")
    wanted = parser.parse_args(argv[1:])
    spark = build_session()
    store = store_for(spark, wanted.warehouse, "daily_build")
    result = run_daily_build(spark, wanted.landed, store, wanted.as_of.isoformat(), wanted.days)
    result.report.show(100, truncate=False)
    if result.failed_checks:
        print(f"coverage checks returned rows: {', '.join(result.failed_checks)}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
