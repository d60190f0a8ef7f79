"""A new session lists every published relation and reads each by name."""

from __future__ import annotations

import collections

from areastat.plans import boundaries, catalog, daily, observations
from areastat.schemas import MART_COLUMNS
from areastat.sinks.store import TableStore
from areastat.sources.landed import Landed


def rows(df):
    return collections.Counter(str(tuple(r)) for r in df.collect())


def test_a_new_session_reads_all_relations(spark, tiny, tmp_path):
    root = str(tmp_path)
    first = daily.published_data_dictionary_job(spark, tiny, root)
    later = spark.newSession()
    found = daily.open_dictionary(later, TableStore(later, root)).collect()
    assert rows(first) == collections.Counter(str(tuple(r)) for r in found)

    columns = collections.defaultdict(list)
    for r in sorted(found):
        assert r["published"] and r["tags"] and r["column_title"] and r["description"]
        columns[r["relation"]].append((r["position"], r["column_name"], r["column_type"]))
    assert len(columns) == 25
    for name, listed in columns.items():
        table = later.table(name)
        assert listed == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields, 1)]
    specs = {f"{r['subject']}_{r['table_name']}": r["description"] for r in Landed(spark, tiny).table_specs.collect()}
    assert specs == {r["relation"]: r["description"] for r in found if r["relation"] in specs}

    marts = observations.indicator_marts_job(spark, tiny)
    for name in ("a_pref_population", "k_municipal_safety"):
        assert rows(later.table(name)) == rows(marts.where(marts["mart"] == name).select(MART_COLUMNS))
    assert rows(later.table("small_area")) == rows(boundaries.boundary_publish_job(spark, tiny))
    assert rows(later.table("stats_catalog")) == rows(catalog.stats_catalog_job(spark, tiny))
