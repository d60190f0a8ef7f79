"""Catalog and metadata loads on hand-written responses, and the daily command."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest

from areastat import schemas
from areastat.operators.metadata import item_changes, response_winners
from areastat.plans import catalog, daily, metadata
from areastat.sinks.store import TableStore
from areastat.sources.catalog import catalog_status_check
from areastat.sources.landed import landed_path
from areastat.sources.metadata import metadata_ingest, metadata_status_filter

NOW = dt.datetime(2027, 1, 8)


def response(number, table, status, names):
    items = [{"@code": code, "@name": name} for code, name in names.items()]
    body = {"GET_META_INFO": {"RESULT": {"STATUS": status}, "METADATA_INF": {"CLASS_INF": {"CLASS_OBJ": [
        {"@id": "cat01", "@name": "axis", "CLASS": items}]}}}}
    return (number, table, NOW + dt.timedelta(hours=number), json.dumps(body))


def catalog_page(number, status, entries):
    body = {"GET_STATS_LIST": {"RESULT": {"STATUS": status, "ERROR_MSG": "no access"}, "DATALIST_INF": {"TABLE_INF": entries}}}
    return (number, NOW, json.dumps(body))


@pytest.fixture
def landed(spark, tmp_path):
    folder = str(tmp_path / "landed")
    entries = [{"@id": "new", "UPDATED_DATE": "2027-01-07"}, {"@id": "old", "UPDATED_DATE": "2026-01-07"}]
    tables = {
        "catalog_pages": [catalog_page(1, 0, entries), catalog_page(2, 2, {"@id": "one", "UPDATED_DATE": "2027-01-09"})],
        "meta_responses": [response(1, "new", 0, {"1": "first", "2": "second"}), response(2, "new", 0, {"1": "later"}), response(3, "new", 100, {"1": "error"}),
                           response(4, "old", 0, {"1": "changed"}), response(5, "unlisted", 0, {"1": "x"})],
        "meta_items": [(t, "cat01", "axis", "", "1", f"{t} name", "", "", "", "") for t in ("old", "kept", "new")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(landed_path(folder, name))
    return folder


def names(df):
    return {(r["stats_data_id"], r["item_code"]): r["item_name"] for r in df.collect()}


def test_refresh_merges_recently_updated_tables(spark, landed, tmp_path):
    loaded = {("old", "1"): "old name", ("kept", "1"): "kept name", ("new", "1"): "later", ("new", "2"): "second"}
    assert names(metadata.metadata_refresh_job(spark, landed, "2027-01-08", 3)) == loaded
    store = TableStore(spark, str(tmp_path / "warehouse"))
    unchanged = metadata.metadata_refresh_job(spark, landed, "2020-01-01", 3, store.root)
    assert names(unchanged) == {(t, "1"): f"{t} name" for t in ("old", "kept", "new")}
    assert not store.exists(metadata.METADATA_TABLE)


def test_backfill_merges_every_catalog_table_and_resumes(spark, landed):
    expected = {("old", "1"): "changed", ("kept", "1"): "kept name", ("new", "1"): "later", ("new", "2"): "second"}
    assert names(metadata.metadata_backfill_job(spark, landed)) == expected
    assert names(metadata.metadata_backfill_resume_job(spark, landed)) == expected


def test_status_filter_keeps_ok_responses(spark):
    rows = [response(1, "a", 0, {}), response(2, "a", 2, {}), response(3, "a", 1, {}), (4, "a", NOW, "{}"), (5, "a", NOW, "no JSON")]
    kept = metadata_status_filter(spark.createDataFrame(rows, schemas.META_RESPONSES))
    assert [r["response_id"] for r in kept.collect()] == [1]


def test_item_changes_compare_names_and_units(spark):
    loaded = spark.createDataFrame([("a", "cat01", "axis", "", c, "name", "", u, "", "") for c, u in (("1", ""), ("2", ""), ("3", None))], schemas.META_ITEMS)
    winners = response_winners(metadata_ingest(spark.createDataFrame([response(1, "a", 0, {"1": "name", "2": "other", "3": "name", "4": "new"})], schemas.META_RESPONSES)))
    got = {tuple(r)[2:] for r in item_changes(loaded, winners).collect()}
    assert got == {("2", "name", "other", "", ""), ("3", "name", "name", None, "")}


def test_catalog_pages_must_be_ok_or_partial(spark, landed):
    assert {tuple(r) for r in catalog.catalog_status_check_job(spark, landed).collect()} == {(1, 0), (2, 2)}
    refused = spark.createDataFrame([catalog_page(1, 0, []), catalog_page(2, 100, [])], schemas.CATALOG_PAGES)
    with pytest.raises(Exception, match="no access"):
        catalog_status_check(refused).collect()


def test_catalog_refresh_replaces_the_table(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        assert {r["id"] for r in catalog.catalog_refresh_job(spark, landed, store.root).collect()} == {"new", "old", "one"}
    assert store.read(catalog.CATALOG_TABLE).count() == 3


@pytest.mark.parametrize("failed, status", [([], 0), (["item_coverage"], 1)])
def test_daily_command_takes_a_date_and_reports_failed_checks(spark, monkeypatch, tmp_path, failed, status):
    seen = []

    def build(session, landed, store, as_of, days):
        seen.append((landed, store.root, as_of, days))
        return SimpleNamespace(report=session.range(1), failed_checks=failed)

    monkeypatch.setattr(daily, "run_daily_build", build)
    monkeypatch.setattr(daily, "build_session", lambda: spark)
    assert daily.main(["daily", "in", str(tmp_path), "--as-of", "2026-02-03", "--days", "5"]) == status
    assert daily.main(["daily", "in", str(tmp_path)]) == status
    assert seen == [("in", str(tmp_path), "2026-02-03", 5), ("in", str(tmp_path), dt.date.today().isoformat(), 3)]
