"""Response and GML parsers on hand-written input with lone objects, statuses,
empty elements and every geometry form. All pages and features here are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from areastat import schemas
from areastat.operators.staging import small_area, stage_boundaries
from areastat.sources.boundaries import boundary_scan

AT = dt.datetime(2026, 12, 31, 6, 0)


def _page(status, class_obj=None, values=None, table="0000010101"):
    data = {"TABLE_INF": {"@id": table}}
    if class_obj is not None:
        data["CLASS_INF"] = {"CLASS_OBJ": class_obj}
    if values is not None:
        data["DATA_INF"] = {"VALUE": values}
    return json.dumps({"GET_STATS_DATA": {"RESULT": {"STATUS": status},
                                          "STATISTICAL_DATA": data}}, ensure_ascii=False)


AXES = [
    {"@id": "tab", "@name": "measure", "CLASS": {"@code": "020", "@name": "人口", "@unit": "人"}},
    {"@id": "cat01", "@name": "indicator", "CLASS": [
        {"@code": "A1", "@name": "総人口", "@level": "1"},
        {"@code": "A1", "@name": "総人口", "@level": "1"},
        {"@code": "A2", "@name": "男", "@level": "2", "@parentCode": "A1"}]},
    {"@id": "area", "@name": "region", "CLASS": {"@code": "01000", "@name": "北海道"}},
    {"@id": "time", "@name": "period", "CLASS": [{"@code": "2020100000", "@name": "2020年"}]},
]


def _responses(spark, pages):
    rows = [(i + 1, "0000010101", AT, 0, body) for i, body in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.DATA_RESPONSES)


def _feature(body: str) -> str:
    return ('<gml:featureMember xmlns:gml="http://www.opengis.net/gml" xmlns:a="urn:made-up">'
            f"<a:district>{body}</a:district></gml:featureMember>")


def _attrs(key, hcode="8101", kigo_e="<a:KIGO_E/>", jinko="<a:JINKO> 12 </a:JINKO>",
           s_name="<a:S_NAME>一丁目</a:S_NAME>"):
    return (f"<a:KEY_CODE>{key}</a:KEY_CODE><a:PREF>01</a:PREF><a:PREF_NAME>北海道</a:PREF_NAME>"
            f"<a:CITY>101</a:CITY><a:CITY_NAME>中央区</a:CITY_NAME>{s_name}"
            f"<a:HCODE>{hcode}</a:HCODE>{kigo_e}<a:KIGO_D/><a:KIGO_I/><a:AREA_MAX_F>M</a:AREA_MAX_F>"
            f"{jinko}<a:SETAI>5</a:SETAI><a:X_CODE>141.35</a:X_CODE><a:Y_CODE>43.06</a:Y_CODE>"
            "<a:AREA>1234.5</a:AREA>")


RING = "43.0 141.0 43.1 141.0 43.1 141.1 43.0 141.0"
HOLE = "43.02 141.02 43.03 141.02 43.02 141.02"

FEATURES = [
    _feature(_attrs("01101000100") + "<gml:Polygon><gml:exterior><gml:LinearRing><gml:posList>"
             f"{RING}</gml:posList></gml:LinearRing></gml:exterior><gml:interior><gml:LinearRing>"
             f"<gml:posList>{HOLE}</gml:posList></gml:LinearRing></gml:interior></gml:Polygon>"),
    _feature(_attrs("01101000200", kigo_e="<a:KIGO_E>E1</a:KIGO_E>")
             + "<gml:Surface><gml:patches><gml:PolygonPatch><gml:exterior><gml:LinearRing>"
             f"<gml:posList>\n  {RING}\n</gml:posList></gml:LinearRing></gml:exterior>"
             "</gml:PolygonPatch></gml:patches></gml:Surface>"),
    _feature(_attrs("01101000300", kigo_e="<a:KIGO_E>E2</a:KIGO_E>")
             + "<gml:MultiSurface><gml:surfaceMember><gml:Polygon><gml:exterior><gml:LinearRing>"
             f"<gml:posList>{RING}</gml:posList></gml:LinearRing></gml:exterior></gml:Polygon>"
             "</gml:surfaceMember><gml:surfaceMember><gml:Polygon><gml:exterior><gml:LinearRing>"
             f"<gml:posList>{HOLE}</gml:posList></gml:LinearRing></gml:exterior></gml:Polygon>"
             "</gml:surfaceMember></gml:MultiSurface>"),
    _feature(_attrs("01101000400", jinko="<a:JINKO/>", s_name="")),
    _feature(_attrs("01101000500", hcode="8154") + "<gml:Polygon><gml:exterior><gml:LinearRing>"
             f"<gml:posList>{RING}</gml:posList></gml:LinearRing></gml:exterior></gml:Polygon>"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(i, "bnd_01.gml", gml) for i, gml in enumerate(FEATURES)]
    return boundary_scan(spark.createDataFrame(rows, schemas.BOUNDARY_FEATURES))


def test_boundary_geometry_forms(scanned):
    geom = {r.KEY_CODE: r.geom for r in scanned.collect()}
    ring = "(43.0 141.0, 43.1 141.0, 43.1 141.1, 43.0 141.0)"
    hole = "(43.02 141.02, 43.03 141.02, 43.02 141.02)"
    assert geom["01101000100"] == f"POLYGON({ring}, {hole})"
    assert geom["01101000200"] == f"POLYGON({ring})"
    assert geom["01101000300"] == f"MULTIPOLYGON(({ring}), ({hole}))"
    assert geom["01101000400"] is None


def test_boundary_attributes_typed_and_empty_as_null(scanned):
    rows = {r.KEY_CODE: r for r in scanned.collect()}
    first = rows["01101000100"]
    assert (first.PREF, first.CITY, first.HCODE, first.JINKO, first.SETAI) == ("01", "101", 8101, 12, 5)
    assert (first.KIGO_E, first.KIGO_D, first.X_CODE, first.AREA) == (None, None, 141.35, 1234.5)
    assert rows["01101000400"].JINKO is None and rows["01101000400"].S_NAME is None


def test_small_area_keeps_representative_land_districts(scanned):
    kept = small_area(stage_boundaries(scanned))
    assert sorted(r.key_code for r in kept.collect()) == ["01101000100", "01101000200"]
    assert "hcode" not in kept.columns and "area_max_f" not in kept.columns
