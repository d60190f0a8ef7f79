"""Column functions against hand-written expected values, odd inputs included."""

from __future__ import annotations

from pyspark.sql import functions as F

from areastat.functions import (
    attribute_default, breadcrumb, extract_year, json_label, nullif_empty, one_or_many,
    prefer_catalog, safe_number, title_fallback, valid_iso_date, xml_text,
)


def _eval(spark, values, fn, schema="x string"):
    rows = [(v,) for v in values]
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_safe_number_reads_plain_and_odd_numbers(spark):
    values = ["12", " 12 ", "-3.5", "12e0", "1_0", "1e3", ".5", "+7"]
    assert _eval(spark, values, safe_number) == [12.0, 12.0, -3.5, 12.0, 10.0, 1000.0, 0.5, 7.0]


def test_safe_number_rejects_markers_and_foreign_forms(spark):
    values = ["-", "***", "X", "", None, "1,234", "１２", "1__0", "_1", "1_", "12a", "e5"]
    assert _eval(spark, values, safe_number) == [None] * len(values)


def test_extract_year(spark):
    values = ["2020年度", "2020年", "2015-2020", "令和2年", "２０２０年", None, "", "99年"]
    assert _eval(spark, values, extract_year) == [2020, 2020, 2015, None, None, None, None, None]


def test_valid_iso_date(spark):
    import datetime as dt
    values = ["2026-12-01", "2026-13-01", "2026-02-30", "2026/12/01", "", None, "2026-1-01"]
    assert _eval(spark, values, valid_iso_date) == [dt.date(2026, 12, 1)] + [None] * 6


def test_nullif_empty(spark):
    assert _eval(spark, ["", "a", None], nullif_empty) == [None, "a", None]


def test_json_label_handles_null_number_and_absent(spark):
    values = ['{"code": "1", "name": "総数"}', '{"code": "1", "name": null}', '{"code": "1"}',
              '{"name": 5}', "not json", None]
    assert _eval(spark, values, json_label) == ["総数", None, None, "5", None, None]


def test_breadcrumb_skips_null_and_empty_levels(spark):
    df = spark.createDataFrame([("a", None, "b"), ("", None, None), ("a", "", "c")],
                               "l1 string, l2 string, l3 string")
    out = [r[0] for r in df.select(breadcrumb("l1", "l2", "l3")).collect()]
    assert out == ["a > b", "", "a > c"]


def test_title_fallback_order(spark):
    df = spark.createDataFrame(
        [("t", "x", "n"), ("", "x", "n"), (None, "", "n"), (None, None, "n"), (None, None, None)],
        "title string, text string, name string")
    out = [r[0] for r in df.select(title_fallback("title", "text", "name")).collect()]
    assert out == ["t", "x", "", "n", None]


def test_prefer_catalog_keeps_empty_string(spark):
    df = spark.createDataFrame([("", "own"), (None, "own"), ("cat", "own")], "c string, o string")
    assert [r[0] for r in df.select(prefer_catalog("c", "o")).collect()] == ["", "own", "cat"]


def test_one_or_many_parses_like_a_one_element_array(spark):
    schema = "array<struct<a:string>>"
    df = spark.createDataFrame([('{"a": "1"}',), ('[{"a": "1"}]',), ('  {"a": "1"}',)], "x string")
    out = [r[0] for r in df.select(F.from_json(one_or_many("x"), schema)).collect()]
    assert out[0] == out[1] == out[2]
    assert [item.a for item in out[0]] == ["1"]


def test_attribute_default_tells_absent_from_null(spark):
    df = spark.createDataFrame([('{"a": "1", "b": null}',)], "x string")
    parsed = F.from_json("x", "map<string,string>")
    row = df.select(attribute_default(parsed, "a"), attribute_default(parsed, "b"),
                    attribute_default(parsed, "c")).first()
    assert tuple(row) == ("1", None, "")


def test_xml_text_namespace_entities_and_empty_elements(spark):
    gml = ("<gml:featureMember><a:X>1 &amp; 2</a:X><a:E/><a:F></a:F>"
           "<G attr=\"1\">plain</G></gml:featureMember>")
    df = spark.createDataFrame([(gml,)], "x string")
    row = df.select(xml_text("x", "X"), xml_text("x", "E"), xml_text("x", "F"),
                    xml_text("x", "G"), xml_text("x", "Missing")).first()
    assert tuple(row) == ("1 & 2", None, None, "plain", None)
