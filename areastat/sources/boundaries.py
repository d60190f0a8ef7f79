"""Census boundary GML: attribute columns plus geometry as well-known text.

Features are parsed with Spark's regular-expression functions: attributes are
the text of their element (namespace prefix ignored), and the geometry's
``posList`` rings are rewritten into WKT. Everything runs in the JVM, one
feature per row, so the scan scales with the number of features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions import xml_text

_PREFIX = "(?:[A-Za-z_][\\w.-]*:)?"
_POSLIST = "<" + _PREFIX + "posList(?:\\s[^>]*)?>([^<]*)</"
_MULTI = "<" + _PREFIX + "MultiSurface[\\s>]"
_POLYGON_START = "<" + _PREFIX + "(?:Polygon|PolygonPatch)[\\s>]"

TEXT_ATTRIBUTES = ["KEY_CODE", "PREF", "PREF_NAME", "CITY", "CITY_NAME", "S_NAME"]
CODE_ATTRIBUTES = ["KIGO_E", "KIGO_D", "KIGO_I", "AREA_MAX_F"]
TYPED_ATTRIBUTES = [("HCODE", "int"), ("JINKO", "bigint"), ("SETAI", "bigint"),
                    ("X_CODE", "double"), ("Y_CODE", "double"), ("AREA", "double")]
SCAN_COLUMNS = ["KEY_CODE", "PREF", "PREF_NAME", "CITY", "CITY_NAME", "S_NAME", "HCODE",
                "KIGO_E", "KIGO_D", "KIGO_I", "AREA_MAX_F", "JINKO", "SETAI", "X_CODE",
                "Y_CODE", "AREA", "geom"]


def _ring(pos_list: Column) -> Column:
    """'(a b, c d, ...)' from a posList: consecutive numbers form one pair,
    written exactly as in the source."""
    # collapse every white space run (newlines included) first; trim only drops spaces
    tokens = F.trim(F.regexp_replace(pos_list, "\\s+", " "))
    pairs = F.regexp_replace(F.regexp_replace(tokens, "(\\S+) (\\S+)( |$)", "$1 $2, "), ", $", "")
    return F.concat(F.lit("("), pairs, F.lit(")"))


def _rings(xml: Column) -> Column:
    """'(ring), (ring)' for every posList of ``xml`` in document order
    (the exterior ring precedes the interiors)."""
    return F.array_join(F.transform(F.regexp_extract_all(xml, F.lit(_POSLIST), 1), _ring), ", ")


def gml_geometry_wkt(gml: Column) -> Column:
    """POLYGON or MULTIPOLYGON text for a feature; NULL without geometry."""
    polygon = F.concat(F.lit("POLYGON("), _rings(gml), F.lit(")"))
    members = F.slice(F.split(gml, _POLYGON_START), 2, 1 << 30)
    multi = F.concat(F.lit("MULTIPOLYGON("), F.array_join(
        F.transform(members, lambda m: F.concat(F.lit("("), _rings(m), F.lit(")"))), ", "),
        F.lit(")"))
    has_geometry = gml.rlike("<" + _PREFIX + "posList[\\s>]")
    return F.when(has_geometry, F.when(gml.rlike(_MULTI), multi).otherwise(polygon))


def boundary_attributes(gml: Column) -> list[Column]:
    cols = {name: xml_text(gml, name) for name in TEXT_ATTRIBUTES + CODE_ATTRIBUTES}
    for name, kind in TYPED_ATTRIBUTES:
        cols[name] = F.trim(xml_text(gml, name)).try_cast(kind)
    cols["geom"] = gml_geometry_wkt(gml)
    return [cols[name].alias(name) for name in SCAN_COLUMNS]


def boundary_scan(features: DataFrame, gml_col: str = "gml",
                  keep: tuple[str, ...] = ("feature_seq", "source_file")) -> DataFrame:
    """One row per feature: ``keep`` columns, the attributes and ``geom``.

    Empty or absent elements are NULL so codes keep their leading zeros and ''
    never appears; HCODE is an int, JINKO and SETAI are 64-bit, X_CODE,
    Y_CODE and AREA are doubles.
    """
    return features.select(*keep, *boundary_attributes(F.col(gml_col)))


def split_feature_collection(documents: DataFrame, text_col: str = "content") -> DataFrame:
    """Split whole GML documents into one row per ``featureMember`` element."""
    member = "(<" + _PREFIX + "featureMember[\\s>].*?</" + _PREFIX + "featureMember>)"
    pieces = F.regexp_extract_all(F.col(text_col), F.lit("(?s)" + member), 1)
    return documents.select("*", F.posexplode(pieces).alias("feature_seq", "gml")).drop(text_col)
