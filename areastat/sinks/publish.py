"""Publishing relations as views or stored tables, with their documentation.

Column titles travel as Spark column metadata (``comment``), which Parquet
keeps in the file schema, so a reader of a stored table sees them too.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from areastat import schemas
from areastat.schemas import strings
from areastat.sinks.store import TableStore

VIEW = "view"
TABLE = "table"


@dataclass(frozen=True)
class RelationDoc:
    kind: str
    description: str
    titles: dict[str, str] = field(default_factory=dict)
    tags: tuple[str, ...] = ()
    published: bool = True


_MART_TITLES = {
    "cat01": "indicator code", "item_name": "indicator name", "area": "area code",
    "area_name": "area name", "time_name": "period label", "year": "year",
    "unit": "unit", "value": "value",
}

RELATION_DOCS: dict[str, RelationDoc] = {
    "stats_catalog": RelationDoc(TABLE, "Published table catalog with the classification axes of each table.", {
        "stats_data_id": "table id", "stat_code": "survey code", "stat_name": "survey name",
        "gov_org_name": "agency", "statistics_name": "statistics name",
        "table_title": "table title", "main_category_code": "main field code",
        "main_category": "main field", "sub_category_code": "sub field code",
        "sub_category": "sub field", "collect_area": "collection area", "cycle": "cycle",
        "survey_date": "survey date", "updated_date": "updated date",
        "class_names": "classification axis names"}, ("statistical tables", "catalog")),
    "item_catalog": RelationDoc(TABLE, "Classification items of the regional-indicator tables.", {
        "table_title": "table title", "stats_data_id": "table id", "class_id": "axis id",
        "class_name": "axis name", "class_description": "axis description",
        "item_code": "item code", "item_name": "item name", "level": "hierarchy level",
        "unit": "unit", "parent_code": "parent item code", "add_inf": "additional information"},
        ("regional indicators", "catalog")),
    "small_area": RelationDoc(VIEW, "Census small areas: representative land polygon of each key.", {
        "key_code": "small-area key", "prefecture_code": "prefecture code",
        "prefecture_name": "prefecture", "city_code": "city code", "city_name": "city",
        "area_name": "small-area name", "kigo_e": "polygon rank", "kigo_d": "exclave mark",
        "kigo_i": "island mark", "jinko": "population", "setai": "households",
        "x_code": "centroid longitude", "y_code": "centroid latitude",
        "area_m2": "area in square metres", "geometry": "boundary (WKT, JGD2011 label)"},
        ("census", "boundaries", "small areas")),
    "date_spine": RelationDoc(TABLE, "One row per day, 2000 to 2030.", {"date_day": "day"}, published=False),
    "indicator_marts": RelationDoc(VIEW, "Regional indicator marts with catalog item names and units.",
                                   dict(_MART_TITLES, mart="mart")),
}


def mart_doc(mart: str, description: str | None = None, area_level: str | None = None) -> RelationDoc:
    tags = ("regional indicators", *([area_level] if area_level else []))
    return RelationDoc(VIEW, description or f"Indicator mart {mart}.", dict(_MART_TITLES), tags)


def with_titles(df: DataFrame, titles: dict[str, str]) -> DataFrame:
    """Attach column titles as ``comment`` metadata."""
    out = df
    for column, title in titles.items():
        if column in df.columns:
            out = out.withMetadata(column, {"comment": title})
    return out


def materialize(spark: SparkSession, df: DataFrame, name: str, doc: RelationDoc,
                store: TableStore | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view or a stored table with its titles."""
    titled = with_titles(df, doc.titles)
    if doc.kind == TABLE:
        if store is None:
            raise ValueError("a stored table needs a table store")
        titled = store.write(name, titled)
    titled.createOrReplaceTempView(name)
    return titled


def documentation(published: dict[str, tuple[DataFrame, RelationDoc]]) -> list[tuple]:
    """(relation, kind, description, column, title, type) of every published column."""
    rows = []
    for name, (df, doc) in published.items():
        for f in df.schema.fields:
            rows.append((name, doc.kind, doc.description, f.name,
                         f.metadata.get("comment"), f.dataType.simpleString()))
    return rows


DOC_SCHEMA = strings("relation", "kind", "description", "column_name", "column_title", "data_type")


DICTIONARY = schemas.struct_of(
    ("relation", schemas.S), ("position", T.IntegerType()), ("column_name", schemas.S), ("column_type", schemas.S), ("column_title", schemas.S),
    ("description", schemas.S), ("tags", T.ArrayType(schemas.S)), ("published", schemas.B))


def dictionary(published: dict[str, tuple[DataFrame, RelationDoc]]) -> list[tuple]:
    """One DICTIONARY row per column of every relation, counted from 1."""
    return [(name, position, f.name, f.dataType.simpleString(), doc.titles[f.name], doc.description, list(doc.tags), doc.published)
            for name, (df, doc) in published.items() for position, f in enumerate(df.schema.fields, 1)]
