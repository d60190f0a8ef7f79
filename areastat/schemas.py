"""Explicit schemas of the landed tables and of the published relations.

Codes are strings everywhere: '01' and '0000010101' must keep their leading
zeros, so nothing is ever inferred.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

B = T.BooleanType()
TS = T.TimestampNTZType()


def struct_of(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A struct type from (name, type) pairs, built without a session."""
    return T.StructType([T.StructField(n, t) for n, t in fields])


def strings(*names: str) -> T.StructType:
    """A struct of string fields."""
    return struct_of(*[(n, S) for n in names])

TABLE_SPECS = struct_of(
    ("table_name", S), ("stats_data_id", S), ("area_level", S), ("subject", S),
    ("merge_keys", T.ArrayType(S)), ("incremental", B), ("description", S))

STAT_FIELDS = strings("main_category_code", "main_category", "sub_category_code", "sub_category")

CATALOG_PAGES = struct_of(("page_id", L), ("fetched_at", TS), ("body", S))

META_RESPONSES = struct_of(("response_id", L), ("stats_data_id", S), ("fetched_at", TS), ("body", S))

META_ITEM_COLUMNS = ["stats_data_id", "class_id", "class_name", "class_description", "item_code",
                     "item_name", "level", "unit", "parent_code", "add_inf"]
META_ITEMS = T.StructType([T.StructField(c, S) for c in META_ITEM_COLUMNS])
META_KEY = ["stats_data_id", "class_id", "item_code"]

OBSERVATION_COLUMNS = ["stats_data_id", "tab", "cat01", "area", "time", "unit", "value",
                       "tab_metadata", "cat01_metadata", "area_metadata", "time_metadata", "stat_inf"]
OBSERVATION_CELLS = T.StructType(
    [T.StructField(c, S) for c in OBSERVATION_COLUMNS] + [T.StructField("landed_at", TS)])
OBSERVATION_KEY = ["stats_data_id", "tab", "cat01", "area", "time"]
# Ranking of rows that share a key inside one landed batch: compared as text in
# this order, NULL lowest, the greatest wins.
OBSERVATION_TIEBREAK = ["value", "unit", "tab_metadata", "cat01_metadata", "area_metadata",
                        "time_metadata", "stat_inf"]
# Texts that describe a code or table, shared by all cells that have it.
OBSERVATION_LABELS = ["tab_metadata", "cat01_metadata", "area_metadata", "time_metadata", "stat_inf"]

DATA_RESPONSES = struct_of(
    ("response_id", L), ("stats_data_id", S), ("fetched_at", TS), ("start_position", L), ("body", S))

BOUNDARY_FEATURES = struct_of(("feature_seq", L), ("source_file", S), ("gml", S))

LANDED = {
    "table_specs": TABLE_SPECS,
    "stat_fields": STAT_FIELDS,
    "catalog_pages": CATALOG_PAGES,
    "meta_responses": META_RESPONSES,
    "meta_items": META_ITEMS,
    "observation_cells": OBSERVATION_CELLS,
    "data_responses": DATA_RESPONSES,
    "boundary_features": BOUNDARY_FEATURES,
}

STAGED_CATALOG_COLUMNS = [
    "id", "stat_code", "stat_name", "gov_org_code", "gov_org_name", "statistics_name",
    "tabulation_category", "tabulation_sub_category", "title", "table_number", "table_category",
    "table_name", "table_explanation", "table_sub_category", "main_category_code", "main_category",
    "sub_category_code", "sub_category", "cycle", "survey_date", "open_date", "updated_date",
    "small_area", "collect_area", "overall_total_number"]

MART_COLUMNS = ["cat01", "item_name", "area", "area_name", "time_name", "year", "unit", "value"]

SMALL_AREA_COLUMNS = ["key_code", "prefecture_code", "prefecture_name", "city_code", "city_name",
                      "area_name", "kigo_e", "kigo_d", "kigo_i", "jinko", "setai", "x_code",
                      "y_code", "area_m2", "geometry"]
