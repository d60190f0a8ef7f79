"""Staging: name, decode and type landed rows without dropping any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions import breadcrumb, extract_year, json_label, safe_number, title_fallback
from areastat.operators.merge import label_numbers

LAND_HCODE = 8101
REPRESENTATIVE_KIGO_E = "E1"


def stage_catalog(flat: DataFrame) -> DataFrame:
    """Flattened catalog entries to the 25 staged catalog columns.

    Sub-category levels become ' > ' breadcrumbs ('' when all are empty) and
    the title falls back from plain text to the structured title to the
    table name. Rows, order and repeats are kept.
    """
    c = F.col
    return flat.select(
        c("aid").alias("id"),
        c("stat_name__acode").alias("stat_code"),
        c("stat_name__x").alias("stat_name"),
        c("gov_org__acode").alias("gov_org_code"),
        c("gov_org__x").alias("gov_org_name"),
        c("statistics_name"),
        c("statistics_name_spec__tabulation_category").alias("tabulation_category"),
        breadcrumb(*[f"statistics_name_spec__tabulation_sub_category{i}" for i in range(1, 6)])
        .alias("tabulation_sub_category"),
        title_fallback("title", "title__x", "title_spec__table_name").alias("title"),
        c("title__ano").alias("table_number"),
        c("title_spec__table_category").alias("table_category"),
        c("title_spec__table_name").alias("table_name"),
        c("title_spec__table_explanation").alias("table_explanation"),
        breadcrumb(*[f"title_spec__table_sub_category{i}" for i in range(1, 4)])
        .alias("table_sub_category"),
        c("main_category__acode").alias("main_category_code"),
        c("main_category__x").alias("main_category"),
        c("sub_category__acode").alias("sub_category_code"),
        c("sub_category__x").alias("sub_category"),
        "cycle", "survey_date", "open_date", "updated_date", "small_area", "collect_area",
        "overall_total_number",
    )


NAMED_LABELS = ["cat01_metadata", "area_metadata", "time_metadata"]


def label_names(stored: DataFrame) -> DataFrame | None:
    """Each distinct label text of stored cells with its name and year. Many cells share
    a label, so it is decoded once here. None if the texts are too long to broadcast."""
    labels = label_numbers(stored, NAMED_LABELS)
    if labels is None:
        return None
    name = json_label("label")
    return labels.select("label", name.alias("name"), extract_year(name).alias("year"))


def stage_observations(loaded: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Decode labels, derive the year and type the value of loaded cells.

    Labels are the 'name' member of the axis metadata JSON; the year is the
    first four ASCII digits of the period label; the value is a double when
    the text is a plain decimal number and NULL otherwise. No row is dropped.
    With ``names`` (see ``label_names``) labels are looked up instead of decoded
    for each cell.
    """
    decoded = {c: json_label(c) for c in NAMED_LABELS}
    year = extract_year(decoded["time_metadata"])
    if names is not None:
        for c in NAMED_LABELS:
            known = F.broadcast(names.select(F.col("label").alias(f"{c}_label"), F.struct("name", "year").alias(f"{c}_known")))
            loaded = loaded.join(known, F.col(c) == F.col(f"{c}_label"), "left")
            decoded[c] = F.col(f"{c}_known.name")
        year = F.col("time_metadata_known.year")
    return loaded.select(
        "stats_data_id", "tab", "cat01",
        decoded["cat01_metadata"].alias("item_name"),
        "area",
        decoded["area_metadata"].alias("area_name"),
        "time",
        decoded["time_metadata"].alias("time_name"),
        year.alias("year"),
        "unit",
        safe_number("value").alias("value"),
    )


STAGED_BOUNDARY_NAMES = [
    ("KEY_CODE", "key_code"), ("PREF", "prefecture_code"), ("PREF_NAME", "prefecture_name"),
    ("CITY", "city_code"), ("CITY_NAME", "city_name"), ("S_NAME", "area_name"), ("HCODE", "hcode"),
    ("KIGO_E", "kigo_e"), ("KIGO_D", "kigo_d"), ("KIGO_I", "kigo_i"), ("AREA_MAX_F", "area_max_f"),
    ("JINKO", "jinko"), ("SETAI", "setai"), ("X_CODE", "x_code"), ("Y_CODE", "y_code"),
    ("AREA", "area_m2"), ("geom", "geometry"),
]


def stage_boundaries(scanned: DataFrame) -> DataFrame:
    """Rename scanned attributes and drop features without geometry."""
    return (scanned.where(F.col("geom").isNotNull())
            .select(*[F.col(src).alias(dst) for src, dst in STAGED_BOUNDARY_NAMES]))


def small_area(staged: DataFrame) -> DataFrame:
    """Representative land districts: HCODE 8101 whose KIGO_E is NULL or 'E1'.

    'E2' and later polygons of a key, water areas and an empty KIGO_E (which
    the scan already turned into NULL only for empty elements) are dropped;
    ``hcode`` and ``area_max_f`` are not output.
    """
    kept = staged.where((F.col("hcode") == LAND_HCODE)
                        & (F.col("kigo_e").isNull() | (F.col("kigo_e") == REPRESENTATIVE_KIGO_E)))
    return kept.drop("hcode", "area_max_f")
