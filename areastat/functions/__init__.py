"""Column expressions shared by the jobs; all run inside the JVM."""

from areastat.functions.columns import (
    attribute_default, breadcrumb, extract_year, json_label, nullif_empty, one_or_many,
    period_year, prefer_catalog, safe_number, title_fallback, valid_iso_date, xml_text,
)
from areastat.functions.generators import date_spine, region_manifest

__all__ = [
    "attribute_default", "breadcrumb", "extract_year", "json_label", "nullif_empty", "one_or_many",
    "period_year", "prefer_catalog", "safe_number", "title_fallback", "valid_iso_date", "xml_text",
    "date_spine", "region_manifest",
]
