"""Table-catalog responses: status check and flattening of TABLE_INF entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastat.functions import one_or_many
from areastat.schemas import strings

ACCEPTED_CATALOG_STATUSES = (0, 2)

_ENVELOPE = (
    "GET_STATS_LIST struct<RESULT: struct<STATUS: string, ERROR_MSG: string>, "
    "DATALIST_INF: struct<TABLE_INF: string>>")


def _coded(name: str) -> T.StructField:
    return T.StructField(name, strings("@code", "$"))


# One TABLE_INF entry. Member order is the order of the flattened columns.
CATALOG_ENTRY = T.StructType([
    T.StructField("@id", T.StringType()),
    _coded("STAT_NAME"),
    _coded("GOV_ORG"),
    T.StructField("STATISTICS_NAME", T.StringType()),
    T.StructField("STATISTICS_NAME_SPEC", strings(
        "TABULATION_CATEGORY", "TABULATION_SUB_CATEGORY1", "TABULATION_SUB_CATEGORY2",
        "TABULATION_SUB_CATEGORY3", "TABULATION_SUB_CATEGORY4", "TABULATION_SUB_CATEGORY5")),
    T.StructField("TITLE", T.StringType()),
    T.StructField("TITLE_SPEC", strings(
        "TABLE_CATEGORY", "TABLE_NAME", "TABLE_EXPLANATION", "TABLE_SUB_CATEGORY1",
        "TABLE_SUB_CATEGORY2", "TABLE_SUB_CATEGORY3")),
    _coded("MAIN_CATEGORY"),
    _coded("SUB_CATEGORY"),
    T.StructField("CYCLE", T.StringType()),
    T.StructField("SURVEY_DATE", T.StringType()),
    T.StructField("OPEN_DATE", T.StringType()),
    T.StructField("UPDATED_DATE", T.StringType()),
    T.StructField("SMALL_AREA", T.StringType()),
    T.StructField("COLLECT_AREA", T.StringType()),
    T.StructField("OVERALL_TOTAL_NUMBER", T.StringType()),
])

# Members that arrive either as plain text or as an object; text fills the
# column of the member itself, an object fills its flattened children.
TEXT_OR_OBJECT = {"TITLE": strings("$", "@no")}

INTEGER_MEMBERS = {"small_area", "overall_total_number"}


def flat_name(*path: str) -> str:
    """Column name of a nested member: lower case, '__' between levels,
    '@' written 'a' and '$' written 'x'."""
    return "__".join(p.lower().replace("@", "a").replace("$", "x") for p in path)


def flatten_nested(parent: Column, schema: T.StructType, path: tuple[str, ...] = ()) -> list[Column]:
    """One column per leaf of ``schema`` read from the struct ``parent``."""
    cols: list[Column] = []
    for field in schema.fields:
        child = parent.getField(field.name)
        here = path + (field.name,)
        if isinstance(field.dataType, T.StructType):
            cols.extend(flatten_nested(child, field.dataType, here))
        elif field.name in TEXT_OR_OBJECT and not path:
            is_object = F.json_object_keys(child).isNotNull()
            obj = F.from_json(F.when(is_object, child), TEXT_OR_OBJECT[field.name])
            cols.append(F.when(~is_object, child).alias(flat_name(*here)))
            for sub in TEXT_OR_OBJECT[field.name].fields:
                cols.append(obj.getField(sub.name).alias(flat_name(*here, sub.name)))
        else:
            name = flat_name(*here)
            value = child.try_cast("bigint") if name in INTEGER_MEMBERS else child
            cols.append(value.alias(name))
    return cols


def parse_catalog_envelope(pages: DataFrame) -> DataFrame:
    """Parse page bodies; an unparsable body fails the job."""
    return pages.select(
        "page_id", F.from_json("body", _ENVELOPE, {"mode": "FAILFAST"}).alias("_env"))


def _status_check(parsed: DataFrame, accepted=ACCEPTED_CATALOG_STATUSES) -> DataFrame:
    result = F.col("_env.GET_STATS_LIST.RESULT")
    status_text = result.getField("STATUS")
    status = status_text.try_cast("int")
    message = F.concat(
        F.lit("catalog page "), F.col("page_id").cast("string"), F.lit(" returned status "),
        F.coalesce(status_text, F.lit("(missing)")), F.lit(": "),
        F.coalesce(result.getField("ERROR_MSG"), F.lit("Unknown error")))
    ok = status.isNotNull() & status.isin(*accepted)
    return (parsed
            .where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
            .withColumn("status", status))


def catalog_status_check(pages: DataFrame, accepted=ACCEPTED_CATALOG_STATUSES) -> DataFrame:
    """``(page_id, status)`` of pages whose status is accepted.

    Any other status, a missing status or envelope, or an unparsable body
    fails the job with the page's ERROR_MSG ('Unknown error' when absent).
    The check sits in a filter so that column pruning cannot drop it.
    """
    return _status_check(parse_catalog_envelope(pages), accepted).select("page_id", "status")


def catalog_flatten(pages: DataFrame) -> DataFrame:
    """One flat row per TABLE_INF entry of pages passing the status check.

    A lone entry object counts as one entry and a page without TABLE_INF gives
    no rows; repeated entries stay. ``page_id`` names the source page.
    """
    checked = _status_check(parse_catalog_envelope(pages))
    entries = F.from_json(one_or_many(F.col("_env.GET_STATS_LIST.DATALIST_INF.TABLE_INF")),
                          T.ArrayType(CATALOG_ENTRY))
    exploded = checked.select("page_id", F.explode(entries).alias("e"))
    return exploded.select("page_id", *flatten_nested(F.col("e"), CATALOG_ENTRY))
