"""Axis-metadata responses: status filter and unnesting to one row per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastat.functions import attribute_default, one_or_many

_STATUS = "GET_META_INFO struct<RESULT: struct<STATUS: bigint>>"
_ENVELOPE = (
    "GET_META_INFO struct<RESULT: struct<STATUS: bigint>, "
    "METADATA_INF: struct<CLASS_INF: struct<CLASS_OBJ: string>>>")
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

OK_STATUS = 0


def response_status() -> Column:
    """The status of a response's ``body``; NULL for a missing or unreadable one."""
    return F.from_json("body", _STATUS).getField("GET_META_INFO").getField("RESULT").getField("STATUS")


def metadata_status_filter(responses: DataFrame, accepted=(OK_STATUS,)) -> DataFrame:
    """Responses whose status is accepted (OK by default); all others,
    including missing envelopes and unparsable bodies, are dropped silently."""
    return responses.where(response_status().isin(*accepted))


def metadata_ingest(responses: DataFrame) -> DataFrame:
    """One row per (response, axis, item) of OK metadata responses.

    ``stats_data_id`` comes from the request row, never from the body. Axes
    without CLASS give no rows; lone axis or item objects count as one. A
    missing @id, @name or @code fails the job. Optional attributes are ''
    when absent and NULL when JSON null.
    """
    # Each body is parsed once; the status filter reads the parsed envelope.
    parsed = responses.select(
        "response_id", "fetched_at", "stats_data_id",
        F.from_json("body", _ENVELOPE).alias("_env"))
    parsed = parsed.where(F.col("_env.GET_META_INFO.RESULT.STATUS") == OK_STATUS)
    axes = parsed.select(
        "response_id", "fetched_at", "stats_data_id",
        F.explode(F.from_json(one_or_many(
            F.col("_env.GET_META_INFO.METADATA_INF.CLASS_INF.CLASS_OBJ")), _OBJECTS)).alias("axis"))
    items = axes.select(
        "response_id", "fetched_at", "stats_data_id", "axis",
        F.explode(F.from_json(one_or_many(F.try_element_at("axis", F.lit("CLASS"))), _OBJECTS))
        .alias("item"))
    axis = F.col("axis")
    item = F.col("item")
    out = items.select(
        "axis", "item", "response_id", "fetched_at", "stats_data_id",
        F.try_element_at(axis, F.lit("@id")).alias("class_id"),
        F.try_element_at(axis, F.lit("@name")).alias("class_name"),
        attribute_default(axis, "@description").alias("class_description"),
        F.try_element_at(item, F.lit("@code")).alias("item_code"),
        F.try_element_at(item, F.lit("@name")).alias("item_name"),
        attribute_default(item, "@level").alias("level"),
        attribute_default(item, "@unit").alias("unit"),
        attribute_default(item, "@parentCode").alias("parent_code"),
        attribute_default(item, "@addInf").alias("add_inf"),
    )
    complete = (F.map_contains_key(axis, F.lit("@id")) & F.map_contains_key(axis, F.lit("@name"))
                & F.map_contains_key(item, F.lit("@code")) & F.map_contains_key(item, F.lit("@name")))
    message = F.concat(F.lit("metadata response "), F.col("response_id").cast("string"),
                       F.lit(" has an axis or item without @id, @name or @code"))
    return (out.where(F.when(complete, F.lit(True)).otherwise(F.raise_error(message)))
            .drop("axis", "item"))
