"""ZIP archives of regional boundary downloads, expanded to one row per member."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.schemas import strings

MEMBER_SCHEMA = strings("archive", "member", "content")
_FEATURE_MEMBER = "<(?:[A-Za-z_][\\w.-]*:)?featureMember[\\s>]"


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, payload in zip(batch["path"], batch["content"]):
            archive, rows = posixpath.basename(path), []
            with zipfile.ZipFile(io.BytesIO(payload)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    rows.append((archive, info.filename, zf.read(info).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["archive", "member", "content"])


def archive_extract(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """One row per file member of every ZIP archive in ``folder``.

    Archives are read with the ``binaryFile`` source, one archive per record,
    and unpacked in Arrow batches; directory entries give no rows. The
    ``feature_count`` of GML members is counted in the JVM afterwards.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                .load(folder).select("path", "content"))
    members = archives.mapInPandas(_expand, MEMBER_SCHEMA)
    return members.withColumn("feature_count",
                              F.regexp_count(F.col("content"), F.lit(_FEATURE_MEMBER)).cast("bigint"))
