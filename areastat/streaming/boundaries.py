"""Stream of landed boundary features appended to the small-area table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from areastat import schemas
from areastat.operators.staging import small_area, stage_boundaries
from areastat.sources.boundaries import boundary_scan
from areastat.streaming.common import landed_stream, run_available


def boundary_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                    glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Scan, stage and filter newly landed features and append them to the
    small-area table at ``output``. The file sink's commit log makes every
    file count once, also after a restart from the checkpoint."""
    features = landed_stream(spark, folder, schemas.BOUNDARY_FEATURES, glob, max_files_per_trigger)
    areas = small_area(stage_boundaries(boundary_scan(features)))
    query = (areas.writeStream.format("parquet").option("path", output)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return run_available(query)
