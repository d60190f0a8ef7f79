"""Stream of landed metadata responses merged into the metadata table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from areastat import schemas
from areastat.operators.merge import matching, upsert
from areastat.operators.metadata import response_winners
from areastat.plans.metadata import METADATA_TABLE
from areastat.sinks.store import TableStore
from areastat.sources.landed import spread_small_scan
from areastat.sources.metadata import metadata_ingest
from areastat.streaming.common import landed_stream, run_available

METADATA_STREAM_WINNERS = "metadata_stream_winners"
WINNER_SCHEMA = T.StructType(
    [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("response_id", T.LongType())]
    + schemas.META_ITEMS.fields)


def metadata_stream(spark: SparkSession, folder: str, initial: DataFrame, store: TableStore,
                    checkpoint: str, glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge metadata responses into the metadata table as they land.

    ``initial`` seeds the table when it has none. Winners per key over all
    responses seen so far (latest fetched_at, then greatest response_id) are
    kept in a side table, so the result does not depend on how responses are
    grouped into micro-batches. Each micro-batch merges the winners of its own
    keys into the table as it stands, which keeps what other jobs wrote.
    """
    if not store.exists(METADATA_TABLE):
        store.write(METADATA_TABLE, initial.select(schemas.META_ITEM_COLUMNS))
    stream = landed_stream(spark, folder, schemas.META_RESPONSES, glob, max_files_per_trigger)

    def apply(responses: DataFrame, epoch: int) -> None:
        responses = spread_small_scan(spark, responses, ["response_id"])
        parsed = metadata_ingest(responses).select(WINNER_SCHEMA.fieldNames())
        seen = store.read(METADATA_STREAM_WINNERS, WINNER_SCHEMA)
        winners = store.write(METADATA_STREAM_WINNERS, response_winners(seen.unionByName(parsed)))
        changed = matching(winners, parsed, schemas.META_KEY)
        current = store.read(METADATA_TABLE, schemas.META_ITEMS)
        store.write(METADATA_TABLE, upsert(current, changed.select(schemas.META_ITEM_COLUMNS),
                                           schemas.META_KEY))

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return run_available(query)
