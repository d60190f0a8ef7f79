"""areastat: official-statistics warehouse jobs expressed as Spark DataFrame plans.

The package turns landed API responses (table catalog, axis metadata, observation
cells), census boundary GML and small lookup seeds into published relations: a
searchable table catalog, an item catalog, 22 regional indicator marts and a
small-area boundary table, plus keyed incremental loads and coverage checks.

Sub-packages:
    functions  column expressions (label decoding, year extraction, safe numbers, ...)
    sources    readers of landed tables, JSON envelopes, GML features, archives, seeds
    operators  staging, joins, aggregations, merges and analytics over DataFrames
    sinks      versioned Parquet table store and publishing with documentation
    plans      whole jobs taking (spark, base_dir) used by schedulers and tests
    streaming  Structured Streaming variants of the incremental loads
"""

__version__ = "0.1.0"
