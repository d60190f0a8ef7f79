"""Ancestry of classification items through their parent codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.session import shared_folder

_SCOPE = ["stats_data_id", "class_id"]


def item_paths(items: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Root, depth and path ('/'-joined codes) of every item.

    Within one (table, axis) an item's parent is the item whose code equals
    its parent_code; '' or NULL means a root. Chains are followed level by
    level from the roots with one join per level, so work grows with the
    number of items times the depth and is spread over the cluster. A chain
    that reaches a missing parent starts at the last item found and is marked
    broken; items on or below a cycle are never reached and come out broken
    with NULL root, depth and path. Lineage is cut with ``checkpoint()``
    every few levels.
    """
    # checkpoints go to the cluster's shared folder (spark.checkpoint.dir)
    shared_folder(items.sparkSession)
    nodes = items.select(*_SCOPE, "item_code", "parent_code").cache()
    codes = nodes.select(*_SCOPE, F.col("item_code").alias("parent_code")).distinct()
    root = F.col("parent_code").isNull() | (F.col("parent_code") == "")
    with_parent = nodes.join(codes.withColumn("_found", F.lit(True)), _SCOPE + ["parent_code"], "left")
    starts = with_parent.where(root | F.col("_found").isNull()).select(
        *_SCOPE, "item_code",
        F.col("item_code").alias("root_code"), F.lit(0).alias("depth"),
        F.col("item_code").alias("path"), (~root).alias("broken"))
    children = with_parent.where(~root & F.col("_found").isNotNull()).select(
        *_SCOPE, "item_code", "parent_code")

    levels = [starts]
    frontier = starts
    level = 0
    while True:
        level += 1
        f = frontier.select(*_SCOPE, F.col("item_code").alias("parent_code"), "root_code", "depth",
                            "path", "broken")
        nxt = children.join(f, _SCOPE + ["parent_code"]).select(
            *_SCOPE, "item_code", "root_code", (F.col("depth") + 1).alias("depth"),
            F.concat_ws("/", "path", "item_code").alias("path"), "broken")
        nxt = nxt.checkpoint() if level % checkpoint_every == 0 else nxt.cache()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    resolved = levels[0]
    for extra in levels[1:]:
        resolved = resolved.unionByName(extra)
    out = items.select(*_SCOPE, "item_code").join(resolved, _SCOPE + ["item_code"], "left")
    return out.select(*_SCOPE, "item_code", "root_code", F.col("depth").cast("int").alias("depth"),
                      "path", F.coalesce("broken", F.lit(True)).alias("broken"))
