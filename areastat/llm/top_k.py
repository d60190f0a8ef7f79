"""Exact top-k search by inner product, without random access.

For each component the vectors form a sorted list, read from the end that suits
the query's sign. After a depth of a list, the vectors not yet met in it can
have at most the value reached, and at least the list's last one. This bounds
every score from both sides. A vector whose upper bound is below the k-th best
lower bound is out; once few are left, their final scores are resolved.

Vectors and queries are packed into blocks, so the bounds of many queries
against many vectors are matrix products. Each pair of blocks yields its own
best k, and the best k of these are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
VECTOR_BLOCK = 8192
#: Shares of each list that are read, one after the other, until no outsider can
#: qualify. At the end of the lists the bounds are the scores.
DEPTHS = (0.25, 0.5, 0.75, 1.0)
QUERIES_AT_ONCE = 512


def _pack(vectors: DataFrame, blocks: int) -> DataFrame:
    """Rows dealt over ``blocks`` partitions, each as one block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values = [], []
        for batch in batches:
            ids.append(batch["vec_id"].to_numpy())
            values += batch["values"].to_pylist()
        if values:
            width = max(map(len, values))
            matrix = np.zeros((len(values), width), np.int64)
            for row, value in enumerate(values):
                matrix[row, :len(value)] = value
            yield pa.record_batch({"ids": pa.array([np.concatenate(ids).tobytes()]), "matrix": pa.array([matrix.tobytes()]),
                                   "width": pa.array([width], pa.int32())})

    return vectors.repartition(blocks).mapInArrow(pack, "ids binary, matrix binary, width int")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors for each query: query number, vector number, score."""
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float32 if limit < 2 ** 24 else np.float64 if limit < 2 ** 53 else object
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    rising = np.argsort(vectors, axis=0, kind="stable")
    place = np.empty_like(rising)
    np.put_along_axis(place, rising, np.arange(len(vectors))[:, None], axis=0)
    low, high = vectors.min(0), vectors.max(0)
    out = []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        query = queries[start:start + QUERIES_AT_ONCE]
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        other = query_ids[start:start + len(query), None] != ids[None, :]
        alive = other
        for share in DEPTHS if kind is not object and len(vectors) > 2 * k else ():
            depth = int(len(vectors) * share)
            from_top, from_bottom = place >= len(vectors) - depth, place < depth
            edge_top = np.take_along_axis(vectors, rising[[max(len(vectors) - depth - 1, 0)]], 0)
            edge_bottom = np.take_along_axis(vectors, rising[[min(depth, len(vectors) - 1)]], 0)
            least = up @ np.where(from_top, vectors, low).T + down @ np.where(from_bottom, vectors, high).T
            most = up @ np.where(from_top, vectors, edge_top).T + down @ np.where(from_bottom, vectors, edge_bottom).T
            least[~other] = -np.inf
            bar = np.partition(least, -k, axis=1)[:, -k]
            alive = alive & (most >= bar[:, None])
            if alive.sum() <= 2 * k * len(query):
                break
        rows = np.flatnonzero(alive.any(0))
        score = query @ vectors[rows].T
        if kind is not object:
            score = np.where(alive[:, rows], score, -np.inf)
            if len(rows) > k:
                alive = np.zeros_like(alive)
                alive[:, rows] = (score >= np.partition(score, -k, axis=1)[:, [-k]]) & (score > -np.inf)
        which, column = np.nonzero(alive[:, rows])
        value = score[which, column].astype(np.int64)
        order = np.lexsort((ids[rows[column]], -value, which))
        which, column, value = which[order], column[order], value[order]
        first = np.arange(len(which)) - np.searchsorted(which, which) < k
        out.append((which[first] + start, rows[column[first]], value[first]))
    return tuple(np.concatenate([o[i] for o in out]) for i in range(3))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """For each query vector the ``k`` other vectors with the greatest inner product.

    Components are scaled and rounded down to integers first. ``is_query`` is a
    condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go by the smaller id. Rows without an id, null
    vectors and vectors with a null, infinite or undefined component take no
    part. Shorter vectors count as filled up with zeros. Repeated rows of a
    vector are each a candidate, but make one query.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    clean = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("values"))
             .where("vec_id is not null and forall(values, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
             .withColumn("values", F.transform("values", lambda x: F.floor(x * scale).cast("long"))))
    queries = clean.where(is_query).dropDuplicates(["vec_id"])
    sizes = clean.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    query_blocks = max(1, math.ceil(sizes["q"] / QUERY_BLOCK))
    asked = _pack(queries, query_blocks).withColumn("number", F.monotonically_increasing_id())
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.col("width").alias("query_width"),
                         F.expr("int(shiftrightunsigned(number, 33))").alias("block"))
    # Each pair of a query block and a vector block has a key of its own, so the
    # pairs are spread over all tasks.
    vector_blocks = max(1, math.ceil(sizes["n"] / VECTOR_BLOCK))
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = asked.withColumn("part", numbers(vector_blocks))
    stored = (_pack(clean, vector_blocks).withColumn("part", F.spark_partition_id() % vector_blocks)
              .withColumn("block", numbers(query_blocks)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, width: np.frombuffer(row[name], np.int64).reshape(-1, width or 1)
                queries, vectors = read("queries", row["query_width"]), read("matrix", row["width"])
                width = max(queries.shape[1], vectors.shape[1])
                fill = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                which, found, score = best_of_block(fill(queries), query_ids, fill(vectors), ids, k)
                yield pa.record_batch({"query_id": pa.array(query_ids[which]), "vec_id": pa.array(ids[found]), "score": pa.array(score)})

    found = stored.join(asked, ["block", "part"]).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
