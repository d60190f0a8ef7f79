"""Embedding whitening: uncorrelated components of unit variance.

The components are the leading eigenvectors of the vectors' covariance, found by
the Jacobi-Davidson method. The covariance itself is never built: Spark tasks hold
the vectors in blocks, and each product of the covariance with a few columns is one
pass over the blocks, centred before multiplying.

The search space starts at random. Each round takes its best approximations
(Rayleigh-Ritz) and measures their residuals. Pairs whose residual is down to the
rounding of a double are locked. For the others a correction equation, projected
off all wanted directions, is solved roughly by MINRES, all columns in the same
passes; the corrections widen the search space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.session import shared_folder

#: Added to each scaled component, so that the stored integers are positive.
OFFSET = 1_000_000
BLOCK_ROWS = 8192
#: Residuals, as a share of the greatest eigenvalue, at which a pair is final. Sums
#: over very many vectors round more; then a pair under ROUNDING is final once it
#: stops improving.
PRECISION, ROUNDING = 1e-14, 1e-11
INNER_STEPS, INNER_GOAL = 6, 0.05
#: A component with less of the greatest variance than this has none.
NO_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int, goal: float) -> np.ndarray:
    """Solve ``product(x) = right`` for each column on its own, side by side."""
    safe = lambda size: np.where(size > 0, size, 1)
    size = np.linalg.norm(right, axis=0)
    left, wanted = size.copy(), goal * size
    solution, before = np.zeros_like(right), np.zeros_like(right)
    now = right / safe(size)
    move, older_move = np.zeros_like(right), np.zeros_like(right)
    link = np.zeros_like(size)
    cosine = older_cosine = np.ones_like(size)
    sine = older_sine = np.zeros_like(size)
    for _ in range(steps):
        image = product(now)
        along = (now * image).sum(0)
        image -= along * now + link * before
        size = np.linalg.norm(image, axis=0)
        inner = cosine * along - older_cosine * sine * link
        upper, far = sine * along + older_cosine * cosine * link, older_sine * link
        pivot = safe(np.hypot(inner, size))
        move, older_move = (now - far * older_move - upper * move) / pivot, move
        older_cosine, cosine, older_sine, sine = cosine, inner / pivot, sine, size / pivot
        solution += cosine * left * move
        left = -sine * left
        before, now, link = now, image / safe(size), size
        if (np.abs(left) <= wanted).all():
            break
    return solution


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """The directions in ``columns`` that are new to the orthonormal ``others``."""
    for _ in range(2):  # once more removes what rounding left
        for known in others:
            columns = columns - known @ (known.T @ columns)
        size = np.linalg.norm(columns, axis=0)
        turned, upper = np.linalg.qr(columns / np.where(size > 0, size, 1))
        columns = turned[:, np.abs(np.diag(upper)) > 1e-10]
    return columns


def leading_eigenpairs(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix of ``width`` rows,
    falling, and their unit eigenvectors as columns. ``product`` multiplies by it."""
    count = min(count, width)
    space = orthonormal(np.random.default_rng(1).normal(size=(width, min(width, 2 * count))))
    image = product(space)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    best = np.inf
    while True:
        theta, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = count - len(values)
        top = max(theta[0], values.max(initial=0))
        residual = image[:, :wanted] - space[:, :wanted] * theta[:wanted]
        size = np.linalg.norm(residual, axis=0)
        final = size <= PRECISION * top
        if size.max() > best / 2:
            final |= size <= ROUNDING * top
        best = size.max()
        done = int(np.cumprod(final).sum())
        if len(values) + space.shape[1] >= width:  # nothing is left to search
            done = wanted
        if done:
            locked, values = np.hstack([locked, space[:, :done]]), np.append(values, theta[:done])
            space, image, theta, residual = space[:, done:], image[:, done:], theta[done:], residual[:, done:]
            wanted, best = wanted - done, np.inf
        if not wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if space.shape[1] + wanted > 4 * count:
            space, image = space[:, :2 * count], image[:, :2 * count]
        found = np.hstack([locked, space[:, :wanted]])
        off = lambda x: x - found @ (found.T @ x)
        shifted = lambda x: off(product(x) - x * theta[:wanted])
        more = orthonormal(minres(shifted, off(-residual), INNER_STEPS, INNER_GOAL), locked, space)
        if not more.shape[1]:
            more = orthonormal(np.random.default_rng(len(values)).normal(size=(width, 1)), locked, space)
        space, image = np.hstack([space, more]), np.hstack([image, product(more)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


@dataclass
class FitList:
    """Each distinct vector once, in stored blocks of rows, with their number and sums."""

    blocks: DataFrame
    tasks: int
    width: int
    rows: int
    sums: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> FitList:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for batch in batches:
                held.append(_matrix(batch["x"], width))
                rows += batch.num_rows
                if rows >= BLOCK_ROWS:
                    yield pa.record_batch({"block": pa.array([np.concatenate(held).tobytes()], pa.binary())})
                    held, rows = [], 0
            if rows:
                yield pa.record_batch({"block": pa.array([np.concatenate(held).tobytes()], pa.binary())})

        blocks = vectors.select("x").distinct().mapInArrow(pack, "block binary").checkpoint()
        tasks = blocks.rdd.getNumPartitions()
        totals = cls(blocks, tasks, width, 0, np.zeros(width))._summed(lambda x: np.append(x.sum(0), len(x)), np.int64)
        return cls(blocks, tasks, width, int(totals[-1]), totals[:-1])

    def _summed(self, work: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
        """The sum over all blocks of an array that ``work`` makes of each. Tasks
        sum their blocks, a few more tasks sum these, and the driver the rest."""
        width = self.width

        def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            found = None
            for array in arrays:
                found = array if found is None else found + array
            if found is not None:
                yield pa.record_batch({"total": pa.array([found.tobytes()], pa.binary())})

        read = lambda batches, of: (np.frombuffer(x.as_buffer(), of) for batch in batches for x in batch[0])
        each = self.blocks.mapInArrow(lambda batches: total(
            work(x.reshape(-1, width)).ravel() for x in read(batches, np.int64)), "total binary")
        few = each.repartition(math.isqrt(self.tasks) + 1).mapInArrow(
            lambda batches: total(read(batches, kind)), "total binary")
        return sum(np.frombuffer(row["total"], kind) for row in few.collect())

    def product(self, columns: np.ndarray) -> np.ndarray:
        """The covariance of the vectors times ``columns``, in one pass."""
        rows, sums = self.rows, self.sums

        def work(x: np.ndarray) -> np.ndarray:
            centred = (rows * x - sums) / rows
            return centred.T @ (centred @ columns)

        return self._summed(work).reshape(columns.shape) / rows

    def variance(self) -> float:
        """The sum of all components' variances."""
        rows, sums = self.rows, self.sums
        return float(self._summed(lambda x: np.array([(((rows * x - sums) / rows) ** 2).sum()]))[0]) / rows


def whiten(vectors: DataFrame, components: int = 16, scale: float = 64, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates on the leading components, scaled to unit variance.

    Vectors are scaled and rounded down to integers first. The components are
    fitted on each distinct vector once, so copies don't pull them. Returns one
    row per vector and component: ``vec_id``, ``component`` from 1 by falling
    variance, ``n`` (fitted vectors), ``deviation`` (the exact sum of squares of n
    times the vector less the sums), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity).

    Null vectors and vectors with a null, infinite or undefined entry take no part.
    Shorter vectors count as filled up with zeros. Repeated rows are each returned.
    A component without variance has null ``whitened``. No vectors give no rows.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    id_kind = vectors.schema[id_col].dataType.simpleString()
    clean = (vectors.select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: c.cast("double")).alias("x"))
             .where("x is not null and forall(x, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
             .withColumn("x", F.transform("x", lambda c: F.floor(c * scale).cast("long") + OFFSET)))
    schema = (f"vec_id {id_kind}, component int, n long, high long, middle long, low long, whitened double, "
              "explained double, identity_error double")
    width = clean.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return _with_deviation(spark.createDataFrame([], schema))
    clean = clean.withColumn("x", F.concat("x", F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("x"))))
    fit = FitList.of(clean, width)
    values, directions = leading_eigenpairs(fit.product, width, components)
    varied = values > NO_VARIANCE * values[0]
    scaled = np.where(varied, directions / np.sqrt(np.where(varied, values, 1)), np.nan)
    error = None
    explained = np.zeros(len(values))
    if varied.any():
        kept = scaled[:, varied]
        error = float(np.abs(kept.T @ fit.product(kept) - np.eye(kept.shape[1])).max())
        explained = np.maximum(values, 0) / fit.variance()
    rows, sums, count = fit.rows, fit.sums, len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = rows * _matrix(batch["x"], width) - sums
            upper, lower = gap >> 24, gap & 0xFFFFFF  # in halves, as the squares can exceed 64 bits
            parts = {"high": upper * upper, "middle": upper * lower, "low": lower * lower}
            each = np.repeat(np.arange(batch.num_rows), count)
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, count + 1), batch.num_rows), pa.int32()),
                "n": pa.array(np.full(len(each), rows)), **{name: pa.array(part.sum(1)[each]) for name, part in parts.items()},
                "whitened": pa.array((gap / rows @ scaled).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(explained, batch.num_rows)),
                "identity_error": pa.array([error] * len(each), pa.float64())})

    return _with_deviation(clean.mapInArrow(project, schema))


def _with_deviation(halves: DataFrame) -> DataFrame:
    whole = F.expr("cast(high as decimal(19, 0)) * 281474976710656 + cast(middle as decimal(19, 0)) * 33554432 + low")
    return halves.select("vec_id", "component", "n", whole.cast("decimal(38, 0)").alias("deviation"), "whitened", "explained",
                         "identity_error")
