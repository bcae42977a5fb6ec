"""Whitens embeddings with the principal components that a distributed Lanczos bidiagonalisation finds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import finite, read, stored, usual_size
from bizlens.session import ship_package

COMPONENTS = 32
GRID = 64  # steps of one unit that entries are rounded down to
BLOCK = 1 << 17  # entries in a stored block of vectors
LEAST = 1e-13  # variances below this share of the largest are rounding errors
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], tuple[np.ndarray, float]]


class Blocks:
    """Vectors on a grid, stored in blocks: every pass over them reads a few rows and multiplies matrices.

    On the grid, sums are whole numbers: they and the centred vectors are
    exact, however far the vectors lie from zero.
    """

    def __init__(self, vectors: DataFrame, grid: int = GRID):
        ship_package(vectors.sparkSession)
        self.size = size = usual_size(vectors, "embedding")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, BLOCK // size)
            for batch in batches:
                for part in (batch.slice(k, step) for k in range(0, len(batch), step)):
                    entries = part.column(1).flatten().to_numpy().reshape(-1, size)
                    ids = pa.array([part.column(0).to_pylist()], pa.list_(pa.int64()))
                    steps = np.floor(grid * entries).astype("<i8")
                    yield pa.RecordBatch.from_arrays([ids, pa.array([steps.tobytes()])], ["ids", "steps"])

        kept = vectors.where(finite("embedding", size)).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        self.table = stored(kept.mapInArrow(run, "ids array<long>, steps binary"), "vectors") if size else None
        totals = self.summed(lambda x: np.append(x.sum(axis=0), len(x)), size + 1, "long") if size else [0]
        self.sums, self.n = np.array(totals[:-1], np.int64), int(totals[-1])

    def summed(self, use: Callable[[np.ndarray], np.ndarray], length: int, kind: str = "double") -> np.ndarray:
        """Sum of ``use(block)``, ``length`` numbers each, over all blocks; tasks add up their own first."""
        size = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for steps in batch.column(0):
                    total = total + use(np.frombuffer(steps.as_py(), "<i8").reshape(-1, size))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(length)), pa.array(total)], ["place", "part"])

        parts = self.table.select("steps").mapInArrow(run, f"place long, part {kind}")
        found = np.zeros(length, np.int64 if kind == "long" else np.float64)
        for place, total in parts.groupBy("place").agg(F.sum("part")).collect():
            found[place] = total
        return found

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Turns a block into vectors less their mean."""
        n, sums = self.n, self.sums
        return lambda steps: (n * steps - sums) / n


def lanczos(product: Product, size: int, wanted: int, variance: float) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of a matrix X, and their right vectors as columns, by Golub-Kahan-Lanczos bidiagonalisation.

    ``product(q)`` returns X'Xq and the squared length of Xq in one pass.
    Left vectors are as long as the data, so none is stored: each is X times a
    short vector (``made``), and X' times it (``back``) is known from its own
    pass. This gives all overlaps that full reorthogonalisation takes off
    without another pass. ``variance`` is the sum of all squared singular
    values. The search ends when the wanted values are exact and what the
    vectors so far leave over could not hide a larger one. Where the search
    runs dry, as with equal singular values, it goes on from a new direction.
    """
    draw = np.random.default_rng(1)
    right, made, back = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))
    bidiagonal = np.zeros((size, size))

    def beyond(v: np.ndarray) -> np.ndarray:
        for _ in range(2):  # once more, as the first time leaves rounding errors
            v = v - right.T @ (right @ v)
        return v

    v = beyond(draw.standard_normal(size))
    v /= np.linalg.norm(v)
    for k in range(size):
        right = np.vstack([right, v])
        q = v - made.T @ (back @ v)
        pulled, square = product(q)
        alpha = np.sqrt(square) if square > LEAST * variance / size else 0.0
        made, back = np.vstack([made, q / alpha if alpha else 0 * q]), np.vstack([back, pulled / alpha if alpha else 0 * q])
        bidiagonal[k, k] = alpha
        v = beyond(back[k])
        beta = np.linalg.norm(v)
        if beta**2 <= LEAST * variance / size:
            v, beta = beyond(draw.standard_normal(size)), 0.0
        small = bidiagonal[: k + 1, : k + 1]
        left, values, turned = np.linalg.svd(small)
        if k + 1 == size:
            break
        open_ends = beta * np.abs(left[k, :wanted])
        hidden = variance - np.sum(small**2)
        if k + 1 >= wanted and (open_ends <= 1e-14 * values[0]).all() and hidden < values[wanted - 1] ** 2:
            break
        bidiagonal[k, k + 1] = beta
        v /= np.linalg.norm(v)
    return values[:wanted], right.T @ turned[:wanted].T


def whiten(vectors: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """Project vectors on their strongest principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Entries are rounded down to steps of 1/``grid``. Returns a row per vector
    and component, strongest first: ``whitened`` is the vector's place on it,
    ``explained`` the component's share of the variance, ``deviation`` the
    squared distance from the mean, times n squared, in steps (NULL beyond 64
    bits), and ``identity_error`` how far the covariances of the result are
    from those of independent measures with variance 1 at most.

    Vectors that are NULL or empty or hold NULL or non-finite entries are left
    out, and so are those of another length than most. Repeated rows count
    each. Components without variance are left out, so equal vectors, or a
    single one, give no rows, as does an empty table.
    """
    spark, blocks = vectors.sparkSession, Blocks(vectors, grid)
    n, size, sums, centred = blocks.n, blocks.size, blocks.sums, blocks.centred()
    if not n:
        return spark.createDataFrame([], WHITENED)

    def product(q: np.ndarray) -> tuple[np.ndarray, float]:
        def use(steps: np.ndarray) -> np.ndarray:
            x = centred(steps)
            along = x @ q
            return np.append(along @ x, along @ along)

        found = blocks.summed(use, size + 1)
        return found[:-1], found[-1]

    variance = blocks.summed(lambda steps: np.array([np.square(centred(steps)).sum()]), 1)[0]
    if not variance:
        return spark.createDataFrame([], WHITENED)
    values, axes = lanczos(product, size, min(components, size), variance)
    real = values**2 > LEAST * variance
    scaled, explained = axes[:, real] * np.sqrt(n) / values[real], values[real] ** 2 / variance
    k = len(explained)

    def spread(steps: np.ndarray) -> np.ndarray:
        y = centred(steps) @ scaled
        return np.append((y.T @ y).ravel(), y.sum(axis=0))

    found = blocks.summed(spread, k * k + k) / n
    means = found[k * k :]
    error = float(np.abs(found[: k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, steps in zip(batch.column(0), batch.column(1)):
                steps = np.frombuffer(steps.as_py(), "<i8").reshape(-1, size)
                rows, away = len(steps), n * steps - sums
                fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63
                every = lambda values: np.repeat(values, k)
                columns = [
                    ids.values.take(pa.array(every(np.arange(rows)))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, n)),
                    pa.array(every(np.square(away).sum(axis=1)), mask=~every(fits)),
                    pa.array((away / n @ scaled).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WHITENED.split(", ")])

    return blocks.table.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``embeddings`` on their 32 strongest principal components, whitened."""
    return whiten(read(spark, base_dir, "embeddings"))
