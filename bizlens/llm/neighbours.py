"""Nearest vectors by inner product, searched in partitions that a classifier has learned from a neighbour graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.common import finite, read, stored, usual_size
from bizlens.operators.joins import join_spread
from bizlens.session import ship_package

SAMPLE = 8192  # vectors that partitions are learned from, at most
PARTITION = 16384  # vectors that a partition should hold: enough work for a task
LEAST_PARTS = 4
LEAST_SAMPLE = 64  # sample vectors that a partition needs to be learned
RECALL = 0.96  # share of true neighbours that routing must keep on sample vectors it was not fitted on
CHUNK = 16384  # vectors of one partition that meet in one task, per side


# --- learning partitions on the sample


def neighbour_graph(sample: np.ndarray, links: int) -> np.ndarray:
    """For each vector of the sample, the positions of those with the largest inner products."""
    links, found = min(links, len(sample) - 1), []
    for start in range(0, len(sample), 512):
        near = sample[start : start + 512] @ sample.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def halved(sample: np.ndarray, parts: int) -> np.ndarray:
    """Equal parts by halving again and again along the direction in which a part varies most."""
    part = np.zeros(len(sample), np.int64)
    while (now := part.max() + 1) < parts:
        for k in range(now):
            own = np.flatnonzero(part == k)
            centred = sample[own] - sample[own].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ axis, kind="stable")[len(own) // 2 :]]] += now
    return part


def balanced_partition(sample: np.ndarray, graph: np.ndarray, parts: int, slack: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Part of each vector, so that few links of ``graph`` cross parts and none holds over ``1 + slack`` times its share.

    Starts from equal halves; then vectors move to the part that most of
    their neighbours are in, those that gain most first, while it has room.
    """
    part, n = halved(sample, parts), len(sample)
    room = int(np.ceil(n / parts * (1 + slack)))
    ends, starts = graph.ravel(), np.repeat(np.arange(n), graph.shape[1])
    for turn in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (starts, part[ends]), 1)
        np.add.at(votes, (ends, part[starts]), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        movers = np.flatnonzero((gain > 0) & (np.arange(n) % 2 == turn % 2))  # never both ends of a link's swap at once
        movers = movers[np.lexsort((-gain[movers], best[movers]))]
        first = np.searchsorted(best[movers], best[movers])
        fits = np.arange(len(movers)) - first < (room - np.bincount(part, minlength=parts))[best[movers]]
        if not fits.any() and turn % 2:
            break
        part[movers[fits]] = best[movers[fits]]
    return part


def softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit_classifier(x: np.ndarray, wanted: np.ndarray, passes: int = 40, batch: int = 256, rate: float = 0.02) -> np.ndarray:
    """Weights of a softmax regression (bias last) towards the shares ``wanted``, by Adam."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, draw, step = np.zeros((x.shape[1], wanted.shape[1])), np.random.default_rng(7), 0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for _ in range(passes):
        order = draw.permutation(len(x))
        for rows in (order[k : k + batch] for k in range(0, len(x), batch)):
            step += 1
            slope = x[rows].T @ (softmax(x[rows] @ weights) - wanted[rows]) / len(rows)
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return weights


@dataclass
class Router:
    """Ranks partitions for a vector; ``probes`` of them are searched."""

    weights: np.ndarray
    scale: float
    probes: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first; the first one holds the vector itself."""
        scores = x * self.scale @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")


def learn(sample: np.ndarray, parts: int, links: int, recall: float = RECALL) -> Router:
    """Partition the sample's neighbour graph, teach a classifier the parts, and choose how many to search.

    The classifier learns in which parts a vector's neighbours are. Every
    fifth vector is kept from it: on those, the number of parts is the
    smallest that keeps ``recall`` of the true neighbours.
    """
    scale = 8 / max(np.sqrt(np.square(sample).sum() / max(len(sample), 1)), 1e-300)
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), scale, 1)
    graph = neighbour_graph(sample, links)
    part = balanced_partition(sample, graph, parts)
    near = np.zeros((len(sample), parts))
    np.add.at(near, (np.repeat(np.arange(len(sample)), graph.shape[1]), part[graph.ravel()]), 1 / graph.shape[1])
    near = near / 2 + np.eye(parts)[part] / 2
    held = np.arange(len(sample)) % 5 == 0
    router = Router(fit_classifier(sample[~held] * scale, near[~held]), scale, parts)
    ranked = router.ranked(sample)
    place = np.argsort(ranked, axis=1)  # place of each partition in a vector's ranking
    needed = np.take_along_axis(place[held], ranked[graph[held], 0], axis=1)
    kept = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    router.probes = int(np.argmax(kept >= recall)) + 1
    return router


# --- searching


def best_of(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of queries, ids and inner products of the ``most`` nearest vectors, ties by smaller id.

    Matrix products find who can be among them; their inner products are then
    summed row by row, so that equal vectors score alike wherever they are met.
    """
    found = []
    for start in range(0, len(queries), 256):
        near = queries[start : start + 256] @ vectors.T
        k = max(0, near.shape[1] - most)
        least = np.partition(near, k, axis=1)[:, k]
        row, col = np.nonzero(near >= (least - 1e-12 * np.abs(near).max(axis=1))[:, None])
        score = (queries[start + row] * vectors[col]).sum(axis=1)
        order = np.lexsort((ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < most
        found.append((start + row[top], ids[col[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def routed(vectors: DataFrame, router: Router, size: int) -> DataFrame:
    """``vectors(id, vector, asks)`` with their ``part``: those that ask in every partition to search, the others in their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = router.ranked(matrix(batch.column("vector"), size))
            asking = batch.column("asks").to_numpy(zero_copy_only=False)
            asks, held = np.flatnonzero(asking), np.flatnonzero(~asking)
            for rows, parts, asking in (
                (held, ranked[held, 0], False),
                (np.repeat(asks, router.probes), ranked[asks, : router.probes].ravel(), True),
            ):
                own = batch.take(pa.array(rows))
                columns = [own.column("id"), own.column("vector"), pa.array(parts), pa.array(np.full(len(rows), asking))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "part", "asks"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, vector {kind}, part long, asks boolean")


def dealt(rows: DataFrame) -> DataFrame:
    """Deal each partition out to cells in which every asking vector meets every other one once, ``CHUNK`` at most per side."""
    sizes = rows.groupBy("part").agg(F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("held"))
    chunks = lambda c: F.greatest(F.ceil(F.col(c) / CHUNK), F.lit(1)).cast("int")
    sizes = F.broadcast(sizes.select("part", chunks("asking").alias("across"), chunks("held").alias("down")))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    all_of = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell: Column = F.when(F.col("asks"), F.transform(all_of("down"), lambda d: F.struct(own("across").alias("a"), d.alias("d"))))
    cell = cell.otherwise(F.transform(all_of("across"), lambda a: F.struct(a.alias("a"), own("down").alias("d"))))
    return rows.join(sizes, "part").withColumn("cell", F.explode(cell)).select("id", "vector", "asks", "part", "cell.a", "cell.d")


def search(size: int, most: int) -> Callable[[pa.Table], pa.Table]:
    def run(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids, vectors = cell.column("id").to_numpy(), matrix(cell.column("vector"), size)
        if asks.all() or not asks.any():
            return pa.table({"asked": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        row, found, score = best_of(vectors[asks], vectors[~asks], ids[~asks], most)
        return pa.table({"asked": ids[asks][row], "id": found, "score": score})

    return run


def first_rows(df: DataFrame, keys: list[str], order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each key, with their ``place`` from 1; tasks drop the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= most)


def nearest(vectors: DataFrame, asks: Column, most: int = 20, sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """The ``most`` nearest other rows of every row for which ``asks`` holds, by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id, rank, vec_id, score``, nearest first, ties by smaller
    id. The search is approximate: every row is in one of the partitions
    learned on at most ``sample`` rows, and queries look at as many partitions
    as keep ``recall`` of the neighbours there.

    Of equal vectors, only those with the smallest ids can be among the
    nearest, and equal queries have equal answers, so each distinct vector is
    searched once, with ``most + 1`` of its rows as candidates. Vectors that
    are NULL, empty or all zero, hold NULL or non-finite entries, have another
    length than most, or have no id take no part. Of rows that share an id and
    a vector one counts. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    size = max(usual_size(vectors, "embedding"), 1)
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    useful = finite("embedding", size) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(useful).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(kind).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
    )
    rows = stored(rows.distinct(), "rows")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector")
    heads = queries.groupBy("vector").agg(F.min("query_id").alias("id")).withColumn("asks", F.lit(True))
    candidates = first_rows(rows.select("id", "vector"), ["vector"], [F.asc("id")], most + 1)
    candidates = stored(candidates, "candidates")
    heads = stored(heads, "heads")

    n = candidates.count()
    drawn = candidates.where("place = 1").orderBy(F.xxhash64("id"), "id").select("vector").limit(sample).toArrow()
    learned = matrix(drawn.column("vector"), size) if n else np.zeros((0, size))
    parts = 1  # a power of two, as parts are halved
    while (parts < LEAST_PARTS or parts * PARTITION < n) and 2 * parts * LEAST_SAMPLE <= len(learned):
        parts *= 2
    router = learn(learned, parts, most, recall)

    both = candidates.select("id", "vector", F.lit(False).alias("asks")).unionByName(heads.select("id", "vector", "asks"))
    cells = dealt(stored(routed(both, router, size), "routed"))
    found = cells.groupBy("part", "a", "d").applyInArrow(search(size, most + 1), "asked long, id long, score double")
    best = first_rows(found, ["asked"], [F.desc("score"), F.asc("id")], most + 1)
    answers = best.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found"))

    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, most)
    told = join_spread(queries, heads.join(answers, F.col("id") == F.col("asked")).select("vector", "found"), "vector", by="query_id", copies=8)
    return told.select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.id").alias("vec_id"), F.col("col.score").alias("score")
    )


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth row of ``embeddings``."""
    return nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
