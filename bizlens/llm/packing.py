"""Packing documents into training sequences by a configuration linear program."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import read, stored
from bizlens.llm.tokens import documents_ids, encoder, tokenizer_file
from bizlens.operators.windows import ordered_position
from bizlens.session import ship_package

PIECES = "doc_id long, piece int, start long, length long, ids binary"
Pattern = dict[int, int]  # length -> how many pieces of it a sequence holds


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, forget: bool = False) -> DataFrame:
    """Token ids of ``docs(doc_id, text)``, each with ``end_id`` appended, as pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder.
    NULL and empty texts are a piece with the end id alone. With ``forget``,
    workers drop the words they remember after each task; that takes more time,
    but leaves the memory to other work of the same session.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            ids = documents_ids(tokenizer, (t.as_py() for t in batch.column(1)), end_id)
            for doc_id, own in zip(batch.column(0).to_pylist(), ids):
                n = len(own) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (i, j) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, k, i, j - i, own[4 * i : 4 * j]))
                size += n
                if size > 1 << 20:
                    yield _pieces(rows)
                    rows, size = [], 0
            yield _pieces(rows)
        if forget:
            encoder(tokenizer).clear()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = list(zip(*rows)) or [()] * len(kinds)
    names = ["doc_id", "piece", "start", "length", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


# --- the linear program, over at most ``capacity`` distinct lengths


def best_pattern(lengths: np.ndarray, values: np.ndarray, most: np.ndarray, capacity: int) -> Pattern:
    """The most valuable set of pieces that fits a sequence, with up to ``most`` pieces of a length.

    Knapsack by dynamic programming. A length is offered in bundles of 1, 2, 4
    and so on pieces and a remainder, which make up every number up to ``most``.
    """
    bundles = []
    for length, value, left in zip(lengths.tolist(), values.tolist(), np.minimum(most, capacity // lengths).tolist()):
        size = 1
        while left:
            size = min(size, left)
            bundles.append((length, value, size))
            left, size = left - size, 2 * size
    best, taken = np.zeros(capacity + 1), np.zeros((len(bundles), capacity + 1), bool)
    for k, (length, value, size) in enumerate(bundles):
        with_it, without = best[: capacity + 1 - size * length] + size * value, best[size * length :]
        np.greater(with_it, without, out=taken[k, size * length :])
        np.maximum(without, with_it, out=without)
    pattern, room = {}, capacity
    for k in reversed(range(len(bundles))):
        if taken[k, room]:
            length, _, size = bundles[k]
            pattern[length] = pattern.get(length, 0) + size
            room -= size * length
    return pattern


def solve(counts: Pattern, capacity: int, rate: float = 1.0, rounds: int = 400) -> list[tuple[Pattern, float]]:
    """Patterns and fractional repeats that cover ``counts``, by multiplicative weights.

    Each round prices the lengths, finds the most valuable pattern and repeats
    it until one of its lengths is covered. Covered demand lowers a length's
    weight, so later patterns turn to what is still open.
    """
    lengths = np.array(sorted(counts, reverse=True))
    demand, covered = np.array([counts[n] for n in lengths], float), np.zeros(len(lengths))
    place, found = {int(n): k for k, n in enumerate(lengths)}, []
    for _ in range(rounds):
        left = np.flatnonzero(covered < 1)
        if not len(left):
            break
        most = np.maximum(demand[left] * (1 - covered[left]) + 1e-6, 1).astype(int)
        pattern = best_pattern(lengths[left], lengths[left] * np.exp(-rate * covered[left]), most, capacity)
        at, pieces = [place[n] for n in pattern], np.array(list(pattern.values()))
        repeats = float(min(demand[at] * (1 - covered[at]) / pieces))
        covered[at] += repeats * pieces / demand[at]
        covered[at] = np.where(covered[at] > 1 - 1e-9, 1, covered[at])
        found.append((pattern, repeats))
    return found


def best_fit(counts: Pattern, capacity: int) -> list[tuple[Pattern, int]]:
    """Pack what rounding left over: longest first, each sequence filled with the longest pieces that still fit."""
    left, found = {n: c for n, c in sorted(counts.items(), reverse=True) if c}, []
    while left:
        pattern, room = {}, capacity
        for n in left:
            if n <= room and (k := min(left[n], room // n)):
                pattern[n], room = k, room - k * n
        repeats = min(left[n] // k for n, k in pattern.items())
        for n, k in pattern.items():
            left[n] -= k * repeats
        left = {n: c for n, c in left.items() if c}
        found.append((pattern, repeats))
    return found


def plan(counts: Pattern, capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns with whole repeats that hold exactly ``counts``.

    The linear program's solution is rounded down and best fit packs the rest.
    Where best fit alone needs fewer sequences, its patterns are taken.
    """
    left, found = dict(counts), []
    for pattern, repeats in solve(counts, capacity):
        whole = min(int(repeats + 1e-6), *(left[n] // k for n, k in pattern.items()))
        if whole:
            found.append((pattern, whole))
            for n, k in pattern.items():
                left[n] -= k * whole
    return min(found + best_fit(left, capacity), best_fit(counts, capacity), key=lambda p: sum(repeats for _, repeats in p))


# --- the job


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces(doc_id, piece, length, ...)``.

    The driver sees one count per length, at most ``capacity`` of them, and
    plans how many sequences hold which lengths. Pieces of a length are
    interchangeable: each takes the place in the plan that its rank among
    them names, so the assignment is spread over the data.
    """
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n > capacity for n in counts):
        raise ValueError(f"a piece is longer than {capacity}")
    step, ranks, places, base = 1 << 40, dict.fromkeys(counts, 0), [], 0
    for pattern, repeats in plan(counts, capacity):
        offset = 0
        for n, k in pattern.items():
            for _ in range(k):
                places.append((n * step + ranks[n], base, offset))
                ranks[n] += repeats
                offset += n
        base += repeats
    first, sequence, offset = np.array(sorted(places), np.int64).reshape(-1, 3).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * step + rank.to_numpy()
        at = np.searchsorted(first, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + key - first[at], "offset": offset[at]})

    ranked = ordered_position(pieces, ["length"], [F.col("doc_id"), F.col("piece")])
    placed = ranked.withColumn("place", place("length", F.col("_pos") - 1))
    return placed.select(*pieces.columns, "place.*")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, forget: bool = False) -> DataFrame:
    """Pack ``docs(doc_id, text)``: a row per piece with its place and the checksum of its ids.

    Repeated rows are packed as often as they occur; an empty table gives no
    rows. For ``forget``, see :func:`cut_documents`.
    """
    pieces = cut_documents(docs, tokenizer, capacity, forget=forget).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, capacity)


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens."""
    return packed_documents(read(spark, sf_dir, "documents"), tokenizer_file())
