"""Near-duplicate documents by 64-bit SimHash fingerprints, compared bit-sliced."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import read, stored
from bizlens.llm.components import connected_components
from bizlens.session import ship_package

SEED = 42
BITS = 64
BUCKET = 1024  # fingerprints that a bucket holds on average
CHUNK = 16384  # fingerprints of one bucket that meet in one task at most, per side
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


# --- fingerprints


def shingle_hashes(text: bytes | None, shingle_words: int) -> np.ndarray:
    """XXH64 of every shingle, repeats included; a shorter text is one shingle, an empty one has none."""
    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    joined, span = b" ".join(words), min(shingle_words, len(words)) - 1
    spans = zip(starts, ends[span:].tolist())
    return np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes``."""
    if not len(hashes):
        return 0
    every_8th, groups = np.uint64(0x0101010101010101), np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), np.int64)  # byte, bit
    for bit in range(8):  # eight byte-wide counters in one word; 255 hashes cannot overflow them
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & every_8th, groups)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the 64 bits held in a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [majority_bits(shingle_hashes(t.as_py(), shingle_words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


# --- bit-sliced comparison


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints: row b holds bit b of every fingerprint, 64 of them to a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((-(-len(prints) // 64) * 64, BITS), np.uint8)
    padded[: len(prints)] = bits
    return np.packbits(np.ascontiguousarray(padded.T), axis=1, bitorder="little").view(np.uint64)


def _carry_save(a, b, c):
    """Full adder on whole words: the sum bits and the carry bits of three inputs."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _above(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counter exceeds ``limit``."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], ALL)
    for k in reversed(range(len(counters))):
        if limit >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def within(queries: np.ndarray, planes: np.ndarray, distance: int) -> np.ndarray:
    """For each query, a bit for every fingerprint of the block that differs in ``distance`` bits or fewer.

    The differing bits of all fingerprints are counted at once in vertical
    counters: carry-save adders take four planes at a time. A query leaves as
    soon as the whole block is further away than ``distance``.
    """
    found = np.zeros((len(queries), planes.shape[1]), np.uint64)
    asks = np.where(bit_planes_rows(queries), ALL, np.uint64(0))  # query, bit
    alive = np.arange(len(queries))
    counters = [np.zeros_like(found) for _ in range(max(2, distance.bit_length()))]
    over = np.zeros_like(found)
    for b in range(0, BITS, 4):
        x = [planes[b + i] ^ asks[alive, b + i, None] for i in range(4)]
        counters[0], twos_a = _carry_save(counters[0], x[0], x[1])
        counters[0], twos_b = _carry_save(counters[0], x[2], x[3])
        counters[1], carry = _carry_save(counters[1], twos_a, twos_b)
        for k in range(2, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if b % 8 == 4:
            out = over | _above(counters, distance)
            keep = (out != ALL).any(axis=1)
            if not keep.any():
                return found
            if keep.mean() < 0.75:
                alive, over, counters, out = alive[keep], over[keep], [c[keep] for c in counters], out[keep]
    found[alive] = ~out
    return found


def bit_planes_rows(prints: np.ndarray) -> np.ndarray:
    """Bits of each fingerprint as booleans, lowest first."""
    return np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)


def _pairs(found: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    row, word = np.nonzero(found)
    at, bit = np.nonzero(np.unpackbits(found[row, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    lane = word[at] * 64 + bit
    real = lane < n
    return row[at][real], lane[real]


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair under their smallest root; every entry of ``parent`` is and stays a root."""
    while True:
        roots_a, roots_b = parent[a], parent[b]
        differ = roots_a != roots_b
        if not differ.any():
            return
        a, b, roots_a, roots_b = a[differ], b[differ], roots_a[differ], roots_b[differ]
        np.minimum.at(parent, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def link_cell(prints: np.ndarray, left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Root of every fingerprint after linking each one at ``left`` with each near one at ``right``."""
    parent, same = np.arange(len(prints)), left is right
    for j in range(0, len(right), 4096):
        block = right[j : j + 4096]
        planes = bit_planes(prints[block])
        for i in range(0, min(len(left), j + 4096) if same else len(left), 256):
            rows = left[i : i + 256]
            q, lane = _pairs(within(prints[rows], planes, distance), len(block))
            merge(parent, rows[q], block[lane])
    return parent


# --- the operator


def bucket_masks(n: int, distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree on all bits of at least one mask.

    The 64 bits are cut into blocks; ``distance`` differing bits spoil that
    many blocks at most, so the others agree. More fingerprints need longer
    masks to keep buckets near ``BUCKET``, hence more blocks; the links found
    are the same for any choice.
    """
    wanted = max(0, math.ceil(math.log2(max(n, 1) / BUCKET)))
    blocks = distance + 1
    while blocks < BITS and (blocks - distance) * BITS // blocks < wanted and math.comb(blocks, distance) < 100:
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - distance):
        bits = [b for k in kept for b in range(edges[k], edges[k + 1])][:wanted]
        masks.append(sum(1 << b for b in bits))
    return list(dict.fromkeys(masks))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in ``distance`` bits or fewer are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are compared once. Buckets bring together all that can
    be near; a bucket with very many fingerprints is dealt to several tasks
    as pairs of chunks, and each task returns a forest, not all its pairs.

    NULL and empty texts have fingerprint zero and link like any other.
    Repeated rows each get a result. A row without ``doc_id`` gets a
    fingerprint and, where others share it, their component. Other columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    known = classes.where("node is not null")
    masks = bucket_masks(known.count(), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = known.select(
        "*", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
    ).withColumnsRenamed({"pos": "mask", "col": "bucket"})
    large = keyed.groupBy("mask", "bucket").count().where(F.col("count") > CHUNK)
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1)).cast("int")
    cells = (
        keyed.join(large, ["mask", "bucket"], "left")
        .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select("fingerprint", "node", "mask", "bucket", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    )

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        values = cell.column("fingerprint").to_numpy().view(np.uint64)
        node, chunk = cell.column("node").to_numpy(), cell.column("chunk").to_numpy()
        low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
        left = np.flatnonzero(chunk == low)
        root = link_cell(values, left, left if low == high else np.flatnonzero(chunk == high), distance)
        linked = root != np.arange(len(root))
        return pa.table({"a": node[linked], "b": node[root[linked]]})

    edges = cells.groupBy("mask", "bucket", "low", "high").applyInArrow(link, "a long, b long")
    found = connected_components(edges)
    labels = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, at most four differing bits."""
    found = near_duplicates(read(spark, sf_dir, "documents"), shingle_words=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
