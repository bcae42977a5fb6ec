"""Removal of byte strings that repeat across documents, found by a hash-compared suffix sort.

Texts are kept in block files in the run's shared folder; what travels
between tasks is packed into one row per block and bucket. Every 50-byte
string is filed under the smallest hash of its short substrings, its anchor.
Equal strings have equal anchors, so they meet in one bucket, and strings
whose anchor occurs once in the corpus never travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import partitions, read, stored
from bizlens.llm.files import new_file, open_new, open_old
from bizlens.session import ship_package, work_dir

LENGTH = 50  # bytes of a repeated string
GRAM = 16  # bytes of the substrings that anchors are chosen from
BLOCK_BYTES = 4 << 20
SLICE = 1 << 20
BUCKETS = 6  # buckets per shuffle partition; a task holds one at a time
LAST = np.iinfo(np.int64).max  # rank of a document without id


# --- text blocks


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs(doc_id, text)`` as files of about 4 MB of text; returns their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, paths = [], [], 0, []

        def flush() -> None:
            paths.append(new_file(folder, ".parquet"))
            with open_new(paths[-1]) as out:
                table = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.binary())})
                pq.write_table(table, out, compression="zstd", use_dictionary=False)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    flush()
                    ids, texts, size = [], [], 0
        if ids:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return stored(texts.mapInArrow(run, "path string"), "text-blocks")


class Block:
    """One block file: its bytes end to end, and the stretches of strings that share an anchor.

    Stretch k holds the strings that start at ``first[k]`` up to before
    ``last[k]``; none crosses from one document into the next.
    """

    def __init__(self, path: str):
        with open_old(path) as source:
            table = pq.read_table(source)
        self.doc_ids = table.column("doc_id")
        self.rank = self.doc_ids.fill_null(int(LAST)).to_numpy()
        texts = table.column("text").to_pylist()
        self.text = b"".join(texts)
        self.edges = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        data, parts = np.frombuffer(self.text, np.uint8), []
        for start in range(0, max(0, len(data) - LENGTH + 1), SLICE):
            parts.append(self._stretches(data, start, min(start + SLICE, len(data) - LENGTH + 1)))
        self.first, self.last, self.anchor = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        self.doc = np.searchsorted(self.edges, self.first, "right") - 1

    def _stretches(self, data: np.ndarray, start: int, end: int) -> tuple[np.ndarray, ...]:
        least = anchors(data[start : end + LENGTH - 1])
        inside = np.ones(end - start, bool)
        for edge in self.edges[np.searchsorted(self.edges, start, "right") : np.searchsorted(self.edges, end + LENGTH)]:
            inside[max(0, edge - LENGTH + 1 - start) : max(0, edge - start)] = False
        new = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
        at = np.flatnonzero(new)
        keep = inside[at]
        return at[keep] + start, np.append(at[1:], end - start)[keep] + start, least[at[keep]]

    def string(self, k: int) -> bytes:
        """All bytes of stretch k."""
        return self.text[self.first[k] : self.last[k] + LENGTH - 1]


def eights(data: np.ndarray) -> np.ndarray:
    """For each place in ``data``, the eight bytes from there as one number; zeros follow the end."""
    raw, words = data.tobytes() + bytes(15), np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = np.frombuffer(raw, "<u8", (len(raw) - shift) // 8, shift)
        words[shift::8] = part[: len(words[shift::8])]
    return words


def anchors(data: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes in ``data``, the smallest hash of its substrings of ``GRAM`` bytes."""
    words = eights(data)
    least = words[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + words[8 : len(data) - GRAM + 9] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(29)
    span, width = LENGTH - GRAM + 1, 1
    while width < span:  # minima over windows that double, the last step overlapping
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return least


# --- which anchors occur more than once


def anchor_rows(block: Block, path: str, buckets: int) -> pa.RecordBatch:
    """Per bucket, 40 bits of every distinct anchor of a block, and whether the block has it twice."""
    distinct, times = np.unique(block.anchor, return_counts=True)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges, rows = np.searchsorted(bucket[order], np.arange(buckets + 1)), []
    short = (distinct // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :5]
    for b in np.flatnonzero(np.diff(edges)):
        own = order[edges[b] : edges[b + 1]]
        rows.append({"bucket": b, "path": path, "anchors": short[own].tobytes(), "twice": np.packbits(times[own] > 1).tobytes()})
    return pa.RecordBatch.from_pylist(rows, pa.schema({"bucket": pa.int32(), "path": pa.string(), "anchors": pa.binary(), "twice": pa.binary()}))


def mark_shared(bucket: pa.Table) -> pa.Table:
    """Bits that tell for each anchor of each block whether it occurs anywhere else."""
    packed = [np.frombuffer(x, np.uint8).reshape(-1, 5) for x in bucket.column("anchors").to_pylist()]
    wide = np.zeros((sum(map(len, packed)), 8), np.uint8)
    wide[:, :5] = np.concatenate(packed)
    _, place, times = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
    shared, bits, at = times[place] > 1, [], 0
    for own, twice in zip(packed, bucket.column("twice").to_pylist()):
        here = np.unpackbits(np.frombuffer(twice, np.uint8), count=len(own)).astype(bool)
        bits.append(np.packbits(here | shared[at : at + len(own)]).tobytes())
        at += len(own)
    return pa.table({"bucket": bucket.column("bucket"), "path": bucket.column("path"), "shared": pa.array(bits, pa.binary())})


# --- the strings that may repeat


STRINGS = {"bucket": pa.int32(), "path": pa.string(), "stretch": pa.binary(), "rank": pa.binary(), "size": pa.binary(), "text": pa.binary()}


def shared_strings(marks: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct stretches whose anchor occurs elsewhere, each with the smallest document that has it."""
    path = marks.column("path")[0].as_py()
    block = Block(path)
    distinct = np.unique(block.anchor)
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    order, shared = np.argsort(bucket, kind="stable"), np.zeros(len(distinct), bool)
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b, bits in zip(marks.column("bucket").to_pylist(), marks.column("shared").to_pylist()):
        own = order[edges[b] : edges[b + 1]]
        shared[own] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own))
    at = np.searchsorted(distinct, block.anchor)
    found: list[dict[bytes, int]] = [{} for _ in range(buckets)]
    rank = block.rank[block.doc]
    for k in np.flatnonzero(shared[at]).tolist():
        own, text = found[bucket[at[k]]], block.string(k)
        if text not in own or rank[k] < rank[own[text]]:
            own[text] = k
    rows = []
    for b, own in enumerate(found):
        if own:
            k = np.fromiter(own.values(), np.int64)
            sizes = np.fromiter(map(len, own), np.int64)
            rows.append({"bucket": b, "path": path, "stretch": k.tobytes(), "rank": rank[k].tobytes(), "size": sizes.tobytes(), "text": b"".join(own)})
    return pa.Table.from_pylist(rows, pa.schema(STRINGS))


# --- the suffix sort


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Suffixes:
    """Suffixes of many strings, compared over their first ``LENGTH`` bytes through prefix polynomial hashes."""

    def __init__(self, text: bytes, edges: np.ndarray, seed: int):
        self.data = np.frombuffer(text, np.uint8)
        draw = np.random.default_rng(seed)
        code = draw.integers(1, 1 << 63, 256, dtype=np.uint64)
        base = int(draw.integers(1 << 62, 1 << 63)) | 1
        sizes = np.diff(edges)
        self.within = np.arange(len(text)) - np.repeat(edges[:-1], sizes)  # place in the own string
        longest = int(sizes.max()) + 1
        power, self.inverse = (_powers(x, longest) for x in (base, pow(base, -1, 1 << 64)))
        self.prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(code[self.data] * power[self.within], out=self.prefix[1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that two suffixes share at their start, ``LENGTH`` at most, by binary search over hashes."""
        from_a, from_b = self.prefix[a], self.prefix[b]
        scale_a, scale_b = self.inverse[self.within[a]], self.inverse[self.within[b]]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        middle = high  # most compared suffixes are equal, so look at the whole length first
        while len(a):
            same = (self.prefix[a + middle] - from_a) * scale_a == (self.prefix[b + middle] - from_b) * scale_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            if (low >= high).all():
                break
            middle = (low + high + 1) // 2
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``ties`` is the answer for equal ones."""
        shared = self.common(a, b)
        equal, at = shared >= LENGTH, np.minimum(shared, LENGTH - 1)
        return np.where(equal, ties, self.data[a + at] < self.data[b + at])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Sort suffixes within their groups, which must lie together: a merge sort that merges all runs of a width at once."""
        starts = starts.copy()
        edge = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(edge, len(group)))
        begin, end = np.repeat(edge, size), np.repeat(edge + size, size)
        width = 1
        while width < (size.max() if len(size) else 0):
            at = np.flatnonzero(end - begin > width)
            run = (at - begin[at]) // width
            other = np.minimum(begin[at] + (run ^ 1) * width, end[at])
            low, high = other.copy(), np.minimum(other + width, end[at])
            right, open_ = run % 2 == 1, np.flatnonzero(low < high)
            while len(open_):  # place of each suffix in the neighbouring run
                middle = (low[open_] + high[open_]) // 2
                less = self.before(starts[middle], starts[at[open_]], right[open_])
                low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
                open_ = open_[low[open_] < high[open_]]
            pair = begin[at] + (run & ~1) * width
            to = pair + (at - begin[at] - run * width) + (low - other)
            starts[to] = starts[at]
            width *= 2
        return starts



def earliest(text: bytes, sizes: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes within the given distinct texts, the smallest rank of a text that has it.

    Returns the starts and those ranks. Should two different strings ever look
    equal by hash, the sort is repeated with another polynomial.
    """
    edges = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(text, np.uint8)
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + edges[owner]
    words, head = eights(data), np.zeros(len(starts), np.uint64)
    for k in (0, 17, 34, LENGTH - 8):  # a cheap key that equal strings share; only suffixes with equal keys are compared
        head = (head ^ words[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        head ^= head >> np.uint64(32)
    order = np.argsort(head, kind="stable")
    best = rank[owner]
    key = head[order]
    alike = np.zeros(len(key) + 1, bool)
    alike[1:-1] = key[1:] == key[:-1]
    order = order[alike[1:] | alike[:-1]]
    if not len(order):
        return starts, best
    place = np.full(len(data), -1)
    place[starts] = np.arange(len(starts))
    for seed in count(1):
        suffixes = Suffixes(text, edges, seed)
        ranked = suffixes.sort(starts[order], head[order])
        same = suffixes.common(ranked[1:], ranked[:-1]) >= LENGTH
        a, b = ranked[1:][same], ranked[:-1][same]
        if all((words[a + k] == words[b + k]).all() for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)):
            break
    runs = np.flatnonzero(np.append(True, ~same))
    at = place[ranked]
    least = np.minimum.reduceat(best[at], runs)
    best[at] = np.repeat(least, np.diff(np.append(runs, len(at))))
    return starts, best


def find_repeats(bucket: pa.Table) -> pa.Table:
    """For each block's stretches, a bit per string: whether a document before the stretch's own has it too."""
    known: dict[bytes, int] = {}
    rank, uses = [], []
    for ranks, sizes, text in zip(*(bucket.column(c).to_pylist() for c in ("rank", "size", "text"))):
        ranks, ends = np.frombuffer(ranks, np.int64), np.cumsum(np.frombuffer(sizes, np.int64)).tolist()
        own = []
        for value, start, end in zip(ranks.tolist(), [0, *ends], ends):
            k = known.setdefault(text[start:end], len(known))
            if k == len(rank):
                rank.append(value)
            elif value < rank[k]:
                rank[k] = value
            own.append(k)
        uses.append((np.array(own), ranks))
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    _, best = earliest(b"".join(known), sizes, np.array(rank, np.int64))
    edge = np.concatenate([[0], np.cumsum(sizes - LENGTH + 1)])
    bits = []
    for own, ranks in uses:
        counts = edge[own + 1] - edge[own]
        at = np.arange(counts.sum()) + np.repeat(edge[own] - (np.cumsum(counts) - counts), counts)
        bits.append(np.packbits(best[at] < np.repeat(ranks, counts)).tobytes())
    return pa.table({"path": bucket.column("path"), "stretch": bucket.column("stretch"), "repeats": pa.array(bits, pa.binary())})


# --- removal

KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(found: pa.Table) -> pa.Table:
    """Every document of a block without the bytes that its repeated strings cover."""
    block = Block(found.column("path")[0].as_py())
    starts = np.zeros(len(block.text) + LENGTH + 1, np.int32)  # +1 where a repeated string starts, -1 past its end
    known: dict[bytes, tuple[int, np.ndarray]] = {}
    for stretch, repeats in zip(found.column("stretch").to_pylist(), found.column("repeats").to_pylist()):
        if stretch is None:
            continue
        own = np.frombuffer(stretch, np.int64)
        counts = block.last[own] - block.first[own]
        bits = np.unpackbits(np.frombuffer(repeats, np.uint8), count=int(counts.sum()))
        for k, flags in zip(own.tolist(), np.split(bits, np.cumsum(counts)[:-1])):
            known[block.string(k)] = (block.rank[block.doc[k]], flags)
    filed = np.isin(block.anchor, block.anchor[np.concatenate([np.frombuffer(s, np.int64) for s in found.column("stretch").to_pylist() if s] or [np.zeros(0, np.int64)])])
    rank = block.rank[block.doc]
    for k in np.flatnonzero(filed).tolist():
        least, flags = known.get(block.string(k), (LAST, None))
        if flags is not None:
            starts[block.first[k] : block.last[k]] = 1 if rank[k] > least else flags
    edge = np.diff(starts[: len(block.text) + 1], prepend=0)  # runs of starts, each reaching LENGTH - 1 bytes further
    cover = np.maximum(edge, 0)
    ends = np.flatnonzero(edge < 0) + LENGTH - 1
    np.subtract.at(cover, ends[ends < len(cover)], 1)
    gone = np.cumsum(cover)[: len(block.text)] > 0
    data, rows = np.frombuffer(block.text, np.uint8), []
    for doc_id, start, end in zip(block.doc_ids.to_pylist(), block.edges[:-1], block.edges[1:]):
        own = gone[start:end]
        spans = int(np.count_nonzero(own[1:] > own[:-1])) + int(own[:1].any())
        rows.append((doc_id, int(end - start), int(own.sum()), spans, data[start:end][~own].tobytes()))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def without_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """``docs(doc_id, text)`` without bytes covered by a 50-byte string that a smaller ``doc_id`` also has.

    Strings are judged on the input. Returns each row's size, the bytes and
    spans removed, and the bytes kept. NULL texts are empty; rows that share
    an id do not remove each other's strings; rows without id come after all
    others. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tasks = partitions(spark)
    buckets = BUCKETS * tasks
    blocks = write_blocks(docs, folder)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield anchor_rows(Block(path), path, buckets)

    def strings(marks: pa.Table) -> pa.Table:
        return shared_strings(marks, buckets)

    noted = blocks.repartition(tasks).mapInArrow(note, "bucket int, path string, anchors binary, twice binary")
    marks = noted.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(mark_shared, "bucket int, path string, shared binary")
    texts = marks.repartition(tasks, "path").groupBy("path").applyInArrow(
        strings, "bucket int, path string, stretch binary, rank binary, size binary, text binary"
    )
    found = texts.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(find_repeats, "path string, stretch binary, repeats binary")
    every = found.unionByName(blocks, allowMissingColumns=True)
    return every.repartition(tasks, "path").groupBy("path").applyInArrow(remove_repeats, KEPT)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated strings of ``documents`` removed, with a digest of what stays."""
    kept = without_repeats(read(spark, sf_dir, "documents"), work_dir(spark, "repeats"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
