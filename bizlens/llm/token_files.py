"""Token-id files: one id array per file, with Elias-Fano coded document boundaries."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.common import partitions, read, stored
from bizlens.llm.files import new_file, open_new, open_old
from bizlens.llm.tokens import documents_ids, tokenizer_file
from bizlens.session import ship_package, work_dir

MAGIC = b"IDS1"
SAMPLE = 256  # every so many set bits, the select structure notes the place
READ_IDS = 1 << 20  # ids that a reader holds at once, unless one document has more


class EliasFano:
    """A non-decreasing sequence in about ``2 + log2(range / n)`` bits a value, with random access.

    Low bits are stored as they are; high bits as a bit vector in which the
    i-th set bit stands at ``high + i``. ``select`` finds it from the nearest
    noted place, so no table of full-width offsets is needed.
    """

    def __init__(self, n: int, base: int, width: int, low: bytes, high: bytes, places: bytes):
        self.n, self.base, self.width = n, base, width
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.places = np.frombuffer(places, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ``values``, which must not decrease."""
        n, base = len(values), int(values[0]) if len(values) else 0
        gaps = (values - base).astype(np.uint64)
        width = max(0, (int(gaps[-1]) // n).bit_length() - 1) if n else 0
        low = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        at = (gaps >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        bits[at] = 1
        pack = lambda b: np.packbits(b.astype(np.uint8), bitorder="little").tobytes()
        return cls(n, base, width, pack(low.ravel()), pack(bits), at[::SAMPLE].astype("<u4").tobytes())

    def parts(self) -> tuple[dict[str, int], list[bytes]]:
        """Numbers and byte strings that ``__init__`` takes back."""
        return {"n": self.n, "base": self.base, "width": self.width}, [x.tobytes() for x in (self.low, self.high, self.places)]

    def select(self, i: int) -> int:
        """Place of the i-th set bit of the high part."""
        place, left = int(self.places[i // SAMPLE]), i % SAMPLE
        byte, skip = place // 8, place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 128], bitorder="little")[skip:])
            if left < len(ones):
                return byte * 8 + skip + int(ones[left])
            left, byte, skip = left - len(ones), byte + 128, 0

    def __getitem__(self, i: int) -> int:
        start = i * self.width
        bits = np.unpackbits(self.low[start // 8 : (start + self.width) // 8 + 1], bitorder="little")
        low = sum(int(b) << k for k, b in enumerate(bits[start % 8 : start % 8 + self.width]))
        return self.base + ((self.select(i) - i) << self.width | low)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little")[: self.n * self.width].reshape(self.n, self.width)
        return self.base + (high << self.width) + low.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


# --- one file: ids, boundaries, document ids, footer


class TokenFileWriter:
    """Writes documents one after the other; boundaries follow the ids when the file is closed."""

    def __init__(self, path: str, id_bytes: int):
        self.path, self.kind, self.out = path, f"<u{id_bytes}", open_new(path)
        self.ends, self.doc_ids, self.unnamed = [0], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.out.write(ids.astype(self.kind).tobytes())
        self.ends.append(self.ends[-1] + len(ids))
        if doc_id is None:
            self.unnamed += 1  # these sort first
        else:
            self.doc_ids.append(doc_id)

    def close(self) -> tuple[int, int]:
        """Finish the file; returns its numbers of documents and ids."""
        footer = {"kind": self.kind, "unnamed": self.unnamed, "sequences": []}
        for values in (self.ends, self.doc_ids):
            numbers, parts = EliasFano.of(np.array(values, np.int64)).parts()
            footer["sequences"].append(numbers | {"sizes": [len(p) for p in parts]})
            for part in parts:
                self.out.write(part)
        tail = json.dumps(footer).encode()
        self.out.write(tail + len(tail).to_bytes(4, "little") + MAGIC)
        self.out.close()
        return len(self.ends) - 1, self.ends[-1]


class TokenFile:
    """Reads a token file: any document by its place, or all in order."""

    def __init__(self, path: str):
        self.file = open_old(path)
        size = self.file.size()
        tail = self._at(size - 8, 8)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(tail[:4], "little")
        footer = json.loads(self._at(size - 8 - length, length))
        self.kind, self.unnamed = np.dtype(footer["kind"]), footer["unnamed"]
        end, found = size - 8 - length, []
        for numbers in reversed(footer["sequences"]):
            parts = []
            for n in reversed(numbers.pop("sizes")):
                end -= n
                parts.insert(0, self._at(end, n))
            found.insert(0, EliasFano(**numbers, low=parts[0], high=parts[1], places=parts[2]))
        self.ends, self.doc_ids = found

    def _at(self, start: int, n: int) -> bytes:
        self.file.seek(start)
        return self.file.read(n)

    def __len__(self) -> int:
        return self.ends.n - 1

    def ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._at(start * self.kind.itemsize, (end - start) * self.kind.itemsize), self.kind)

    def document(self, i: int) -> np.ndarray:
        """Ids of the i-th document."""
        return self.ids(self.ends[i], self.ends[i + 1])

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of every document in order."""
        ends, names = self.ends.values(), [None] * self.unnamed + self.doc_ids.values().tolist()
        i = 0
        while i < len(self):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + READ_IDS, "right")) - 1)
            block = self.ids(int(ends[i]), int(ends[j]))
            for k in range(i, j):
                yield names[k], int(ends[k]), block[ends[k] - ends[i] : ends[k + 1] - ends[i]]
            i = j


# --- jobs

FILES = "part int, path string, docs long, ids long"
DOCS = "doc_id long, start long, ids binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_bytes: int = 2) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` in ascending ``doc_id`` order; returns ``(part, path, docs, ids)``.

    File by file, then document by document, the order is that of ``doc_id``
    (NULL first; rows that share an id stay together). ``id_bytes`` must fit
    the tokenizer's largest id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            ids = documents_ids(tokenizer, (t.as_py() for t in batch.column(1)), end_id)
            for doc_id, own in zip(batch.column(0).to_pylist(), ids):
                out = out or TokenFileWriter(new_file(folder, ".ids"), id_bytes)
                out.add(doc_id, np.frombuffer(own, "<u4"))
        if out is not None:
            n_docs, n_ids = out.close()
            row = {"part": TaskContext.get().partitionId(), "path": out.path, "docs": n_docs, "ids": n_ids}
            yield pa.RecordBatch.from_pylist([row], pa.schema({"part": pa.int32(), "path": pa.string(), "docs": pa.int64(), "ids": pa.int64()}))

    return stored(ordered.mapInArrow(run, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in ``files``; ``ids`` are little-endian 32-bit numbers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for doc_id, start, ids in TokenFile(path).documents():
                    rows.append((doc_id, first + start, ids.astype("<u4").tobytes()))
                    size += len(ids)
                    if size >= READ_IDS:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    spread = placed.select("path", "start").repartition(partitions(files.sparkSession), "path")
    return spread.mapInArrow(run, DOCS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` and report each document as read back from the files."""
    files = write_token_files(read(spark, sf_dir, "documents"), work_dir(spark, "tokens"), tokenizer_file())
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
