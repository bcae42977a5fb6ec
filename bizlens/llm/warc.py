"""WARC archives of web pages: one gzip stream per file, normalised to one gzip member per record."""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import partitions, read, stored
from bizlens.llm.files import new_file, open_new, open_old
from bizlens.session import ship_package, work_dir

GZIP = 31  # zlib's window bits for gzip headers
ARCHIVE_BYTES = 256 << 20  # uncompressed size at which a new archive begins
MIN_REVISIT_BYTES = 100  # shorter payloads are always stored
PIECE = 1 << 20

RAW = "archive string, ordinal long, page_id long, payload_bytes long, payload_digest string"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


# --- records


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _head(fields: dict[str, str | int | None]) -> bytes:
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def response(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """A response record; its block is an HTTP response that carries the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    return b"".join([_head(head), http, payload, b"\r\n\r\n"])


def revisit(fields: dict[str, str], refers_to: int, payload_bytes: int) -> bytes:
    """The record that stands for a response whose payload another record already holds."""
    head = fields | {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _name(refers_to),
        "X-Payload-Length": payload_bytes,
        "Content-Length": 0,
    }
    return _head(head) + b"\r\n\r\n"


def parse(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Split an uncompressed WARC stream into ``(fields, whole record, block)``, one record in memory at a time."""
    held, chunks = bytearray(), iter(chunks)

    def fill(n: int) -> bool:
        while len(held) < n:
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while fill(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's header")
        lines = held[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        start, size = end + 4, int(fields["Content-Length"])
        if not fill(start + size + 4):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[: start + size + 4]), bytes(held[start : start + size])
        del held[: start + size + 4]


def inflate(source) -> Iterator[bytes]:
    """Uncompressed pieces of a gzip file, whether it is one member or many."""
    unzip = zlib.decompressobj(GZIP)
    while data := source.read(PIECE):
        piece = b""
        while data or len(piece) == PIECE:  # a full piece may leave more behind
            piece = unzip.decompress(data, PIECE)
            yield piece
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(GZIP)


def deflate(record: bytes, level: int = 6) -> bytes:
    """``record`` as a gzip member of its own."""
    zipper = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return zipper.compress(record) + zipper.flush()


# --- jobs


def write_monolithic(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as crawlers often do: each archive a single gzip stream.

    Returns a row per record: archive, place in it, page, and the payload's size and SHA-256.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = new_file(folder, ".warc.gz")
                    out, zipper, ordinal, size = open_new(path), zlib.compressobj(1, zlib.DEFLATED, GZIP), 0, 0
                payload = html or b""
                digest = hashlib.sha256(payload).hexdigest()
                record = response(page_id, url, payload, digest, date)
                out.write(zipper.compress(record))
                rows.append((path, ordinal, page_id, len(payload), digest))
                ordinal, size = ordinal + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(zipper.flush())
                    out = out.close()
            yield _batch(rows, RAW)
        if out is not None:
            out.write(zipper.flush())
            out.close()

    texts = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"))
    return stored(texts.mapInArrow(run, RAW), "warc-records")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
    )


def revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Records whose payload an earlier page also has: archive, ordinal and the page that keeps the payload."""
    large = records.where(F.col("payload_bytes") >= min_bytes)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (
        large.join(first.where("n > 1 and refers_to is not null"), "payload_digest")
        .where("not page_id <=> refers_to")
        .select("archive", "ordinal", "refers_to")
    )


def normalise(records: DataFrame, folder: str) -> DataFrame:
    """Inflate each archive once and rewrite every record as its own gzip member.

    Payloads that another page keeps become revisit records. Beside each new
    archive lies an index with a line for each record: page, offset, length.
    Returns the paths ``(archive, index)``. A task holds one record of an
    archive and the list of that archive's revisits.
    """
    spark = records.sparkSession
    again = revisits(records).groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("ordinal", "refers_to"))).alias("again"))
    archives = records.select("archive").distinct().join(again, "archive", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, repeats in zip(*(c.to_pylist() for c in batch.columns)):
                kept_by = {r["ordinal"]: r["refers_to"] for r in repeats or []}
                path, offset = new_file(folder, ".warc.gz"), 0
                index = path.removesuffix(".warc.gz") + ".index"
                with open_old(archive) as source, open_new(path) as out, open_new(index) as lines:
                    for ordinal, (fields, record, block) in enumerate(parse(inflate(source))):
                        if ordinal in kept_by:
                            size = len(block) - block.index(b"\r\n\r\n") - 4
                            record = revisit(fields, kept_by[ordinal], size)
                        member = deflate(record)
                        out.write(member)
                        line = {"page": _page(fields["WARC-Record-ID"]), "offset": offset, "length": len(member)}
                        lines.write(json.dumps(line).encode() + b"\n")
                        offset += len(member)
                yield _batch([(path, index)], "archive string, index string")

    spread = archives.repartition(partitions(spark))
    return stored(spread.mapInArrow(run, "archive string, index string"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of ``archives(archive, index)``, each fetched by its offset and checked against its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                with open_old(path) as archive, open_old(index) as lines:
                    for line in lines.read().splitlines():
                        at = json.loads(line)
                        archive.seek(at["offset"])
                        rows.append(_page_row(archive.read(at["length"])))
                        if len(rows) == 10_000:
                            yield _batch(rows, PAGES)
                            rows = []
                yield _batch(rows, PAGES)

    return archives.repartition(partitions(archives.sparkSession)).mapInArrow(run, PAGES)


def _page_row(member: bytes) -> tuple:
    fields, _, block = next(parse([zlib.decompress(member, GZIP)]))
    page, digest = _page(fields["WARC-Record-ID"]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return page, int(fields["X-Payload-Length"]), digest, "revisit", _page(fields["WARC-Refers-To"])
    payload = block[block.index(b"\r\n\r\n") + 4 :]
    if hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} differs from its digest")
    return page, len(payload), digest, "response", None


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to normalised WARC archives under ``folder`` and return what the archives hold.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` keeps it; the others become revisits. NULL html is an
    empty payload. A page that occurs twice has two records, responses both
    if it is the smallest. A page without id never keeps a payload for
    others. An empty table gives no archives and no rows.
    """
    raw = write_monolithic(pages, f"{folder}/monolithic")
    return read_archives(normalise(raw, f"{folder}/records"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive ``pages`` and report each record as read back."""
    return archive_pages(read(spark, sf_dir, "pages"), work_dir(spark, "warc"))
