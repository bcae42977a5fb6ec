"""Draws the documents of a corpus that look most like a target set, by hashed n-gram importance weights."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import numbered, read, stored
from bizlens.session import ship_package

LONGEST = 3  # words in the longest feature
BUCKETS = 10_000
SEED = 42
#: Letters a-z, digits and all bytes beyond ASCII stay, A-Z are lower-cased, everything else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def span_pattern(longest: int = LONGEST) -> regex.Pattern:
    """Matches once at every word when scanned with overlaps; its groups end the spans of 1 to ``longest`` words."""
    return regex.compile(rb"(?<![^ ])([^ ]++)" + rb"( [^ ]++)?+" * (longest - 1) + rb"(?![^ ])")


def features(text: bytes | None, spans: regex.Pattern, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its n-grams, repeats included.

    Separators are collapsed to single spaces first, so that every span of the
    scan is the n-gram itself; its CRC-32 goes on from that of the shorter one.
    """
    words, crc, found = 0, zlib.crc32, []
    for match in spans.finditer(b" ".join((text or b"").translate(WORD_BYTES).split()), overlapped=True):
        words, value = words + 1, 0
        for piece in match.groups():
            if piece is None:
                break
            value = crc(piece, value)
            found.append(value % buckets)
    return words, np.array(found, "<u2")


def hashed(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, buckets)`` of every document's whole text, the buckets as little-endian 16-bit numbers."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must fit 16 bits")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = span_pattern(longest)
        for batch in batches:
            for start in range(0, len(batch), 64):  # few rows at a time, as texts can be very long
                part = batch.slice(start, 64)
                found = [features(text.as_py(), spans, buckets) for text in part.column(1)]
                counts = pa.array([n for n, _ in found], pa.int64())
                packed = pa.array([x.tobytes() for _, x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, packed], ["doc_id", "n_words", "buckets"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, n_words long, buckets binary")


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Features in each bucket over all rows of ``found``; tasks add up their own before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = found.select("buckets").mapInArrow(run, "bucket long, n long")
    counts = [0] * buckets
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """How much more usual each bucket is in the target, as thousandths of a natural logarithm, rounded down."""
    every, wanted, n = sum(corpus), sum(target), len(corpus)
    ratio = [(t + 1) * (every + n) / ((s + 1) * (wanted + n)) for s, t in zip(corpus, target)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weighed(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the sum of the gains of a document's features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(row.as_py(), "<u2") for row in batch.column(2)]
            sums = [pa.array([f(row) for row in rows], pa.int64()) for f in (len, lambda row: int(gain[row].sum()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sums], ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def luck(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the document's id: adding it draws without replacement."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Score every document by its likeness to the texts of ``target`` and draw the best ``percent``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored. Returns per document ``doc_id, n_features, weight,
    score, rank, n_words``. ``rank`` counts the drawn documents from 1, best
    score first and ties by smaller id, and is NULL for all others. Documents
    with fewer than ``least_words`` words are scored but never drawn. NULL and
    empty texts have no features and weight 0; repeated rows are documents of
    their own; an empty target or table works. The features of each document
    are stored once, as two bytes each, and the driver sees a count per bucket.
    """
    own = stored(hashed(docs, LONGEST, buckets), "features")
    wanted = hashed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), LONGEST, buckets)
    gain = gains(bucket_counts(own, buckets), bucket_counts(wanted, buckets))
    scored = stored(weighed(own, gain).withColumn("score", F.col("weight") + luck("doc_id", seed)), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = numbered(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    both = ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
    return both.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twentieth of ``documents`` that is most like the texts of ``benchmark``, with every document's score."""
    return resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
