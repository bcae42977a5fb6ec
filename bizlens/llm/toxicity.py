"""Toxic documents and their offending sentences, by multiple-instance learning."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import read, stored
from bizlens.session import ship_package

SAMPLE_ROWS = 12_000  # labelled documents that the model is fitted on, at most
MIN_DOCS = 3  # a feature seen in fewer of them says nothing
STEMS = (4, 5, 6, 7, 8)  # lengths of the word beginnings that are features
SENTENCE = re.compile(r"[^.!?\n]+").findall
WORD = re.compile(r"[^\W\d_]+").findall


def sentences(text: str | None) -> list[str]:
    """Stretches between sentence marks and line ends; a text without any is one empty sentence."""
    return SENTENCE(text or "") or [""]


def features(words: Iterable[str]) -> set[str]:
    """Lower-case words, and their beginnings, which inflected and compound forms share."""
    own = set(words)
    return own.union([f"{w[:n]}-" for w in own for n in STEMS if len(w) >= n])


def told(text: str | None, known: dict[str, float], heads: set[str]) -> tuple[int, dict[int, set[str]]]:
    """Number of sentences, and the known features of those that have any; ``heads`` are the features' first letters."""
    text = (text or "").lower()
    parts = sentences(text)
    likely = {w for w in set(WORD(text)) if w[:4] in heads}
    found = {}
    if likely:
        for k, part in enumerate(parts):
            own = features(likely.intersection(WORD(part))) & known.keys()
            if own:
                found[k] = own
    return len(parts), found


def first_letters(known: Iterable[str]) -> set[str]:
    """What words begin with that can have one of the features."""
    return {f[: min(STEMS)] for f in known}


class SentenceModel:
    """Logistic sentence scores; a document is toxic if any of its sentences is (noisy-or)."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self.heads = weights, bias, first_letters(weights)

    def sentence_scores(self, text: str | None) -> np.ndarray:
        """Probability that each sentence is toxic."""
        count, found = told(text, self.weights, self.heads)
        sums = np.full(count, self.bias)
        for k, own in found.items():
            sums[k] += sum(self.weights[f] for f in sorted(own))
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def noisy_or(sentence_scores: np.ndarray) -> float:
    """Probability that at least one sentence is toxic."""
    return float(-np.expm1(np.log1p(-sentence_scores).sum()))


def per_text(sample: DataFrame, use: Callable[[list[tuple]], pa.RecordBatch], schema: str) -> DataFrame:
    """``use`` for every batch of ``sample(text, toxic, mark)``."""
    ship_package(sample.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield use(list(zip(*(column.to_pylist() for column in batch.columns))))

    return sample.mapInArrow(run, schema)


def count_features(rows: list[tuple]) -> pa.RecordBatch:
    """How many texts have each feature, how many of those are toxic, and a checksum of which texts they are."""
    found: dict[str, list[int]] = {}
    for text, toxic, mark in rows:
        for f in features(WORD((text or "").lower())):
            own = found.setdefault(f, [0, 0, 0])
            own[0] += 1
            own[1] += toxic
            own[2] ^= mark
    counts = zip(*found.values()) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array(c, pa.int64()) for c in counts)], ["feature", "n", "bad", "texts"])


def telling_features(sample: DataFrame) -> dict[str, float]:
    """Features that toxic texts have more often than chance explains, with the log odds that they alone would give.

    A likelihood ratio test decides, stricter the more features there are.
    Of features that the very same texts have, the shortest stands for all.
    """
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return {}
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.bit_xor("texts").alias("texts")]
    counted = per_text(sample, count_features, "feature string, n long, bad long, texts long")
    counted = stored(counted.groupBy("feature").agg(*sums).where(F.col("n") >= MIN_DOCS), "features")

    def fit_of(bad: Column, n: Column) -> Column:
        """Log likelihood of ``bad`` toxic texts among ``n`` at their own rate."""
        part = lambda k: F.when(k > 0, k * F.ln(k / n)).otherwise(0.0)
        return part(bad) + part(n - bad)

    n, bad, all_n, all_bad = F.col("n"), F.col("bad"), F.lit(total), F.lit(toxic)
    gain = 2 * (fit_of(bad, n) + fit_of(all_bad - bad, all_n - n) - fit_of(all_bad, all_n))
    more = (bad * total > n * toxic) & (gain >= 2 * np.log(max(counted.count(), 2)))
    odds = F.ln((bad + 0.5) / (n - bad + 0.5)) - float(np.log((toxic + 0.5) / (total - toxic + 0.5)))
    rows = counted.where(more).select("feature", "n", "texts", odds).collect()
    shortest = {}
    for feature, n, texts, value in sorted(rows, key=lambda r: (len(r[0]), r[0])):
        shortest.setdefault((n, texts), (feature, value))
    return dict(sorted(shortest.values()))


def fit(sample: DataFrame, steps: int = 400, rate: float = 0.1, decay: float = 1e-3) -> SentenceModel:
    """Learn weights of sentence features from document labels alone: ``sample(text, toxic, mark)``, ``mark`` a hash of the text.

    The gradient of the noisy-or likelihood reaches each sentence in
    proportion to its own score, so blame settles on the sentences that set
    toxic documents apart. Weights start at the log odds of their features and
    are held near them, which makes up for documents where several offending
    words explain one another away. Texts stay in the tasks: only the telling
    features of their sentences are gathered here.
    """
    known = telling_features(sample)
    if not known:
        return SentenceModel({}, -30.0)
    place, heads = {f: k for k, f in enumerate(known)}, first_letters(known)

    def bags(rows: list[tuple]) -> pa.RecordBatch:
        found = [told(text, known, heads) for text, _, _ in rows]
        slots = [[sorted(place[f] for f in own) for own in f.values()] for _, f in found]
        plain = [count - len(f) for count, f in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()), pa.array(plain, pa.int64()), pa.array(slots, pa.list_(pa.list_(pa.int32())))],
            ["toxic", "mark", "plain", "told"],
        )

    # In a fixed order, sums of floating-point numbers do not depend on how the table is split.
    rows = sorted(per_text(sample, bags, "toxic long, mark long, plain long, told array<array<int>>").collect(), key=lambda r: (r["mark"], r["toxic"]))
    groups = [own for r in rows for own in ([], *r["told"])]  # every text's plain sentences count as one group
    counts = np.array([1 + len(r["told"]) for r in rows])
    base = np.cumsum(counts) - counts
    times = np.ones(len(groups))
    times[base] = [r["plain"] for r in rows]
    slots = np.array([k for own in groups for k in own], np.int64)
    group = np.repeat(np.arange(len(groups)), [len(own) for own in groups])
    toxic = np.array([r["toxic"] == 1 for r in rows])

    alone = np.array(list(known.values()))
    weights, first, second = np.append(alone, -6.0), np.zeros(len(alone) + 1), np.zeros(len(alone) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(group, weights[slots], len(groups)) + weights[-1], -30, 30)))
        clean = np.add.reduceat(times * np.log1p(-p), base)  # log probability that no sentence is toxic
        blame = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(-clean, 500)), 1e-9), 1.0)
        slope = times * p * np.repeat(blame, counts)
        grad = np.append(np.bincount(slots, slope[group], len(alone)), slope.sum()) / len(rows)
        grad[:-1] += decay * (weights[:-1] - alone)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(dict(zip(known, weights.tolist())), float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """One document in five, by checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SentenceModel:
    """Fit on at most ``rows`` labelled documents, those whose ids hash lowest; held-out ones are left out.

    Equal texts count once, as toxic if any of them is. Without toxic and
    harmless documents to compare, every text scores near zero.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    known = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id")
    texts = found.groupBy("text").agg(F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return fit(stored(texts.withColumn("mark", F.xxhash64("text")), "labelled"))


def score_documents(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, predicted, worst)`` for every row of ``docs(doc_id, text)``.

    ``worst`` is the text of the sentence that scores highest, NULL for
    documents that are not predicted toxic. NULL and empty texts are scored as
    one empty sentence; repeated rows each get a result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, worst = [], []
            for value in batch.column(1):
                text = value.as_py()
                own = model.sentence_scores(text)
                scores.append(noisy_or(own))
                worst.append(sentences(text)[int(own.argmax())].strip() if scores[-1] >= threshold else None)
            toxic = pa.array([int(s >= threshold) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), toxic, pa.array(worst, pa.string())],
                ["doc_id", "score", "predicted", "worst"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int, worst string")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents`` with a model learned from ``labels.toxic``."""
    docs = read(spark, sf_dir, "documents")
    scored = score_documents(docs, fit_on(docs, read(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "worst")
