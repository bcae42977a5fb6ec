"""Importance resampling against a plain count of n-grams; all texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from bizlens.llm import resampling

KIND = "doc_id long, text string, buckets string, rank int"
ODD = [None, "", " -- ", "One", "a b", "É x_y Ça", "tab\tand\nline", "same words " * 40, "İstanbul 9th\x00of MAY"]


def grams(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def texts(seed, n):
    draw = np.random.default_rng(seed)
    words = [f"w{k}" for k in range(30)] + ["Und", "naïve", "e-mail", "3.5"]
    return [" ".join(draw.choice(words, draw.integers(1, 60))) for _ in range(n)]


def expected(docs, target, percent, seed):
    bucket = lambda gram: zlib.crc32(gram.encode()) % 10_000
    s, t = (Counter(bucket(g) for x in some for g in grams(x)[1]) for some in (docs.values(), target))
    every, wanted, found = s.total(), t.total(), {}
    for i, text in docs.items():
        words, own = grams(text)
        ratio = lambda b: (t[b] + 1) * (every + 10_000) / ((s[b] + 1) * (wanted + 10_000))
        weight = sum(math.floor(1000 * math.log(ratio(bucket(g)))) for g in own)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        found[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words)
    long_enough = sorted((i for i in found if found[i][3] >= 20), key=lambda i: (-found[i][2], i))
    rank = {i: k for k, i in enumerate(long_enough[: len(long_enough) * percent // 100], 1)}
    return {i: (*v[:3], rank.get(i)) for i, v in found.items()}


@pytest.mark.parametrize("percent,seed", [(5, 42), (30, 7)])
def test_matches_plain_counting(spark, percent, seed):
    docs = dict(enumerate(texts(1, 150) + ODD, 1))
    target = texts(2, 8) + [None, "One"]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in docs.items()], KIND)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(table, wanted, percent=percent, seed=seed).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == expected(docs, target, percent, seed)


def test_repeated_rows_ties_and_missing_ids(spark):
    rows = [(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(table, table.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert [(r.n_features, r.weight, r["rank"]) for r in got if r.doc_id == 2] == [(0, 0, None)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], KIND)
    assert resampling.resample(empty, empty).collect() == []


def test_long_text_has_every_span():
    text = "Ab, " * 100_000
    words, found = resampling.features(text.encode(), resampling.span_pattern())
    assert words == 100_000 and len(found) == 3 * words - 3
    assert set(found.tolist()) == {zlib.crc32(g) % 10_000 for g in (b"ab", b"ab ab", b"ab ab ab")}
