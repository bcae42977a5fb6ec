"""Toxicity on made-up prose with made-up insults."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import toxicity


@pytest.fixture(scope="module")
def prose():
    """400 texts, every fifth of them with an insult in a sentence of its own."""
    draw = np.random.default_rng(1)
    plain = [" ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in draw.integers(0, 60, 12)) for _ in range(1200)]
    toxic = np.arange(400) % 5 == 0
    texts = [". ".join(plain[i : i + 3]) for i in range(0, 1200, 3)]
    return [f"{t}. you {draw.choice(['grobnik', 'snarfling'])} there" if bad else t for t, bad in zip(texts, toxic)], toxic


@pytest.fixture(scope="module")
def tables(spark, prose):
    texts, toxic = prose
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, ""), (402, texts[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:300].tolist())] + [(400, 0), (401, None), (None, 1)], "doc_id long, toxic int")
    return docs, labels


def test_toxic_sentences(tables, prose):
    texts, toxic = prose
    model = toxicity.fit_on(*tables)
    scores = np.array([toxicity.noisy_or(model.sentence_scores(t)) for t in texts[300:]])
    assert ((scores >= 0.5) == toxic[300:]).mean() > 0.97
    bad = texts[300]
    assert "there" in toxicity.sentences(bad)[int(model.sentence_scores(bad).argmax())]
    assert 0 <= toxicity.noisy_or(model.sentence_scores(None)) < 0.5
    inflected = model.sentence_scores("plain words. you grobniks there")
    assert inflected[1] > 0.5 > inflected[0]


def test_scores_do_not_depend_on_partitions(tables):
    docs, labels = tables
    one, many = (toxicity.fit_on(docs.repartition(n), labels.repartition(n)) for n in (1, 7))
    assert (one.weights, one.bias) == (many.weights, many.bias)


def test_feature_counts(spark, prose):
    texts, toxic = prose
    sample = spark.createDataFrame(list(zip(texts, toxic.astype(int).tolist())), "text string, toxic long").withColumn("mark", F.xxhash64("text"))
    total, bad = Counter(), Counter()
    for text, is_toxic in zip(texts, toxic):
        words = {w.strip(".") for w in text.lower().split()}
        own = words | {w[:n] + "-" for w in words for n in range(4, 9) if len(w) >= n}
        total.update(own)
        bad.update(own if is_toxic else ())
    counted = toxicity.per_text(sample.repartition(3), toxicity.count_features, "feature string, n long, bad long, texts long")
    rows = counted.groupBy("feature").agg(F.sum("n"), F.sum("bad")).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {f: (n, bad[f]) for f, n in total.items()}
    assert {"you", "grob-", "snar-"} <= toxicity.telling_features(sample).keys()


@pytest.mark.parametrize("label", [0, 1])
def test_labels_of_one_kind(tables, label):
    docs, labels = tables
    scored = toxicity.score_documents(docs, toxicity.fit_on(docs, labels.withColumn("toxic", F.lit(label))))
    assert scored.count() == docs.count() and scored.agg(F.max("score")).first()[0] < 0.01
