"""Telephone numbers without a country code and values of credentials."""

import random
import re
import time

from pyspark.sql import functions as F

from bizlens.llm import personal_data


def test_local_numbers_and_short_credentials(spark):
    # Numbers, passwords and tokens are made up for the test.
    texts = {
        "Tel. (212) 555-0100 now": "Tel. [PHONE] now",
        "ask 212-555-0101 now": "ask [PHONE] now",
        "password=hunter2, then": "password=[SECRET], then",
        "passwd: p@ss;w0rd! then": "passwd: [SECRET] then",
        '{"password": "two words"} then': '{"password": "[SECRET]"} then',
        "build 20240101abcdef ok": "build 20240101abcdef ok",
        "no secret here": "no secret here",
    }
    learned = [(100 + i, f"w +1 (212) 555-{i:04d} w build {i:08d}abcdef w") for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), *learned], "doc_id long, text string")
    found = personal_data.find_spans(docs, personal_data.fit(docs)).where("doc_id < 100")
    clean = found.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).orderBy("doc_id").collect()
    assert [r.clean for r in clean] == list(texts.values())


def plain(text):
    """Exact formats, one at a time from left to right."""
    found = []
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
        return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    for rank, (kind, (pattern, valid)) in enumerate(kinds.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_formats_match_plain_search(spark):
    draw = random.Random(3)  # texts of random marks and digits, made up for the test
    bits = ["@", ".", "-", "+", " ", "(", ")", "a", "b.c", "22", "1", "4111 1111 1111 1111", "10.0.0.1", "x@-y.z", "+49 30 1234567", "é", "\n", "999"]
    texts = ["22@-x.y", None, "", *("".join(draw.choices(bits, k=draw.randint(1, 14))) for _ in range(4000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = personal_data.find_spans(docs, None).select("doc_id", "formats", "spans").collect()
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.formats] == plain(texts[r.doc_id]), texts[r.doc_id]
        added = [s for s in r.spans if s not in r.formats]
        assert all(s in r.spans for s in r.formats) and r.spans == sorted(r.spans, key=lambda s: (s.start, s.rank))
        assert not any(a.start < b.end and b.start < a.end for a in added for b in r.formats)


def test_long_text_with_many_spans(spark):
    """Twice the text takes about twice the time: a quarter of a million characters, half of them in spans."""
    piece = "a@b.cd é password=x1 "
    docs = spark.createDataFrame([(1, piece * 12_000)], "doc_id long, text string")
    began = time.monotonic()
    found = personal_data.find_spans(docs, None)
    clean = found.select(F.size("spans").alias("n"), personal_data.redact(F.col("text"), F.col("spans")).alias("text")).first()
    assert clean.n == 24_000 and clean.text == "[EMAIL] é password=[SECRET] " * 12_000
    assert time.monotonic() - began < 30


def test_model_learns_from_every_document(spark):
    """The only examples stand in the 200 documents whose ids hash highest, of more than 20,000."""
    ids = spark.range(21_000).withColumnRenamed("id", "doc_id")
    last = F.broadcast(ids.orderBy(F.desc(F.xxhash64("doc_id"))).limit(200).withColumn("last", F.lit(True)))
    # Telephone numbers and builds are made up for the test.
    text = F.when(F.col("last"), F.format_string("w +1 (212) 555-%04d w build %08dabcdef w", F.col("doc_id") % 10_000, "doc_id"))
    docs = ids.join(last, "doc_id", "left").select("doc_id", F.coalesce(text, F.lit("plain words")).alias("text"))
    assert personal_data.fit(docs) is not None
