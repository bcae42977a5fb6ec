"""Corpus operators against brute force, on small rows made up for the tests, odd ones included."""

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bizlens.llm import components, decontamination, packing, personal_data, quality, simhash, suffixes, token_files, toxicity, warc
from bizlens.llm.tokens import Encoder, tokenizer_file
from bizlens.session import work_dir

DOCS = "doc_id long, text string, lang string, path string"


def corpus(seed=3, n=60):
    """Random sentences with copies, near copies, empty, NULL and very long texts."""
    draw = np.random.default_rng(seed)
    words = [f"w{k:02d}" for k in range(40)] + ["Éa", "THE", "naïve"]
    texts = [" ".join(draw.choice(words, draw.integers(1, 90))) + "." for _ in range(n)]
    texts[5] = texts[2]
    texts[7] = texts[3] + " w01"
    texts[9] = texts[4][:-30] + "\n" + texts[6][5:]
    texts[10:15] = [None, "", "   ", "!!", "a"]
    texts[20] = "\n".join(texts[30:50]) * 8
    texts[21] = "same words again " * 40
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark):
    # The column "path" clashes with names that operators use inside.
    return spark.createDataFrame([(i, t, "en", "x") for i, t in corpus()], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in corpus()}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == group


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_bit_sliced_distances(distance):
    draw = np.random.default_rng(distance)
    prints = draw.integers(0, 1 << 63, 150, dtype=np.uint64)
    prints[75:] = prints[:75] ^ (np.uint64(1) << draw.integers(0, 64, 75, dtype=np.uint64)) ^ np.uint64(0b10110)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    rows, lanes = simhash._pairs(simhash.within(prints, simhash.bit_planes(prints), distance), len(prints))
    assert set(zip(rows.tolist(), lanes.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))
    for n in (1, 10**6, 10**10):  # any pair within the distance agrees on some mask
        masks = simhash.bucket_masks(n, distance)
        assert all(any((int(prints[i]) ^ int(prints[j])) & m == 0 for m in masks) for i, j in zip(*np.nonzero(near)))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5), (None, 7)], "a long, b long")
    got = dict(map(tuple, components.connected_components(edges).collect()))
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}


def test_archives_round_trip(spark):
    big = "<p>" + "x" * 200
    rows = [(4, "u", big), (2, None, big), (3, "u\r\nBad: 1", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é" * 3000000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(pages, work_dir(spark, "t")).collect()}
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert got == {
        i: (len((t or "").encode()), digest(t), "revisit" if i == 4 else "response", 2 if i == 4 else None) for i, _, t in rows
    }


def test_repeated_strings(spark, docs):
    seen, want = set(), {}
    for i, text in corpus():
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {j for k, s in enumerate(strings) if s in seen for j in range(k, k + 50)}
        seen.update(strings)
        want[i] = (len(data), len(gone), len([j for j in gone if j - 1 not in gone]), bytes(b for j, b in enumerate(data) if j not in gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.without_repeats(docs, work_dir(spark, "t")).collect()}
    assert got == want


def test_encoder_equals_the_tokenizer():
    encode = Encoder(tokenizer_file())
    odd = ["a  b", "a\n\n\nb", "it's 12,5 km!", " x", "x ", "\n", "a\tb", "<|endoftext|> x", "naïve, Éa.\nOh", "a b", "ß… don't"]
    for text in [*odd, *(t for _, t in corpus() if t)]:
        assert encode.encode(text) == encode.whole(text), text


def test_token_files_and_packing(spark, docs):
    encode = Encoder(tokenizer_file())
    ids = {i: encode.encode(t) + bytes(4) for i, t in corpus()}
    files = token_files.write_token_files(docs, work_dir(spark, "t"), tokenizer_file())
    start = 0
    for row in sorted(token_files.read_token_files(files).collect()):
        assert (row.start, bytes(row.ids)) == (start, ids[row.doc_id])
        start += len(row.ids) // 4
    placed = packing.packed_documents(docs, tokenizer_file(), 256).collect()
    whole, filled = dict.fromkeys(ids, 0), {}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]
        assert r.start == whole[r.doc_id] and r.length <= 256 and zlib.crc32(part) == r.ids_crc32
        whole[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert whole == {i: len(x) // 4 for i, x in ids.items()}
    assert all(sum(n for _, n in sorted(p)[:k]) == o for p in filled.values() for k, (o, _) in enumerate(sorted(p)))
    assert len(filled) <= -(-sum(whole.values()) // 256) + 1


@pytest.mark.parametrize("counts", [{100: 1000}, {100: 1003, 700: 400, 1300: 400}, {1500: 1000} | {n: 10 for n in range(100, 400)}])
def test_sequences_are_full(counts):
    found, packed = packing.plan(counts, 2000), dict.fromkeys(counts, 0)
    for pattern, repeats in found:
        assert sum(n * k for n, k in pattern.items()) <= 2000
        for n, k in pattern.items():
            packed[n] += k * repeats
    least = -(-sum(n * k for n, k in counts.items()) // 2000)
    assert packed == counts and sum(repeats for _, repeats in found) <= least * 1.01


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 900, 10**9], list(range(0, 90000, 7))])
def test_elias_fano(values):
    coded = token_files.EliasFano.of(np.array(values, np.int64))
    assert coded.values().tolist() == values and [coded[i] for i in range(0, len(values), 11)] == values[::11]


def test_benchmark_passages(spark, docs):
    texts = dict(corpus())
    own = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("b1", texts[4][10:160]), ("b2", "w01 w02"), ("b3", "naïve"), ("b4", None), ("b5", texts[20]), ("b6", "absent words")]
    want = {}
    for i, text in texts.items():
        words, hit, found = own(text), set(), set()
        for name, item in items:
            phrase = own(item)
            size = min(13, len(phrase))
            windows = {tuple(phrase[k : k + size]) for k in range(len(phrase) - size + 1)} if phrase else set()
            at = [k for k in range(len(words) - size + 1) if size and tuple(words[k : k + size]) in windows]
            hit.update(j for k in at for j in range(k, k + size))
            found.update([name] * bool(at))
        want[i] = (len(words), len(hit), sorted(found))
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == want


def test_quality_measures_and_guarantee(spark, docs):
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = {}
        for k in range(len(words) - 7):
            grams.setdefault(tuple(words[k : k + 8]), []).append(k)
        again = {j for at in grams.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    cases = [(20, 0), (50, 1), (3000, 4), (100, 90)]
    tails = spark.createDataFrame(cases, "n long, k long").select(quality.binomial_tail(F.col("n"), F.col("k"), 0.05)).collect()
    from math import comb

    for (n, k), (tail,) in zip(cases, tails):
        exact = sum(comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)) if k < n * 0.05 else 1.0
        assert tail == pytest.approx(exact, rel=1e-8)


def test_personal_data_formats(spark):
    # Invented addresses and numbers; the card numbers are the usual test ones.
    text = "é a@b.c_x@y.zz, 10.0.0.256 1.2.3.4.5; 4111 1111 1111 1111 / 4111111111111112 +1 (212) 555-0100."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "7" * 20000)], "doc_id long, text string")
    found = personal_data.find_spans(rows, None)
    got = {r.doc_id: r for r in found.select("doc_id", "spans", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert [text[s.start : s.end] for s in got[1].spans] == ["a@b.c", "_x@y.zz", "1.2.3.4", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    assert got[1].clean == "é [EMAIL][EMAIL], 10.0.0.256 [IP].5; [CARD] / 4111111111111112 [PHONE]."
    assert got[2].spans == got[3].spans == got[4].spans == []


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        simhash.near_duplicates(nothing),
        warc.archive_pages(pages, work_dir(spark, "t")),
        decontamination.contamination(nothing, items),
        quality.judge(nothing, labels),
        suffixes.without_repeats(nothing, work_dir(spark, "t")),
        personal_data.find_spans(nothing, personal_data.fit(nothing)),
        token_files.read_token_files(token_files.write_token_files(nothing, work_dir(spark, "t"), tokenizer_file())),
        toxicity.score_documents(nothing, toxicity.fit_on(nothing, labels)),
        packing.packed_documents(nothing, tokenizer_file()),
    ]
    assert [df.count() for df in results] == [0] * len(results)
