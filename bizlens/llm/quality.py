"""Quality rules whose cutoffs are chosen under a guarantee on wrongly rejected good documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import let, read, stored

WINDOW = 8  # words of a repeated passage
MAX_FALSE = 0.02  # share of good documents that may be rejected, per stratum
MAX_DOUBT = 0.05  # chance that any guarantee fails

#: Rule -> a ratio of two counts, and the cutoffs it may get; a document above its cutoff is rejected.
RULES = {
    "symbols": ("n_symbols", "word_chars", [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3]),
    "lines": ("n_dup_lines", "n_lines", [0.05, 0.1, 0.2, 0.3, 0.5]),
    "repeats": ("n_repeat_words", "n_words", [0.02, 0.05, 0.1, 0.2]),
    "word length": ("word_chars", "n_words", [8.0, 10.0, 12.0, 15.0, 20.0]),
}


def repeated_words(words: Column) -> Column:
    """Words covered by windows of eight words that the text has more than once."""

    def covered(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda s: _covered(_repeated(s)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    count = let(windows, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0).cast("long")


def _repeated(pairs: Column) -> Column:
    """Places of windows whose hash a neighbour in the sorted list shares."""
    same = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
    return F.sort_array(F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))


def _covered(places: Column) -> Column:
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, p: F.struct((a["n"] + p + WINDOW - F.greatest(p, a["end"])).alias("n"), (p + WINDOW).alias("end"))
    return F.aggregate(places, start, step, lambda a: a["n"])


def measure(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, for every row of ``docs(doc_id, text, lang)``; NULL texts have no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    base = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text.alias("text"), words.alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return base.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    ).select("*", F.col("lines.n").cast("long").alias("n_lines"), F.col("lines.again").cast("long").alias("n_dup_lines")).drop("lines")


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 1, by Stirling's series at x + 7."""
    y, rise = x + 7, x
    for k in range(1, 7):
        rise = rise * (x + k)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(rise)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Chance of at most ``k`` successes in ``n`` trials, exact to double precision; 1 where ``k`` reaches the mean.

    Terms are added from the k-th downwards, as far as they can matter.
    """
    n, k = n.cast("double"), k.cast("double")
    top = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    low = F.greatest(F.lit(0), k - F.ceil(40 * F.sqrt(n * p)) - 40).cast("long")
    start = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct((a["sum"] + term).alias("sum"), term.alias("term"))

    steps = F.when(k >= 1, F.sequence(k.cast("long"), low + 1, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(top) * F.aggregate(steps, start, add, lambda a: a["sum"]))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_false: float = MAX_FALSE, max_doubt: float = MAX_DOUBT) -> DataFrame:
    """The strictest safe cutoff of every rule in every stratum: ``(stratum, cutoffs)``.

    On good documents of the labelled holdout, a cutoff is safe if so few
    rejections would be too unlikely were its true rate above the rule's
    share of ``max_false``. The doubt allowed is divided by the number of
    cutoffs tested over all strata (Bonferroni). A stratum with too few
    labels gets no cutoffs.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    tests = [
        F.struct(F.lit(name).alias("rule"), F.lit(float(c)).alias("cutoff"), (F.try_divide(part, whole) > c).alias("rejected"))
        for name, (part, whole, cutoffs) in RULES.items()
        for c in cutoffs
    ]
    counts = (
        measured.where("not base_failed").join(good, "doc_id")
        .select("stratum", F.explode(F.array(*tests)).alias("t"))
        .groupBy("stratum", "t.rule", "t.cutoff")
        .agg(F.count("*").alias("n"), F.count_if("t.rejected").alias("k"))
    )
    tested = counts.crossJoin(counts.agg(F.count("*").alias("tests")))  # one row
    safe = tested.where(binomial_tail(F.col("n"), F.col("k"), max_false / len(RULES)) <= max_doubt / F.col("tests"))
    best = safe.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs(doc_id, text, lang)``.

    ``base_failed`` documents are short or repeat themselves; of the others,
    those above a chosen cutoff of their language are not ``kept``. Repeated
    rows each get a result; documents without language are a stratum of their own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(measure(docs).withColumn("base_failed", failed), "measures")
    cutoffs = stored(choose_cutoffs(measured, labels), "cutoffs")
    above = [F.coalesce(F.try_divide(part, whole) > F.col("cutoffs")[name], F.lit(False)) for name, (part, whole, _) in RULES.items()]
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.array_contains(F.array("base_failed", *above), True))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all ``documents`` by rules calibrated on ``labels.quality``."""
    judged = judge(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
