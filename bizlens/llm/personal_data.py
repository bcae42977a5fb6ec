"""Personal data and credentials in texts: exact formats, and spans that boosted trees select."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import in_groups, let, read, stored

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,before:string>"
PRECISION = 0.95  # share of selected spans that must be right on the calibration part

LOCAL = "[A-Za-z0-9._%+-]"
#: Kind -> pattern and a test that the text may hold a match. Matches are leftmost and do not overlap. Loops that can
#: only end one way are possessive, so long runs need neither backtracking nor a deep stack.
FORMATS = {
    "email": (rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
#: Telephone numbers without a country.
TELEPHONE = r"(?<![0-9])(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
#: Runs of letters and digits with a digit among them, and telephone numbers: most of the runs are harmless.
PROPOSALS = rf"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{10,}}+|{TELEPHONE}"
#: The name of a credential and the sign that gives it a value.
ASSIGNMENT = r"(?i:password|passwd|token|secret|api_?key)[\"']?\s{0,4}[=:]\s{0,4}"
#: Whole values of credentials: up to the closing quote, or else to the next space.
VALUES = rf"(?<={ASSIGNMENT}\")[^\"\n]+(?=\")|(?<={ASSIGNMENT}')[^'\n]+(?=')|(?<={ASSIGNMENT}[\"']?)[^\s\"']\S*(?<![,;.\"'])"
CONTEXT = 24  # characters before a proposal that its features look at


# --- formats


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    back = F.reverse(number)

    def weigh(i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(number)), weigh), F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(12, 19), luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str, kind: str, rank: int, valid) -> Column:
    """All valid matches of ``pattern`` with their places in code points, in order.

    The stretches between matches, from splitting at the same pattern, give the places.
    """

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.right(pair["gap"], F.lit(CONTEXT))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["hit"].alias("value"), before.alias("before"))
        spans = F.when(valid(pair["hit"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def placed(groups: Column) -> Column:
        length = lambda own: F.aggregate(own, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["hit"]))

        def spans(lengths: Column, own: Column, k: Column) -> Column:
            begin = F.aggregate(F.slice(lengths, F.lit(1), k), F.lit(0), lambda n, more: n + more)
            start = F.struct(begin.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            return F.aggregate(own, start, step, lambda s: s["spans"])

        return let(F.transform(groups, length), lambda lengths: F.flatten(F.transform(groups, lambda own, k: spans(lengths, own, k))))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(hits, lambda h: F.zip_with(h, F.slice(F.split(text, pattern), F.lit(1), F.size(h)), lambda x, g: F.struct(x.alias("hit"), g.alias("gap"))))
    return let(in_groups(pairs), placed)


def format_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and telephone numbers."""
    none = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(text.rlike(hint), matches(text, pattern, kind, rank, lambda v, k=kind: is_valid(k, v))).otherwise(none)
        for rank, (kind, (pattern, hint)) in enumerate(FORMATS.items())
    ]
    return F.concat(*found)


def proposals(text: Column) -> Column:
    """Candidate spans with high recall; they may overlap the exact formats."""
    none = F.array().cast(f"array<{SPAN}>")
    find = lambda pattern: matches(text, pattern, "secret", len(FORMATS), lambda v: F.lit(True))
    found = F.when(text.rlike(ASSIGNMENT), find(f"{VALUES}|{PROPOSALS}")).when(text.rlike("[0-9]"), find(PROPOSALS)).otherwise(none)
    kind = lambda s: F.when(is_telephone(s) & ~is_assigned(s), "phone").otherwise(s["kind"])
    return F.transform(found, lambda s: s.withField("kind", kind(s)))


def is_telephone(span: Column) -> Column:
    return span["value"].rlike(f"^{TELEPHONE}$")


def is_assigned(span: Column) -> Column:
    return span["before"].rlike(f"{ASSIGNMENT}[\"']?$")


# --- boosted trees


def features(span: Column) -> list[Column]:
    """Numbers that describe a span's format and what stands before it."""
    value, before = span["value"], span["before"]
    count = lambda pattern: (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))).cast("double")
    return [
        F.length(value).cast("double"),
        count("[0-9]"),
        count("[A-Z]"),
        count("[a-f]"),
        count("[g-z]"),
        F.length(F.regexp_replace(value, "[A-Za-z]+|[0-9]+", "x")).cast("double"),  # changes between letters and digits
        before.rlike("[=:\"']\\s*$").cast("double"),
        before.rlike(r"(?i)(?:pass|token|secret|key|phone|tel|card)[^.]*$").cast("double"),
    ]


def looks_secret(span: Column) -> Column:
    """Labels for learning, from a few sure signs.

    These are access-key ids, values assigned to credentials, valid card
    numbers, and telephone numbers after a country code or a word such as
    "Tel.". Other telephone numbers may be real or not: their label is NULL.
    """
    key = span["value"].rlike("^AKIA[0-9A-Z]{16}$")
    called = span["before"].rlike(r"\+[0-9]{1,3}[ .-]?$|(?i)\b(?:tele?|tele?phone|phone|fax|mobile|call)\b[^0-9A-Za-z]*$")
    sure = key | is_assigned(span) | is_valid("card", span["value"]) | (is_telephone(span) & called)
    return F.when(sure, 1.0).when(~is_telephone(span), 0.0)


class SpanModel:
    """Boosted trees as one column expression, with the score from which spans are selected."""

    def __init__(self, trees: list[tuple[float, tuple]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, span: Column) -> Column:
        """Probability that a span is a secret."""
        values = features(span)

        def walk(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            index, limit, left, right = node
            return F.when(values[index] <= limit, walk(left)).otherwise(walk(right))

        margin = sum((walk(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _nodes(node) -> tuple:
    if node.subtreeDepth() == 0:
        return (float(node.prediction()),)
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def fit(docs: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """Fit boosted trees on the proposals of all documents.

    A quarter of the proposals only calibrates: the threshold is the lowest
    score from which on ``precision`` of them are secrets. Without examples of
    both kinds there is no model, and only sure signs add spans.
    """
    found = docs.select("doc_id", F.explode(proposals(F.col("text"))).alias("span"))
    names = [f"f{k}" for k in range(8)]
    rows = found.select(
        looks_secret(F.col("span")).alias("label"),
        (F.pmod(F.xxhash64("doc_id", "span.value"), F.lit(4)) == 0).alias("held"),
        F.col("span"),
        *[f.alias(n) for f, n in zip(features(F.col("span")), names)],
    )
    rows = rows.where("label is not null")
    rows = stored(VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "held", "span", "features"), "proposals")
    if rows.where("not held").agg(F.count_distinct("label")).first()[0] < 2:
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(rows.where("not held"))
    model = SpanModel([(float(w), _nodes(t._java_obj.rootNode())) for w, t in zip(trees.treeWeights, trees.trees)], 2.0)
    score = F.floor(model.score(F.col("span")) * 100).cast("int").alias("score")
    right = total = 0
    for row in rows.where("held").groupBy(score).agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["n"]  # at most 101 rows
        if right >= precision * total:
            model.threshold = row["score"] / 100
    return model


# --- the operator


def without_overlaps(base: Column, chosen: Column) -> Column:
    """The spans of ``chosen`` that overlap none of ``base``, which is in order.

    A span looks at whole groups of ``base`` first, and into those within its reach.
    """
    reach = lambda own: F.struct(own.alias("own"), F.array_min(F.transform(own, lambda b: b["start"])).alias("start"), F.array_max(F.transform(own, lambda b: b["end"])).alias("end"))
    meets = lambda p, b: (b["start"] < p["end"]) & (p["start"] < b["end"])
    clear = lambda groups, p: ~F.exists(groups, lambda g: F.coalesce(meets(p, g), F.lit(False)) & F.exists(g["own"], lambda b: meets(p, b)))
    return let(F.transform(in_groups(base), reach), lambda groups: F.filter(chosen, lambda p: clear(groups, p)))


def spans_in(text: Column, model: SpanModel | None) -> Column:
    """Struct of ``formats``, the exact formats in a text, and ``spans``, those with the selected proposals.

    A proposal is selected if it has a sure sign or scores high enough, and
    overlaps no exact format. Spans are ordered by start, then kind. NULL and
    empty texts have none. Time grows little faster than the number of spans.
    """
    text = F.coalesce(text, F.lit(""))
    sure = lambda p: F.coalesce(looks_secret(p) == 1, F.lit(False))
    chosen = F.filter(proposals(text), lambda p: sure(p) | (model.score(p) >= model.threshold) if model else sure(p))
    merged = lambda b: let(chosen, lambda c: F.when(F.size(c) > 0, F.array_sort(F.concat(b, without_overlaps(b, c)))).otherwise(b))
    return let(F.array_sort(format_spans(text)), lambda b: F.struct(b.alias("formats"), merged(b).alias("spans")))


def find_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Add ``formats`` and ``spans`` of ``text`` to ``docs``; see :func:`spans_in`.

    Everything happens within the row: no shuffle. Repeated rows each get
    their spans; an empty table gives no rows.
    """
    found = docs.withColumn("_found", spans_in(F.col("text"), model))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("formats", "spans")}).drop("_found")


def redacted(text: Column, model: SpanModel | None) -> Column:
    """``text`` with all personal data and secrets replaced."""
    return let(spans_in(text, model), lambda found: redact(text, found["spans"]))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one.

    Cutting a piece out of a text takes time in proportion to what stands
    before it. So every group of spans first gets its own stretch of the text.
    """

    def marked(own: Column, begin: Column, stretch: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            gap = F.substring(stretch, state["at"] - begin + 1, s["start"] - state["at"])
            mark = F.concat(gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
            parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(mark))).otherwise(state["parts"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(own, start, step, lambda s: F.array_join(s["parts"], ""))

    def replaced(groups: Column) -> Column:
        end = lambda own: F.array_max(F.transform(own, lambda s: s["end"]))

        def group(ends: Column, own: Column, k: Column) -> Column:
            begin = F.coalesce(F.array_max(F.slice(ends, F.lit(1), k)), F.lit(0))
            cut = lambda at: F.substring(text, at + 1, F.greatest(F.get(ends, k) - at, F.lit(0)))
            return let(begin, lambda at: let(cut(at), lambda stretch: marked(own, at, stretch)))

        rest = lambda ends: F.substring(text, F.array_max(ends) + 1, F.length(text))
        return let(F.transform(groups, end), lambda ends: F.concat(F.array_join(F.transform(groups, lambda own, k: group(ends, own, k)), ""), rest(ends)))

    return F.when(F.size(spans) > 0, let(in_groups(spans), replaced)).otherwise(text)


def listing(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_spans(docs, fit(docs))
    counts = [count_kind(F.col("formats"), kind).alias(f"n_{kind}") for kind in FORMATS]
    digest = F.sha2(listing(F.col("formats")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listing(F.col("spans")).alias("spans"))
