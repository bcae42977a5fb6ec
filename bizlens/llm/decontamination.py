"""Benchmark passages in training documents, found with a distributed positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.common import ascii_lower, matching, read, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = ""  # stands after a document's last word; its position is the number of words


def words(text: Column) -> Column:
    """Letters, digits and all beyond ASCII, with A-Z in lower case."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``(term, doc_id, pos)`` of every occurrence of ``terms(word, term)``, written to the shared folder."""
    every = docs.select("doc_id", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit(END)))).alias("pos", "word"))
    return stored(every.join(terms, "word").select("term", "doc_id", "pos"), "postings")


def phrase_seeds(places: DataFrame, postings: DataFrame, window: int, slop: int) -> DataFrame:
    """The two rarest terms of every window of every item, with their offsets.

    ``places`` has ``(item, offset, term, length)``. Neighbouring windows with
    the same two terms share a row; ``low`` and ``high`` are the offsets they
    span. A window with terms that no document has cannot occur ``whole``; it
    takes its two terms from the others, and is left out if it lacks more than
    ``slop``.
    """
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    last = F.greatest(F.col("length") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("offset") - window + 1, F.lit(0)), F.least("offset", last))
    rarest = (
        places.join(frequency, "term")
        .withColumn("start", F.explode(starts))
        .groupBy("item", "length", "start")
        .agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("terms"))
        .withColumn("lacks", F.least("length", F.lit(window)) - F.size("terms"))
        .where((F.col("lacks") == 0) | (F.col("lacks") <= slop) & (F.size("terms") > 1))
        .withColumn("whole", F.col("lacks") == 0)
        .withColumn("a", F.col("terms")[0])
        .withColumn("b", F.coalesce(F.get("terms", F.lit(1)), "a"))
    )
    return rarest.groupBy("item", "length", "whole", "a", "b").agg(
        F.min("start").alias("low"), (F.max("start") + F.least("length", F.lit(window)) - 1).alias("high")
    )


def near_seeds(seeds: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Intersect the offset-adjusted lists of each seed's two terms.

    A row says that both terms stand in a document, at most ``slop`` places
    from where the phrase has them; ``shift`` is the phrase's place by the
    first term, and ``exact`` tells whether the second agrees, in a window that
    can occur whole.
    """
    keys = ["item", "length", "whole", "low", "high"]
    step = slop + 1
    first, second = (
        seeds.select(*keys, F.col(f"{x}.term").alias("term"), F.col(f"{x}.offset").alias("offset"))
        .join(postings, "term")
        .select(*keys, "doc_id", (F.col("pos") - F.col("offset")).alias(name))
        for x, name in (("a", "shift"), ("b", "other"))
    )
    cell = F.floor(F.col("other") / step)
    second = second.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1) if slop else F.array(cell)))
    pairs = first.withColumn("cell", F.floor(F.col("shift") / step)).join(second, [*keys, "doc_id", "cell"])
    return pairs.where(F.abs(F.col("shift") - F.col("other")) <= slop).withColumn("exact", F.col("whole") & (F.col("shift") == F.col("other")))


def exact_runs(near: DataFrame, places: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """Longest stretches of an item that stand word for word in a document: ``(doc_id, item, start, end)``.

    Around each exact seed the lists of all other terms are intersected too.
    """
    asked = (
        near.where("exact")
        .select("doc_id", "item", "shift", F.explode(F.sequence("low", "high")).alias("offset"))
        .distinct()
        .join(places, ["item", "offset"])
        .withColumn("pos", (F.col("shift") + F.col("offset")).cast("int"))
    )
    hits = matching(postings, stored(near.where("exact").select("doc_id").distinct(), "candidates"), "left_semi")
    found = asked.join(hits.distinct(), ["doc_id", "pos", "term"])
    line = Window.partitionBy("doc_id", "item", "shift").orderBy("offset")
    return (
        found.withColumn("run", F.col("offset") - F.row_number().over(line))
        .groupBy("doc_id", "item", "shift", "length", "run")
        .agg(F.min("pos").alias("start"), F.max("pos").alias("end"))
        .where(F.col("end") - F.col("start") + 1 >= F.least("length", F.lit(window)))
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 3) -> DataFrame:
    """Words of ``docs(doc_id, text)`` that lie in a passage of ``items(item_id, text)``.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item. Returns for every row: ``n_words``, ``n_hit`` (words in any
    passage), ``item_ids`` (sorted as strings) whose passages occur, and
    ``n_near`` (items of which some passage's two rarest words stand within
    ``slop`` places of the phrase).

    NULL and empty texts have no words and match nothing; items without words
    match nothing. Items that repeat an id count once. Rows that share a
    ``doc_id`` are judged together; rows without one match nothing. Empty
    tables are allowed on either side.
    """
    listed = stored(items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")), "items")
    listed = stored(listed.withColumn("item", F.monotonically_increasing_id()), "items")
    texts = listed.select("item", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    ends = docs.sparkSession.range(1).select(F.lit(END).alias("word"))
    terms = stored(texts.select("word").union(ends).distinct().withColumn("term", F.monotonically_increasing_id()), "terms")
    places = stored(texts.join(terms, "word").select("item", "offset", "term", "length"), "places")
    end = terms.where(F.col("word") == END).first()["term"]
    index = build_index(docs, terms)
    postings = index.where(F.col("term") != end)
    near = stored(near_seeds(phrase_seeds(places, postings, window, slop), postings, slop), "seeds")
    runs = stored(exact_runs(near, places, postings, window), "passages")
    hit = runs.select("doc_id", F.explode(F.sequence("start", "end")).alias("pos")).distinct()
    hit = hit.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    named = runs.join(listed.select("item", "item_id"), "item").groupBy("doc_id")
    named = named.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    close = near.groupBy("doc_id").agg(F.count_distinct("item").alias("n_near"))
    lengths = index.where(F.col("term") == end).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    return (
        lengths.join(hit, "doc_id", "left")
        .join(named, "doc_id", "left")
        .join(close, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of a document's words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``."""
    found = contamination(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "n_near",
    )
