"""Turns raw documents into packed training sequences, stage by stage.

Every stage reads what its predecessor kept and returns documents again; the
last one returns where each piece of a document goes. ``run`` writes each
stage's result as Parquet and hands the files to the next.

The stages that filter decide by ``doc_id``: rows that share one are kept or
dropped together, and rows without one always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import matching, read, stored
from bizlens.llm.decontamination import contamination, is_contaminated
from bizlens.llm.packing import packed_documents
from bizlens.llm.personal_data import fit, redacted
from bizlens.llm.simhash import near_duplicates
from bizlens.llm.tokens import tokenizer_file
from bizlens.llm.toxicity import fit_on, score_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic sentence."""
    scored = score_documents(docs, fit_on(docs, read(spark, sf_dir, "labels")))
    toxic = stored(scored.where("predicted = 1").select("doc_id").distinct(), "toxic")
    return matching(docs, toxic, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = near_duplicates(docs, shingle_words=4, distance=4)
    others = stored(groups.where("doc_id <> component_id").select("doc_id"), "duplicates")
    return matching(docs, others, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not make up a twentieth of."""
    found = contamination(docs, read(spark, sf_dir, "benchmark"))
    hit = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id").distinct()
    return matching(docs, stored(hit, "contaminated"), "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data and secrets replaced by their kind."""
    clean = docs.withColumn("text", redacted(F.col("text"), fit(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_file(), forget=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
