"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Scan ``<sf_dir>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into a fresh folder of the shared checkpoint folder and read it back.

    Everything downstream then reads committed files, so a lost executor
    neither repeats the work nor changes rows that others have already used.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """Tasks that a shuffle is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often the expression refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_groups(items: Column) -> Column:
    """An array cut into about as many groups as each has items, in order; one empty group if it is empty.

    Spark copies the state of an aggregation over an array at every item. A
    list that grows in it thus takes time with the square of its length, which
    groups keep short.
    """

    def cut(own: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(own))), F.lit(1)).cast("int")
        last = F.greatest(F.floor((F.size(own) - 1) / width), F.lit(0)).cast("int")
        return let(width, lambda w: F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(own, k * w + 1, w)))

    return let(items, cut)


def matching(df: DataFrame, ids: DataFrame, how: str, most: int = 1 << 20) -> DataFrame:
    """Semi or anti join of ``df`` with the stored ``ids(doc_id)``; only a short list of ids is sent to all tasks."""
    short = ids.limit(most + 1).count() <= most
    return df.join(F.broadcast(ids) if short else ids, "doc_id", how)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in ``order``, without sending them through one task.

    Rows are dealt out and stored by ranges of ``order``, numbered within each
    range, and shifted by the number of rows in the ranges before it.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(partitions(spark), *order).withColumn("_range", F.spark_partition_id())
    dealt = stored(dealt, "ranges")
    before, shifts = 0, [(-1, 0)]
    for k, rows in sorted(dealt.groupBy("_range").count().collect()):
        shifts.append((k, before))
        before += rows
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    shift = F.broadcast(spark.createDataFrame(shifts, "_range int, _before long"))
    found = dealt.withColumn("_place", place).join(shift, "_range")
    return found.select(*df.columns, (F.col("_before") + F.col("_place")).alias(name))


def finite(vector: str, size: int | None = None) -> Column:
    """Whether an array column holds numbers only: not NULL or empty, no NULL, NaN or infinite entry."""
    entry = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sized = F.size(vector) == size if size is not None else F.size(vector) > 0
    return F.coalesce(F.col(vector).isNotNull() & sized & F.forall(vector, lambda x: F.coalesce(entry(x), F.lit(False))), F.lit(False))


def usual_size(df: DataFrame, vector: str) -> int:
    """The most frequent length of the finite vectors, the greater one of equally frequent lengths; 0 without any."""
    sizes = df.where(finite(vector)).groupBy(F.size(vector).alias("n")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("n")).first()
    return top["n"] if top else 0
