"""Aggregation helpers: value counts over a domain, arg max, sorted string lists, lookups, scalars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, domain: DataFrame | None = None, name: str = "count") -> DataFrame:
    """Rows per value of ``col``; with a ``domain`` table (one column named ``col``) empty levels get 0."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    if domain is None:
        return counts
    return domain.join(counts, col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def arg_max(df: DataFrame, key: str, value: str) -> DataFrame:
    """The key with the largest value and that value (ties go to the smallest key), as one row."""
    return df.where(F.col(value).isNotNull()).orderBy(F.desc(value), F.asc(key)).limit(1).select(key, value)


def ordered_string_agg(df: DataFrame, keys: Sequence[str], col: str, sep: str = ", ") -> DataFrame:
    """Per group, the values of ``col`` sorted ascending (binary order) and joined; duplicates kept.

    The list is the result itself, so it grows with the group.
    """
    items = F.array_sort(F.collect_list(col))
    return df.groupBy(*keys).agg(F.array_join(items, sep).alias(col))


def lookup_map(df: DataFrame, key: str, mapping: Mapping, default=None, name: str = "value") -> DataFrame:
    """Map ``key`` through a literal dictionary, with a fallback for keys it does not hold."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    value = m[F.col(key)]
    return df.withColumn(name, value if default is None else F.coalesce(value, F.lit(default)))


def attach_scalar(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the columns of a one-row statistics table to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(stats))


def attach_by_group(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Attach the columns of ``stats``, one row per ``key``, to every row without moving ``df``.

    For keys with few values, such as categories: all of ``stats`` reaches
    every task as one map. Rows whose key is NULL or not in ``stats`` get NULLs.
    """
    names = [c for c in stats.columns if c != key]
    entries = F.collect_list(F.struct(F.col(key), F.struct(*names)))
    one = stats.where(F.col(key).isNotNull()).agg(F.map_from_entries(entries).alias("_stats"))
    found = attach_scalar(df, one).withColumn("_stats", F.try_element_at("_stats", F.col(key)))
    return found.select(*df.columns, *[F.col(f"_stats.{c}").alias(c) for c in names])


def safe_share(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, NULL when ``whole`` is 0."""
    return F.try_divide(part * 100, F.nullif(whole, F.lit(0)))
