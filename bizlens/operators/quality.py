"""Data-quality audits: declared keys, uniqueness, foreign keys, domains and checks.

``check_constraints`` turns a list of rules into one ``(table_name, rule,
violations)`` row per rule. Row-level rules on the same table (domain,
check and not-null rules) share one aggregate pass; a uniqueness rule is a
grouped count that combines map-side; a foreign key is an anti join against
the parent's distinct keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Unique:
    """Rows beyond the first for each value of ``cols`` (NULL-free keys)."""

    table: str
    cols: tuple[str, ...]
    rule: str


@dataclass(frozen=True)
class ForeignKey:
    """Rows whose non-null ``col`` is absent from ``parent.parent_col``."""

    table: str
    col: str
    parent: str
    parent_col: str
    rule: str


@dataclass(frozen=True)
class RowRule:
    """Rows for which ``violation`` is true (a NULL result counts as no violation)."""

    table: str
    violation: Column
    rule: str


def enum_rule(table: str, col: str, values: Sequence[str], rule: str) -> RowRule:
    """Rows whose value is not exactly one of ``values`` (NULL counts as a violation)."""
    c = F.col(col)
    return RowRule(table, c.isNull() | ~c.isin(*values), rule)


def not_null_rule(table: str, col: str, rule: str) -> RowRule:
    return RowRule(table, F.col(col).isNull(), rule)


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence) -> DataFrame:
    """One row per rule: ``table_name, rule, violations``, in the order given."""
    parts: list[tuple[int, DataFrame]] = []
    by_table: dict[str, list[tuple[int, RowRule]]] = {}
    for i, r in enumerate(rules):
        if isinstance(r, RowRule):
            by_table.setdefault(r.table, []).append((i, r))
        elif isinstance(r, Unique):
            groups = tables[r.table].groupBy(*r.cols).agg(F.count(F.lit(1)).alias("_n"))
            df = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))
            parts.append((i, df.select(F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule"), "violations")))
        elif isinstance(r, ForeignKey):
            child = tables[r.table].groupBy(F.col(r.col).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_k").isNotNull())
            parent = tables[r.parent].select(F.col(r.parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
            orphans = child.join(parent, "_k", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
            parts.append((i, orphans.select(F.lit(r.table).alias("table_name"), F.lit(r.rule).alias("rule"), "violations")))
        else:
            raise TypeError(f"unknown rule {r!r}")
    for table, rs in by_table.items():
        one = tables[table].agg(*[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"_r{i}") for i, r in rs])
        for i, r in rs:
            parts.append((i, one.select(F.lit(table).alias("table_name"), F.lit(r.rule).alias("rule"), F.col(f"_r{i}").alias("violations"))))
    parts.sort(key=lambda p: p[0])
    out = parts[0][1]
    for _, p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows beyond the first of each identical group; NULLs compare equal."""
    cols = list(cols or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def profile_table(df: DataFrame) -> DataFrame:
    """Row count, column count and each column's Spark type, one row per column."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    shape = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    count = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return shape.crossJoin(count).withColumn("column_count", F.lit(len(fields)).cast("int")).orderBy("position")
