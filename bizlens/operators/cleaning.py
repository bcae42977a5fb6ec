"""Cleaning operators: coercion, de-duplication, outlier capping, imputation and missing-value reports.

Each is a DataFrame-in, DataFrame-out step built from built-in expressions
and aggregates; per-key choices use ``min(struct(...))`` so they combine
map-side instead of gathering a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.operators.aggregates import attach_by_group, attach_scalar
from bizlens.operators.stats import exact_quantiles


PLAIN_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def coerce_number(c: str | Column, to: str = "double") -> Column:
    """Decimal text to a number after trimming white space; anything else, empty text and NaN become NULL.

    Type suffixes and hexadecimal forms, which a plain cast accepts, are not numbers here.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.btrim(col.cast("string"), F.lit(" \t\n\x0b\f\r"))
    casted = F.when(text.rlike(PLAIN_NUMBER), text).try_cast(to)
    if to in ("double", "float"):
        return F.when(F.isnan(casted), F.lit(None).cast(to)).otherwise(casted)
    return casted


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; numbers that do not parse become NULL, NaN becomes NULL.

    Only text is parsed: a column that has its type already just loses its NaNs.
    """

    def typed(name: str, kind: str) -> Column:
        if df.schema[name].dataType.simpleString() != kind:
            return coerce_number(name, kind)
        return F.when(~F.isnan(name), F.col(name)) if kind in ("double", "float") else F.col(name)

    return df.withColumns({c: typed(c, t) for c, t in types.items()})


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` values (ties broken by the remaining columns).

    Implemented as a ``min`` over a struct led by the ordering columns, which
    combines map-side, so a key with many rows never lands whole in one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_r"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in df.columns])


def dedup_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows identical in ``cols`` (all columns by default); NULLs compare equal."""
    return df.dropDuplicates(list(cols or df.columns))


def cap_outliers(df: DataFrame, col: str, q: float = 0.99, flag_col: str = "_was_capped", cap_col: str = "cap") -> DataFrame:
    """Values strictly above the exact ``q`` quantile become that quantile (upper tail only).

    Adds ``cap_col`` (the quantile) and ``flag_col`` (whether the row was capped).
    """
    cap = exact_quantiles(df, col, {cap_col: q}).select(cap_col)
    joined = attach_scalar(df, cap)
    above = F.col(col) > F.col(cap_col)
    return joined.withColumn(flag_col, above).withColumn(col, F.when(above, F.col(cap_col)).otherwise(F.col(col)))


def impute_by_group_ratio(
    df: DataFrame, target: str, basis: str, group: str, fallback: float, flag_col: str = "_was_missing", fallback_col: str = "_fallback"
) -> DataFrame:
    """Fill a missing ``target`` with ``basis * median(target) / median(basis)`` of its group.

    Both medians are over the group's rows where ``target`` is present. There
    must be few groups, as their ratios are sent to every task.
    Rows whose group is NULL or has no known ``target`` get ``basis * fallback``.
    Adds ``flag_col`` (was missing) and ``fallback_col`` (used the fallback).
    """
    known = df.where(F.col(group).isNotNull() & F.col(target).isNotNull())
    median = lambda c: F.percentile(F.col(c).cast("double"), 0.5)
    ratios = known.groupBy(group).agg(F.try_divide(median(target), median(basis)).alias("_ratio"))
    with_ratio = attach_by_group(df, ratios, group)
    missing = F.col(target).isNull()
    filled = (
        F.when(~missing, F.col(target))
        .when(F.col("_ratio").isNotNull(), F.col(basis) * F.col("_ratio"))
        .otherwise(F.col(basis) * F.lit(fallback))
    )
    return (
        with_ratio.withColumn(flag_col, missing)
        .withColumn(fallback_col, missing & F.col("_ratio").isNull())
        .withColumn(target, filled)
        .drop("_ratio")
    )


def null_report(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """Missing-value count for each column that has any, in column order.

    One aggregate pass counts NULLs (and NaN in floating columns) for every
    column; the one-row result is unpivoted into (column_name, null_count).
    """
    counts = []
    for f in df.schema.fields:
        miss = F.col(f"`{f.name}`").isNull()
        if nan_is_missing and f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(f"`{f.name}`")
        counts.append(F.count_if(miss).alias(f.name))
    one = df.agg(*counts)
    long = one.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")
    order = F.create_map(*[x for i, f in enumerate(df.schema.fields) for x in (F.lit(f.name), F.lit(i))])
    return (
        long.where(F.col("null_count") > 0)
        .select("column_name", F.col("null_count").cast("bigint").alias("null_count"))
        .orderBy(order[F.col("column_name")])
    )
