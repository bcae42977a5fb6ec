"""Window operators.

Windows over fact rows are always partitioned. The one global running
total, :func:`cumulative_share`, is computed as a distributed prefix sum so
that no single task ever holds every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import ensure_checkpoint_dir


def share_of_total(df: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """Each row's ``value`` as a percentage of the column total (for aggregated, small inputs)."""
    return df.withColumn(name, F.try_divide(F.col(value) * 100, F.sum(value).over(Window.partitionBy())))


def period_growth(df: DataFrame, order: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Previous row's value and the percentage change; NULL on the first row or a zero base."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(value).over(w)
    return df.withColumn("prev_value", prev).withColumn(
        "growth_pct", F.try_divide((F.col(value) - F.col("prev_value")) * 100, F.nullif(F.col("prev_value"), F.lit(0)))
    )


def lag_delta(df: DataFrame, keys: Sequence[str], order: str, value: str, prev_name: str, delta_name: str) -> DataFrame:
    """Previous value of ``value`` per entity (ordered by ``order``) and the signed difference."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(prev_name, F.lag(value).over(w)).withColumn(
        delta_name, F.col(value).cast("int") - F.col(prev_name).cast("int")
    )


def rank_by(df: DataFrame, expr: Column, name: str = "rank", keys: Sequence[str] = ()) -> DataFrame:
    """Descending rank; ties share a rank and leave gaps."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(expr.desc())))


def ntile_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 4, name: str = "ntile") -> DataFrame:
    """Near-equal buckets per partition; earlier buckets take the remainder."""
    return df.withColumn(name, F.ntile(n).over(Window.partitionBy(*keys).orderBy(*order)))


def pct_of_group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "pct_of_mean") -> DataFrame:
    """Row value against its partition's mean, in percent."""
    return df.withColumn(name, F.col(value) * 100 / F.avg(value).over(Window.partitionBy(*keys)))


def ordered_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Row position within each ``keys`` group under ``order``, without a per-group task.

    Adds ``_pos`` (1-based row number), ``_group_n`` (rows in the group) and,
    when ``value`` is given, ``_cum`` (running sum including the row) and
    ``_group_total``. ``order`` must be a total order within each group and
    ``keys`` must be non-null.

    Rows are range-partitioned on ``keys`` then ``order``, so a large group
    is spread over several ranges; positions are numbered inside each range
    and shifted by the counts (and sums) of the group's earlier ranges. The
    offsets table has about one row per range and group. The range-tagged
    rows are written once to the checkpoint folder (this runs a job when the
    operator is called), so every use sees the same ranges.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    sort = [F.col(k).asc() for k in keys] + list(order)
    # Range bounds come from sampling, which can differ between two evaluations of the
    # same plan (or after a lost executor is recomputed). The numbering and the offsets
    # must agree on every row's range, so the tagged rows are checkpointed once to the
    # shared checkpoint folder and both sides read that copy.
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *sort).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    inner = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_lpos", F.row_number().over(inner))
    aggs = [F.count(F.lit(1)).alias("_rn")]
    if value is not None:
        local = local.withColumn("_lcum", F.sum(value).over(inner))
        aggs.append(F.sum(value).alias("_rs"))
    stats = local.groupBy("_range", *keys).agg(*aggs)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    cols = [
        "_range",
        *keys,
        F.coalesce(F.sum("_rn").over(earlier), F.lit(0)).alias("_pos_off"),
        F.sum("_rn").over(whole).alias("_group_n"),
    ]
    if value is not None:
        cols += [
            F.coalesce(F.sum("_rs").over(earlier), F.lit(0)).alias("_sum_off"),
            F.sum("_rs").over(whole).alias("_group_total"),
        ]
    offsets = stats.select(*cols)
    out = local.join(offsets, ["_range", *keys]).withColumn("_pos", F.col("_pos_off") + F.col("_lpos"))
    if value is not None:
        vtype = df.schema[value].dataType
        out = out.withColumn("_cum", (F.col("_sum_off") + F.col("_lcum")).cast(vtype)).withColumn(
            "_group_total", F.col("_group_total").cast(vtype)
        )
        out = out.drop("_sum_off", "_lcum")
    return out.drop("_range", "_lpos", "_pos_off")


def ntile_from_position(pos: str, group_n: str, n: int) -> Column:
    """``ntile(n)`` from a 1-based position and the group size: earlier buckets take the remainder."""
    size = F.floor(F.col(group_n) / n)
    extra = F.col(group_n) % n
    big = extra * (size + 1)
    p = F.col(pos)
    return F.when(p <= big, F.floor((p - 1) / (size + 1)) + 1).otherwise(
        extra + F.floor((p - 1 - big) / size) + 1
    ).cast("int")


def cumulative_share(df: DataFrame, key: str, value: str, buckets: int | None = None) -> DataFrame:
    """Running total of ``value``, largest first (ties by ``key``), over the grand total.

    Adds ``cum_value`` (exact running sum including the row), ``total_value``
    and ``cum_share`` (their ratio as a double). ``value`` must be non-null.
    Computed by :func:`ordered_position`, so no task holds every row.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    pos = ordered_position(df, [], order, value=value, buckets=buckets)
    return (
        pos.withColumnRenamed("_cum", "cum_value")
        .withColumnRenamed("_group_total", "total_value")
        .withColumn(
            "cum_share",
            F.when(F.col("total_value") == 0, F.lit(None)).otherwise(
                F.col("cum_value").cast("double") / F.col("total_value").cast("double")
            ),
        )
        .drop("_pos", "_group_n")
    )
