"""Statistics operators: exact quantiles, correlation and least squares, t-test, histogram, box plot.

All of them are aggregations that combine map-side. Exact quantiles are
computed from value counts and distributed running counts, so no task ever
holds all of a group's values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.aggregates import attach_by_group
from bizlens.operators.windows import ordered_position


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation between neighbouring order statistics, in NumPy's two-sided form."""
    d = hi - lo
    return F.when(t >= 0.5, hi - d * (F.lit(1.0) - t)).otherwise(lo + d * t)


def exact_quantiles(df: DataFrame, col: str, qs: Mapping[str, float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``col`` with linear interpolation at position ``q * (n - 1)``.

    Returns one row per ``keys`` group with a column per entry of ``qs`` and
    ``n`` (non-null values); missing values are skipped. Uses Spark's exact
    ``percentile`` aggregate, whose buffer is a count per distinct value and
    combines map-side: memory per group is bounded by the number of distinct
    values, which suits measures on a fixed grid (money in cents, rounded
    percentages, whole units). For continuous measures use
    :func:`exact_quantiles_distributed`.
    """
    names = list(qs)
    g = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col(col).cast("double"), [float(qs[k]) for k in names]).alias("_q"),
    )
    return g.select(*keys, F.col("n").cast("bigint").alias("n"), *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def exact_quantiles_distributed(
    df: DataFrame, col: str, qs: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles like :func:`exact_quantiles`, without holding a group's distinct values in one task.

    The work is a count per distinct value, a distributed running count over
    the sorted values, and a conditional minimum that picks the two order
    statistics around each position.
    """
    keys = list(keys)
    vals = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    pos = ordered_position(vals, keys, [F.col(col).asc()], value="_c")
    first = F.col("_cum") - F.col("_c")
    aggs = [F.max("_group_total").alias("n")]
    for name, q in qs.items():
        r = F.lit(float(q)) * (F.col("_group_total") - 1)
        lo_i, hi_i = F.floor(r), F.ceil(r)
        aggs += [
            F.min(F.when((first <= lo_i) & (lo_i < F.col("_cum")), F.col(col))).alias(f"_{name}_lo"),
            F.min(F.when((first <= hi_i) & (hi_i < F.col("_cum")), F.col(col))).alias(f"_{name}_hi"),
            F.max(r - lo_i).alias(f"_{name}_t"),
        ]
    g = pos.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("n").cast("bigint").alias("n")]
    for name in qs:
        lo, hi, t = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_t")
        out.append(_lerp(lo, hi, t).alias(name))
    return g.select(*out)


def exact_quantiles_bracketed(
    df: DataFrame, col: str, qs: Mapping[str, float], keys: Sequence[str] = (), k: int = 1024, margin: float = 0.02
) -> DataFrame:
    """Exact quantiles like :func:`exact_quantiles` in two scans of ``df``, without sorting all of it.

    The first scan builds a KLL sketch per group, which brackets each quantile
    by the values at ``margin`` below and above it. The second counts what
    lies below each bracket and every distinct value inside; only these few
    are put in order. With ``k`` = 1024, a sketch errs by about 0.2% of the
    ranks, so the default margin holds; should it ever not, the job ends with
    an error instead of a wrong quantile. There must be few groups, as their
    brackets are sent to every task; the rows themselves are not shuffled.
    """
    keys, value = list(keys), F.col(col).cast("double")
    rows = df.where(F.col(col).isNotNull()).select(*keys, value.alias("_v"))
    sketched = rows.groupBy(*keys).agg(F.kll_sketch_agg_double("_v", F.lit(k)).alias("_s"), F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))

    def edge(name: str, q: float) -> Column:
        place = F.lit(float(q)) * (F.col("n") - 1)
        few = F.col("n") < 8 / margin  # one rank more or less matters here; all values are counted
        at = lambda share: F.kll_sketch_get_quantile_double("_s", F.lit(share))
        low = F.col("_min") if q <= margin else F.when(few, F.col("_min")).otherwise(at(q - margin))
        high = F.col("_max") if q >= 1 - margin else F.when(few, F.col("_max")).otherwise(at(q + margin))
        return F.struct(F.lit(name).alias("name"), low.alias("low"), high.alias("high"), place.alias("place"))

    edges = [edge(name, q) for name, q in qs.items()]
    brackets = sketched.select(*keys, "n", F.array(*edges).alias("_edges"))
    joined = rows.join(F.broadcast(brackets), keys) if keys else rows.crossJoin(F.broadcast(brackets))
    # A value below its bracket counts as NULL, which sorts first; values above are not needed.
    seen = joined.select(*keys, "n", "_v", F.inline("_edges")).where(F.col("_v") <= F.col("high"))
    counts = seen.groupBy(*keys, "n", "name", "place", F.when(F.col("_v") >= F.col("low"), F.col("_v")).alias("value")).count()
    upto = F.sum("count").over(Window.partitionBy(*keys, "name").orderBy(F.asc_nulls_first("value")))
    counts = counts.withColumn("upto", upto)
    lo, hi, first = F.floor("place"), F.ceil("place"), F.col("upto") - F.col("count")
    pick = lambda i: F.min(F.when((first <= i) & (i < F.col("upto")), F.col("value")))
    found = counts.groupBy(*keys, "n", "name").agg(pick(lo).alias("lo"), pick(hi).alias("hi"), F.max(F.col("place") - lo).alias("t"))
    missed = F.raise_error(F.lit("a sketch did not bracket its quantile: give a greater margin")).cast("double")
    quantile = F.when(F.col("lo").isNull() | F.col("hi").isNull(), missed).otherwise(_lerp(F.col("lo"), F.col("hi"), F.col("t")))
    named = [F.max(F.when(F.col("name") == name, quantile)).alias(name) for name in qs]
    return found.groupBy(*keys, "n").agg(*named).select(*keys, F.col("n").cast("bigint").alias("n"), *qs)


def quantile(df: DataFrame, col: str, q: float, keys: Sequence[str] = (), name: str = "value") -> DataFrame:
    """One exact quantile (see :func:`exact_quantiles`)."""
    return exact_quantiles(df, col, {name: q}, keys)


def pearson_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n``, Pearson ``r``, least-squares ``slope`` and ``intercept`` of y on x, ``slope_stderr``.

    Uses Spark's numerically stable ``regr_*`` aggregates over complete pairs.
    ``r`` is NULL when either variable is constant or ``n < 2``; the slope and
    intercept are NULL when x is constant; the standard error needs ``n >= 3``.
    """
    g = df.groupBy(*keys).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("_ax"),
        F.regr_avgy(F.col(y), F.col(x)).alias("_ay"),
    )
    sxx, syy, sxy, n = F.col("_sxx"), F.col("_syy"), F.col("_sxy"), F.col("n")
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    slope = F.when((n >= 1) & (sxx > 0), sxy / sxx)
    with_fit = g.select(*keys, n.cast("bigint").alias("n"), r.alias("r"), slope.alias("slope"), "_ax", "_ay", "_sxx", "_syy")
    intercept = F.col("_ay") - F.col("slope") * F.col("_ax")
    stderr = F.when(
        (F.col("n") >= 3) & F.col("r").isNotNull(),
        F.sqrt(F.greatest(F.lit(0.0), (1 - F.col("r") * F.col("r"))) * F.col("_syy") / F.col("_sxx") / (F.col("n") - 2)),
    )
    return with_fit.select(*keys, "n", "r", "slope", intercept.alias("intercept"), stderr.alias("slope_stderr"))


# ------------------------------------------------------------- significance of a correlation


def _tail_integral(slope: Column, power: Column, steps: int = 4000) -> Column:
    """Integral of ``(cos d - slope * sin d) ** power`` from 0 to where it vanishes, by Simpson's rule.

    The far end is cut where the integrand is below ``exp(-40)``.
    """
    reach = (80 / F.greatest(power, F.lit(1e-9))) / (slope + F.sqrt(slope * slope + 80 / F.greatest(power, F.lit(1e-9))))
    end = F.least(F.lit(math.pi / 2) - F.atan(slope), reach)

    def term(total: Column, i: Column) -> Column:
        d = end * i / steps
        shrink = F.log1p(-2 * F.pow(F.sin(d / 2), 2) - slope * F.sin(d))  # NULL where the integrand is 0
        value = F.when(power == 0, 1.0).otherwise(F.coalesce(F.exp(power * shrink), F.lit(0.0)))
        weight = F.when((i == 0) | (i == steps), 1).when(i % 2 == 1, 4).otherwise(2)
        return total + weight * value

    return F.aggregate(F.sequence(F.lit(0), F.lit(steps)), F.lit(0.0), term) * end / (3 * steps)


def two_sided_p(r: Column, dof: Column) -> Column:
    """Chance of a correlation at least as strong as ``r`` between unrelated variables.

    With ``t = sqrt(dof) * tan(a)``, Student's density is a power of ``cos(a)``;
    the answer is the integral beyond the observed angle over the whole one.
    """
    slope = F.abs(r) / F.sqrt((1 - F.abs(r)) * (1 + F.abs(r)))
    power = dof.cast("double") - 1
    beyond = F.exp(-power / 2 * F.log1p(slope * slope)) * _tail_integral(slope, power)
    return beyond / _tail_integral(F.lit(0.0), power)


def correlation_test(fit: DataFrame) -> DataFrame:
    """Adds ``t_stat`` and the two-sided ``p_value`` to rows carrying ``n`` and ``r``.

    NULL when ``n < 3`` or ``r`` is NULL; 0 when ``|r| = 1``.
    """
    n, r = F.col("n"), F.col("r")
    ok = (n >= 3) & r.isNotNull()
    perfect = F.abs(r) >= 1.0
    t = F.when(ok & ~perfect, r * F.sqrt((n - 2) / (1 - r * r)))
    with_t = fit.withColumn("t_stat", F.when(ok & perfect, F.signum(r) * F.lit(float("inf"))).otherwise(t))
    return with_t.withColumn("p_value", F.when(ok & perfect, F.lit(0.0)).when(ok, two_sided_p(r, n - 2)))


# ------------------------------------------------------------- histogram and box plot


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over min..max: ``bin, bin_start, bin_end, rows``; empty bins kept.

    Bins are left-closed and the last also holds the maximum; when the
    minimum equals the maximum the range is widened by 0.5 on each side.
    Edges are ``lo + i * (hi - lo) / bins``, and each value is placed by its
    scaled offset and then checked against those edges, as NumPy does.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_x"))
    rng = vals.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), F.count(F.lit(1)).alias("_n")).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
        "_n",
    )
    step = (F.col("_hi") - F.col("_lo")) / bins

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(i * step + F.col("_lo"))

    # One-row range statistics, broadcast to every row.
    placed = vals.crossJoin(F.broadcast(rng))
    f = ((F.col("_x") - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))).cast("long")
    placed = placed.withColumn("_i", F.when(f >= bins, F.lit(bins - 1)).otherwise(f))
    placed = placed.withColumn("_i", F.when(F.col("_x") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    placed = placed.withColumn(
        "_i",
        F.when((F.col("_x") >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = placed.groupBy("_i").agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
    return (
        grid.join(counts, "_i", "left")
        .select(
            (F.col("_i") + 1).cast("int").alias("bin"),
            edge(F.col("_i")).alias("bin_start"),
            edge(F.col("_i") + 1).alias("bin_end"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
        .orderBy("bin")
    )


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group; ordered by median descending.

    There must be few groups, as their quartiles are sent to every task.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    qs = exact_quantiles(rows, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group])
    fences = qs.select(
        group,
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi_fence"),
    )
    # A value is outside the whiskers exactly when it is outside the fences.
    joined = attach_by_group(rows, fences, group)
    v = F.col(value)
    g = joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))).alias("outliers"),
    )
    return g.select(
        group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("bigint").alias("outliers")
    ).orderBy(F.desc("median"), group)
