"""Retail demand and pricing analysis over weekly product observations.

Cleaning runs in a fixed order: title-case the category, drop identical rows,
cap ``unit_price`` at its exact 99th percentile, impute missing costs from
the category's ratio of medians (falling back to 55% of the price), then
recompute the sell price. Features add margin, revenue, a discount band and
an ABC tier from each product's running share of revenue.

Money here is ``double`` and rounding is NumPy style (half to even on the
scaled value). Sums of already-rounded measures are taken as decimals so
they do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import clip, cut, round_half_even, title_case
from bizlens.operators.cleaning import cap_outliers, dedup_rows, impute_by_group_ratio
from bizlens.operators.stats import box_stats, correlation_test, exact_quantiles, histogram, pearson_fit
from bizlens.operators.windows import cumulative_share
from bizlens.plans.sales import abc_tier_expr
from bizlens.plans.sqlfrag import half_even_sql
from bizlens.sources.tables import read_table

COLUMNS = [
    "product_id",
    "category",
    "supplier",
    "unit_price",
    "cost_price",
    "discount_pct",
    "sell_price",
    "units_sold",
    "week",
]
PRICE_CAP_Q = 0.99
COST_FALLBACK = 0.55
DISCOUNT_EDGES = [-0.001, 0.05, 0.10, 0.20, 0.40]
DISCOUNT_BANDS = ["0–5%", "5–10%", "10–20%", "20–40%"]
ABC_A, ABC_B = 0.70, 0.90


def read_retail(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retail_weekly")


def exact_sum(c) -> F.Column:
    """Sum of a measure already rounded to a few decimals, exactly, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(24,6)")).cast("double")


def exact_mean(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return (F.sum(col.cast("decimal(24,6)")) / F.count(col)).cast("double")


# ---------------------------------------------------------------- cleaning steps


def title_cased(raw: DataFrame) -> DataFrame:
    return raw.withColumn("category", title_case(F.col("category")))


def deduplicated(raw: DataFrame) -> DataFrame:
    """Title-cased rows with identical copies dropped (NULLs compare equal)."""
    return dedup_rows(title_cased(raw), COLUMNS)


def price_cap(dedup: DataFrame) -> DataFrame:
    """One row: ``price_cap``, the exact 0.99 quantile of ``unit_price``."""
    return exact_quantiles(dedup, "unit_price", {"price_cap": PRICE_CAP_Q}).select("price_cap")


def _clean_with_flags(raw: DataFrame) -> DataFrame:
    capped = cap_outliers(deduplicated(raw), "unit_price", PRICE_CAP_Q, flag_col="_was_capped", cap_col="price_cap")
    imputed = impute_by_group_ratio(capped, "cost_price", "unit_price", "category", COST_FALLBACK)
    return imputed.withColumn(
        "sell_price", round_half_even(F.col("unit_price") * (F.lit(1.0) - F.col("discount_pct")), 2)
    )


def clean_retail(raw: DataFrame) -> DataFrame:
    """Cleaned observations, one row per kept row, in the raw column layout."""
    return _clean_with_flags(raw).select(*COLUMNS)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: duplicates removed, price cap, rows capped, rows imputed, fallbacks and final rows."""
    flags = _clean_with_flags(raw).agg(
        F.count(F.lit(1)).alias("final_rows"),
        F.max("price_cap").alias("price_cap"),
        F.count_if("_was_capped").alias("rows_capped"),
        F.count_if("_was_missing").alias("rows_imputed"),
        F.count_if("_fallback").alias("fallback_rows"),
    )
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    return raw_rows.crossJoin(flags).select(
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        (F.col("raw_rows") - F.col("final_rows")).cast("bigint").alias("duplicates_removed"),
        "price_cap",
        F.col("rows_capped").cast("bigint").alias("rows_capped"),
        F.col("rows_imputed").cast("bigint").alias("rows_imputed"),
        F.col("fallback_rows").cast("bigint").alias("fallback_rows"),
        F.col("final_rows").cast("bigint").alias("final_rows"),
    )


# ---------------------------------------------------------------- features


def gross_margin_pct() -> F.Column:
    sell, cost = F.col("sell_price"), F.col("cost_price")
    zero_price = (
        F.when(cost > 0, F.lit(0.0)).when(cost < 0, F.lit(1.0)).otherwise(F.lit(None).cast("double"))
    )
    return F.when(sell == 0, zero_price).otherwise(round_half_even(clip((sell - cost) / sell, 0.0, 1.0), 4))


def retail_measures(clean: DataFrame) -> DataFrame:
    """Cleaned rows with margin, revenue and discount band, worked out within the row."""
    return clean.select(
        *COLUMNS,
        round_half_even((F.col("sell_price") - F.col("cost_price")) * F.col("units_sold"), 2).alias("gross_margin_eur"),
        gross_margin_pct().alias("gross_margin_pct"),
        round_half_even(F.col("sell_price") * F.col("units_sold"), 2).alias("revenue"),
        cut("discount_pct", DISCOUNT_EDGES, DISCOUNT_BANDS).alias("discount_band"),
    )


def retail_features(clean: DataFrame, a: float = ABC_A, b: float = ABC_B) -> DataFrame:
    """The measures of every cleaned row with its product's ABC tier (``C`` for rows without a product)."""
    feats = retail_measures(clean)
    per_product = feats.groupBy("product_id").agg(F.sum(F.col("revenue").cast("decimal(24,2)")).alias("_rev"))
    tiers = cumulative_share(per_product, "product_id", "_rev").select(
        "product_id", abc_tier_expr("cum_value", "total_value", a, b).alias("abc_tier")
    )
    tier = F.coalesce("abc_tier", F.lit("C")).alias("abc_tier")
    return feats.join(tiers, "product_id", "left").select(*feats.columns, tier)


# ---------------------------------------------------------------- summaries


def category_summary(features: DataFrame) -> DataFrame:
    """Per category: distinct products, revenue and unweighted means (3 decimals, half to even)."""
    g = features.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count_distinct("product_id").alias("skus"),
        exact_sum("revenue").alias("_rev"),
        exact_mean("gross_margin_pct").alias("_m"),
        exact_mean("discount_pct").alias("_d"),
        exact_mean("units_sold").alias("_u"),
    )
    return g.select(
        "category",
        F.col("skus").cast("bigint").alias("skus"),
        round_half_even("_rev", 3).alias("total_revenue"),
        round_half_even("_m", 3).alias("avg_margin"),
        round_half_even("_d", 3).alias("avg_discount"),
        round_half_even("_u", 3).alias("avg_units"),
    ).orderBy(F.desc("total_revenue"), "category")


def category_revenue(features: DataFrame) -> DataFrame:
    """Total revenue per category, smallest first."""
    return (
        features.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(exact_sum("revenue").alias("revenue"))
        .orderBy("revenue", "category")
    )


def abc_tier_split(features: DataFrame) -> DataFrame:
    """Rows, share of rows and distinct products per ABC tier."""
    g = features.groupBy("abc_tier").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("product_id").alias("sku_count")
    )
    total = features.agg(F.count(F.lit(1)).alias("_total"))
    return (
        g.crossJoin(F.broadcast(total))
        .select(
            "abc_tier",
            F.col("row_count").cast("bigint").alias("row_count"),
            round_half_even(F.col("row_count") * 100.0 / F.col("_total"), 0).alias("share_pct"),
            F.col("sku_count").cast("bigint").alias("sku_count"),
        )
        .orderBy("abc_tier")
    )


def discount_margin_relation(features: DataFrame) -> DataFrame:
    """Pearson r and least-squares line of margin fraction on discount fraction."""
    pairs = features.where(F.col("discount_pct").isNotNull() & F.col("gross_margin_pct").isNotNull())
    return pearson_fit(pairs, "discount_pct", "gross_margin_pct")


def discount_margin_pvalue(features: DataFrame) -> DataFrame:
    """Two-sided significance of the discount-margin correlation."""
    return correlation_test(discount_margin_relation(features)).select("n", "r", "t_stat", "p_value")


def discount_margin_fitted_line(features: DataFrame, lo: float = 0.0, hi: float = 0.40, points: int = 100) -> DataFrame:
    """The fitted line at ``points`` evenly spaced discounts from ``lo`` to ``hi``, both ends included."""
    fit = discount_margin_relation(features).select("slope", "intercept")
    spark = features.sparkSession
    xs = spark.range(points).select(
        F.col("id").cast("int").alias("i"),
        (F.lit(lo) + F.lit(hi - lo) * F.col("id") / F.lit(points - 1)).alias("x"),
    )
    # The fit is one row.
    return (
        xs.crossJoin(F.broadcast(fit))
        .select("i", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"))
        .orderBy("i")
    )


def margin_distribution(features: DataFrame) -> DataFrame:
    """Box-plot statistics of margin percentage per category, by median descending."""
    v = features.select("category", (F.col("gross_margin_pct") * 100).alias("v"))
    return box_stats(v, "category", "v")


def units_distribution(features: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of units sold with the overall mean and median on every row."""
    hist = histogram(features, "units_sold", bins)
    stats = features.agg(F.avg("units_sold").alias("mean_units")).crossJoin(
        exact_quantiles(features, "units_sold", {"median_units": 0.5}).select("median_units")
    )
    return hist.crossJoin(F.broadcast(stats)).orderBy("bin")


def supplier_discount(features: DataFrame) -> DataFrame:
    """Mean discount percentage per supplier, smallest first."""
    return (
        features.groupBy("supplier")
        .agg((exact_mean("discount_pct") * 100).alias("avg_discount_pct"))
        .orderBy("avg_discount_pct", "supplier")
    )


def supplier_margin_scorecard(features: DataFrame) -> DataFrame:
    """Per supplier: rows, distinct products, revenue, mean margin and discount percentages, and a revenue rank.

    Means are unweighted over rows (margin over rows where it is known),
    rounded to 2 decimals half to even; rank 1 is the largest revenue, ties share a rank.
    """
    g = features.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"),
        exact_sum("revenue").alias("revenue"),
        (exact_mean("gross_margin_pct") * 100).alias("_m"),
        (exact_mean("discount_pct") * 100).alias("_d"),
    )
    # One row per supplier: a small table.
    return g.select(
        "supplier",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("products").cast("bigint").alias("products"),
        round_half_even("revenue", 2).alias("revenue"),
        round_half_even("_m", 2).alias("avg_margin_pct"),
        round_half_even("_d", 2).alias("avg_discount_pct"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"),
    ).orderBy("revenue_rank", "supplier")


def margin_by_discount_band(features: DataFrame) -> DataFrame:
    """Mean margin percentage per discount band, in band order; empty bands omitted."""
    order = F.create_map(*[x for i, b in enumerate(DISCOUNT_BANDS, start=1) for x in (F.lit(b), F.lit(i))])
    g = features.where(F.col("discount_band").isNotNull()).groupBy("discount_band").agg(
        (exact_mean("gross_margin_pct") * 100).alias("avg_margin_pct")
    )
    return g.select(order[F.col("discount_band")].alias("band_order"), "discount_band", "avg_margin_pct").orderBy(
        "band_order"
    )


def key_findings(features: DataFrame) -> DataFrame:
    """One row: r, highest-margin category (from the rounded summary means), C-tier rows, overall mean margin."""
    r = discount_margin_relation(features).select("r")
    top = (
        category_summary(features)
        .orderBy(F.desc("avg_margin"), "category")
        .limit(1)
        .select(F.col("category").alias("top_category"), F.col("avg_margin").alias("top_category_margin"))
    )
    overall = features.agg(
        F.count_if(F.col("abc_tier") == "C").alias("c_tier_rows"), exact_mean("gross_margin_pct").alias("overall_avg_margin")
    )
    one = r.crossJoin(overall)
    return one.join(top, how="left").select(
        "r", "top_category", "top_category_margin", F.col("c_tier_rows").cast("bigint").alias("c_tier_rows"), "overall_avg_margin"
    )


def price_elasticity(features: DataFrame) -> DataFrame:
    """Per category, the log-log slope of units sold on sell price, and the correlation of the logs."""
    rows = features.where(
        F.col("category").isNotNull() & (F.col("sell_price") > 0) & (F.col("units_sold") > 0)
    ).select("category", F.ln("sell_price").alias("lx"), F.ln(F.col("units_sold").cast("double")).alias("ly"))
    fit = pearson_fit(rows, "lx", "ly", ["category"])
    return fit.select("category", "n", F.col("slope").alias("elasticity"), "r").orderBy("category")


# ---------------------------------------------------------------- raw-table profile


def profile(raw: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark type, row count and column count."""
    spark = raw.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(raw.schema.fields)]
    shape = spark.createDataFrame(fields, "position int, column_name string, data_type string")
    count = raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return (
        shape.crossJoin(count)
        .withColumn("column_count", F.lit(len(fields)).cast("int"))
        .orderBy("position")
    )


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Rows that repeat an earlier identical row (text compared exactly, NULLs equal)."""
    groups = raw.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def approx_price_quantiles(raw: DataFrame, qs=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of unit price over de-duplicated rows (rank error at most n / accuracy)."""
    dedup = deduplicated(raw)
    arr = dedup.agg(F.percentile_approx("unit_price", list(qs), accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return arr.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value")
    )


# ---------------------------------------------------------------- DuckDB statements

_TITLE = (
    "CASE WHEN category IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(category), ' '), "
    "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END"
)

RETAIL_DUPLICATE_COUNT_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM retail_weekly GROUP BY {', '.join(COLUMNS)})
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM g
"""

RETAIL_CLEAN_CTE = f"""
tc AS (SELECT * REPLACE ({_TITLE} AS category) FROM retail_weekly),
dd AS (SELECT DISTINCT * FROM tc),
cap AS (SELECT quantile_cont(unit_price, 0.99) AS price_cap FROM dd),
cp AS (SELECT dd.* REPLACE (CASE WHEN unit_price > price_cap THEN price_cap ELSE unit_price END AS unit_price),
              unit_price > price_cap AS was_capped, price_cap FROM dd, cap),
rt AS (SELECT category, median(cost_price) / median(unit_price) AS ratio FROM cp
       WHERE category IS NOT NULL AND cost_price IS NOT NULL GROUP BY category),
cl AS (
  SELECT cp.* REPLACE (
           CASE WHEN cost_price IS NOT NULL THEN cost_price WHEN rt.ratio IS NOT NULL THEN unit_price * rt.ratio
                ELSE unit_price * 0.55 END AS cost_price,
           {half_even_sql('unit_price * (1 - discount_pct)', 2)} AS sell_price),
         cost_price IS NULL AS was_missing, cost_price IS NULL AND rt.ratio IS NULL AS fallback
  FROM cp LEFT JOIN rt USING (category)
),
ft AS (
  SELECT product_id, category, supplier, unit_price, cost_price, discount_pct, sell_price, units_sold, week,
         {half_even_sql('(sell_price - cost_price) * units_sold', 2)} AS gross_margin_eur,
         CASE WHEN sell_price = 0 THEN (CASE WHEN cost_price > 0 THEN 0.0 WHEN cost_price < 0 THEN 1.0 END)
              ELSE {half_even_sql('greatest(0.0, least(1.0, (sell_price - cost_price) / sell_price))', 4)} END AS gross_margin_pct,
         {half_even_sql('sell_price * units_sold', 2)} AS revenue,
         CASE WHEN discount_pct > -0.001 AND discount_pct <= 0.05 THEN '0–5%'
              WHEN discount_pct > 0.05 AND discount_pct <= 0.10 THEN '5–10%'
              WHEN discount_pct > 0.10 AND discount_pct <= 0.20 THEN '10–20%'
              WHEN discount_pct > 0.20 AND discount_pct <= 0.40 THEN '20–40%' END AS discount_band
  FROM cl
),
pr AS (SELECT product_id, sum(CAST(revenue AS DECIMAL(24,2))) AS rev FROM ft GROUP BY product_id),
pc AS (SELECT product_id,
              sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              sum(rev) OVER () AS tot FROM pr),
rf AS (SELECT ft.*, CASE WHEN cum <= tot * 0.70 THEN 'A' WHEN cum <= tot * 0.90 THEN 'B' ELSE 'C' END AS abc_tier
       FROM ft JOIN pc USING (product_id))"""

CLEAN_RETAIL_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT product_id, category, supplier, unit_price, cost_price, discount_pct, sell_price, units_sold, week FROM cl
"""

RETAIL_FEATURES_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT * FROM rf
"""

RETAIL_CLEANING_AUDIT_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT CAST((SELECT count(*) FROM retail_weekly) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM retail_weekly) - count(*) AS BIGINT) AS duplicates_removed,
       max(price_cap) AS price_cap, CAST(count(*) FILTER (WHERE was_capped) AS BIGINT) AS rows_capped,
       CAST(count(*) FILTER (WHERE was_missing) AS BIGINT) AS rows_imputed,
       CAST(count(*) FILTER (WHERE fallback) AS BIGINT) AS fallback_rows, CAST(count(*) AS BIGINT) AS final_rows
FROM cl
"""


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(24,6))) / count({c}) AS DOUBLE)"


RETAIL_CATEGORY_SUMMARY_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT category, CAST(count(DISTINCT product_id) AS BIGINT) AS skus,
       {half_even_sql('CAST(sum(CAST(revenue AS DECIMAL(24,6))) AS DOUBLE)', 3)} AS total_revenue,
       {half_even_sql(_mean('gross_margin_pct'), 3)} AS avg_margin,
       {half_even_sql(_mean('discount_pct'), 3)} AS avg_discount,
       {half_even_sql(_mean('units_sold'), 3)} AS avg_units
FROM rf WHERE category IS NOT NULL GROUP BY category ORDER BY total_revenue DESC, category
"""

RETAIL_CATEGORY_REVENUE_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT category, CAST(sum(CAST(revenue AS DECIMAL(24,6))) AS DOUBLE) AS revenue
FROM rf WHERE category IS NOT NULL GROUP BY category ORDER BY revenue, category
"""

ABC_TIER_SPLIT_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT abc_tier, CAST(count(*) AS BIGINT) AS row_count,
       {half_even_sql('count(*) * 100.0 / (SELECT count(*) FROM rf)', 0)} AS share_pct,
       CAST(count(DISTINCT product_id) AS BIGINT) AS sku_count
FROM rf GROUP BY abc_tier ORDER BY abc_tier
"""

DISCOUNT_MARGIN_RELATION_SQL = f"""
WITH {RETAIL_CLEAN_CTE},
p AS (SELECT discount_pct AS x, gross_margin_pct AS y FROM rf WHERE discount_pct IS NOT NULL AND gross_margin_pct IS NOT NULL),
s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             avg(x) AS ax, avg(y) AS ay FROM p)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 AND syy > 0
            THEN sqrt(greatest(0, 1 - (sxy * sxy) / (sxx * syy)) * syy / sxx / (n - 2)) END AS slope_stderr
FROM s
"""

MARGIN_BY_DISCOUNT_BAND_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT CASE discount_band WHEN '0–5%' THEN 1 WHEN '5–10%' THEN 2 WHEN '10–20%' THEN 3 ELSE 4 END AS band_order,
       discount_band, {_mean('gross_margin_pct')} * 100 AS avg_margin_pct
FROM rf WHERE discount_band IS NOT NULL GROUP BY discount_band ORDER BY band_order
"""

SUPPLIER_DISCOUNT_SQL = f"""
WITH {RETAIL_CLEAN_CTE}
SELECT supplier, {_mean('discount_pct')} * 100 AS avg_discount_pct FROM rf GROUP BY supplier
ORDER BY avg_discount_pct, supplier
"""

MARGIN_DISTRIBUTION_SQL = f"""
WITH {RETAIL_CLEAN_CTE},
v AS (SELECT category, gross_margin_pct * 100 AS v FROM rf WHERE category IS NOT NULL AND gross_margin_pct IS NOT NULL),
q AS (SELECT category, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY category)
SELECT q.category, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM v JOIN q USING (category) GROUP BY ALL ORDER BY median DESC, category
"""

PRICE_ELASTICITY_SQL = f"""
WITH {RETAIL_CLEAN_CTE},
p AS (SELECT category, ln(sell_price) AS x, ln(units_sold) AS y FROM rf
      WHERE category IS NOT NULL AND sell_price > 0 AND units_sold > 0),
s AS (SELECT category, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
      FROM p GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS n, CASE WHEN sxx > 0 THEN sxy / sxx END AS elasticity,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM s ORDER BY category
"""

RETAIL_PROFILE_SQL = """
SELECT CAST(column_index + 1 AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       CAST((SELECT count(*) FROM retail_weekly) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count
FROM (SELECT column_name, column_type, row_number() OVER () - 1 AS column_index
      FROM (DESCRIBE SELECT * FROM retail_weekly))
ORDER BY position
"""

RETAIL_NULL_REPORT_SQL = f"""
WITH u AS (
  UNPIVOT (SELECT {', '.join(f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('unit_price', 'cost_price', 'discount_pct', 'sell_price') else ''}) AS {c}" for c in COLUMNS)}
           FROM retail_weekly)
  ON {', '.join(COLUMNS)} INTO NAME column_name VALUE null_count
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM u WHERE null_count > 0
"""

SUPPLIER_MARGIN_SCORECARD_SQL = f"""
WITH {RETAIL_CLEAN_CTE},
g AS (SELECT supplier, count(*) AS n, count(DISTINCT product_id) AS products,
             CAST(sum(CAST(revenue AS DECIMAL(24,6))) AS DOUBLE) AS revenue,
             {_mean('gross_margin_pct')} * 100 AS m, {_mean('discount_pct')} * 100 AS d
      FROM rf GROUP BY supplier)
SELECT supplier, CAST(n AS BIGINT) AS rows, CAST(products AS BIGINT) AS products,
       {half_even_sql('revenue', 2)} AS revenue, {half_even_sql('m', 2)} AS avg_margin_pct,
       {half_even_sql('d', 2)} AS avg_discount_pct, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue_rank, supplier
"""
